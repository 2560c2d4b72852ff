"""Mixing sources to target weights by proportionally fair (Pfair) scheduling.

The documents of a source are cut into blocks of about ``block_chars`` characters. Target weights
are whole numbers of blocks out of a period. Block j of a source with weight a out of q may not come
before slot floor(j*q/a) and must come before slot ceil((j+1)*q/a); taking the released block with
the earliest deadline in every slot keeps each source less than one block from its target at any
point. The order repeats after q slots, so only one period is laid out and every document finds its
slot by arithmetic. When a source ends, the others share its place in proportion to their weights.
No document is dropped or repeated.

There may be any number of sources. Those with less than 1/``ALONE`` of all weight share one queue. A
place in a source, divided by the source's weight, is the time at which it is due, and the queue
follows these times: at any point each of its sources is less than one document from its target. The
queue has the weight of all its sources that have not ended, which falls in steps.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orefleet.functions.joins import lookup
from orefleet.llm.tables import saved, set_apart

#: Characters whose order inside a source is found by one task.
SHARD_CHARS = 16_000_000
#: A source with this part of all weight or more (1/100) has a queue of its own.
ALONE = 100
#: Steps in which the weight of the shared queue falls while times double.
STEPS = 4
#: Longest period. With the number of queues it bounds the table of slots sent to the executors.
PERIOD = 4000


def period(parts: dict) -> dict:
    """Slots of each source within one period of ``sum(parts.values())`` slots."""
    total = sum(parts.values())
    names = sorted(parts, key=lambda s: (s is None, s))
    waiting = [(0, i, 0) for i in range(len(names))]  # release, source, block
    ready: list[tuple[int, int, int]] = []  # deadline, source, block
    slots: dict = {name: [] for name in names}
    for slot in range(total):
        while waiting and waiting[0][0] <= slot:
            _, i, j = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(j + 1) * total // parts[names[i]]), i, j))
        _, i, j = heapq.heappop(ready)
        slots[names[i]].append(slot)
        if j + 1 < parts[names[i]]:
            heapq.heappush(waiting, ((j + 1) * total // parts[names[i]], i, j + 1))
    return slots


def phases(parts: dict, blocks: dict, later: dict | None = None) -> list[tuple]:
    """Rows (source, first, last, start, total, slots): blocks first to last of a source, counted
    from slot ``start``, take the given slots of each period of ``total`` slots.

    ``later`` holds the (blocks, part) with which a source goes on after its first blocks."""
    parts, later = dict(parts), {s: list(runs) for s, runs in (later or {}).items()}
    left, first, start, rows = dict(blocks), dict.fromkeys(blocks, 0), 0, []
    while left:
        active = {s: parts[s] for s in left}
        total, slots = sum(active.values()), period(active)
        end = min(
            (left[s] - 1) // a * total + slots[s][(left[s] - 1) % a] + 1 for s, a in active.items()
        )
        for s, a in active.items():
            done = end // total * a + sum(x < end % total for x in slots[s])
            if done:
                rows.append((s, first[s], first[s] + done - 1, start, total, slots[s]))
            first[s] += done
            left[s] -= done
            if not left[s]:
                if later.get(s):
                    left[s], parts[s] = later[s].pop(0)
                else:
                    del left[s]
        start += end
    return rows


def whole_parts(runs: dict) -> dict:
    """Replace the weights in each queue's (blocks, weight) by whole blocks of a period; whole numbers
    that fit into one stay as they are."""
    total = sum(r[0][1] for r in runs.values())
    if total <= PERIOD and all(w == int(w) for r in runs.values() for _, w in r):
        return {q: [(n, int(w)) for n, w in r] for q, r in runs.items()}
    return {q: [(n, max(1, round(PERIOD * w / total))) for n, w in r] for q, r in runs.items()}


def weighted(sizes: DataFrame, parts: dict | None) -> DataFrame:
    """Add ``weight`` to (source, size): the stated one or 1, or by default the root of the size."""
    if parts is None:
        return sizes.withColumn("weight", F.sqrt(F.greatest("size", F.lit(1))))
    stated = sizes.sparkSession.createDataFrame(
        [(s, float(w)) for s, w in parts.items()], "name string, stated double"
    )
    found = lookup(sizes, stated, F.col("source").eqNullSafe(F.col("name")))
    return found.select("source", "size", F.coalesce("stated", F.lit(1.0)).alias("weight"))


def queues(sizes: DataFrame) -> tuple[DataFrame, list, list]:
    """The queue of every source (source, queue, shards, pace), one row for each source that has a
    queue of its own, and the others summed up by the time at which they end.

    ``pace`` is the weight of a source in the shared queue, which comes after all others.
    """
    total = F.lit(sizes.agg(F.sum("weight")).first()[0])
    chars = F.greatest("size", F.lit(1))
    sizes = sizes.withColumn("alone", F.col("weight") * ALONE >= total).withColumn(
        "name", F.when(F.col("alone"), F.col("source"))
    )
    ends = chars / F.col("weight")
    rows = (
        sizes.groupBy("alone", "name", F.when(~F.col("alone"), F.floor(F.log2(ends) * STEPS)).alias("step"))
        .agg(
            F.sum(F.when(F.col("alone"), F.col("size")).otherwise(chars)).alias("size"),
            F.sum("weight").alias("weight"),
            F.min(ends).alias("first"),
            F.max(ends).alias("last"),
        )
        .collect()
    )
    own = sorted((r for r in rows if r["alone"]), key=lambda r: (r["name"] is None, r["name"] or ""))
    numbered = sizes.sparkSession.createDataFrame(
        [(r["name"], True, q) for q, r in enumerate(own)] + [(None, False, len(own))],
        "to_name string, to_alone boolean, queue int",
    )
    same = sizes["name"].eqNullSafe(F.col("to_name")) & (sizes["alone"] == F.col("to_alone"))
    of_source = sizes.join(F.broadcast(numbered), same).select(
        "source",
        "queue",
        F.ceil(chars / SHARD_CHARS).alias("shards"),
        F.when(~F.col("alone"), F.col("weight")).alias("pace"),
    )
    return of_source, own, sorted((r for r in rows if not r["alone"]), key=lambda r: r["first"])


def stretches(ending: list) -> list[tuple[float, float, float, float]]:
    """How a shared queue advances: rows (from time, to time, characters before, characters a time).

    ``ending`` has the size and weight of the sources that end between two times, in order of time.
    """
    rows, now, before = [], 0.0, 0.0
    for i, r in enumerate(ending):
        after = math.fsum(x["weight"] for x in ending[i + 1 :])
        steady = (after + r["weight"]) * (r["first"] - now)
        falling = r["size"] - r["weight"] * r["first"] + after * (r["last"] - r["first"])
        for until, chars in ((r["first"], steady), (r["last"], falling)):
            if until > now:
                rows.append((now, until, before, max(chars, 0.0) / (until - now)))
                now, before = until, before + max(chars, 0.0)
    return rows


def runs_of(rows: list[tuple[float, float, float, float]], block_chars: int) -> list[tuple[int, float]]:
    """The (blocks, weight) of a shared queue in order; shorter stretches than a block are joined."""
    runs, blocks, since, chars = [], 0, 0.0, 0.0
    for start, end, before, rate in rows:
        held = before + rate * (end - start)
        if round(held / block_chars) > blocks:
            runs.append((round(held / block_chars) - blocks, (held - chars) / (end - since)))
            blocks, since, chars = round(held / block_chars), end, held
    count = int(held // block_chars) + 1
    if not runs:
        return [(count, held / end)]
    return [*runs[:-1], (runs[-1][0] + max(count - blocks, 0), runs[-1][1])]


def due(time: str, rows: list[tuple[float, float, float, float]]) -> F.Column:
    """Characters of a shared queue that come before the time in a column."""
    known = F.array(
        *[
            F.struct(F.lit(start).alias("start"), F.lit(before).alias("before"), F.lit(rate).alias("rate"))
            for start, _, before, rate in rows
        ]
    )
    begun = F.filter(known, lambda r: r["start"] <= F.col(time))
    return F.element_at(
        F.transform(begun, lambda r: r["before"] + (F.col(time) - r["start"]) * r["rate"]), -1
    )


def mixed(docs: DataFrame, parts: dict | None = None, block_chars: int = 100_000) -> DataFrame:
    """Give every document its place in the mix: all columns of ``docs`` plus ``block`` (within
    its queue) and ``slot`` (in the whole mix); documents of a slot may come in any order.

    ``parts`` holds the target weight, above 0, of each ``source``; sources that it lacks get 1. By
    default weights follow the square root of the sources' sizes. A null source is a source of its
    own, null texts count as empty, repeated rows are documents of their own, and columns named
    ``block`` or ``slot`` are replaced. An empty table gives an empty result.
    """
    docs, names = set_apart(docs.drop("block", "slot"), "doc_id", "source", "text")
    spark = docs.sparkSession
    chars = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    sizes = saved(docs.groupBy("source").agg(F.sum(chars).alias("size")), "sources")
    of_source, own, ending = queues(weighted(sizes, parts))

    dealt = (
        lookup(
            docs,
            of_source.withColumnRenamed("source", "name"),
            F.col("source").eqNullSafe(F.col("name")),
            "inner",
        )
        .withColumn("_key", F.xxhash64("doc_id", "text"))
        .withColumn("_chars", chars)
        .withColumn("_shard", F.pmod("_key", "shards"))
        .withColumn("_of", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
        .drop("name")
    )
    offsets = (
        dealt.where("shards > 1")
        .groupBy(F.col("_of").alias("of"), F.col("_shard").alias("shard"))
        .agg(F.sum("_chars").alias("held"))
        .withColumn(
            "before",
            F.sum("held").over(Window.partitionBy("of").orderBy("shard")) - F.col("held"),
        )
        .drop("held")
    )
    within = Window.partitionBy("_of", "_shard").orderBy("_key", "doc_id")
    place = F.sum("_chars").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_chars")
    placed = (
        dealt.withColumn("_place", place)
        .join(offsets, (F.col("_of") == F.col("of")) & (F.col("_shard") == F.col("shard")), "left")
        .withColumn("_place", F.col("_place") + F.coalesce("before", F.lit(0)))
    )
    runs = {q: [(r["size"] // block_chars + 1, r["weight"])] for q, r in enumerate(own)}
    block = F.floor(F.col("_place") / block_chars)
    if ending:
        # Due at a point inside the document, or sources of a single document would all come first.
        part = F.pmod(F.xxhash64("_of", "_key"), F.lit(1 << 20)) / (1 << 20)
        time = (F.col("_place") + part * F.greatest("_chars", F.lit(1))) / F.col("pace")
        placed = placed.withColumn("_time", time)
        rows = stretches(ending)
        runs[len(own)] = runs_of(rows, block_chars)
        last = sum(n for n, _ in runs[len(own)]) - 1
        shared = F.least(F.floor(due("_time", rows) / block_chars), F.lit(last))
        block = F.when(F.col("pace").isNull(), block).otherwise(shared)
    placed = placed.withColumn("block", block).drop(
        "of", "shard", "shards", "before", "pace", "_time", "_place", "_shard", "_key", "_chars", "_of"
    )
    runs = whole_parts(runs)
    plan = spark.createDataFrame(
        phases(
            {q: r[0][1] for q, r in runs.items()},
            {q: r[0][0] for q, r in runs.items()},
            {q: r[1:] for q, r in runs.items()},
        ),
        "of int, first long, last long, start long, total long, slots array<long>",
    )
    j = F.col("block") - F.col("first")
    each = F.size("slots")
    slot = F.col("start") + F.floor(j / each) * F.col("total") + F.get("slots", (j % each).cast("int"))
    return (
        placed.join(
            F.broadcast(plan),
            (F.col("queue") == F.col("of")) & F.col("block").between(F.col("first"), F.col("last")),
        )
        .withColumn("slot", slot)
        .drop("queue", "of", "first", "last", "start", "total", "slots")
        .withColumnsRenamed(names)
    )


def in_order(docs: DataFrame, parts: dict | None = None) -> DataFrame:
    """All documents with their own columns, sorted by their slot in the mix."""
    own = {c: f"_own_{c}" for c in ("block", "slot") if c in docs.columns}
    placed = with_slots(docs.withColumnsRenamed(own), parts)
    return placed.select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])


def with_slots(docs: DataFrame, parts: dict | None = None) -> DataFrame:
    """``mixed`` documents, sorted by their slot.

    Files may be read back in any order, so whoever stores the mix keeps ``slot`` with it.
    """
    spread = mixed(docs, parts).repartitionByRange("slot", F.xxhash64("doc_id"))
    return spread.sortWithinPartitions("slot", F.xxhash64("doc_id"))
