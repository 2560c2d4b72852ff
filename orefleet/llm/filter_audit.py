"""What each quality filter of a chain removes, in every order of the filters.

A table-driven transducer reads the UTF-8 bytes of a text once. Its state tells whether it is inside
a word; the table gives, for a state and a byte, what begins, ends or counts there. The spans of words
go into a hash table, which compares the bytes of words with equal hashes, so that different words
are counted exactly.

Which filters a document fails does not depend on their order. Documents are therefore counted once
by part and set of failed filters, and all orders are worked out from these few rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orefleet.functions.tasks import ship_by_value

ship_by_value(__name__)

#: What the transducer reports at a byte; one number holds any of them together.
BEGINS, ENDS, CAPITAL, SYMBOL, CODE_POINT = 1, 2, 4, 8, 16
SPACES, SYMBOLS = b" \t\n\v\f\r", b"#$%&*|"
COUNTED = {"n_capitals": CAPITAL, "n_symbols": SYMBOL, "n_chars": CODE_POINT}
MEASURES = ("n_words", "n_distinct", *COUNTED)

#: Conditions that fail a text. The last filter, E, fails every text that an earlier document holds.
FAILS = {
    "A": "n_words < 100",
    "B": "100 * n_distinct < 80 * n_words",
    "C": "100 * n_capitals > 10 * n_chars",
    "D": "n_symbols > 0",
}
FILTERS = "ABCDE"


def transducer() -> tuple[np.ndarray, np.ndarray]:
    """The state after each byte (1: inside a word), and what is reported for a state and a byte."""
    byte = np.arange(256, dtype=np.uint8)
    inside = ~np.isin(byte, list(SPACES))
    always = (
        CAPITAL * ((byte >= ord("A")) & (byte <= ord("Z")))
        + SYMBOL * np.isin(byte, list(SYMBOLS))
        + CODE_POINT * ((byte & 0xC0) != 0x80)
    )
    report = np.concatenate([always + BEGINS * inside, always + ENDS * ~inside])
    return inside.astype(np.uint16) << 8, report.astype(np.uint8)


STATE, REPORT = transducer()


def measures(text: bytes) -> list[int]:
    """``MEASURES`` of a text in UTF-8."""
    codes = np.frombuffer(text, np.uint8)
    place = codes.astype(np.uint16)
    place[1:] |= STATE[codes[:-1]]
    found = REPORT[place]
    starts, ends = np.flatnonzero(found & BEGINS), np.flatnonzero(found & ENDS)
    if len(ends) < len(starts):  # the text ends inside a word
        ends = np.append(ends, len(text))
    words = {text[a:b] for a, b in zip(starts.tolist(), ends.tolist())}
    held = np.bincount(found, minlength=32)
    counts = [int(held[np.arange(32) & bit > 0].sum()) for bit in COUNTED.values()]
    return [len(starts), len(words), *counts]


def measured(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by its measures (``n_words``, ``n_distinct``, ``n_capitals``, ``n_symbols``,
    ``n_chars``) and ``same``, a 128-bit digest that equal texts share.

    A null text counts as empty. Columns that are already named like a measure are replaced.
    """
    docs = docs.drop(*MEASURES, "same")
    others = [c for c in docs.columns if c != "text"]
    schema = docs.select(
        *others, *[F.lit(0).cast("long").alias(m) for m in MEASURES], F.lit(b"").alias("same")
    ).schema
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            found = [[], *[[] for _ in MEASURES]]
            for text in texts:
                text = text.as_py() or b""
                for column, value in zip(found, [xxhash.xxh3_128_digest(text), *measures(text)]):
                    column.append(value)
            columns = [batch[c] for c in others]
            columns += [pa.array(c, pa.int64()) for c in found[1:]]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found[0], pa.binary())], names=names)

    return docs.mapInArrow(run, schema)


def failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by what they fail: ``part`` (the language), ``failed`` (letters of the
    filters), and the numbers of ``documents``, of ``good`` and of ``toxic`` ones.

    ``labels`` holds ``quality`` and ``toxic`` of some documents; one that is labelled more than once
    has a label if any of its rows says so. Of equal texts, the one with the smallest doc_id passes
    filter E, a null doc_id being the largest; rows that share a doc_id count as copies too.
    """
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"),
        F.max((F.col("toxic") == 1).cast("int")).alias("toxic"),
    )
    failed = F.concat(*[F.when(F.expr(c), k).otherwise("") for k, c in FAILS.items()])
    rows = (
        measured(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), "text"))
        .select("doc_id", "part", "same", failed.alias("failed"))
        .join(marks, "doc_id", "left")
        .na.fill(0, ["good", "toxic"])
    )
    # Copies of a text collapse to one row per part and label before they meet in a task.
    alike = rows.groupBy("same", "failed", "part", "good", "toxic").agg(
        F.count("*").alias("documents"), F.min("doc_id").alias("first")
    )
    place = F.row_number().over(
        Window.partitionBy("same").orderBy(F.asc_nulls_last("first"), "part", "good", "toxic")
    )
    split = F.array(
        F.struct(F.col("failed"), F.col("original").alias("n")),
        F.struct(
            F.concat("failed", F.lit("E")).alias("failed"),
            (F.col("documents") - F.col("original")).alias("n"),
        ),
    )
    return (
        alike.withColumn("original", (place == 1).cast("long"))
        .select("part", "good", "toxic", F.explode(split).alias("s"))
        .groupBy("part", F.col("s.failed").alias("failed"))
        .agg(
            F.sum("s.n").alias("documents"),
            F.sum(F.col("s.n") * F.col("good")).alias("good"),
            F.sum(F.col("s.n") * F.col("toxic")).alias("toxic"),
        )
    )


def interactions(failures: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every filter does in every order of ``filters``, a letter each, from the rows that
    ``failures`` returns.

    One row per ``part``, ``filter_order`` and ``step``, zeros included: documents ``kept`` after the
    step and ``removed`` by it, ``redundant`` ones that fail its filter but were removed before, those
    that fail this filter only (``unique_fails``), good and toxic documents removed by it, and
    ``shapley``, what its filter removes over all orders. The rows grow with the factorial of the
    number of filters. Without documents there are no rows.
    """
    orders = F.array(*[F.lit("".join(p)) for p in permutations(filters)])
    steps = failures.withColumn("filter_order", F.explode(orders)).select(
        "*", F.posexplode(F.split("filter_order", "")).alias("before", "filter")
    )
    earlier = F.substring("filter_order", F.lit(1), F.col("before"))
    gone = F.call_function("translate", earlier, F.col("failed"), F.lit("")) != earlier
    fails = F.contains("failed", "filter")
    total = lambda when, of="documents": F.sum(F.when(when, F.col(of)).otherwise(0))
    counted = steps.groupBy("part", "filter_order", (F.col("before") + 1).alias("step"), "filter").agg(
        total(~gone & ~fails).alias("kept"),
        total(~gone & fails).alias("removed"),
        total(gone & fails).alias("redundant"),
        total(F.col("failed") == F.col("filter")).alias("unique_fails"),
        total(~gone & fails, "good").alias("good_lost"),
        total(~gone & fails, "toxic").alias("toxic_lost"),
    )
    of_filter = Window.partitionBy("part", "filter")
    return counted.withColumn("shapley", F.sum("removed").over(of_filter)).drop("filter")


#: The same result over the views ``documents`` and ``labels``.
INTERACTIONS_SQL = r"""
WITH words AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
         list_filter(regexp_split_to_array(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') AS w
  FROM documents
), failed AS (
  SELECT part, doc_id,
         CASE WHEN len(w) < 100 THEN 'A' ELSE '' END
         || CASE WHEN 100 * len(list_distinct(w)) < 80 * len(w) THEN 'B' ELSE '' END
         || CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * length(text)
              THEN 'C' ELSE '' END
         || CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END
         || CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY text) THEN 'E' ELSE '' END AS failed
  FROM words
), marked AS (
  SELECT f.*, coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic
  FROM failed f LEFT JOIN labels l USING (doc_id)
), letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
  SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), steps AS (
  SELECT part, failed, good, toxic, filter_order, step, filter_order[step] AS filter,
         contains(failed, filter_order[step]) AS fails,
         translate(filter_order[1:step - 1], failed, '') <> filter_order[1:step - 1] AS gone
  FROM marked, orders, (SELECT unnest([1, 2, 3, 4, 5]) AS step)
), counted AS (
  SELECT part, filter_order, CAST(step AS INTEGER) AS step, filter,
         count(*) FILTER (NOT gone AND NOT fails) AS kept,
         count(*) FILTER (NOT gone AND fails) AS removed,
         count(*) FILTER (gone AND fails) AS redundant,
         count(*) FILTER (failed = filter) AS unique_fails,
         count(*) FILTER (NOT gone AND fails AND good) AS good_lost,
         count(*) FILTER (NOT gone AND fails AND toxic) AS toxic_lost
  FROM steps GROUP BY ALL
)
SELECT * EXCLUDE (filter), CAST(sum(removed) OVER (PARTITION BY part, filter) AS BIGINT) AS shapley
FROM counted
"""
