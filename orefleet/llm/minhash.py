"""Near-duplicate documents from bottom-k sketches made with one hash function.

A document is the set of its distinct word shingles. Its sketch is the ``SKETCH`` smallest hash
values of the set. Inverted lists of the retained values bring documents with common values
together, the union of two sketches estimates their likeness, and the full sets confirm each link.

Two bounds keep the lists short without losing similar pairs:

* Two sets with a likeness of 3/4 share about 48 of 64 retained values, and fewer than ``SHARED``
  of them about once in a million pairs. They therefore meet in a list even if each document is
  listed only under its ``retained - SHARED + 1`` rarest values (for sets small enough that all
  similar ones fit into a sketch, the needed overlap is exact). A passage that very many documents hold makes long lists, but
  documents that have enough text of their own never enter them.
* Documents with equal sets are one entry. Lists only tell which documents may belong together.
  Each pair that meets in short lists is compared once, by the smallest values of the union of both
  sketches; members of a long list are compared a tile at a time, by the overlap of their sketches.
  The clusters that follow hold every possible link. Inside them all full sets are compared, a
  bounded tile against another at a time, and only a spanning forest of the confirmed links is
  passed on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orefleet.functions.tasks import ship_by_value
from orefleet.llm.components import connected_components, in_tiles, smallest_linked
from orefleet.llm.tables import saved

ship_by_value(__name__)

#: Retained hash values of a document, and how many of them a similar pair shares at least.
SKETCH, SHARED = 64, 30
#: Words in a shingle, and the least likeness of a link in percent.
WORDS, PERCENT = 5, 75
#: Most members of a list whose pairs are listed one by one.
SHORT_LIST = 8
#: Documents and shingles in a tile, and different shingles that are counted at a time.
TILE, TILE_SHINGLES, COLUMNS = 1024, 1_000_000, 8192
#: Different words whose hash values a task remembers.
REMEMBERED = 1_000_000


class WordHashes(dict):
    """Hash values of words, computed once for each different word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: str | None, hashes: WordHashes, width: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hash values of the word shingles of a text.

    Letters A to Z count as lower case and words end at ASCII white space. A text with fewer than
    ``width`` words has one shingle, the whole sequence; a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(h))
    count = len(h) - width + 1
    mixed = np.zeros(count, np.uint64)
    for i in range(width):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + h[i : i + count]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.zeros(len(arrays) + 1, np.int32)
    np.cumsum([len(a) for a in arrays], out=offsets[1:])
    flat = np.concatenate([*arrays, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        sets = [shingles(text.as_py(), hashes) for text in batch["text"]]
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"],
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                # Without the highest bit's sign, signed numbers sort like the hash values.
                _lists([s[:SKETCH] ^ np.uint64(1 << 63) for s in sets]),
            ],
            names=["doc_id", "n_shingles", "same", "sketch"],
        )


def _full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        sets = [shingles(text.as_py(), hashes) for text in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], _lists(sets)], names=["id", "hashes"])


def posted(entries: DataFrame) -> DataFrame:
    """The inverted lists: (value, id, n), each entry under its rarest retained values only."""
    held = entries.select("id", "n", F.explode("sketch").alias("value"))
    lists = held.groupBy("value").agg(F.count("*").alias("held")).where("held > 1")
    common = held.join(lists, "value")
    by_entry = Window.partitionBy("id")
    kept = F.least(F.col("n"), F.lit(SKETCH))
    whole = F.col("n") * 100 <= SKETCH * PERCENT  # then the sketches of both hold all their values
    needed = F.when(whole, F.ceil(F.col("n") * PERCENT / 100)).otherwise(SHARED)
    alone = kept - F.count("*").over(by_entry)
    rank = F.row_number().over(by_entry.orderBy("held", "value"))
    return (
        common.withColumn("rank", rank + alone)
        .where(F.col("rank") <= kept - needed + 1)
        .select("value", "id", "n")
    )


def needed_of(n: np.ndarray) -> np.ndarray:
    """Retained values that a document of ``n`` shingles shares with any similar one at least."""
    return np.where(n * 100 <= SKETCH * PERCENT, -(-n * PERCENT // 100), SHARED)


def overlaps(arrays: list[np.ndarray]) -> np.ndarray:
    """Common values of every two of the arrays, each of which holds different values."""
    values = np.concatenate(arrays)
    rows = np.repeat(np.arange(len(arrays)), [len(a) for a in arrays])
    _, columns, held = np.unique(values, return_inverse=True, return_counts=True)
    common = held > 1
    number = np.cumsum(common) - 1
    keep = common[columns]
    rows, columns = rows[keep], number[columns[keep]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    found = np.zeros((len(arrays), len(arrays)), np.float32)
    for start in range(0, int(common.sum()), COLUMNS):
        a, b = np.searchsorted(columns, [start, start + COLUMNS])
        block = np.zeros((len(arrays), columns[b - 1] - start + 1), np.float32)
        block[rows[a:b], columns[a:b] - start] = 1
        found += block @ block.T
    return found


_OUT = pa.schema([("id", pa.int64()), ("root", pa.int64())])


def _forest(ids: np.ndarray, alike: np.ndarray) -> pa.Table:
    root = smallest_linked(alike, ids)
    linked = root != ids
    return pa.table([ids[linked], root[linked]], schema=_OUT)


def _maybe(table: pa.Table) -> pa.Table:
    """Members of a long list whose sketches, cut to 16 bits a value, overlap enough."""
    marks = [np.unique(np.frombuffer(m, np.uint16)) for m in table["marks"].to_pylist()]
    needed = needed_of(table["n"].to_numpy())
    # Values that agree in 16 bits count once, which hides two of them at most in practice.
    return _forest(table["id"].to_numpy(), overlaps(marks) + 2 >= np.minimum.outer(needed, needed))


def _confirmed(table: pa.Table) -> pa.Table:
    """Links between full sets of a cluster."""
    sets = [x.values.to_numpy() for x in table["hashes"]]
    sizes = np.array([len(x) for x in sets])
    common = overlaps(sets).astype(np.int64)
    total = np.add.outer(sizes, sizes) - common
    return _forest(table["id"].to_numpy(), common * 100 >= total * PERCENT)


def likely(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """Pairs (``id``, ``root``) that may be similar by the sketch of their union.

    Of the union's ``SKETCH`` smallest values, the part that both documents hold estimates their
    likeness; similar pairs fall short of ``SHARED`` about once in a million. Sets that fit into
    their sketches are compared exactly.
    """
    one = entries.select("id", F.col("n").alias("n1"), F.col("sketch").alias("s1"))
    two = entries.select(F.col("id").alias("root"), F.col("n").alias("n2"), F.col("sketch").alias("s2"))
    common = F.array_intersect("s1", "s2")
    smallest = F.slice(F.array_sort(F.array_union("s1", "s2")), 1, SKETCH)
    estimated = F.size(F.array_intersect(smallest, common)) >= SHARED
    exact = F.size(common) * 100 >= (F.col("n1") + F.col("n2") - F.size(common)) * PERCENT
    whole = F.greatest("n1", "n2") <= SKETCH
    met = F.when(whole, exact).otherwise(estimated)
    return pairs.join(one, "id").join(two, "root").where(met).select("id", "root")


def pairs_of(lists: DataFrame) -> DataFrame:
    """Every two members (``id``, ``root``) of short lists, once however many lists they share."""
    members = lists.groupBy("value").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    later = lambda a, i: F.transform(
        F.slice("ids", i + 2, SHORT_LIST), lambda b: F.struct(b.alias("id"), a.alias("root"))
    )
    pairs = members.select("ids").distinct().select(F.explode(F.flatten(F.transform("ids", later))).alias("p"))
    return pairs.select("p.id", "p.root").distinct()


def clusters(entries: DataFrame) -> DataFrame:
    """Clusters (``id``, ``component``) that hold both ends of every possible link."""
    lists = saved(posted(entries), "lists")
    sizes = lists.groupBy("value").agg(F.count("*").alias("members"))
    sized = lists.join(sizes.where("members > 1"), "value")
    short = likely(pairs_of(sized.where(F.col("members") <= SHORT_LIST)), entries)
    marks = F.transform("sketch", lambda v: F.substring(F.hex(v), -4, 4))
    long = (
        sized.where(F.col("members") > SHORT_LIST)
        .join(entries.select("id", F.unhex(F.array_join(marks, "")).alias("marks")), "id")
        .withColumn("tiles", F.ceil(F.col("members") / TILE))
        .select("value", "id", "n", "marks", "tiles")
    )
    maybe = in_tiles(long, "tiles").groupBy("value", "low", "high").applyInArrow(
        _maybe, "id long, root long"
    )
    return connected_components(short.unionByName(maybe), "id", "root")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of near-duplicate documents among ``doc_id`` and ``text``; other columns are ignored.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    doc_id that can be reached over links, itself included) and ``kept`` (it is that document).
    Documents with a null or empty text, or white space only, link with nothing. Rows that share a
    doc_id count as one document. A row without doc_id takes no part: its component is null and it
    is kept. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))
    sketched = saved(
        docs.mapInArrow(
            _sketch, "doc_id long, n_shingles long, same binary, sketch array<long>"
        ),
        "sketches",
    )
    entries = saved(
        sketched.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("same")
        .agg(F.min(F.struct("doc_id", "n_shingles", "sketch")).alias("e"))
        .select("same", F.col("e.doc_id").alias("id"), F.col("e.n_shingles").alias("n"), "e.sketch"),
        "entries",
    )
    near = saved(clusters(entries), "clusters")
    sizes = (
        near.join(entries.select("id", "n"), "id")
        .groupBy("component")
        .agg(F.greatest(F.count("*") / TILE, F.sum("n") / TILE_SHINGLES).alias("size"))
        .select("component", F.ceil("size").alias("tiles"))
    )
    sets = (
        docs.join(near.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
        .mapInArrow(_full, "id long, hashes array<long>")
        .join(near.join(sizes, "component"), "id")
    )
    links = in_tiles(sets, "tiles").groupBy("component", "low", "high").applyInArrow(
        _confirmed, "id long, root long"
    )
    groups = connected_components(links, "id", "root")

    return (
        sketched.select("doc_id", "n_shingles", "same")
        .join(entries.select("same", "id"), "same", "left")
        .join(groups, "id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "id", "doc_id")).alias(
                "component_id"
            ),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def without_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with all columns of ``docs``.

    Of rows that share a doc_id one stays; rows without doc_id all stay.
    """
    kept = near_duplicates(docs).where("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(docs.columns).unionByName(docs.where("doc_id IS NULL"))
