"""Language-model scores of documents by stupid backoff over n-gram counts of the whole corpus.

The count tables of all orders are partitioned by the n-gram's hash. Documents are joined to them in
blocks: a block asks each partition once for the counts of its different n-grams, as a packed sorted
list, and gets the counts back in the same order. A frequent n-gram therefore costs one entry per
block, however often it occurs, and no partition grows with it.

Each document is scored by what the rest of the corpus holds: its own occurrences are subtracted
from all counts, otherwise every n-gram would count as known.
"""

from __future__ import annotations

import math
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orefleet.functions.tasks import ship_by_value
from orefleet.llm.tables import saved

ship_by_value(__name__)

ORDER, BACKOFF = 3, 0.4
#: Words in a block, and n-grams that one partition of the count tables gets to count.
BLOCK_WORDS, PART_GRAMS = 500_000, 2_000_000


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers as planes of bytes, coded by the frequency of values and the length of runs."""
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T
    coder = zlib.compressobj(1, strategy=zlib.Z_RLE)
    return b"".join(coder.compress(p.tobytes()) for p in planes) + coder.flush()


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


def _sorted_keys(data: bytes) -> np.ndarray:
    """Keys that were packed as differences."""
    return np.cumsum(_unpacked(data))


def _numbered(words: np.ndarray) -> bytes:
    """Word numbers that were given in order of appearance; a new word's number is left out."""
    new = np.diff(np.maximum.accumulate(words), prepend=-1) > 0
    return _packed(np.where(new, 0, words + 1))


def _numbers(data: bytes) -> np.ndarray:
    words = _unpacked(data)
    new = words == 0
    return np.where(new, np.cumsum(new) - 1, words - 1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut documents into blocks: the hashes of the different words, and each word's number."""
    docs, lengths, words, numbers, held = [], [], {}, [], 0

    def packed():
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        # 48 bits tell billions of words apart, but for one in tens of thousands.
        hashes >>= np.uint64(16)
        places = np.concatenate([*numbers, np.zeros(0, np.int64)])
        return pa.RecordBatch.from_arrays(
            [
                pa.array([uuid.uuid4().hex]),
                pa.array([docs], pa.list_(pa.int64())),
                pa.array([lengths], pa.list_(pa.int64())),
                pa.array([_packed(hashes)], pa.binary()),
                pa.array([_numbered(places)], pa.binary()),
            ],
            names=["block", "docs", "lengths", "hashes", "words"],
        )

    for batch in batches:
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            found = (text.as_py() or "").lower().split()
            docs.append(doc)
            lengths.append(len(found))
            numbers.append(
                np.fromiter((words.setdefault(w, len(words)) for w in found), np.int64, len(found))
            )
            held += len(found)
            if held >= BLOCK_WORDS:
                yield packed()
                docs, lengths, words, numbers, held = [], [], {}, [], 0
    if docs:
        yield packed()


def grams(hashes: np.ndarray, lengths: np.ndarray, bits: int) -> list[np.ndarray]:
    """For each order, the hash of the n-gram that ends at each word; 0 where a text is too short."""
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    found, before = [], np.zeros(len(hashes), np.uint64)
    for order in range(1, ORDER + 1):
        mixed = before * np.uint64(0x9E3779B97F4A7C15) + hashes + np.uint64(order)
        mixed ^= mixed >> np.uint64(31)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(29)
        short = np.maximum(mixed >> np.uint64(64 - bits), np.uint64(1))
        found.append(np.where(place >= order - 1, short, np.uint64(0)))
        before = np.concatenate([np.zeros(1, np.uint64), mixed[:-1]])
    return found


def _of_block(row: dict, bits: int) -> tuple[np.ndarray, list[np.ndarray]]:
    lengths = np.asarray(row["lengths"], np.int64)
    hashes = _unpacked(row["hashes"]).view(np.uint64)[_numbers(row["words"])]
    return lengths, grams(hashes, lengths, bits)


def _asked(bits: int, parts: int):
    """The different n-grams of each block with their counts, cut by partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.array([(i << bits) // parts for i in range(1, parts)], np.uint64)
        for batch in batches:
            for row in batch.to_pylist():
                keys, counts = np.unique(np.concatenate(_of_block(row, bits)[1]), return_counts=True)
                cuts = [0, *np.searchsorted(keys, edges), len(keys)]
                full = [i for i in range(parts) if cuts[i] < cuts[i + 1]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["block"]] * len(full), pa.string()),
                        pa.array(full, pa.int32()),
                        pa.array([_packed(np.diff(keys[cuts[i] : cuts[i + 1]], prepend=np.uint64(0))) for i in full], pa.binary()),
                        pa.array([_packed(counts[cuts[i] : cuts[i + 1]]) for i in full], pa.binary()),
                    ],
                    names=["block", "part", "keys", "counts"],
                )

    return run


def _counted(table: pa.Table) -> pa.Table:
    """Sum the counts of one partition and answer each block in the order of its keys."""
    keys = [_sorted_keys(k) for k in table["keys"].to_pylist()]
    counts = np.concatenate([_unpacked(c) for c in table["counts"].to_pylist()])
    _, at = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(at, counts).astype(np.int64)[at]
    ends = np.cumsum([len(k) for k in keys])
    answers = [_packed(t) for t in np.split(totals, ends[:-1])]
    return pa.table(
        {"block": table["block"], "part": table["part"], "totals": pa.array(answers, pa.binary())}
    )


def backoff(found: list[np.ndarray], totals: list[np.ndarray], lengths: np.ndarray, words: int):
    """Natural logarithm of the stupid-backoff score of every word.

    ``found`` and ``totals`` hold, per order, the n-gram that ends at each word and its count in the
    corpus. Occurrences in the word's own document are subtracted from all counts.
    """
    doc = np.repeat(np.arange(len(lengths)), lengths)
    rest = []
    for keys, total in zip(found, totals):
        order = np.lexsort((keys, doc))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(keys[order]) != 0) | (np.diff(doc[order]) != 0)
        group = np.cumsum(new) - 1
        own = np.empty(len(order), np.int64)
        own[order] = np.bincount(group, minlength=1)[group] if len(order) else 0
        rest.append(np.where(keys > 0, total - own, 0))
    others = np.maximum(words - np.repeat(lengths, lengths), 1)
    # A word that no other document holds counts as half an occurrence.
    score = np.log(np.maximum(rest[0], 0.5) / others)
    for lower, higher in zip(rest, rest[1:]):
        context = np.concatenate([[1], lower[:-1]])
        known = (higher > 0) & (context > 0)
        ratio = np.log(np.where(known, higher, 1) / np.where(known, context, 1))
        score = np.where(known, np.minimum(ratio, 0), score + math.log(BACKOFF))
    return score


def _scored(bits: int, words: int):
    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        lengths, found = _of_block(row, bits)
        keys, at = np.unique(np.concatenate(found), return_inverse=True)
        totals = [_unpacked(a) for a in answers.sort_by("part")["totals"].to_pylist()]
        totals = np.concatenate([*totals, np.zeros(0, np.int64)])[at]
        score = backoff(found, np.split(totals, ORDER), lengths, words)
        sums = np.concatenate([[0], np.cumsum(score)])
        ends = np.cumsum(lengths)
        return pa.table(
            {
                "doc_id": pa.array(row["docs"], pa.int64()),
                "n_words": pa.array(lengths),
                "log_score": pa.array(sums[ends] - sums[ends - lengths]),
            }
        )

    return run


def scored(docs: DataFrame) -> DataFrame:
    """Score every document by the n-grams of the rest: ``doc_id``, ``n_words``, ``log_score`` (sum
    over its words) and ``mean_log_score``, which is null for a text without words.

    Words are lower-case runs without white space. Rows that share a doc_id are documents of their
    own, and so are rows without one. An empty table gives an empty result.
    """
    blocks = saved(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))
        .mapInArrow(
            _blocks,
            "block string, docs array<long>, lengths array<long>, hashes binary, words binary",
        ),
        "blocks",
    )
    each = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)
    words = blocks.agg(F.sum(each)).first()[0] or 0
    # Wide enough that two of a corpus's n-grams seldom share a hash.
    bits = min(63, max(words, 1).bit_length() + 18)
    parts = max(1, math.ceil(words * ORDER / PART_GRAMS))
    asked = blocks.mapInArrow(
        _asked(bits, parts), "block string, part int, keys binary, counts binary"
    )
    answers = asked.groupBy("part").applyInArrow(_counted, "block string, part int, totals binary")
    return (
        blocks.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(_scored(bits, words), "doc_id long, n_words long, log_score double")
        .withColumn("mean_log_score", F.try_divide("log_score", "n_words"))
    )
