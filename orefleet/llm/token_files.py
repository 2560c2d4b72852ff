"""Token ids of documents in plain binary files, with an index by document key.

Layout of a folder:

* ``ids/<shard>``: the ids of documents one after the other, in ascending order of doc_id, each
  document with an end id. Ids are unsigned little-endian numbers of 16 bits, or of 32 if the
  vocabulary has more than 65,536 entries. A training job can map these files into memory as they are.
* ``index/<part>``: a minimal perfect hash of the keys that fall into the part. It gives every key a
  place of its own among as many places as there are keys; the place holds a fingerprint of the key, the
  shard, the offset and the number of ids. Keys themselves are not stored.
* ``shards`` and ``parts``: tables of the files that count. A task that is repeated writes files of
  another name, so those of a lost attempt are never read.

A key is found without a search: its hash names the part, the perfect hash the place, and the
fingerprint tells foreign keys apart.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orefleet.functions.tasks import ship_by_value

ship_by_value(__name__)

#: Ids after which a task begins a new shard, and keys in a part of the index.
SHARD_IDS, PART_KEYS = 1 << 28, 1_000_000
#: Bits of a first-level table per key, and different words whose ids a worker remembers.
SPACE, REMEMBERED = 2, 1_000_000
#: Ids of documents that are returned together.
BATCH_IDS = 4_000_000
#: A character that stands between words that are encoded together.
MARK = "\x01"


class PerfectHash:
    """Places 0 to n - 1 for n different keys, from a cascade of bit tables.

    A key that is alone at its bit of a table has its place there; the others go on to the next,
    smaller table. The place is the number of set bits before the key's own.
    """

    def __init__(self, sizes: np.ndarray, words: np.ndarray):
        self.sizes, self.words = sizes, words
        held = np.bitwise_count(words).astype(np.int64)
        self.before = np.cumsum(held) - held

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """Build the tables for different 64-bit keys."""
        sizes, words = [], [np.zeros(0, np.uint64)]
        while len(keys):
            size = -(-SPACE * len(keys) // 64) * 64
            at = mixed(keys, len(sizes)) % np.uint64(size)
            alone = np.bincount(at.astype(np.int64), minlength=size) == 1
            words.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            keys = keys[~alone[at.astype(np.int64)]]
        return cls(np.array(sizes, np.int64), np.concatenate(words))

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key. A foreign key gets any place, or -1."""
        found, left, first = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = first + (mixed(keys[left], level) % np.uint64(size)).astype(np.int64)
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            here = word >> bit & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[here]] = (self.before[at >> 6] + below)[here]
            left, first = left[~here], first + size
        return found


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """One of many hash functions on 64-bit keys."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ x >> np.uint64(shift)) * np.uint64(factor)
    return x ^ x >> np.uint64(31)


#: Seed of the fingerprints, which no table uses.
PRINT = 1000


class Encoder:
    """Encodes texts with a file of the tokenizers library.

    If a vocabulary drops white space, a text's ids are those of its words, and each different word is
    encoded once. ``shared`` is a broadcast dictionary with the ``file``'s content. Workers keep their
    copy of it from task to task, with the tokenizer and the words they have seen.
    """

    def __init__(self, shared: dict):
        if "tokenizer" not in shared:
            shared["tokenizer"] = Tokenizer.from_str(shared["file"])
            shared["known"] = {}
        self.tokenizer, self.known = shared["tokenizer"], shared["known"]
        self.type = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        ids = lambda text: self._ids([text])[0]
        mark = ids(MARK)
        apart = len(mark) == 1 and ids(f"A {MARK}\nb,") == ids("A") + mark + ids("b,")
        self.mark = mark[0] if apart else None

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[bytes]) -> None:
        marked = [w for w in words if MARK.encode() in w]
        plain = [w for w in words if MARK.encode() not in w]
        text = f" {MARK} ".encode().join(plain).decode("utf-8", "replace")
        ids = np.array(self._ids([text])[0], np.int64)
        ends = [*np.flatnonzero(ids == self.mark).tolist(), len(ids)]
        raw, size, start = ids.astype(self.type).tobytes(), int(self.type[2]), 0
        for word, end in zip(plain, ends):
            self.known[word] = raw[start * size : end * size]
            start = end + 1
        for word, ids in zip(marked, self._ids([w.decode("utf-8", "replace") for w in marked])):
            self.known[word] = np.array(ids, self.type).tobytes()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of texts in UTF-8, as the files hold them."""
        if self.mark is None:
            found = self._ids([t.decode("utf-8", "replace") for t in texts])
            return [np.array(ids, self.type).tobytes() for ids in found]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        encoded = []
        for text in texts:
            words = text.split()
            new = set(words).difference(self.known)
            if new:
                self._learn(list(new))
            encoded.append(b"".join(map(self.known.__getitem__, words)))
        return encoded


def _written(shared, folder: str, end_id: int):
    """Encode sorted documents, write them to shards, and tell where each one lies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        end, size = np.array([end_id], encoder.type).tobytes(), int(encoder.type[2])
        system, root = fs.FileSystem.from_uri(folder)
        place, out, offset = TaskContext.get().partitionId() << 44, None, SHARD_IDS
        for batch in batches:
            rows = []
            texts = [t.as_py() or b"" for t in batch["text"].cast(pa.binary())]
            for ids in encoder.encode(texts):
                if offset >= SHARD_IDS:
                    if out:
                        out.close()
                    shard, offset = uuid.uuid4().hex, 0
                    out = system.open_output_stream(f"{root}/ids/{shard}")
                out.write(ids + end)
                rows.append((shard, size, place, offset, len(ids) // size + 1))
                offset += rows[-1][-1]
                place += rows[-1][-1]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, zip(*rows))],
                names=["doc_id", "shard", "size", "place", "offset", "n_tokens"],
            )
        if out:
            out.close()

    return run


ENTRY = np.dtype([("print", "<u4"), ("shard", "<u4"), ("offset", "<u8"), ("n_tokens", "<u4")])


def _indexed(folder: str):
    """Write the index of one part."""

    def run(table: pa.Table) -> pa.Table:
        keys = table["doc_id"].to_numpy()
        index = PerfectHash.of(keys)
        entries = np.zeros(len(keys), ENTRY)
        at = index.places(keys)
        entries["print"][at] = mixed(keys, PRINT).astype(np.uint32)
        for name in ENTRY.names[1:]:
            entries[name][at] = table[name].to_numpy()
        data = io.BytesIO()
        for array in (index.sizes, index.words, entries):
            np.save(data, array)
        system, root = fs.FileSystem.from_uri(folder)
        name = uuid.uuid4().hex
        with system.open_output_stream(f"{root}/index/{name}") as out:
            out.write(data.getbuffer())
        return pa.table({"part": table["part"][:1], "file": [name]})

    return run


def _part(parts: int):
    return F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int")


def write(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 1) -> None:
    """Encode the ``text`` of documents and write the files to a new folder that all executors share.

    Null and empty texts have the end id only. Texts are encoded without the tokenizer's own special
    tokens. Documents without doc_id come first and are not in the index; of rows that share a
    doc_id, all are stored and the index holds the first. Other columns are ignored.
    """
    spark = docs.sparkSession
    system, root = fs.FileSystem.from_uri(folder)
    for name in ("ids", "index"):
        system.create_dir(f"{root}/{name}")
    with open(tokenizer_file, encoding="utf-8") as file:
        # A vocabulary file has a few megabytes, whatever the size of the corpus.
        shared = spark.sparkContext.broadcast({"file": file.read()})
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id") \
        .mapInArrow(
            _written(shared, folder, end_id),
            "doc_id long, shard string, size long, place long, offset long, n_tokens long",
        ).write.parquet(f"{folder}/written")
    written = spark.read.parquet(f"{folder}/written")

    # One row per shard of up to SHARD_IDS ids.
    order = Window.orderBy("place")
    shards = written.groupBy(F.col("shard").alias("file"), "size").agg(
        F.min("place").alias("place"), F.sum("n_tokens").alias("ids")
    )
    shards.select(
        (F.row_number().over(order) - 1).alias("shard"),
        "file",
        "size",
        (F.sum("ids").over(order) - F.col("ids")).alias("first"),
    ).write.parquet(f"{folder}/shards")

    firsts = (
        written.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min(F.struct("place", "shard", "offset", "n_tokens")).alias("at"))
        .select("doc_id", F.col("at.shard").alias("file"), "at.offset", "at.n_tokens")
    )
    parts = written.count() // PART_KEYS + 1
    numbers = spark.read.parquet(f"{folder}/shards").select("file", "shard")
    firsts.join(numbers, "file").withColumn("part", _part(parts)).groupBy("part").applyInArrow(
        _indexed(folder), "part int, file string"
    ).withColumn("parts", F.lit(parts)).write.parquet(f"{folder}/parts")


def _found(folder: str):
    """Look up keys, which come sorted by index file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        name = None
        for batch in batches:
            files, keys = batch["file"].to_pylist(), batch["doc_id"].to_numpy()
            cuts = [0, *(i for i in range(1, len(files)) if files[i] != files[i - 1]), len(files)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if files[a] != name:
                    name = files[a]
                    with system.open_input_file(f"{root}/index/{name}") as file:
                        data = io.BytesIO(file.read())
                    index = PerfectHash(np.load(data), np.load(data))
                    entries = np.load(data)
                at = index.places(keys[a:b])
                entry = entries[at]
                own = (at >= 0) & (entry["print"] == mixed(keys[a:b], PRINT).astype(np.uint32))
                found = [pa.array(entry[n].astype(np.int64), mask=~own) for n in ENTRY.names[1:]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[a:b]), *found], names=["doc_id", *ENTRY.names[1:]]
                )

    return run


def _read(folder: str):
    """Read the ids of documents, which come sorted by shard and offset."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        name, file = None, None
        for batch in batches:
            held, rows = 0, []
            for row in batch.to_pylist():
                if row["file"] != name:
                    if file:
                        file.close()
                    name = row["file"]
                    file = system.open_input_file(f"{root}/ids/{name}")
                size = row["size"]
                file.seek(row["offset"] * size)
                ids = np.frombuffer(file.read(row["n_tokens"] * size), f"<u{size}")
                rows.append((row["doc_id"], row["start"], len(ids), ids.astype("<u4").tobytes()))
                held += len(ids)
                if held >= BATCH_IDS:
                    yield _documents(rows)
                    held, rows = 0, []
            if rows:
                yield _documents(rows)
        if file:
            file.close()

    return run


def _documents(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        list(map(pa.array, zip(*rows))), names=["doc_id", "start", "n_tokens", "ids"]
    )


def lookup(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """Documents by the ``doc_id`` of ``keys``, read from the files of a folder.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` (with the end id) and
    ``ids`` (unsigned little-endian 32-bit numbers). Null keys and keys that the files lack give no
    row; a repeated key gives its document each time.
    """
    parts = spark.read.parquet(f"{folder}/parts")
    count = parts.agg(F.max("parts")).first()[0] or 1
    asked = keys.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"))
    placed = (
        asked.withColumn("part", _part(count)).join(parts, "part").select("doc_id", "file")
        .repartition("file").sortWithinPartitions("file")
        .mapInArrow(_found(folder), "doc_id long, shard long, offset long, n_tokens long")
        .where("shard IS NOT NULL")
    )
    shards = spark.read.parquet(f"{folder}/shards")
    return (
        placed.join(shards, "shard")
        .withColumn("start", F.col("first") + F.col("offset"))
        .select("doc_id", "file", "size", "offset", "n_tokens", "start")
        .repartition("file").sortWithinPartitions("file", "offset")
        .mapInArrow(_read(folder), "doc_id long, start long, n_tokens long, ids binary")
    )
