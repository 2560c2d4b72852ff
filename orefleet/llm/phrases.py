"""Phrases whose words occur together far more often than their frequencies suggest.

Phrases are counted by length. A phrase can only be frequent if the two that it consists of without
its first or its last word are, so its key packs the numbers of these two into one whole number, and
all others are left out. No count is lost that way.

The keys of a block of text go into a counting quotient filter: an invertible permutation spreads
them evenly, their high bits (the quotient) name a slot and are not stored, the low bits (the
remainder) are stored in full beside the count. Filters are sorted, so those of all blocks are merged
slot by slot, each range of quotients by a task of its own. Blocks then learn the numbers of their
frequent phrases and go on with the next length.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orefleet.functions.columns import floor_div
from orefleet.functions.tasks import ship_by_value
from orefleet.llm.tables import saved

ship_by_value(__name__)

#: Words in a block, and different keys of all blocks that a task merges at a time.
BLOCK_WORDS, PART_KEYS = 1_000_000, 4_000_000
#: Lower-cases A to Z and turns all characters that end a piece into line ends.
LETTERS = bytes(
    10 if b in b".,;:!?\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256)
)
ODD = 0x9E3779B97F4A7C15


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0 on as compressed planes of bytes."""
    width = max(1, -(-int(numbers.max(initial=0)).bit_length() // 8))
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width]
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(data[0], -1)
    numbers = np.zeros((planes.shape[1], 8), np.uint8)
    numbers[:, : data[0]] = planes.T
    return numbers.view("<u8").ravel()


def permuted(keys: np.ndarray, bits: int) -> np.ndarray:
    """A permutation of the whole numbers of ``bits`` bits."""
    mask, half = np.uint64(2**bits - 1), np.uint64((bits + 1) // 2)
    keys = keys * np.uint64(ODD) & mask
    return (keys ^ keys >> half) * np.uint64(ODD) & mask


def restored(values: np.ndarray, bits: int) -> np.ndarray:
    """The keys that ``permuted`` turned into ``values``."""
    mask, half = np.uint64(2**bits - 1), np.uint64((bits + 1) // 2)
    back = np.uint64(pow(ODD, -1, 2**64))
    values = values * back & mask
    return (values ^ values >> half) * back & mask


class QuotientFilter:
    """Different values of ``bits`` bits with their counts, in ascending order.

    ``runs`` holds the number of values in each slot; the slot's number is the value's quotient.
    """

    def __init__(self, bits: int, runs: np.ndarray, remainders: np.ndarray, counts: np.ndarray):
        self.bits, self.runs, self.remainders, self.counts = bits, runs, remainders, counts

    @classmethod
    def of(cls, values: np.ndarray, counts: np.ndarray, bits: int) -> QuotientFilter:
        slots = max(1, min(bits, len(values).bit_length()))
        low = np.uint64(bits - slots)
        runs = np.bincount((values >> low).astype(np.int64), minlength=1 << slots)
        return cls(bits, runs, values & ((np.uint64(1) << low) - np.uint64(1)), counts)

    def values(self) -> np.ndarray:
        low = np.uint64(self.bits - len(self.runs).bit_length() + 1)
        quotients = np.repeat(np.arange(len(self.runs), dtype=np.uint64), self.runs.astype(np.int64))
        return quotients << low | self.remainders


def merged(filters: list[QuotientFilter]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Values of sorted filters, their total counts, and the place of each filter's values there."""
    values = np.concatenate([f.values() for f in filters])
    order = np.argsort(values, kind="stable")
    new = np.diff(values[order], prepend=~values[order[:1]]) != 0
    at = np.empty(len(values), np.int64)
    at[order] = np.cumsum(new) - 1
    totals = np.zeros(int(new.sum()), np.int64)
    np.add.at(totals, at, np.concatenate([f.counts for f in filters]).astype(np.int64))
    return values[order][new], totals, at


class Numbers(dict):
    """Numbers of a language's words in a block; new words are listed in ``spelled``."""

    def __init__(self, lang: str, spelled: list[bytes]):
        self.lang, self.spelled = lang.encode() + b"\t", spelled

    def __missing__(self, word: bytes) -> int:
        self.spelled.append(self.lang + word)
        self[word] = number = len(self.spelled)
        return number


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut texts into blocks: the different words, and their numbers in a row with a 0 after each
    piece."""
    spelled, langs, numbers, sizes = [], {}, [], {}

    def block() -> pa.RecordBatch:
        columns = [
            pa.array([uuid.uuid4().hex]),
            pa.array([spelled], pa.list_(pa.binary())),
            pa.array([packed(np.array(numbers, np.uint64))], pa.binary()),
            pa.array([list(sizes.items())], pa.map_(pa.string(), pa.int64())),
        ]
        return pa.RecordBatch.from_arrays(columns, names=["block", "words", "row", "sizes"])

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary())):
            for piece in (text.as_py() or b"").translate(LETTERS).split(b"\n"):
                words = piece.split()
                if not words:
                    continue
                if lang not in langs:
                    langs[lang] = Numbers(lang, spelled)
                numbers.extend(map(langs[lang].__getitem__, words))
                numbers.append(0)
                sizes[lang] = sizes.get(lang, 0) + len(words)
                if len(numbers) >= BLOCK_WORDS:
                    yield block()
                    spelled, langs, numbers, sizes = [], {}, [], {}
    if numbers:
        yield block()


def _dealt(words: list[bytes], parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of words by part, and where each part begins and ends."""
    part = np.fromiter((zlib.crc32(w) % parts for w in words), np.int64, len(words))
    return np.argsort(part, kind="stable"), np.searchsorted(np.sort(part), np.arange(parts + 1))


def _asked_words(parts: int):
    """The words of each block with their counts, cut by part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words = row["words"]
                counts = np.bincount(unpacked(row["row"]).astype(np.int64), minlength=len(words) + 1)
                order, cuts = _dealt(words, parts)
                full = np.flatnonzero(np.diff(cuts)).tolist()
                slices = [order[cuts[i] : cuts[i + 1]] for i in full]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["block"]] * len(full), pa.string()),
                        pa.array(full, pa.int32()),
                        pa.array([[words[j] for j in s] for s in slices], pa.list_(pa.binary())),
                        pa.array([packed(counts[1:][s]) for s in slices], pa.binary()),
                    ],
                    names=["block", "part", "words", "counts"],
                )

    return run


#: Answers to blocks (``numbers`` of their keys, 0 for rare ones), and frequent phrases.
_MERGED = pa.schema(
    [
        ("block", pa.string()),
        ("part", pa.int32()),
        ("numbers", pa.binary()),
        ("id", pa.int64()),
        ("total", pa.int64()),
        ("word", pa.binary()),
        ("head", pa.int64()),
        ("tail", pa.int64()),
    ]
)
MERGED = "block string, part int, numbers binary, id long, total long, word binary, head long, tail long"


def _answered(
    table: pa.Table, sizes, at: np.ndarray, totals: np.ndarray, least: int, parts: int, name
) -> pa.Table:
    """Number the frequent keys of a part so that no other part uses the same numbers.

    ``at`` holds the places in ``totals`` of all blocks' keys, ``sizes`` the number of each block's keys,
    and ``name`` returns the columns that tell what the frequent keys are.
    """
    part, often = table["part"][0].as_py(), totals >= least
    ids = np.where(often, np.cumsum(often) * parts - parts + part + 1, 0)
    answers = [packed(x) for x in np.split(ids[at], np.cumsum(sizes)[:-1])]
    found = {"id": ids[often], "total": totals[often], **name(np.flatnonzero(often))}
    told = table.select(["block", "part"]).append_column("numbers", pa.array(answers, pa.binary()))
    both = pa.concat_tables([told, pa.table(found)], promote_options="permissive")
    for field in _MERGED:
        if field.name not in both.column_names:
            both = both.append_column(field, pa.nulls(len(both), field.type))
    return both.select(_MERGED.names).cast(_MERGED)


def _merged_words(least: int, parts: int):
    def run(table: pa.Table) -> pa.Table:
        lists = table["words"].combine_chunks()
        words = lists.flatten().dictionary_encode()
        at = words.indices.to_numpy()
        counts = np.concatenate([unpacked(c) for c in table["counts"].to_pylist()])
        totals = np.zeros(len(words.dictionary), np.int64)
        np.add.at(totals, at, counts.astype(np.int64))
        name = lambda often: {"word": words.dictionary.take(pa.array(often))}
        sizes = lists.value_lengths().to_numpy()
        return _answered(table, sizes, at, totals, least, parts, name)

    return run


def _row(block: str, places: np.ndarray, ids: np.ndarray) -> pa.Table:
    """Frequent phrases of a block: their places in its text and their numbers."""
    pairs = int((np.diff(places) == 1).sum())
    return pa.table(
        {
            "block": [block],
            "gaps": pa.array([packed(np.diff(places, prepend=0))], pa.binary()),
            "ids": pa.array([packed(ids)], pa.binary()),
            "pairs": [pairs],
        }
    )


def _numbers(answers: pa.Table) -> np.ndarray:
    found = [unpacked(x) for x in answers.sort_by("part")["numbers"].to_pylist()]
    return np.concatenate([*found, np.zeros(0, np.uint64)])


def _numbered_words(parts: int):
    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        order, _ = _dealt(row["words"], parts)
        ids = np.zeros(len(order) + 1, np.uint64)
        ids[order + 1] = _numbers(answers)
        ids = ids[unpacked(row["row"]).astype(np.int64)]
        places = np.flatnonzero(ids)
        return _row(row["block"], places, ids[places])

    return run


def _keys(row: dict, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Permuted keys of the phrases one word longer, and their places."""
    places, ids = np.cumsum(unpacked(row["gaps"]).astype(np.int64)), unpacked(row["ids"])
    pairs = np.flatnonzero(np.diff(places) == 1)
    return permuted(ids[pairs] << np.uint64(width) | ids[pairs + 1], 2 * width), places[pairs]


def _asked(width: int, split: int):
    """The filter of each block, cut into ``2**split`` ranges of quotients."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low = 2 * width - split
        for batch in batches:
            for row in batch.to_pylist():
                values, counts = np.unique(_keys(row, width)[0], return_counts=True)
                edges = np.arange(1, 1 << split, dtype=np.uint64) << np.uint64(low)
                cuts = [0, *np.searchsorted(values, edges).tolist(), len(values)]
                full = [i for i in range(1 << split) if cuts[i] < cuts[i + 1]]
                slices = [slice(cuts[i], cuts[i + 1]) for i in full]
                own = np.uint64(2**low - 1)
                filters = [QuotientFilter.of(values[s] & own, counts[s], low) for s in slices]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["block"]] * len(full), pa.string()),
                        pa.array(full, pa.int32()),
                        *(
                            pa.array([packed(getattr(f, part)) for f in filters], pa.binary())
                            for part in ("runs", "remainders", "counts")
                        ),
                    ],
                    names=["block", "part", "runs", "remainders", "counts"],
                )

    return run


def _merged_phrases(width: int, split: int, least: int):
    def run(table: pa.Table) -> pa.Table:
        low = 2 * width - split
        columns = [table[c].to_pylist() for c in ("runs", "remainders", "counts")]
        filters = [QuotientFilter(low, *map(unpacked, row)) for row in zip(*columns)]
        values, totals, at = merged(filters)

        def name(often: np.ndarray) -> dict:
            part = np.uint64(table["part"][0].as_py())
            keys = restored(values[often] | (part << np.uint64(low) if split else part), 2 * width)
            return {"head": keys >> np.uint64(width), "tail": keys & np.uint64(2**width - 1)}

        sizes = [len(f.remainders) for f in filters]
        return _answered(table, sizes, at, totals, least, 1 << split, name)

    return run


def _numbered_phrases(width: int):
    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        keys, places = _keys(row, width)
        _, at = np.unique(keys, return_inverse=True)
        ids = _numbers(answers)[at]
        often = np.flatnonzero(ids)
        return _row(row["block"], places[often], ids[often])

    return run


_ROW = "block string, gaps binary, ids binary, pairs long"


def counted(docs: DataFrame, longest: int, least: int) -> tuple[DataFrame, list[DataFrame]]:
    """Words per language (``lang``, ``n``), and for each length from 1 to ``longest`` the phrases
    that occur ``least`` times or more.

    Phrases have an ``id`` and a ``total``. Words have their text in ``word``, after the language and a
    tab; longer phrases have ``head`` and ``tail``, the ids of the phrases without their last and
    without their first word.
    """
    blocks = saved(
        docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("string"))
        .mapInArrow(_blocks, "block string, words array<binary>, row binary, sizes map<string,long>"),
        "blocks",
    )
    sizes = blocks.select(F.explode("sizes").alias("lang", "n")).groupBy("lang").agg(F.sum("n").alias("n"))
    parts = (blocks.agg(F.sum(F.size("words"))).first()[0] or 0) // PART_KEYS + 1
    asked = blocks.mapInArrow(
        _asked_words(parts), "block string, part int, words array<binary>, counts binary"
    )
    answers = saved(asked.groupBy("part").applyInArrow(_merged_words(least, parts), MERGED), "words")
    following = _numbered_words(parts)
    found = []
    while True:
        found.append(answers.where("id IS NOT NULL"))
        if len(found) == longest:
            return sizes, found
        blocks = saved(
            blocks.groupBy("block")
            .cogroup(answers.where("id IS NULL").groupBy("block"))
            .applyInArrow(following, _ROW),
            "phrases",
        )
        pairs = blocks.agg(F.sum("pairs")).first()[0] or 0
        width = (found[-1].agg(F.max("id")).first()[0] or 1).bit_length()
        if width > 32:
            raise OverflowError("more than four billion frequent phrases of one length")
        split = min((pairs // PART_KEYS).bit_length(), 2 * width - 1)
        asked = blocks.where("pairs > 0").mapInArrow(
            _asked(width, split), "block string, part int, runs binary, remainders binary, counts binary"
        )
        answers = saved(
            asked.groupBy("part").applyInArrow(_merged_phrases(width, split, least), MERGED), "phrases"
        )
        following = _numbered_phrases(width)


def _best_cut(length: int) -> Column:
    """The cut with the lowest score, as (score, k, l, r)."""

    def cut(k: int) -> Column:
        l, r = F.col("heads")[k - 1], F.col("tails")[length - k - 1]
        whole = lambda c: c.cast("decimal(19,0)")
        over = (whole(F.col("a")) * whole(F.col("n")) * 1000).cast("decimal(38,0)")
        score = floor_div(over, (whole(l) * whole(r)).cast("decimal(38,0)"))
        return F.struct(score.alias("score"), F.lit(k).alias("k"), l.alias("l"), r.alias("r"))

    return F.array_min(F.array(*[cut(k) for k in range(1, length)]))


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000) -> DataFrame:
    """The best phrases of every language among ``lang`` and ``text``.

    Letters A to Z count as lower case. Phrases of 2 to ``longest`` words lie between two of the
    characters ``.,;:!?`` and line ends; words end at spaces and tabs. Those that occur ``a`` times, at
    least ``least``, are scored by floor(1000 * a * n / (l * r)), where n counts the language's words
    and l and r the parts before and behind the cut with the lowest score. A phrase that always occurs
    inside one longer phrase is left out. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and
    ``score``, the ``top`` best of each language by score, frequency and phrase.

    A null language is ``und``, null and empty texts have no words, repeated rows count each time, and
    other columns are ignored. Without frequent phrases the result is empty.
    """
    sizes, found = counted(docs, longest, least)
    text, total = F.col("word").cast("string"), F.array("total")
    word = F.substring_index(text, "\t", -1)
    known = found[0].select(
        "id",
        word.alias("phrase"),
        word.alias("last"),
        F.substring(text, F.lit(1), F.length(text) - F.length(word) - 1).alias("lang"),
        total.alias("heads"),
        total.alias("tails"),
    )
    scored = []
    for length, phrases in enumerate(found[1:], 2):
        head, tail = known.alias("h"), known.select("id", "last", "tails").alias("t")
        known = (
            phrases.select(F.col("id").alias("own"), "total", "head", "tail")
            .join(head, F.col("head") == F.col("h.id"))
            .join(tail, F.col("tail") == F.col("t.id"))
            .select(
                F.col("own").alias("id"),
                F.concat_ws(" ", "h.phrase", "t.last").alias("phrase"),
                "t.last",
                "lang",
                F.concat("h.heads", total).alias("heads"),
                F.concat("t.tails", total).alias("tails"),
                F.col("total").alias("a"),
            )
        )
        own = known.join(sizes, "lang").withColumn("cut", _best_cut(length))
        if length < longest:
            inside = (
                found[length].select(F.explode(F.array("head", "tail")).alias("id"), "total")
                .groupBy("id").agg(F.max("total").alias("longer"))
            )
            own = own.join(inside, "id", "left").where("longer IS NULL OR longer < a")
        scored.append(own.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
        known = known.drop("a")
    best = scored[0]
    for more in scored[1:]:
        best = best.unionByName(more)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        best.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
