"""Encoding into the pieces of a SentencePiece vocabulary, and decoding back.

A marked word is a run of spaces with the word behind it. Pieces never reach from a word into the
spaces of the next, so the best segmentation of a text is that of its marked words. Each task sorts
the different marked words of a batch, which is the order of a depth-first walk through their trie,
and keeps the forward Viterbi scores of the part that a word shares with the one before it. Texts
are then put together from the encoded words.

Characters that the vocabulary lacks become their UTF-8 bytes, so decoding returns the exact text.

A task holds the words and pieces of about ``PART`` bytes of text at a time, as plain arrays, and hands
its results on in small batches.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orefleet.functions.tasks import ship_by_value

ship_by_value(__name__)

MARKED = re.compile(r" *[^ \n]+| +|\n")
MARK = "▁"
#: Bytes of text that are encoded together; more find more equal words and take more memory.
PART = 40_000_000
#: Texts that are handed on at once.
ROWS = 500


class Pieces:
    """Piece strings with ids and scores, read from a SentencePiece model file.

    A unigram model's scores are log-probabilities. A BPE model states merge ranks instead; its
    pieces get the log-probability that Zipf's law gives to their rank.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        count = model.get_piece_size()
        plain = [
            i for i in range(count)
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        ]
        scores = {i: model.get_score(i) for i in plain}
        if min(scores.values()) <= -len(plain) + 1:
            scores = {i: -math.log(2 - s) for i, s in scores.items()}
        texts = {i: model.id_to_piece(i).replace(MARK, " ") for i in plain}
        if any("\n" in t[1:] or " " in t.lstrip(" ") for t in texts.values()):
            raise ValueError("pieces that reach over a word's end are not supported")
        self.known = {texts[i]: (scores[i], i) for i in plain}
        # Length of the longest piece that ends with these three characters.
        self.longest: dict[str, int] = {}
        for piece in self.known:
            if len(piece) > 2:
                self.longest[piece[-3:]] = max(len(piece), self.longest.get(piece[-3:], 0))
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(model.is_byte, self.byte_ids)):
            raise ValueError("the vocabulary needs a piece for every byte")
        self.byte_score = min(scores.values()) - 1
        self.bytes = [b""] * count
        for i, text in texts.items():
            self.bytes[i] = text.encode()
        for value, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([value])

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Best pieces of the sorted words in a row, and how many each word has."""
        known, longest = self.known, self.longest
        best, back, before = [0.0], [(0, 0)], ""
        encoded, sizes = array("i"), array("i")
        for word in words:
            shared, most = 0, min(len(word), len(before))
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del best[shared + 1 :], back[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                last = word[end - 1]
                top, came = best[end - 1], (end - 1, -1)
                if last in known:
                    top += known[last][0]
                    came = (end - 1, known[last][1])
                else:
                    top += self.byte_score * len(last.encode("utf-8", "surrogatepass"))
                reach = longest.get(word[end - 3 : end], 2) if end > 2 else end
                for start in range(max(0, end - reach), end - 1):
                    piece = known.get(word[start:end])
                    if piece is not None and best[start] + piece[0] > top:
                        top, came = best[start] + piece[0], (start, piece[1])
                best.append(top)
                back.append(came)
            ids, end = [], len(word)
            while end:
                start, piece = back[end]
                if piece >= 0:
                    ids.append(piece)
                else:
                    raw = word[start:end].encode("utf-8", "surrogatepass")
                    ids.extend(self.byte_ids[b] for b in reversed(raw))
                end = start
            encoded.extend(ids[::-1])
            sizes.append(len(ids))
            before = word
        return np.array(encoded, np.int32), np.array(sizes, np.int32)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids end."""
        numbers: dict[str, int] = {}
        places = []
        for text in texts:
            words = MARKED.findall(" " + text) if text else []
            places.append(
                np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int32, len(words))
            )
        order = sorted(numbers)
        at = np.fromiter((numbers[w] for w in order), np.int32, len(order))
        del numbers
        flat, counts = self.encode_words(order)
        sizes, firsts = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        sizes[at] = counts
        firsts[at] = np.cumsum(counts, dtype=np.int64) - counts
        ends = np.cumsum([sizes[words].sum() for words in places], dtype=np.int64)
        ids = np.empty(ends[-1] if len(ends) else 0, np.int32)
        for words, end in zip(places, ends):
            lengths = sizes[words]
            stops = np.cumsum(lengths)
            count = lengths.sum()
            ids[end - count : end] = flat[
                np.repeat(firsts[words] - stops + lengths, lengths) + np.arange(count)
            ]
        return ids, ends

    def decode(self, ids: list[int]) -> str:
        """The text that the ids stand for."""
        raw = b"".join(map(self.bytes.__getitem__, ids))
        return raw[1:].decode("utf-8", "surrogatepass")


def encoded(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """Replace ``text`` by its ``pieces`` (array of ids), keeping all other columns.

    A null or empty text has no pieces. A column that is already named ``pieces`` is replaced.
    """
    docs = docs.drop("pieces")
    schema = docs.select(
        *[c for c in docs.columns if c != "text"],
        F.array(F.lit(0)).alias("pieces"),
    ).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _parts(whole)):
            ids, ends = pieces.encode(batch["text"].to_pylist())
            offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
            column = pa.ListArray.from_arrays(offsets, pa.array(ids))
            others = [n for n in batch.schema.names if n != "text"]
            done = pa.RecordBatch.from_arrays(
                [*(batch[n] for n in others), column], names=[*others, "pieces"]
            )
            yield from _rows(done)

    return docs.mapInArrow(run, schema)


def decoded(docs: DataFrame, pieces: Pieces, keep: bool = False) -> DataFrame:
    """Replace ``pieces`` by the ``text`` they stand for; no pieces give an empty text.

    With ``keep`` the pieces stay beside the text.
    """
    docs = docs.drop("text")
    kept = [c for c in docs.columns if keep or c != "pieces"]
    schema = docs.select(*kept, F.lit("").alias("text")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _rows(whole)):
            texts = [pieces.decode(x.values.tolist()) if x.is_valid else "" for x in batch["pieces"]]
            yield pa.RecordBatch.from_arrays(
                [*(batch[n] for n in kept), pa.array(texts, pa.string())], names=[*kept, "text"]
            )

    return docs.mapInArrow(run, schema)


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices with about ``PART`` bytes of text each."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
    held = np.cumsum(sizes, dtype=np.int64) // PART
    cuts = [0, *(np.flatnonzero(np.diff(held)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def _rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for start in range(0, batch.num_rows, ROWS):
        yield batch.slice(start, ROWS)
