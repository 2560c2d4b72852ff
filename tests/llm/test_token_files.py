"""Token files and their index against the tokenizer itself."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from orefleet.llm import token_files
from orefleet.session import fresh_folder

TEXTS = [
    "Crushed ore, it's 42 tonnes!",
    None,
    "",
    " \n\t ",
    "é É İ ΟΔΟΣ  x y \x1c \x01 a\x01b",
    "<|startoftext|> ore<|endoftext|>mill <|endof text|>",
    "word " * 5000 + "x" * 20000,
    "Crushed ore, it's 42 tonnes!",
]
SCHEMA = "text string, shard string, doc_id long, place long"


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_documents_are_found_by_key(spark, monkeypatch, vocabulary):
    monkeypatch.setattr(token_files, "SHARD_IDS", 3000)
    monkeypatch.setattr(token_files, "PART_KEYS", 4)
    monkeypatch.setattr(token_files, "BATCH_IDS", 100)
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    tokenizer = Tokenizer.from_file(path)
    keys = [-5, 0, 7, 8, 2**62, 11, 12, 9]
    rows = sorted(zip(keys, TEXTS))
    table = [(t, "x", k, None) for k, t in zip(keys, TEXTS)] + [("no key", "x", None, None)]
    folder = fresh_folder(spark, "token-files")
    token_files.write(spark.createDataFrame(table, SCHEMA), folder, path)

    first = len(tokenizer.encode("no key", add_special_tokens=False).ids) + 1
    wanted = {}
    for key, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        wanted[key] = (first, len(ids), ids)
        first += len(ids)
    asked = spark.createDataFrame([(k,) for k in [*keys, 7, 12345, None]], "doc_id long")
    found = token_files.lookup(spark, folder, asked).collect()
    assert sorted(r.doc_id for r in found) == sorted([*keys, 7])
    for r in found:
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == wanted[r.doc_id]


def test_repeated_keys_and_empty_tables(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    same = spark.createDataFrame([("ore", "", 3, 0), ("ore", "", 3, 0)], SCHEMA)
    for docs, count in ((same, 2), (same.limit(0), 0)):
        folder = fresh_folder(spark, "token-files")
        token_files.write(docs, folder, path)
        found = token_files.lookup(spark, folder, docs).collect()
        assert [(r.start, r.n_tokens) for r in found] == [(0, 2)] * count


def test_perfect_hash_gives_each_key_its_own_place():
    keys = np.random.default_rng(1).integers(-(2**63), 2**63, 20_000)
    index = token_files.PerfectHash.of(keys)
    assert sorted(index.places(keys)) == list(range(len(keys)))
    assert len(index.words) * 64 < 5 * len(keys)
    foreign = index.places(keys + 1)
    assert foreign.min() >= -1 and foreign.max() < len(keys)
    assert len(token_files.PerfectHash.of(keys[:0]).places(keys[:3])) == 3
