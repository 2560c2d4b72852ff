"""Collocations against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from orefleet.llm import phrases

SCHEMA = "doc_id long, lang string, text string, rank string, word string"


def counted_plainly(rows, least, longest=5, top=2000):
    held, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for k in range(1, longest + 1):
                held[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    result = []
    for lang, count in held.items():
        known = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {
            q[i : i + k]
            for q, b in known.items()
            for k in range(2, len(q))
            for i in range(len(q) - k + 1)
            if b >= known[q[i : i + k]]
        }
        rows = []
        for p, a in known.items():
            if p not in inside:
                cuts = [(1000 * a * sizes[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts, key=lambda c: (c[0], c[1]))
                rows.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score))
    return sorted(result)


def made_up_texts():
    """Texts of few words with set phrases, in two languages and without one, and odd rows."""
    draw = random.Random(3)
    words = ["Ore", "ore", "mill", "é", "𝒳", "\x00", " ", "the", "of"]
    phrase = ["crushed ore of the mill", "the mill", "ore Ore ore ore ore ore", "New\tshaft no"]
    texts = []
    for i in range(120):
        parts = [draw.choice(phrase) if draw.random() < 0.3 else draw.choice(words) for _ in range(60)]
        texts.append((draw.choice(["de", "en", None, ""]), "".join(p + draw.choice("    ,\n") for p in parts)))
    return [*texts, ("en", None), (None, ""), ("en", " .,; \n"), texts[0], texts[0]]


@pytest.mark.parametrize("block_words, part_keys", [(1_000_000, 4_000_000), (50, 20)])
def test_collocations(spark, monkeypatch, block_words, part_keys):
    monkeypatch.setattr(phrases, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(phrases, "PART_KEYS", part_keys)
    texts = made_up_texts()
    table = spark.createDataFrame([(i, *t, "x", None) for i, t in enumerate(texts)], SCHEMA)
    for least, top in ((5, 2000), (12, 7)):
        found = sorted(map(tuple, phrases.collocations(table, least=least, top=top).collect()))
        assert found == counted_plainly(texts, least, top=top)


def test_no_phrases(spark):
    table = spark.createDataFrame([(1, "en", "a b c", None, None)], SCHEMA)
    assert phrases.collocations(table).count() == 0
    assert phrases.collocations(table.limit(0)).count() == 0


@pytest.mark.parametrize("bits", [2, 3, 17, 40, 63, 64])
def test_filters_keep_every_value(bits):
    draw = np.random.default_rng(bits)
    keys = draw.integers(0, 2**bits - 1, 3000, np.uint64, endpoint=True)
    assert (phrases.restored(phrases.permuted(keys, bits), bits) == keys).all()
    parts = [np.unique(phrases.permuted(k, bits), return_counts=True) for k in np.split(keys, 3)]
    filters = [phrases.QuotientFilter.of(v, c, bits) for v, c in parts]
    for built, (values, _) in zip(filters, parts):
        assert (built.values() == values).all()
    values, totals, _ = phrases.merged(filters)
    wanted = np.unique(phrases.permuted(keys, bits), return_counts=True)
    assert (values == wanted[0]).all() and (totals == wanted[1]).all()
