"""Near duplicates, mixing and the pipeline against brute-force versions."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orefleet.llm import caps, components, minhash, mixing


def smallest_reachable(ids, links):
    root = {i: i for i in ids}

    def find(a):
        while root[a] != a:
            a = root[a]
        return a

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_components_of_chains_stars_and_odd_links(spark):
    draw = random.Random(5)
    links = [(i, i + 1) for i in range(100, 180)] + [(7, i) for i in range(200, 260)]
    links += [(draw.randrange(300, 400), draw.randrange(300, 400)) for _ in range(60)]
    draw.shuffle(links)
    table = spark.createDataFrame([*links, (1, 1), (None, 2), links[0]], "a long, b long")
    found = {r.id: r.component for r in components.connected_components(table, "a", "b").collect()}
    links = [x for x in links if x[0] != x[1]]
    assert found == smallest_reachable({i for x in links for i in x}, links)
    assert components.connected_components(table.limit(0), "a", "b").count() == 0


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_groups(texts):
    sets = [shingle_set(t) for t in texts]
    links = [
        (a, b)
        for a in range(len(texts))
        for b in range(a)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    return smallest_reachable(range(len(texts)), links), sets


def made_up_corpus(seed):
    """Texts of all lengths with a shared passage, copies, and copies edited more and more."""
    draw = random.Random(seed)
    word = lambda: "w%d" % draw.randrange(5000)
    passage = [word() for _ in range(60)]
    texts = [None, "", " \t\n", "A b", "a B", "a b c d e", "a b c d e f"]
    for size in [3, 6, 9, 20, 45, 50, 62, 70, 90, 200, 700] * 3:
        words = [word() for _ in range(size)]
        if draw.random() < 0.6:
            words[size // 2 : size // 2] = passage
        texts.append(" ".join(words))
        for _ in range(draw.randrange(8)):
            if draw.random() < 0.7:
                words[draw.randrange(len(words))] = word()
            texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_near_duplicates_match_all_pairs(spark, seed):
    texts = made_up_corpus(seed)
    expected, sets = brute_groups(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = minhash.near_duplicates(docs.withColumn("id", F.lit(0))).collect()
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (expected[r.doc_id] == r.doc_id) for r in rows)


def test_pages_of_one_template_form_no_cluster(spark):
    """Pages that share a template, and half of their own text with a few others, are not candidates."""
    draw = random.Random(3)
    words = lambda k: ["w%d" % draw.randrange(10**6) for _ in range(k)]
    template, passages = words(60), [words(60) for _ in range(300)]
    pages = [template + draw.choice(passages) + draw.choice(passages) + words(60) for _ in range(600)]
    pages += [p[:-2] + words(2) for p in pages[:50]]
    table = pa.RecordBatch.from_pydict({"doc_id": range(len(pages)), "text": [" ".join(p) for p in pages]})
    rows = next(minhash._sketch(iter([table]))).to_pylist()
    entries = spark.createDataFrame(
        [(r["doc_id"], r["n_shingles"], r["sketch"]) for r in rows], "id long, n long, sketch array<long>"
    )
    found = {r.id: r.component for r in minhash.clusters(entries).collect()}
    assert all(found[i] == found[600 + i] for i in range(50))
    assert max(Counter(found.values()).values()) < 20


def test_one_document_of_each_group_stays(spark):
    rows = [(1, "a b c", 0), (1, "a b c", 0), (2, "A b  c", 1), (3, None, 2), (None, "a b c", 3), (4, "x", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int")
    kept = minhash.without_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3, 4]
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("tile", [16, 2048])
def test_similar_vectors_match_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(caps, "TILE", tile)
    rng = np.random.default_rng(4)
    base = rng.standard_normal((40, 32))
    near = np.concatenate([base[0] + rng.standard_normal((60, 32)) * 0.22, base, base[:9] * 3, base[:9]])
    x = near / np.linalg.norm(near, axis=1, keepdims=True)
    alike = x @ x.T >= 0.95
    links = list(zip(*np.nonzero(alike)))
    rows = [(i, v.tolist()) for i, v in enumerate(near)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31, [1.0]]
    rows += [(1000 + i, v) for i, v in enumerate(odd)] + [(None, near[0].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in caps.near_duplicates(vectors).collect()}
    assert len(found) == len(rows) and all(found[1000 + i].n_links == 0 for i in range(len(odd)))
    assert found[None].component_id is None
    assert [found[i].n_links for i in range(len(near))] == (alike.sum(1) - 1).tolist()
    expected = smallest_reachable(range(len(near)), links)
    assert {i: found[i].component_id for i in range(len(near))} == expected
    assert caps.near_duplicates(vectors.limit(0)).count() == 0


def test_period_keeps_every_source_within_a_block():
    parts = {"a": 37, "b": 1, None: 5, "c": 13, "d": 44}
    slots = mixing.period(parts)
    assert sorted(s for x in slots.values() for s in x) == list(range(100))
    for name, part in parts.items():
        for t in range(101):
            assert abs(sum(s < t for s in slots[name]) - t * part / 100) < 1


def test_mix_holds_every_document_once_at_its_target(spark):
    draw = random.Random(2)
    rows = [(i, draw.choice(["a", "a", "a", "b", None]), "x" * draw.randrange(60)) for i in range(3000)]
    rows += [(1, "empty", None), (1, "empty", None), (5000, "b", "y" * 1000), (None, "b", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    parts = {"a": 2, "b": 2, None: 1}
    found = mixing.mixed(docs.withColumn("slot", F.lit("old")), parts, block_chars=500).collect()
    assert sorted(str(r[:3]) for r in found) == sorted(map(str, rows))
    slots = {}
    for r in found:
        assert slots.setdefault(r.slot, (r.source, r.block)) == (r.source, r.block)
    sizes = {s: sum(len(t or "") for _, o, t in rows if o == s) for s in ("a", "b", None, "empty")}
    blocks = {s: n // 500 + 1 for s, n in sizes.items()}
    order = []
    for name, first, last, start, total, places in mixing.phases(parts | {"empty": 1}, blocks):
        for j in range(last - first + 1):
            order.append((start + j // len(places) * total + places[j % len(places)], name, first + j))
    assert sorted(s for s, _, _ in order) == list(range(sum(blocks.values())))
    known = {s: (name, block) for s, name, block in order}
    assert all(known[s] == where for s, where in slots.items())
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_thousands_of_small_sources_leave_large_ones_their_share(spark):
    """By the roots of their sizes, 5,000 sources of 100 characters get 50,000 parts of 53,000 and the
    two large ones 2,000 and 1,000."""
    size = F.when(F.col("id") < 5000, 1000).otherwise(20)
    source = F.when(F.col("id") < 4000, "large").when(F.col("id") < 5000, "middle")
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"),
        F.coalesce(source, F.concat(F.lit("s"), F.col("id") % 5000)).alias("source"),
        F.repeat(F.lit("x"), size).alias("text"),
    )
    rows = mixing.mixed(docs, block_chars=1000).collect()
    assert len(rows) == 30_000
    small = {r.slot for r in rows if r.source not in ("large", "middle")}
    large = {r.slot for r in rows if r.source == "large"}
    middle = {r.slot for r in rows if r.source == "middle"}
    assert not small & large and not small & middle and not large & middle
    for end in range(0, max(small), 7):
        assert abs(sum(s < end for s in large) - end * 2000 / 53_000) < 1.1
        assert abs(sum(s < end for s in middle) - end * 1000 / 53_000) < 1.1
    firsts = {r.source for r in rows if r.slot < max(small) / 2}
    assert 4000 < len(firsts)
    stated = mixing.mixed(docs, {"large": 15_000, "middle": 5_000}, block_chars=1000)
    early = stated.where("slot < 400").select("source", "slot").distinct().collect()
    assert abs(sum(r.source == "large" for r in early) - 400 * 15 / 25) < 2


def test_small_sources_keep_their_own_weight(spark):
    """300 sources in one queue: those of weight 2 come twice as fast, whatever the sizes."""
    sizes = {f"s{i}": (60, 90, 119)[i % 3] for i in range(300)}
    parts = {s: 1 + i // 3 % 2 for i, s in enumerate(sizes)} | {"large": 200}
    rows = [(i, s, "x" * 100) for s, n in sizes.items() for i in range(n)]
    rows += [(i, "large", "y" * 100) for i in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = mixing.mixed(docs, parts, block_chars=5000).select("doc_id", "source", "slot").collect()
    assert sorted(r[:2] for r in found) == sorted(r[:2] for r in rows)
    slots = {s: sorted(r.slot for r in found if r.source == s) for s in parts}
    total = sum(parts.values())
    # Until the first source ends, 30 documents of weight 1 are due in 30 * total / 50 slots.
    for end in range(0, 30 * total // 50, 20):
        for source, part in parts.items():
            late = sum(x < end for x in slots[source]) - end * 50 * part / total
            assert abs(late) < (75 if source == "large" else 2), (end, source, late)
    # Sources of weight 1 and 119 documents are the last to end, and go on at one pace.
    last = [slots[s] for s in sizes if sizes[s] == 119 and parts[s] == 1]
    assert max(x[60] for x in last) - min(x[60] for x in last) < 20
    assert max(x[100] for x in last) - min(x[100] for x in last) < 20


def test_pipeline_stages_pass_on_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    odd = spark.createDataFrame(
        [(10**6, None, None, None, None), (10**6 + 1, "", "en", "src0", 0)], docs.schema
    )
    before = docs = docs.unionByName(odd).withColumn("slot", F.lit(3)).withColumn("kept", F.lit("x"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, small)
        assert after.columns == before.columns, name
        docs = corpus_pipeline.saved(after, name)
    last = corpus_pipeline.STAGES[-1][1](spark, docs, small)
    assert 0 < last.count() == docs.count() < before.count() and "pieces" in last.columns
    places = lambda df: sorted((r.doc_id, r.block, r.slot) for r in df.collect())
    assert places(last.select("doc_id", "block", "slot")) == places(mixing.mixed(docs))
    assert docs.where("doc_id >= 1000000").count() == 2
    empty = before.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, small)
        assert empty.count() == 0


@pytest.mark.parametrize("dim", [32, 64, 384])
@pytest.mark.parametrize("vectors", [10**5, 10**8])
def test_similar_vectors_share_a_cap(dim, vectors):
    """Pairs at the threshold, with as many directions as a table of so many vectors gets."""
    words = caps.words_for(vectors)
    draw, cosine = np.random.default_rng(dim), 0.9501
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    one = unit(draw.standard_normal((1500, dim)))
    apart = draw.standard_normal((1500, dim))
    apart = unit(apart - (apart * one).sum(axis=1, keepdims=True) * one)
    other = cosine * one + (1 - cosine**2) ** 0.5 * apart
    held = caps.caps_of(one, words)
    met = [len(np.intersect1d(a, b)) > 0 for a, b in zip(held, caps.caps_of(other, words))]
    assert np.mean(met) >= 0.95 and abs(np.mean([len(h) for h in held]) - caps.CAPS) < 6


def test_no_stage_takes_away_columns(spark, small):
    """All columns that operators might use for themselves come through with their values."""
    names = ["key", "kinds", "name", "start", "total", "secrets", "shard", "first", "same", "n", "_key", "id"]
    docs = spark.read.parquet(f"{small}/documents.parquet").where("text IS NOT NULL").limit(60)
    docs = docs.withColumns({n: F.concat(F.lit(n), F.col("doc_id")) for n in names})
    for name, stage in corpus_pipeline.STAGES[1:]:
        found = stage(spark, docs, small)
        assert set(docs.columns) - set(found.columns) <= {"text"}, name
        if name != "pieces":
            assert found.columns == docs.columns, name
        rows = found.select("doc_id", *names).collect()
        assert rows and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names), name
