"""Fingerprints, toxicity, secrets, pieces, pseudonyms, scores and chat examples against plain Python."""

from __future__ import annotations

import math
import os
import random
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orefleet.llm import chat, fingerprints, ngrams, pieces, pseudonyms, secrets, toxicity

#: Made-up credentials in the formats that the rules look for.
KEY = "AKIA" + "Q7" * 8
TEXTS = [
    None,
    "",
    " \n\t ",
    f'é PassWord = "abcd1234XY" and {KEY}, 𝒳 then token:short;api_key: abcdefgh.',
    "token=secret=abcdefgh12 " + "0123456789abcdef" * 3 + " ghp_" + "a1B2" * 10,
    "token: api_key:longenough1 AKIA123 deadbeef",
    ("word " * 4000) + "secret='0123456789abcdef0123456789abcdef'" + "x" * 5000,
    "-----BEGIN RSA PRIVATE KEY----- passwd" + " " * 50 + ":" + " " * 9 + "hunter2hunter2",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "de", "a") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "de", "a")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


@pytest.fixture(scope="module")
def model():
    return pieces.Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_span_hashes_agree_exactly_for_equal_spans():
    text = "abcabcé𝒳abcabc"
    hashes = fingerprints.PrefixHashes(text)
    spans = [(i, j) for i in range(len(text)) for j in range(i + 1, len(text) + 1)]
    found = hashes.spans(*map(np.array, zip(*spans)))
    seen = {}
    for (i, j), h in zip(spans, found):
        assert seen.setdefault(int(h), text[i:j]) == text[i:j]
    assert len(seen) == len({text[i:j] for i, j in spans})
    other = fingerprints.PrefixHashes("xxabcabcéZ")
    assert hashes.extension(0, other, 2) == 7
    assert hashes.extension(0, other, 0) == 0


def test_long_texts_hash_alike_in_chunks(monkeypatch):
    text = "".join(random.Random(1).choices("abcdé𝒳", k=1000))
    whole = fingerprints.fingerprint(text)
    monkeypatch.setattr(fingerprints, "CHUNK", 64)
    assert fingerprints.fingerprint(text) == whole


@pytest.mark.parametrize("size", [1, 2, 31, 32, 33, 63, 64, 65, 1000, 4097])
def test_likeness_is_the_common_beginning_and_end(size):
    draw = random.Random(size)
    text = "".join(draw.choices("abcdefgh", k=size))
    one = fingerprints.fingerprint(text)
    assert len(one.split(":")[2]) <= 6 * fingerprints.MARKS * 2
    assert fingerprints.likeness(one, one) == 1
    for cut in {0, size // 3, size // 2, size - 1}:
        edited = text[:cut] + "Z" * (size - cut)
        like = fingerprints.likeness(one, fingerprints.fingerprint(edited))
        assert cut / size - 1 / 16 <= like <= cut / size or size == cut
        front = fingerprints.fingerprint("Y" * 7 + text)
        assert fingerprints.likeness(one, front) <= size / (size + 7)


def test_small_edits_anywhere_leave_texts_alike():
    draw = random.Random(7)
    texts = ["".join(draw.choices("abcdefgh é𝒳", k=1600)) for _ in range(60)]
    prints, shares = [fingerprints.fingerprint(t) for t in texts], []
    for text, own in zip(texts, prints):
        edited = list(text)
        for at in draw.sample(range(1600), 2):
            edited[at] = "#"
        assert fingerprints.likeness(own, fingerprints.fingerprint("".join(edited))) > 0.7
        moved = draw.choice(texts)[:800] + text[300:1500]
        shares.append(fingerprints.likeness(own, fingerprints.fingerprint(moved)))
    # A passage is recognised wherever it stands: 1,200 of 2,000 characters, estimated rather too low.
    assert min(shares) > 0.1 and 0.4 < sum(shares) / len(shares) < 0.6
    assert max(fingerprints.likeness(a, b) for a, b in zip(prints, prints[1:])) < 0.05


def test_fingerprints_of_odd_texts(docs):
    rows = docs.select("doc_id", fingerprints.fingerprint_of("text").alias("f")).collect()
    by = {r.doc_id: r.f for r in rows}
    assert by[0] == by[1] != by[2]
    assert fingerprints.likeness(by[0], by[3]) == 0


def test_toxicity_of_held_out_documents(spark):
    """Made-up texts, some with insults that occur in several forms."""
    draw, rows = random.Random(8), []
    for i in range(1500):
        words = ["w%d" % int(draw.paretovariate(0.5)) for _ in range(draw.randrange(5, 80))]
        toxic = int(draw.random() < 0.2)
        for _ in range(toxic * draw.randrange(1, 5)):
            words.insert(draw.randrange(len(words)), draw.choice(["blockhead", "Dimwit", "dimwits."]))
        rows.append((i, " ".join(words), toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    docs = table.drop("label")
    model = toxicity.train(docs, table.where("doc_id % 3 > 0"), max_examples=900)
    scores = toxicity.scored(docs, model).join(table.where("doc_id % 3 = 0"), "doc_id").collect()
    assert len(scores) == 500 and sum(r.predicted == r.label for r in scores) >= 490
    assert len(model.keys) < 100
    kept = toxicity.accepted(docs, model)
    assert kept.columns == docs.columns and 1100 < kept.count() < 1300


def test_toxicity_of_odd_tables(spark, docs):
    nothing = spark.createDataFrame([(None, 1), (1, None)], "doc_id long, label int")
    model = toxicity.train(docs, nothing)
    assert {r.score for r in toxicity.scored(docs, model).collect()} == {0.5}
    both = spark.createDataFrame([(3, 0), (3, 1), (5, 0)], "doc_id long, label int")
    scores = toxicity.scored(docs, toxicity.train(docs, both)).collect()
    assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)


def plain_spans(text: str) -> list[tuple]:
    found = []
    for order, rule in enumerate(secrets.RULES):
        for m in re.finditer(rule.pattern, text, re.ASCII):
            if len(m[rule.group]) >= rule.least:
                found.append((m.start(), order, rule.kind, m.end()))
    return sorted(found)


def test_secret_spans_match_a_plain_search(docs):
    found = secrets.scanned(docs.withColumn("secrets", F.lit(1)).withColumn("key", F.lit("x")))
    rows = found.collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert [tuple(s) for s in row.secrets] == plain_spans(row.text or "")
    assert {s.kind for r in rows for s in r.secrets} == {r.kind for r in secrets.RULES}


def test_trigram_queries_follow_from_the_patterns():
    assert secrets.trigram_query("AKIA[A-Z0-9]+") == [[{"aki", "kia"}]]
    assert secrets.trigram_query("[0-9a-f]{32,}") == []
    assert secrets.trigram_query("(?:abcd|xyz)e?") == [[{"abc", "bcd"}, {"xyz"}]]


def test_secrets_are_masked(docs):
    by = {r.doc_id: r for r in secrets.redacted(docs).collect()}
    assert by[0].text is None and by[1].text == "" and by[2].text == TEXTS[2]
    assert by[5].text == "token: api_key:longenough1 AKIA123 deadbeef".replace(
        "api_key:longenough1", "api_key:longenough1"
    )
    assert KEY not in by[3].text and "abcd1234XY" not in by[3].text and by[3].text.startswith("é ")
    assert by[6].text == ("word " * 4000) + "[SECRET]'" + "x" * 5000


def test_time_of_a_scan_grows_with_the_secrets_in_a_text(spark):
    """Made-up digests and passwords, thousands of them in one text."""
    seconds = {}
    for count in (10, 5_000, 20_000):
        draw = random.Random(count)
        parts = [f"é{i} " + draw.choice(["", "secret="]) + "%064x" % draw.getrandbits(256) for i in range(count)]
        text = " 𝒳 ".join(parts)
        docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
        start = time.monotonic()
        spans = [tuple(s) for s in secrets.scanned(docs).first().secrets]
        masked = secrets.redacted(docs).first().text
        seconds[count] = time.monotonic() - start
        assert spans == plain_spans(text)
        assert masked == " 𝒳 ".join(f"é{i} [SECRET]" for i in range(count))
    assert seconds[20_000] < 8 * seconds[5_000]


def test_private_keys_are_masked_whole(spark):
    """Made-up keys: whole, encrypted, on one line, quoted in code, and without their END line."""
    draw = random.Random(4)
    lines = ["".join(draw.choices("abcdXYZ0189+/", k=k)) for k in (64, 64, 64, 10)]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    fields = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF", ""]
    keys = [
        "\n".join([begin, *lines, end]),
        "\r\n".join([begin, *fields, *lines, end]),
        "\\n".join([begin, *lines, end]),
        " ".join([begin, *lines, end]),
        '\\n" +\n  "'.join([begin, *lines, end]),
        "\n".join([begin, *lines]),
        "\n".join([begin, *fields, *lines]),
        "\n".join([begin, *lines * 500, end]),
        begin,
    ]
    docs = spark.createDataFrame(
        [(i, f"é before {k}\nand then more") for i, k in enumerate(keys)], "doc_id long, text string"
    )
    for row in secrets.redacted(docs).collect():
        assert row.text == "é before [SECRET]\nand then more", row.doc_id
    for row in secrets.scanned(docs).collect():
        assert [tuple(s) for s in row.secrets if s.kind == "private_key"] == [
            s for s in plain_spans(row.text) if s[2] == "private_key"
        ]


def test_pieces_return_the_exact_text(spark, docs, model):
    odd = spark.createDataFrame(
        [(9, " a  b\n\n▁ \x00\r\té𝒳 執 "), (None, "x" * 30_000)], "doc_id long, text string"
    )
    texts = docs.select("doc_id", "text").unionByName(odd).withColumn("before", F.col("text"))
    back = pieces.decoded(pieces.encoded(texts.withColumn("pieces", F.lit(0)), model), model)
    assert all(r.text == (r.before or "") for r in back.collect())
    assert pieces.encoded(texts.limit(0), model).count() == 0


def test_encoding_takes_little_memory(model):
    """Beside the ids, less than two bytes for each character of a batch of made-up texts."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgh", k=draw.randrange(2, 12))) for _ in range(3000)]
    texts = [" ".join(draw.choices(words, k=400)) for _ in range(1000)]
    tracemalloc.start()
    ids, _ = model.encode(texts)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most - ids.nbytes < 2 * sum(map(len, texts))


def test_pieces_do_not_depend_on_the_parts(spark, docs, model, monkeypatch):
    texts = docs.select("doc_id", "text")
    whole = sorted(map(str, pieces.encoded(texts, model).collect()))
    monkeypatch.setattr(pieces, "PART", 100)
    monkeypatch.setattr(pieces, "ROWS", 2)
    cut = pieces.encoded(texts.coalesce(1), model)
    assert sorted(map(str, cut.collect())) == whole
    back = pieces.decoded(cut, model, keep=True).join(texts.distinct(), "doc_id").collect()
    assert len(back) == len(whole) and all(r[2] == (r[3] or "") for r in back)


def test_pieces_have_the_best_score(model):
    def best(text):
        top = [0.0] + [-math.inf] * len(text)
        for end in range(1, len(text) + 1):
            for start in range(end):
                score = model.known.get(text[start:end], (None,))[0]
                if score is None and start == end - 1:
                    score = model.byte_score * len(text[start:end].encode())
                if score is not None:
                    top[end] = max(top[end], top[start] + score)
        return top[-1]

    score_of = {i: s for s, i in model.known.values()}
    for text in ["the theme of  them\nall", "Ünïcode 執▁x", "aaaaaaaaab aaaaaac", "x"]:
        ids, ends = model.encode([text, "", text])
        assert ends[0] == ends[1] and list(ids[: ends[0]]) == list(ids[ends[1] :])
        total = sum(score_of.get(i, model.byte_score) for i in ids[: ends[0]].tolist())
        assert total == pytest.approx(best(" " + text))


#: Made-up personal data.
PRIVATE = "Call +1 (212) 555-0142, jo.doe7@mail.example.org 10.0.255.7; born 1984-02-29 4111111111111111."


def test_pseudonyms_keep_format_and_links(spark):
    other = "é 10.0.255.7, 4111111111111112 2023-02-30 1.2.3.4.5 +1 (112) 555-0142 4111111111111111"
    texts = [None, "", PRIVATE, other, PRIVATE * 50]
    rows = [(i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").withColumn("n_private", F.lit(9))
    by = {r.doc_id: r for r in pseudonyms.pseudonymized(docs, "key").collect()}
    assert (by[0].text, by[1].text, by[0].n_private) == (None, "", 0)
    new = re.fullmatch(
        r"Call (\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}), (user-\w{16}@example.com)"
        r" (\d+\.\d+\.\d+\.\d+); born (\d{4}-\d\d-\d\d) (4\d{15})\.",
        by[2].text,
    )
    assert new and not set(new.groups()) & set(re.split(r"[ ,;]+", PRIVATE))
    digits = [int(d) for d in new[5]]
    assert sum(digits[1::2]) % 10 == -sum(sum(divmod(2 * d, 10)) for d in digits[::2]) % 10
    expected = other.replace("10.0.255.7", new[3]).replace("4111111111111111", new[5])
    assert by[3].text == expected and by[3].n_private == 2
    assert by[4].text == by[2].text * 50 and by[4].n_private == 250


def test_pseudonyms_of_endless_runs_take_little_time(spark):
    long = ["x@a" + ".b" * 100_000, "a" * 1_000_000, "a.b-" * 250_000, "1" * 500_000, "--..jo@example.org"]
    odd = "(212) 555-0134.bob@example.org, a@b@example.org;@x.org +ann@example.org.. eve@example"
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*long, odd])], "doc_id int, text string")
    start = time.monotonic()
    by = {r.doc_id: r for r in pseudonyms.pseudonymized(docs, "key").collect()}
    assert time.monotonic() - start < 30
    assert [by[i].n_private for i in range(6)] == [1, 0, 0, 0, 1, 4]
    assert re.fullmatch(r"--\.\.user-\w{16}@example\.com", by[4].text)
    user = r"user-\w{16}@example\.com"
    assert re.fullmatch(rf"\(\d+\) \d+-\d+\.{user}, a@{user};@x\.org \+{user}\.\. eve@example", by[5].text)


#: Made-up personal data: the same value in several groupings, one kind in each row.
GROUPED = [
    ["743-555-3824", "(743) 555-3824", "+1 (743) 555-3824", "743.555.3824", "1-743-555-3824", "+17435553824"],
    ["+44 20 7946 0958", "+442079460958", "+44 (0)20 7946-0958"],
    ["4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111"],
    ["3782 822463 10005", "378282246310005"],
    ["31/12/1990", "12/31/1990", "1990-12-31", "31.12.1990", "1990/12/31", "31-12-1990"],
    ["4/3/1990", "04.03.1990", "1990-03-04"],
    ["123-45-6789", "123 45 6789"],
]


def test_pseudonyms_do_not_depend_on_the_grouping(spark):
    rows = [(i, j, f"é {v}, x") for i, row in enumerate(GROUPED) for j, v in enumerate(row)]
    docs = spark.createDataFrame(rows, "kind int, way int, text string")
    found = {(r.kind, r.way): r for r in pseudonyms.pseudonymized(docs, "key").collect()}
    for i, row in enumerate(GROUPED):
        new = [found[i, j].text[2:-3] for j in range(len(row))]
        assert all(found[i, j].n_private == 1 for j in range(len(row))), row
        assert not set(new) & set(row)
        if "1990" in row[0]:
            year_last = [re.split(r"\D", n) for n in new]
            assert len({tuple(sorted(int(p) for p in parts)) for parts in year_last}) == 1, new
        else:
            assert [re.sub(r"\d", "9", n) for n in new] == [re.sub(r"\d", "9", v) for v in row]
            bare = {re.sub(r"\D", "", n.replace("(0)", ""))[-9:] for n in new}
            assert len(bare) == 1, new


@pytest.mark.parametrize("low,high", [(189, 773), (10, 100)])
def test_permutation_reaches_every_value_once(spark, low, high):
    numbers = spark.range(low * high).select(
        pseudonyms.permuted(F.col("id"), low, high, "key", "x").alias("new")
    )
    row = numbers.agg(F.countDistinct("new"), F.min("new"), F.max("new")).first()
    assert tuple(row) == (low * high, 0, low * high - 1)


def plain_backoff(texts: list[str | None]) -> list[float]:
    words = [(t or "").lower().split() for t in texts]
    grams = lambda w, n: Counter(tuple(w[i : i + n]) for i in range(len(w) - n + 1))
    own = [[grams(w, n) for w in words] for n in (1, 2, 3)]
    total = [sum(of, Counter()) for of in own]
    result = []
    for d, w in enumerate(words):
        rest = lambda g: total[len(g) - 1][g] - own[len(g) - 1][d][g]

        def score(g):
            if len(g) == 1:
                return math.log(max(rest(g), 0.5) / max(1, sum(map(len, words)) - len(w)))
            if rest(g) > 0 and rest(g[:-1]) > 0:
                return min(0, math.log(rest(g) / rest(g[:-1])))
            return math.log(0.4) + score(g[1:])

        # The first words of a text have a shorter history, which costs as much as a backoff.
        result.append(
            sum(score(tuple(w[max(0, i - 2) : i + 1])) + math.log(0.4) * max(0, 2 - i) for i in range(len(w)))
        )
    return result


def test_language_scores_match_plain_counts(spark, monkeypatch):
    draw = random.Random(3)
    texts = [" ".join(draw.choices("a b c d E f".split(), k=draw.randrange(60))) for _ in range(40)]
    texts += [None, "", "  ", "a", texts[0], texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in ngrams.scored(docs).collect()}
    for i, expected in enumerate(plain_backoff(texts)):
        assert rows[i].log_score == pytest.approx(expected), texts[i]
        assert (rows[i].mean_log_score is None) == (rows[i].n_words == 0)
    assert ngrams.scored(docs.limit(0)).count() == 0


def test_packed_numbers_come_back():
    keys = np.array([0, 1, 5, 2**40, 2**62], np.uint64)
    assert (ngrams._unpacked(ngrams._packed(keys)) == keys).all()
    assert (ngrams._sorted_keys(ngrams._packed(np.diff(keys, prepend=np.uint64(0)))) == keys).all()


#: Made-up chat turns that hold the template's markers.
TALKS = [
    (1, 0, "system", "be ### kind"), (1, 1, "user", "\\"), (1, 2, "assistant", "a</turn>\n### x: \\"),
    (1, 3, "user", None), (1, 4, "assistant", "é𝒳"), (2, 0, "user", "only"), (3, 0, "assistant", ""),
    (3, 1, "us:er", "tail"), (4, None, None, None), (None, 0, "assistant", "n"), (5, 0, "assistant", "twice"),
    (5, 0, "assistant", "twice"),
]


def test_every_reply_is_trained_once_with_its_context(spark):
    talks = spark.createDataFrame(TALKS, "conv_id long, turn long, role string, text string")
    rows = chat.training_examples(talks.withColumn("example", F.lit(1))).collect()
    for conv in {t[0] for t in TALKS}:
        turns = [(r or "", t or "") for c, _, r, t in TALKS if c == conv]
        found = sorted((r for r in rows if r.conv_id == conv), key=lambda r: r.example)
        assert chat.turns_of(found[-1].text) == turns
        replies = [chat.unescape(r.text[r.target_start : r.target_end]) for r in found if r.trainable]
        assert replies == [t for r, t in turns if r == "assistant"]
        ends = [i + 1 for i, (r, _) in enumerate(turns) if r == "assistant"]
        assert [len(chat.turns_of(r.text)) for r in found if r.trainable] == ends
    assert chat.training_examples(talks.limit(0)).count() == 0
