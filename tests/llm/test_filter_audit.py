"""The filter audit against SQL and against plain Python on odd texts."""

from __future__ import annotations

import re
from itertools import permutations

import pytest

from orefleet.llm import filter_audit, queries
from tests.conftest import data_dir
from tests.oracle import assert_same


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_tables(spark, tables):
    location = data_dir(tables)
    assert_same(queries.filter_interactions(spark, location), filter_audit.INTERACTIONS_SQL, location)


TEXTS = ["", " ", "a", "A b A", "é𝒳É Z \x1cx\x00 \r\nB", "a|b " * 300, "w" * 5000 + "\tend\x0b", "ÀB CD"]


def test_measures_of_odd_texts():
    for text in TEXTS:
        words = re.findall("[^ \t-\r]+", text)
        assert filter_audit.measures(text.encode()) == [
            len(words),
            len(set(words)),
            len(re.findall("[A-Z]", text)),
            len(re.findall("[#$%&*|]", text)),
            len(text),
        ]


def test_orders_of_repeated_and_unlabelled_rows(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "x", 1), (None, None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, same long")
    labels = spark.createDataFrame(
        [(0, 1, None), (0, 0, 1), (None, 1, 1), (5, None, 0), (99, 1, 1)],
        "doc_id long, quality long, toxic long",
    )
    found = filter_audit.interactions(filter_audit.failures(docs, labels)).collect()
    assert len(found) == 2 * 120 * 5
    assert {r.filter_order for r in found} == {"".join(p) for p in permutations("ABCDE")}
    last = {(r.part, r.kept) for r in found if r.step == 5}
    assert last == {("x", 0), ("", 0)}
    first = {r.filter_order[0]: r for r in found if r.step == 1 and r.part == "x"}
    assert (first["E"].removed, first["A"].removed, first["D"].removed) == (1, 8, 1)
    assert (first["A"].good_lost, first["A"].toxic_lost, first["E"].good_lost) == (1, 1, 0)
    empty = filter_audit.failures(docs.limit(0), labels)
    assert filter_audit.interactions(empty).count() == 0
