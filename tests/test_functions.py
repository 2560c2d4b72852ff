"""Shared column expressions against plain Python: exact rounded means and the alert predicate."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from orefleet.functions.columns import exact_mean, is_alert, scaled_to_decimal, shown_label


def test_exact_mean_matches_decimal_arithmetic(spark):
    rng = random.Random(7)
    rows = []
    for g in range(2000):
        for _ in range(rng.randint(1, 7)):
            # Values near halfway points and of both signs, as decimal(10,4).
            v = Decimal(rng.randint(-10**8, 10**8)).scaleb(-4)
            if rng.random() < 0.2:
                v = Decimal(rng.choice(["0.0050", "-0.0050", "70.1250", "1.0005", "-2.4999"]))
            rows.append((g, v))
    df = spark.createDataFrame(rows, "g int, v decimal(10,4)")
    agg = df.groupBy("g").agg(F.sum("v").alias("s"), F.count("v").alias("n"))
    got = {
        r.g: (r.m2, r.m6)
        for r in agg.select(
            "g",
            scaled_to_decimal(exact_mean("s", "n", 4, 2), 14, 2).alias("m2"),
            scaled_to_decimal(exact_mean("s", "n", 4, 6), 14, 6).alias("m6"),
        ).collect()
    }
    groups: dict[int, list[Decimal]] = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    for g, vals in groups.items():
        mean = sum(vals) / Decimal(len(vals))
        want2 = (sum(vals) / len(vals)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        exact = sum(vals) * 10**6 / len(vals)
        want6 = (exact.to_integral_value(rounding=ROUND_HALF_UP) / Decimal(10**6)).quantize(
            Decimal("0.000001"))
        assert got[g][0] == want2, (g, vals, mean)
        assert got[g][1] == want6, (g, vals, mean)


def test_alert_predicate_and_shown_label(spark):
    df = spark.createDataFrame(
        [("Normal",), (None,), ("",), (" Normal",), ("NORMAL",), ("Filtre Colmaté",)], "l string")
    got = [(r.l, r.a, r.s) for r in df.select(
        "l", is_alert("l").alias("a"), shown_label("l").alias("s")).collect()]
    assert got == [
        ("Normal", False, "Normal"),
        (None, False, "Normal"),
        ("", True, "Normal"),
        (" Normal", True, " Normal"),
        ("NORMAL", True, "NORMAL"),
        ("Filtre Colmaté", True, "Filtre Colmaté"),
    ]
