"""Connected components of a link table, by alternating star contractions.

Every round replaces the links around a vertex by links to the smallest vertex next to it, first
towards its larger neighbours, then among its smaller ones. The links end up as stars around the
smallest vertex of each component, after a number of rounds that grows with the logarithm of the
component's size. All work is joins and minima, so no component is ever gathered in one task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orefleet.functions.tasks import ship_by_value
from orefleet.llm.tables import saved

ship_by_value(__name__)


def in_tiles(members: DataFrame, tiles: str) -> DataFrame:
    """Deal the members of large groups to ``tiles`` tiles and repeat them for each pair of tiles.

    Adds ``tile``, ``low`` and ``high``. Grouped by ``low`` and ``high`` besides the group's own key,
    every two members of a group meet once, in groups of bounded size; two members of the same tile
    meet where ``low`` equals ``high``.
    """
    others = F.sequence(F.lit(0).cast("long"), F.col(tiles).cast("long") - 1)
    return (
        members.withColumn("tile", F.pmod(F.xxhash64("id"), tiles))
        .withColumn("other", F.explode(others))
        .withColumn("low", F.least("tile", "other"))
        .withColumn("high", F.greatest("tile", "other"))
        .drop("other", tiles)
    )


def smallest_linked(alike: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For every row of a symmetric link matrix, the smallest id that its links reach."""
    root = ids
    while True:
        lower = np.minimum(root, np.where(alike, root, np.iinfo(np.int64).max).min(axis=1))
        if (lower == root).all():
            return root
        root = lower


def _contracted(links: DataFrame) -> DataFrame:
    """One round on links (u, v) with u > v."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("m"))
    low = low.select("u", F.least("u", "m").alias("m"))
    outer = (
        both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    )
    nearest = outer.groupBy("u").agg(F.min("v").alias("m"))
    inner = outer.join(nearest, "u").where("v > m").select(F.col("v").alias("u"), "m")
    return inner.unionByName(nearest).distinct().withColumnRenamed("m", "v")


def _digest(links: DataFrame) -> tuple:
    return tuple(
        links.agg(
            F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))
        ).first()
    )


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Component of every vertex that has a link: columns ``id`` and ``component``.

    ``component`` is the smallest vertex that can be reached. Links with a null end and links of a
    vertex to itself are ignored; repeated links count once. Vertices without a link do not occur.
    """
    links = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    )
    links = saved(links.distinct(), "links")
    before = _digest(links)
    while before[0]:
        links = saved(_contracted(links), "links")
        after = _digest(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("v").alias("id")).distinct().withColumn("component", F.col("id"))
    return links.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)
