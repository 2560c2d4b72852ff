"""Near-duplicate vectors found through spherical-cap filters.

Filter directions form a random product code: after a random rotation a vector is cut into two
halves, each half has its own codebook, and every pair of codewords is one direction. A vector is
listed under all directions whose cap it lies in. Since the score of a direction is the sum of two
codeword scores, those are found without computing all directions. Similar vectors lie in many
common caps; vectors that share a cap are compared exactly in double precision.

A cap with many members is cut into tiles of ``TILE`` vectors, and each pair of tiles is a group of
its own, so that a dense cluster is spread over many bounded tasks. Linked pairs are counted inside
the groups and leave them as counts per vector and as a spanning forest, never as single pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orefleet.functions.tasks import ship_by_value
from orefleet.llm.components import connected_components, in_tiles, smallest_linked
from orefleet.llm.tables import saved

ship_by_value(__name__)

#: Vectors in a tile, and mean number of caps that hold a vector.
TILE, CAPS = 2048, 24
#: Every vector is listed under so many of its best directions at least.
LEAST_CAPS = 12
SEED = 20260301
#: Random vectors that tell how directions score.
SAMPLE = 64


def words_for(vectors: int) -> int:
    """Codewords of each half for so many vectors: a cap then holds about half a tile if they are spread
    evenly."""
    return max(48, math.ceil(math.sqrt(2 * CAPS * vectors / TILE)))


def codebooks(dim: int, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A rotation of the space and the codewords of its two halves, the same on every machine."""
    rng = np.random.default_rng([SEED, dim, words])
    rotation, _ = np.linalg.qr(rng.standard_normal((dim, dim)))
    half = (dim + 1) // 2
    books = []
    for size in (half, dim - half):
        book = rng.standard_normal((words, size))
        books.append(book / np.maximum(np.linalg.norm(book, axis=1, keepdims=True), 1e-12))
    return rotation, books[0], books[1]


def least_score(dim: int, words: int) -> float:
    """The score from which a vector lies in a cap, so that it lies in ``CAPS`` of them on average.

    Directions are random, so what they score is the same for any vectors; it is taken from some random
    ones. Halves of few components score high less often than a normal distribution has it.
    """
    draws = np.random.default_rng([SEED, words]).standard_normal((SAMPLE, dim))
    one, two = scores(draws / np.linalg.norm(draws, axis=1, keepdims=True), words)
    two.sort(axis=1)
    low, high = 0.0, 2.0
    for _ in range(30):
        middle = (low + high) / 2
        held = sum(words * words - np.searchsorted(b, middle - a).sum() for a, b in zip(one, two))
        low, high = (middle, high) if held > CAPS * SAMPLE else (low, middle)
    return low


def scores(unit: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """What the codewords of both halves score for each unit vector."""
    dim = unit.shape[1]
    rotation, first, second = codebooks(dim, words)
    turned = unit @ rotation
    half = (dim + 1) // 2
    return turned[:, :half] @ first.T, turned[:, half:] @ second.T


def caps_of(unit: np.ndarray, words: int) -> list[np.ndarray]:
    """Sorted direction numbers of the caps that hold each unit vector."""
    one, two = scores(unit, words)
    least = least_score(unit.shape[1], words)
    found = []
    for a, b in zip(one, two):
        rows = np.flatnonzero(a >= least - b.max())
        i, j = np.nonzero(a[rows, None] + b >= least)
        if len(i) < LEAST_CAPS:  # the best directions combine the best codewords of each half
            rows = np.argsort(-a)[:LEAST_CAPS]
            columns = np.argsort(-b)[:LEAST_CAPS]
            best = np.argsort(-(a[rows, None] + b[columns]), axis=None)[:LEAST_CAPS]
            found.append(np.sort(rows[best // len(columns)] * words + columns[best % len(columns)]))
        else:
            found.append(np.sort(rows[i] * words + j))
    return found


def _listed(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["vector"]
            sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
            values = vectors.flatten().to_numpy(zero_copy_only=False)
            starts = np.concatenate([[0], np.cumsum(sizes)])
            for dim in np.unique(sizes):
                rows = np.flatnonzero(sizes == dim)
                x = values[starts[rows][:, None] + np.arange(dim)].astype(np.float64)
                x /= np.abs(x).max(axis=1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                caps = caps_of(x, words)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].take(pa.array(rows)),
                        batch["copies"].take(pa.array(rows)),
                        vectors.take(pa.array(rows)),
                        pa.array(caps, pa.list_(pa.int64())),
                    ],
                    names=["id", "copies", "vector", "caps"],
                )

    return run


def _shared_before(caps: list[np.ndarray], cap: int) -> np.ndarray:
    """Whether each two of the rows have a common cap with a lower number than ``cap``."""
    lower = [c[c < cap] for c in caps]
    names, columns = np.unique(np.concatenate(lower), return_inverse=True)
    held = np.zeros((len(caps), len(names)), np.float32)
    held[np.repeat(np.arange(len(caps)), [len(c) for c in lower]), columns] = 1
    return held @ held.T > 0


def _compared(least: float):
    """Compare the vectors of one pair of tiles."""

    def run(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        x = np.stack(table["vector"].to_pylist()).astype(np.float64)
        x /= np.abs(x).max(axis=1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        alike = x @ x.T >= least
        np.fill_diagonal(alike, False)
        tile, other = table["tile"].to_numpy(), table["high"][0].as_py()
        if table["low"][0].as_py() != other:
            alike &= (tile == other)[:, None] != (tile == other)
        rows = np.flatnonzero(alike.any(axis=1))
        if not len(rows):
            return _OUT.empty_table()
        alike, ids = alike[np.ix_(rows, rows)], ids[rows]
        caps = [np.asarray(c) for c in table["caps"].take(pa.array(rows)).to_pylist()]
        new = alike & ~_shared_before(caps, table["cap"][0].as_py())
        links = new @ table["copies"].to_numpy()[rows]
        return pa.table(
            [ids, links.astype(np.int64), smallest_linked(alike, ids)], schema=_OUT
        )

    return run


_OUT = pa.schema([("id", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])


def near_duplicates(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Groups of vectors (``vec_id``, ``embedding``) whose cosine is ``least`` or more.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest vec_id that can be reached, itself included) and ``kept`` (it is
    that vector). Vectors that are null, empty or zero or hold null or non-finite components link
    with nothing, and so do vectors of different lengths and rows without vec_id, whose component is
    null. Equal vectors are compared once. Other columns are ignored.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    finite = F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    sound = finite & F.exists("vector", lambda v: v != 0) & F.col("vec_id").isNotNull()
    rows = rows.withColumn("vector", F.when(sound, F.col("vector")))
    entries = saved(
        rows.where("vector IS NOT NULL")
        .groupBy("vector")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")),
        "vectors",
    )
    words = words_for(entries.count())
    listed = saved(
        entries.mapInArrow(
            _listed(words), "id long, copies long, vector array<double>, caps array<long>"
        ),
        "caps",
    )
    members = listed.withColumn("cap", F.explode("caps"))
    tiles = (
        listed.select(F.explode("caps").alias("cap")).groupBy("cap").count()
        .select("cap", F.ceil(F.col("count") / TILE).alias("tiles"))
    )
    dealt = in_tiles(members.join(tiles, "cap"), "tiles")
    found = saved(
        dealt.groupBy("cap", "low", "high", F.size("vector")).applyInArrow(
            _compared(least), "id long, links long, root long"
        ),
        "links",
    )
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "id", "root")
    placed = (
        entries.join(links, "id", "left").join(groups, "id", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    return (
        rows.join(placed, "vector", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )
