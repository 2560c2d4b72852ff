"""Similarity of readings to past failures, by cosine of a five-dimensional signature vector.

A signature is a reading's scaled vector ``[vibration/10, amperage/300, oil_temp/150,
cycle_speed/50, fuel/100]`` (nulls as 0). The reference set holds at most ``limit`` (500) alert
readings, the ones with the smallest ids. Matching ships the set to every task in parts of bounded
size and scores each Arrow batch of readings against them with numpy: no pair of rows is ever
materialised and the readings are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orefleet.functions.columns import is_alert, utc_date
from orefleet.functions.joins import spread
from orefleet.functions.tasks import ship_by_value
from orefleet.session import fresh_folder

ship_by_value(__name__)

# Signature fields and the scale each is divided by.
SIGNATURE_FIELDS: list[tuple[str, float]] = [
    ("vibration_rms_mm_s", 10.0),
    ("amperage", 300.0),
    ("oil_temp_c", 150.0),
    ("cycle_speed_s", 50.0),
    ("fuel_consumption_lh", 100.0),
]
DEFAULT_LIMIT = 500
DEFAULT_THRESHOLD = 0.98
SCORE_DIGITS = 6


def signature_vector() -> Column:
    """The scaled signature of a reading, as array<double>."""
    return F.array(
        *[
            F.coalesce(F.col(c).cast("double"), F.lit(0.0)) / F.lit(scale)
            for c, scale in SIGNATURE_FIELDS
        ]
    )


def reading_signatures(readings: DataFrame) -> DataFrame:
    """Every reading's id, machine, label, time and signature vector."""
    return readings.select(
        "id", "machine_id", "alert_label", "timestamp", signature_vector().alias("vector")
    )


READING_SIGNATURES_SQL = f"""
SELECT id, machine_id, alert_label, timestamp,
       [{", ".join(f"coalesce(CAST({c} AS DOUBLE), 0) / {s}" for c, s in SIGNATURE_FIELDS)}]
         AS vector
FROM sensor_data
"""


def build_signatures(readings: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The reference set: the ``limit`` alert readings with the smallest ids, with their vector.

    A top-k by id: each task keeps at most ``limit`` rows before the final merge.
    """
    return (
        readings.filter(is_alert())
        .orderBy("id")
        .limit(limit)
        .select(
            "id", signature_vector().alias("vector"), "machine_id", "alert_label", "timestamp"
        )
    )


SIGNATURE_SET_SQL = f"""
SELECT id,
       [{", ".join(f"coalesce(CAST({c} AS DOUBLE), 0) / {s}" for c, s in SIGNATURE_FIELDS)}]
         AS vector,
       machine_id, alert_label, timestamp
FROM sensor_data
WHERE alert_label IS NOT NULL AND alert_label <> 'Normal'
ORDER BY id
LIMIT 500
"""


# Signatures that a task holds at a time (about 50 bytes each); larger sets take several passes.
SHARD_SIGNATURES = 1_000_000
# Readings and signatures compared at a time inside a task, which bounds its temporary arrays.
BLOCK_ROWS, BLOCK_SIGNATURES = 2048, 2048


def _matrix(rows: list) -> tuple[np.ndarray, np.ndarray]:
    """(ids, vectors) sorted by id, zero vectors left out."""
    ids = np.array([r[0] for r in rows], dtype=np.int64)
    vec = np.array([list(r[1:]) for r in rows], dtype=np.float64).reshape(len(rows), 5)
    order = np.argsort(ids, kind="stable")
    order = order[_row_norms(vec[order]) > 0]
    return ids[order], vec[order]


def _shards(signatures: DataFrame, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """The signature set in parts of about ``size`` rows, and whether a part is the last.

    No more than one part is read to the driver at a time. A set that fits is read once.
    """
    fields = signatures.select("id", *[F.col("vector")[i].alias(f"v{i}") for i in range(5)])
    rows = fields.limit(size + 1).collect()
    if len(rows) <= size:
        yield *_matrix(rows), True
        return
    parts = math.ceil(fields.count() / size)
    for i in range(parts):
        part = fields.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == i)
        yield *_matrix(part.collect()), i == parts - 1


def _row_norms(v: np.ndarray) -> np.ndarray:
    # Same order of operations as the SQL: ((((x0*x0 + x1*x1) + x2*x2) + x3*x3) + x4*x4).
    total = v[:, 0] * v[:, 0]
    for i in range(1, 5):
        total = total + v[:, i] * v[:, i]
    return np.sqrt(total)


def _round6(x: np.ndarray) -> np.ndarray:
    # Scale, round half away from zero, scale back.
    y = x * 1e6
    return np.sign(y) * np.floor(np.abs(y) + 0.5) / 1e6


def _cosines(vectors: np.ndarray, sig_vec: np.ndarray) -> np.ndarray:
    """Rounded cosine of every row against every signature; -inf where a vector is zero."""
    sig_norm = _row_norms(sig_vec)
    norms = _row_norms(vectors)
    dot = vectors[:, 0:1] * sig_vec[:, 0]
    for i in range(1, 5):
        dot = dot + vectors[:, i : i + 1] * sig_vec[:, i]
    with np.errstate(divide="ignore", invalid="ignore"):
        cos = _round6(dot / (norms[:, None] * sig_norm[None, :]))
    return np.where(np.isfinite(cos), cos, -np.inf)


class SignatureGroups:
    """Signatures in groups of similar direction, each with a centre and the greatest angle to it.

    By the triangle inequality no member of a group is closer to a reading than the reading's angle to
    the centre less that greatest angle. Groups that cannot improve a reading's matches are skipped.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        unit = vectors / _row_norms(vectors)[:, None] if len(ids) else vectors
        count = math.ceil(math.sqrt(len(ids)))
        self.centres = unit[np.linspace(0, len(ids) - 1, count).astype(int)]
        group, angle = np.zeros(len(ids), np.int64), np.zeros(len(ids))
        for lo in range(0, len(ids), BLOCK_ROWS):
            near = unit[lo : lo + BLOCK_ROWS] @ self.centres.T
            group[lo : lo + BLOCK_ROWS] = near.argmax(axis=1)
            angle[lo : lo + BLOCK_ROWS] = np.arccos(np.minimum(near.max(axis=1), 1))
        self.reach = np.zeros(count)
        np.maximum.at(self.reach, group, angle)
        order = np.lexsort((ids, group))
        self.ids, self.vectors = ids[order], vectors[order]
        self.ends = np.cumsum(np.bincount(group, minlength=count))
        self.comparisons = 0

    def improve(
        self, vectors: np.ndarray, scores: np.ndarray, held: np.ndarray, least: float, slack: float = 0.0
    ) -> None:
        """Put better signatures into the matches ``scores`` and ``held`` of each row, best first.

        Scores below ``least`` do not count, and a group that could raise a row's last score by
        ``slack`` at most is skipped.
        """
        norms = _row_norms(vectors)
        for lo in range(0, len(vectors) if len(self.ids) else 0, BLOCK_ROWS):
            rows = lo + np.flatnonzero(norms[lo : lo + BLOCK_ROWS] > 0)
            apart = np.arccos(np.clip(vectors[rows] / norms[rows, None] @ self.centres.T, -1, 1))
            # The margin covers scores rounded to six decimals.
            reachable = np.cos(np.maximum(apart - self.reach, 0)) + 1e-6
            nearest = apart.argmin(axis=1) if len(rows) else np.zeros(0, np.int64)
            for group in np.unique(nearest):
                self._compare(group, rows[nearest == group], vectors, scores, held)
            reachable[np.arange(len(rows)), nearest] = -2
            for group in np.flatnonzero((reachable >= least).any(axis=0)):
                bar = scores[rows, -1] + slack
                open_ = (reachable[:, group] >= least) & (reachable[:, group] >= bar)
                self._compare(group, rows[open_], vectors, scores, held)

    def _compare(self, group: int, rows: np.ndarray, vectors, scores, held) -> None:
        first, end = self.ends[group - 1] if group else 0, self.ends[group]
        k = scores.shape[1]
        for start in range(first, end if len(rows) else first, BLOCK_SIGNATURES):
            part = slice(start, min(start + BLOCK_SIGNATURES, end))
            cos, ids = _cosines(vectors[rows], self.vectors[part]), self.ids[part]
            self.comparisons += cos.size
            found, names = [scores[rows]], [held[rows]]
            for _ in range(min(k, len(ids))):
                at = np.argmax(cos, axis=1)[:, None]  # the first maximum has the smallest id
                found.append(np.take_along_axis(cos, at, axis=1))
                names.append(ids[at])
                np.put_along_axis(cos, at, -np.inf, axis=1)
            found, names = np.hstack(found), np.hstack(names)
            order = np.lexsort((names, -found))[:, :k]
            scores[rows] = np.take_along_axis(found, order, axis=1)
            held[rows] = np.take_along_axis(names, order, axis=1)


def _names(k: int) -> tuple[list[str], list[str]]:
    return [f"score{i}" for i in range(k)], [f"signature{i}" for i in range(k)]


def _scorer(groups: SignatureGroups, keep: list[str], k: int, least: float, slack: float):
    """Improve the ``k`` best matches so far by one part of the signatures."""
    found, names = _names(k)

    def score_batches(batches):
        for pdf in batches:
            vec = pdf[[f"v{i}" for i in range(5)]].to_numpy(dtype=np.float64, na_value=0.0)
            scores, held = pdf[found].to_numpy(np.float64), pdf[names].to_numpy(np.int64)
            scores, held = scores.copy(), held.copy()
            groups.improve(vec, scores, held, least, slack)
            out = pdf[keep].copy()
            out[found], out[names] = scores, held
            yield out

    return score_batches


def _scores(
    readings: DataFrame,
    signatures: DataFrame,
    threshold: float,
    keep: tuple[str, ...] = ("id",),
    shard: int = SHARD_SIGNATURES,
    k: int = 1,
    slack: float = 0.0,
) -> DataFrame:
    """``keep`` columns and ``matches`` per reading: up to ``k`` structs (score, signature_id), best
    first. Works on batch and streaming frames alike (it is a per-batch map).

    Signatures that one task cannot hold are compared part by part; each pass carries the best matches
    on, so readings are never shuffled. Between passes a batch frame is written to the shared
    folder, which leaves one part in memory at a time."""
    vec = signature_vector()
    vectors = [f"v{i}" for i in range(5)]
    found, names = _names(k)
    scored = spread(readings.select(*keep, *[vec[i].alias(v) for i, v in enumerate(vectors)]))
    scored = scored.withColumns(
        {c: F.lit(float("-inf")) for c in found} | {c: F.lit(0).cast("long") for c in names}
    )
    for sig_ids, sig_vec, last in _shards(signatures, shard):
        kept = [*keep] if last else [*keep, *vectors]
        schema = scored.select(*kept, *found, *names).schema
        scorer = _scorer(SignatureGroups(sig_ids, sig_vec), kept, k, threshold, slack)
        scored = scored.mapInPandas(scorer, schema)
        if not last and not readings.isStreaming:
            path = fresh_folder(readings.sparkSession, "matches")
            scored.write.parquet(path)
            scored = readings.sparkSession.read.schema(scored.schema).parquet(path)
    each = [
        F.struct(F.col(s).alias("score"), F.col(n).alias("signature_id")) for s, n in zip(found, names)
    ]
    reached = lambda m: (m["score"] >= threshold) & (m["score"] > float("-inf"))
    return scored.select(*keep, F.filter(F.array(*each), reached).alias("matches"))


def _fixed(signatures: DataFrame) -> DataFrame:
    """The signature set written once and read back, so that neither the join with its metadata nor
    the batches of a stream search the readings for it again."""
    path = fresh_folder(signatures.sparkSession, "signature_set")
    signatures.write.parquet(path)
    return signatures.sparkSession.read.schema(signatures.schema).parquet(path)


def _with_past(scored: DataFrame, signatures: DataFrame) -> DataFrame:
    past = signatures.select(
        F.col("id").alias("signature_id"),
        F.col("machine_id").alias("past_machine_id"),
        F.col("alert_label").alias("past_label"),
        F.col("timestamp").alias("past_timestamp"),
    )
    return scored.join(past, "signature_id", "left")


def match_signatures(
    readings: DataFrame,
    signatures: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    shard: int = SHARD_SIGNATURES,
    slack: float = 0.0,
) -> DataFrame:
    """For every reading, its most similar signature if the rounded cosine reaches ``threshold``.

    Cosine similarity is rounded to 6 decimals before comparing; on equal scores the smaller
    signature id wins. Zero vectors, on either side, never match; with no signatures nothing
    matches. One row per reading: matched, score and the signature's id, machine, label and time
    (null when unmatched).

    Readings are scored where they lie, in Arrow batches against up to ``shard`` signatures at a
    time; only the signature metadata is joined back. With ``slack``, the score may be that much below
    the best one.
    """
    signatures = _fixed(signatures)
    scored = _scores(readings, signatures, threshold, shard=shard, slack=slack)
    scored = scored.select("id", (F.size("matches") > 0).alias("matched"), F.get("matches", F.lit(0)).alias("m"))
    scored = scored.select("id", "matched", "m.score", "m.signature_id")
    return _with_past(scored, signatures).select(
        "id", "matched", "score", "signature_id", "past_machine_id", "past_label",
        "past_timestamp",
    )


def top_matches(
    readings: DataFrame,
    signatures: DataFrame,
    k: int = 3,
    threshold: float = DEFAULT_THRESHOLD,
    shard: int = SHARD_SIGNATURES,
) -> DataFrame:
    """Up to ``k`` signatures per reading whose rounded cosine reaches ``threshold``, best first.

    One row per (reading, rank): the signature's id, score, machine, label and time. Ranks follow
    the score, then the smaller signature id; zero vectors never match. Scored like
    :func:`match_signatures`: the ``k`` best so far are carried from one part of the signatures to the
    next, whatever the size of the set.
    """
    signatures = _fixed(signatures)
    scored = _scores(readings, signatures, threshold, shard=shard, k=k)
    ranked = scored.select("id", F.posexplode("matches").alias("place", "m")).select(
        "id", (F.col("place") + 1).alias("rank"), "m.score", "m.signature_id"
    )
    return _with_past(ranked, signatures).select(
        "id", "rank", "score", "signature_id", "past_machine_id", "past_label", "past_timestamp"
    )


_SQL_VEC = ", ".join(f"coalesce(CAST({c} AS DOUBLE), 0) / {s}" for c, s in SIGNATURE_FIELDS)


def _sql_dot(a: str, b: str) -> str:
    return " + ".join(f"{a}[{i}] * {b}[{i}]" for i in range(1, 6))


MATCH_SIGNATURES_SQL = f"""
WITH r AS (SELECT id, [{_SQL_VEC}] AS v FROM sensor_data),
s AS (SELECT id AS sid, [{_SQL_VEC}] AS v, machine_id, alert_label, timestamp FROM sensor_data
      WHERE alert_label IS NOT NULL AND alert_label <> 'Normal' ORDER BY id LIMIT 500),
rn AS (SELECT id, v, sqrt({_sql_dot('v', 'v')}) AS n FROM r),
sn AS (SELECT *, sqrt({_sql_dot('v', 'v')}) AS n FROM s),
scored AS (
  SELECT rn.id, sn.sid, sn.machine_id, sn.alert_label, sn.timestamp,
         round(({_sql_dot('rn.v', 'sn.v')}) / (rn.n * sn.n), 6) AS score
  FROM rn, sn WHERE rn.n > 0 AND sn.n > 0
),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY score DESC, sid) AS k FROM scored
  ) WHERE k = 1 AND score >= 0.98
)
SELECT r.id, best.id IS NOT NULL AS matched, best.score, best.sid AS signature_id,
       best.machine_id AS past_machine_id, best.alert_label AS past_label,
       best.timestamp AS past_timestamp
FROM r LEFT JOIN best ON best.id = r.id
"""

TOP_MATCHES_SQL = f"""
WITH r AS (SELECT id, [{_SQL_VEC}] AS v FROM sensor_data),
s AS ({SIGNATURE_SET_SQL}),
rn AS (SELECT id, v, sqrt({_sql_dot('v', 'v')}) AS n FROM r),
sn AS (SELECT *, sqrt({_sql_dot('vector', 'vector')}) AS n FROM s),
scored AS (
  SELECT rn.id, round(({_sql_dot('rn.v', 'sn.vector')}) / (rn.n * sn.n), 6) AS score,
         sn.id AS signature_id, machine_id, alert_label, timestamp
  FROM rn, sn WHERE rn.n > 0 AND sn.n > 0
)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY score DESC, signature_id) AS INTEGER)
         AS rank,
       score, signature_id, machine_id AS past_machine_id, alert_label AS past_label,
       timestamp AS past_timestamp
FROM scored WHERE score >= 0.98 QUALIFY rank <= 5
"""


def _percent(scores: pd.Series) -> pd.Series:
    return (scores * 100.0).map(lambda v: None if pd.isna(v) else f"{v:.2f}%")


def percent_text(score: Column) -> Column:
    """A score as a percentage with two decimals and a '%' sign (0.987654 gives '98.77%').

    Rounds the exact binary value of ``score * 100``, as printf-style formatting does; Java's
    formatter rounds the shortest decimal form instead, which differs on halfway cases. A small
    Arrow-batched helper applied to matched rows only.
    """
    return F.pandas_udf(_percent, "string")(score)


def similarity_alerts(
    readings: DataFrame, signatures: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """One alert per reading that matches a past failure: the reading's machine, the similarity
    as a percentage with two decimals, and the failure's label, machine and date (UTC).

    ``readings`` may be a streaming frame: scoring is a per-batch map and the signature metadata
    a static join.
    """
    signatures = _fixed(signatures)
    scored = _scores(readings, signatures, threshold, keep=("id", "machine_id"))
    matched = scored.select("id", "machine_id", F.explode("matches").alias("m"))
    return _alert_rows(_with_past(matched.select("id", "machine_id", "m.*"), signatures))


def _alert_rows(matched: DataFrame) -> DataFrame:
    return matched.select(
        "id",
        "machine_id",
        percent_text(F.col("score")).alias("similarity"),
        "past_label",
        "past_machine_id",
        utc_date("past_timestamp").alias("past_date"),
    )


SIMILARITY_ALERTS_SQL = f"""
WITH m AS ({MATCH_SIGNATURES_SQL})
SELECT m.id, s.machine_id, printf('%.2f%%', m.score * 100) AS similarity,
       m.past_label, m.past_machine_id, CAST(timezone('UTC', m.past_timestamp) AS DATE) AS past_date
FROM m JOIN sensor_data s ON s.id = m.id
WHERE m.matched
"""


def approx_match_signatures(
    readings: DataFrame,
    signatures: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    max_score_error: float = 0.001,
) -> DataFrame:
    """Approximate matching for reference sets too large to compare one by one.

    Signatures lie in groups of similar direction. A reading is compared with the members of its nearest
    group, and with another group only if that could raise its score by more than ``max_score_error``
    or above the threshold. It therefore matches if and only if :func:`match_signatures` matches it, and
    its score is at most ``max_score_error`` below the best.
    """
    return match_signatures(readings, signatures, threshold, slack=max_score_error)
