"""Anomaly classifier: a random forest over six telemetry features, trained with Spark ML.

The label of a reading is 1.0 unless its stored label is exactly 'Normal' (null and empty labels
count as anomalies). Features are vibration RMS, amperage, oil temperature, cycle speed, fuel use
and the machine's elevation, unscaled, with nulls and unknown machines as 0. The split into
training and held-out readings is a hash of the reading id, so it does not depend on partitioning
or row order and repeats exactly.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from orefleet.functions.columns import is_anomaly_label
from orefleet.functions.joins import spread

FEATURES: list[str] = [
    "vibration_rms_mm_s",
    "amperage",
    "oil_temp_c",
    "cycle_speed_s",
    "fuel_consumption_lh",
    "niveau_elevation_machine",
]
SPLIT_SEED = 42
TEST_SHARE = 0.2
NUM_TREES = 20
MIN_ROWS = 100
RECENT_ROWS = 500
# Labels whose faults show in the six features (the others change none of them).
VISIBLE_FAULTS = [
    "Vibration Excessive",
    "Surchauffe Moteur",
    "Surcharge Électrique",
    "Anomalie Générique",
]


def with_elevation(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Readings with their machine's elevation; every reading is kept (left join)."""
    elevation = machines.select("machine_id", "niveau_elevation_machine")
    return readings.join(elevation, "machine_id", "left")


def with_label(df: DataFrame) -> DataFrame:
    """Adds ``label``: 0.0 for a reading labelled exactly 'Normal', 1.0 otherwise (null too)."""
    return df.withColumn("label", is_anomaly_label())


def with_features(df: DataFrame) -> DataFrame:
    """Adds the unscaled feature vector ``features`` (nulls as 0) for Spark ML estimators."""
    filled = df.select(
        "*",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"_f{i}") for i, c in enumerate(FEATURES)],
    )
    assembled = VectorAssembler(
        inputCols=[f"_f{i}" for i in range(len(FEATURES))], outputCol="features"
    ).transform(filled)
    return assembled.drop(*[f"_f{i}" for i in range(len(FEATURES))])


def training_rows(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """id, machine_id, timestamp, alert_label, label and the six features as doubles (0 if null)."""
    joined = with_elevation(spread(readings), machines)
    return joined.select(
        "id",
        "machine_id",
        "timestamp",
        "alert_label",
        is_anomaly_label().alias("label"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES],
    )


def training_features(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """One labelled feature row per reading, features as array<double> in FEATURES order."""
    return training_rows(readings, machines).select(
        "id", "machine_id", "label", F.array(*FEATURES).alias("features")
    )


def _in_test(seed: int = SPLIT_SEED, test_share: float = TEST_SHARE):
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(1_000_000))
    return bucket < F.lit(int(test_share * 1_000_000))


def split_labels(readings: DataFrame, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE):
    """'train' or 'test' per reading, from a seeded hash of its id only."""
    return readings.select(
        "id", F.when(_in_test(seed, test_share), F.lit("test")).otherwise(F.lit("train")).alias("split")
    )


def split(df: DataFrame, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE):
    """(train, test) frames by the seeded id hash; not stratified."""
    test = _in_test(seed, test_share)
    return df.filter(~test), df.filter(test)


class TooFewReadings(ValueError):
    pass


def require_readings(readings: DataFrame, min_rows: int = MIN_ROWS) -> None:
    """Refuse fewer than ``min_rows`` readings in all, counted before they are split."""
    if len(readings.select("id").take(min_rows)) < min_rows:
        raise TooFewReadings(f"need at least {min_rows} readings to train")


def train(
    rows: DataFrame,
    num_trees: int = NUM_TREES,
    seed: int = SPLIT_SEED,
) -> PipelineModel:
    """Fit the forest (MLlib defaults otherwise: depth 5, 32 bins, Gini) on labelled rows.

    The assembled training set is persisted (memory, spilling to disk) for the forest's repeated
    passes.
    """
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(
        labelCol="label",
        featuresCol="features",
        numTrees=num_trees,
        featureSubsetStrategy="all",
        seed=seed,
    )
    data = assembler.transform(rows.select("label", *FEATURES)).select("label", "features")
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = forest.fit(data)
    finally:
        data.unpersist()
    return PipelineModel(stages=[assembler, fitted])


def probability_of_one() -> Column:
    """The probability of label 1; 0 from a model that has seen no such label."""
    return F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``prediction`` (1.0 when the anomaly probability exceeds 0.5) and
    ``probability`` (of label 1.0)."""
    scored = model.transform(rows)
    scored = scored.withColumn("probability", probability_of_one())
    return scored.drop("features", "rawPrediction").withColumn(
        "prediction", F.when(F.col("probability") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0))
    )


def evaluate(model: PipelineModel, test: DataFrame, train_rows: int | None = None) -> DataFrame:
    """One row: held-out size, accuracy and the majority-class rate of the held-out set."""
    scored = score(model, test)
    per_label = scored.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
    )
    return per_label.agg(
        F.sum("n").alias("test_rows"),
        (F.sum("correct") / F.sum("n")).alias("accuracy"),
        (F.max("n") / F.sum("n")).alias("majority_rate"),
    )


def classifier_accuracy(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Train on the training split, measure on the held-out split.

    One row: train_rows, test_rows, accuracy and majority_rate; no row with fewer than 100
    readings.
    """
    rows = training_rows(readings, machines)
    train_set, test_set = split(rows)
    try:
        require_readings(readings)
        model = train(train_set)
    except TooFewReadings:
        return rows.sparkSession.createDataFrame(
            [], "train_rows long, test_rows long, accuracy double, majority_rate double"
        )
    metrics = evaluate(model, test_set)
    n_train = train_set.agg(F.count(F.lit(1))).scalar()
    return metrics.select(
        n_train.alias("train_rows"),
        F.col("test_rows").cast("long"),
        F.col("accuracy").cast("double"),
        F.col("majority_rate").cast("double"),
    )


def score_readings(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Every reading, training rows included, with the trained model's prediction and
    anomaly probability; no row with fewer than 100 readings."""
    rows = training_rows(readings, machines)
    train_set, _ = split(rows)
    try:
        require_readings(readings)
        model = train(train_set)
    except TooFewReadings:
        return readings.sparkSession.createDataFrame(
            [], "id long, prediction double, probability double"
        )
    return score(model, rows).select("id", "prediction", "probability")


def newest(rows: DataFrame, n: int = RECENT_ROWS) -> DataFrame:
    """The ``n`` readings with the latest timestamp, ties broken by greater id (a top-k)."""
    return rows.orderBy(F.col("timestamp").desc_nulls_last(), F.col("id").desc()).limit(n)


def recent_predictions(model: PipelineModel, rows: DataFrame, n: int = RECENT_ROWS) -> DataFrame:
    """Scores the ``n`` newest readings (limited before scoring) as stored predictions."""
    scored = score(model, newest(rows, n))
    return scored.select(
        "machine_id",
        "timestamp",
        F.col("alert_label").alias("actual_label"),
        F.col("prediction").alias("predicted_anomaly_flag"),
    )


def stand_in_predictions(readings: DataFrame, n: int = RECENT_ROWS) -> DataFrame:
    """Predictions taken from the stored labels of the ``n`` newest readings (1.0 unless the
    label is exactly 'Normal'), for summaries that must not depend on a fitted model."""
    return newest(readings, n).select(
        "machine_id",
        "timestamp",
        F.col("alert_label").alias("actual_label"),
        is_anomaly_label().alias("predicted_anomaly_flag"),
    )


def prediction_summary(predictions: DataFrame, n: int = 10) -> DataFrame:
    """Per machine: predictions made and anomalies predicted; the ``n`` machines with the most
    anomalies (then machine id, nulls last)."""
    per_machine = predictions.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("predicted_anomaly_flag") == 1.0).alias("anomalies"),
    )
    order = [F.col("anomalies").desc(), F.col("machine_id").asc_nulls_last()]
    return per_machine.orderBy(*order).limit(n).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "machine_id",
        "total",
        "anomalies",
    )


PREDICTION_SUMMARY_SQL = """
WITH p AS (
  SELECT machine_id,
         CASE WHEN alert_label = 'Normal' THEN 0.0 ELSE 1.0 END AS flag
  FROM sensor_data
  ORDER BY timestamp DESC NULLS LAST, id DESC
  LIMIT 500
),
g AS (
  SELECT machine_id, count(*) AS total, count(*) FILTER (WHERE flag = 1.0) AS anomalies
  FROM p GROUP BY machine_id
)
SELECT CAST(row_number() OVER (ORDER BY anomalies DESC, machine_id ASC NULLS LAST) AS INTEGER)
         AS rank, machine_id, total, anomalies
FROM g ORDER BY rank LIMIT 10
"""

TRAINING_FEATURES_SQL = f"""
SELECT s.id, s.machine_id,
       CASE WHEN s.alert_label = 'Normal' THEN 0.0 ELSE 1.0 END AS label,
       [{", ".join(
           f"coalesce(CAST({'m.' if c == 'niveau_elevation_machine' else 's.'}{c} AS DOUBLE), 0)"
           for c in FEATURES)}] AS features
FROM sensor_data s LEFT JOIN machines m ON m.machine_id = s.machine_id
"""
