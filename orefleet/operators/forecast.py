"""Which machines will raise an alert in the coming week.

A forecast for a date uses only readings before it. Time is cut into weeks that end at the forecast
dates, so one count of readings and alerts per machine and week serves all dates. A logistic
regression learns from earlier weeks how a machine's past relates to its next week, and is tested
on the last weeks, which it never saw.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orefleet.functions.columns import is_alert, utc_date
from orefleet.operators.classifier import MIN_ROWS, TooFewReadings, probability_of_one

#: Weeks whose outcome is kept from training, to test the forecast on.
TEST_WEEKS = 4
WEEK = dt.timedelta(days=7)
FEATURES = [
    *(f"{what}_{span}" for what in ("readings", "alerts") for span in ("week", "month", "ever")),
    "alert_share",
    "since_alert",
]
FORECAST = "machine_id string, forecast_date date, probability double, failed boolean"


def last_day(readings: DataFrame) -> dt.date | None:
    """The UTC day that holds the latest reading."""
    return readings.select(utc_date(F.max("timestamp"))).first()[0]


def weekly_counts(readings: DataFrame, end: dt.date) -> DataFrame:
    """Readings and alerts per machine and week before ``end``; week 0 is the last one.

    Readings without machine or time, and those from ``end`` on, are left out.
    """
    start = F.lit(dt.datetime.combine(end, dt.time(), dt.timezone.utc))
    ago = F.unix_micros(start) - F.unix_micros("timestamp") - 1
    week = F.call_function("div", ago, F.lit(int(WEEK.total_seconds()) * 1_000_000))
    return (
        readings.where(F.col("machine_id").isNotNull() & (F.col("timestamp") < start))
        .groupBy("machine_id", week.cast("int").alias("week"))
        .agg(F.count(F.lit(1)).alias("readings"), F.count_if(is_alert()).alias("alerts"))
    )


def examples(machines: DataFrame, weeks: DataFrame, oldest: int) -> DataFrame:
    """One row per machine and forecast date, ``week`` weeks before the last: the features as of that
    date, and whether the machine ``failed`` in the week that follows (null for week 0)."""
    grid = machines.select("machine_id", F.explode(F.sequence(F.lit(0), F.lit(oldest))).alias("week"))
    known = grid.join(weeks, ["machine_id", "week"], "left").na.fill(0, ["readings", "alerts"])
    past = Window.partitionBy("machine_id").orderBy(F.desc("week"))
    spans = {
        "week": past.rowsBetween(0, 0),
        "month": past.rowsBetween(-3, 0),
        "ever": past.rowsBetween(Window.unboundedPreceding, 0),
    }
    total = lambda what, span: F.sum(what).over(spans[span])
    alert = F.when(F.col("alerts") > 0, F.col("week"))
    gap = F.min(alert).over(spans["ever"]) - F.col("week")
    return known.select(
        "machine_id",
        "week",
        (F.lead("alerts").over(past) > 0).alias("failed"),
        *(
            F.log1p(total(what, span)).alias(f"{what}_{span}")
            for what in ("readings", "alerts") for span in spans
        ),
        (total("alerts", "ever") / (total("readings", "ever") + 10)).alias("alert_share"),
        F.coalesce(1 / (gap + 1), F.lit(0.0)).alias("since_alert"),
    )


def train(rows: DataFrame) -> PipelineModel:
    """Fit the forecast on rows of :func:`examples` with a known outcome."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(labelCol="label", featuresCol="features", regParam=0.001)
    data = assembler.transform(rows.withColumn("label", F.col("failed").cast("double")))
    return PipelineModel(stages=[assembler, model.fit(data.select("label", "features"))])


def forecasts(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """For every machine and forecast date, the probability that it raises an alert within seven days.

    Forecast dates are the day of the latest reading and 7, 14, 21 and 28 days before it. ``failed`` says
    whether the machine raised one, null for the latest date. Machines without readings get a forecast
    too. Only readings before the earliest forecast date are learnt from; with fewer than 100 of them
    this raises :class:`~orefleet.operators.classifier.TooFewReadings`.
    """
    end = last_day(readings)
    weeks = weekly_counts(readings, end or dt.date(1970, 1, 1))
    learnt, first = (
        weeks.where(F.col("week") >= TEST_WEEKS).agg(F.sum("readings"), F.max("week")).first()
    )
    if (learnt or 0) < MIN_ROWS:
        raise TooFewReadings(f"need at least {MIN_ROWS} readings before the test weeks")
    # The week before the first reading is the first date with an outcome.
    rows = examples(machines.select("machine_id"), weeks, first + 1)
    known = rows.where(F.col("week") > TEST_WEEKS)
    if known.isEmpty():
        return readings.sparkSession.createDataFrame([], FORECAST)
    scored = train(known).transform(rows.where(F.col("week") <= TEST_WEEKS))
    return scored.select(
        "machine_id",
        F.date_sub(F.lit(end), F.col("week") * 7).alias("forecast_date"),
        probability_of_one().alias("probability"),
        "failed",
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Per forecast date with known outcome: machines, the share that failed, the mean squared error
    of the forecast, and that of answering the share for every machine."""
    outcome = F.col("failed").cast("double")
    return (
        forecasts.where("failed IS NOT NULL")
        .groupBy("forecast_date")
        .agg(
            F.count(F.lit(1)).alias("machines"),
            F.avg(outcome).alias("failed_share"),
            F.avg((F.col("probability") - outcome) ** 2).alias("error"),
        )
        .withColumn("share_error", F.col("failed_share") * (1 - F.col("failed_share")))
    )
