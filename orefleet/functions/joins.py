"""Join and layout helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def lookup(left: DataFrame, right: DataFrame, on, how: str = "left") -> DataFrame:
    """Join a fact frame to a lookup table.

    No side is marked for broadcast: Spark sends a table to all executors if its measured size is
    below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles both sides otherwise.
    """
    return left.join(right, on=on, how=how)


def spread(df: DataFrame) -> DataFrame:
    """Spread a frame over all task slots before CPU-heavy per-row work, when its input is too
    coarse to do so by itself.

    A scan yields at least one task per Parquet row group, so at scale a table already has many
    more partitions than the cluster has cores and this returns ``df`` unchanged (no shuffle). A
    small table stored as one large row group would otherwise be parsed or scored by a single
    task; it is redistributed round-robin over the default parallelism instead.
    """
    if df.isStreaming:
        return df
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots)
