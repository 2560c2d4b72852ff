"""Streaming sources: folders of Parquet files read as unbounded tables.

Production feeds land files into a folder (one file per delivery or per upstream batch); the file
source picks them up in modification-time order, a bounded amount per trigger, and records what it
has read in the query checkpoint so a restart resumes exactly after the last committed batch.
:func:`land_in_order` replays a stored table into such a folder, for backfills and for rebuilding
streaming results from history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orefleet import schemas
from orefleet.sources.tables import _fs_and_path


def land_in_order(df: DataFrame, folder: str, order_by: str, files: int) -> str:
    """Write ``df`` into ``folder`` as ``files`` Parquet files holding consecutive ranges of
    ``order_by``, stamped with increasing modification times so a file stream source reads them
    in that order. One range-partitioned write; returns the folder."""
    df.repartitionByRange(files, order_by).sortWithinPartitions(order_by).write.mode(
        "errorifexists"
    ).parquet(folder)
    spark = df.sparkSession
    fs, root = _fs_and_path(spark, folder)
    parts = sorted(
        str(s.getPath().getName())
        for s in fs.listStatus(root)
        if str(s.getPath().getName()).startswith("part-")
    )
    jvm = spark.sparkContext._jvm
    base = 1_000_000_000_000
    for i, name in enumerate(parts):
        fs.setTimes(jvm.org.apache.hadoop.fs.Path(root, name), base + i * 1000, -1)
    return folder


#: Bytes of new files that a micro-batch takes, whatever has piled up (at least one file).
BATCH_BYTES = 1 << 30


def read_stream(
    spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming frame over the Parquet files of ``folder``, with the table's declared schema.

    A micro-batch takes new files of about ``BATCH_BYTES`` together, or ``max_files_per_trigger`` of them
    where that is given (backpressure).
    """
    reader = spark.readStream.schema(schemas.TABLES[table])
    if max_files_per_trigger is None:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    else:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_readings_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    return read_stream(spark, folder, "sensor_data", max_files_per_trigger)


def read_message_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw telemetry messages (msg_offset, received_at, value) as a stream."""
    return read_stream(spark, folder, "telemetry_messages", max_files_per_trigger)
