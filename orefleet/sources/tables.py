"""Reading and writing fleet tables as Parquet.

A location is a folder holding one ``<name>.parquet`` file or folder per table. Reads always use the
declared schema, so column pruning and filters reach the Parquet scan, and a missing column or a
changed type fails at once instead of being inferred.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from orefleet import schemas


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, hpath = _fs_and_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def write_new_text(spark: SparkSession, path: str, content: str) -> None:
    """Create a small text file; fails if it exists already."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(content, "utf-8"))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Content of a small text file."""
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def size(spark: SparkSession, path: str) -> int:
    """Bytes of a file, or of all files below a folder."""
    fs, hpath = _fs_and_path(spark, path)
    return fs.getContentSummary(hpath).getLength()


def age(spark: SparkSession, path: str) -> float:
    """Seconds since a file was last written, by this machine's clock."""
    fs, hpath = _fs_and_path(spark, path)
    return time.time() - fs.getFileStatus(hpath).getModificationTime() / 1000


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Scan a whole table with its declared schema.

    Raises ``FileNotFoundError`` when a table, such as a result table that no job has written yet,
    does not exist at the location.
    """
    path = table_path(location, name)
    if not path_exists(spark, path):
        raise FileNotFoundError(f"table {name!r} has not been generated at {location}")
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_tables(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, location, n) for n in names]


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], schemas.TABLES[name])


def write_snapshot(df: DataFrame, location: str, name: str) -> None:
    """Replace a table with the rows of ``df`` (an empty frame still writes an empty table)."""
    df.write.mode("overwrite").parquet(table_path(location, name))
