"""Reading the text tables and keeping intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orefleet.session import fresh_folder


def read(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint storage and read it back.

    This cuts the lineage: a lost executor costs no more than the tasks it was running, and
    results used several times are computed once.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def set_apart(docs: DataFrame, *used: str) -> tuple[DataFrame, dict[str, str]]:
    """Rename all columns but the ``used`` ones, so that no helper column can clash with them.

    The second result renames them back.
    """
    new = {c: f"_own{i}" for i, c in enumerate(docs.columns) if c not in used}
    return docs.withColumnsRenamed(new), {name: c for c, name in new.items()}
