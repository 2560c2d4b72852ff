"""Spark session settings and the shared work folder of a run."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every fleet job relies on: UTC wall clock (readings carry UTC instants), adaptive
# execution for runtime join selection, partition coalescing and skew splitting (one machine can
# hold a large share of all readings), and no web UI.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "orefleet",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the fleet defaults, plus any extra settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint directory). Only a
    local-mode session without one gets a fresh private folder, since a local run has no shared
    storage to name; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="orefleet-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
