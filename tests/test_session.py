"""Work folders live under the session's checkpoint root and are fresh for every run."""

from __future__ import annotations

from orefleet.session import checkpoint_root, fresh_folder


def test_fresh_folders_sit_under_the_checkpoint_root(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == root.rstrip("/")
    a, b = fresh_folder(spark, "job"), fresh_folder(spark, "job")
    assert a != b
    assert a.startswith(root.rstrip("/") + "/job-") and b.startswith(root.rstrip("/") + "/job-")


def test_session_defaults(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
