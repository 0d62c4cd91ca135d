"""Where jobs write their intermediates."""

from types import SimpleNamespace

import pytest

from packetlake.session import configure, shared_root
from packetlake.sources.stored import with_version_in
from packetlake.sources.tables import in_time_range


def session(master, checkpoint=None, warehouse="file:/home/me/spark-warehouse"):
    """A stand-in for a session on a cluster, which a test can't start."""
    named = {"spark.checkpoint.dir": checkpoint, "spark.sql.warehouse.dir": warehouse}
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda name, other: named[name] or other))


def test_a_cluster_needs_a_folder_that_somebody_named():
    assert shared_root(session("local[4]")) == "file:/home/me/spark-warehouse"
    assert shared_root(session("yarn", checkpoint="hdfs://x/work/")) == "hdfs://x/work"
    assert shared_root(session("yarn", warehouse="file:/mnt/shared")) == "file:/mnt/shared"
    assert shared_root(session("yarn", warehouse="hdfs://x/warehouse")) == "hdfs://x/warehouse"
    with pytest.raises(RuntimeError):
        shared_root(session("spark://host:7077"))


def test_large_history_shuffles_only_the_keys_of_a_range(spark, tmp_path):
    configure(spark)
    spark.range(2_500_000).selectExpr("uuid() AS unique_id", "timestamp_seconds(id) AS create_time").write.parquet(f"{tmp_path}/facts")
    facts = spark.read.parquet(f"{tmp_path}/facts")
    found = with_version_in(facts, in_time_range("create_time", "1970-01-02", "1970-01-03"))
    assert "might_contain" in found._jdf.queryExecution().executedPlan().toString()
