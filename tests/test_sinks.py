"""Writers and optional readers: bounded date-partitioned files, typed empty tables, keyed writes."""

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from packetlake import schemas
from packetlake.sources import sinks, tables


def test_partitioned_files_are_bounded_and_hold_one_day(spark, sf001, tmp_path):
    ledger = spark.read.parquet(f"{sf001}/ledger.parquet")
    out = str(tmp_path / "ledger_by_day")
    sinks.write_partitioned(ledger, out, "create_time", max_rows=500)
    files = glob.glob(f"{out}/dt=*/*.parquet")
    assert files
    for f in files:
        assert pq.ParquetFile(f).metadata.num_rows <= 500
        assert os.path.basename(os.path.dirname(f)).startswith("dt=")
    back = spark.read.parquet(out)
    assert back.count() == ledger.count()
    assert back.where(F.to_date("create_time") != F.col("dt")).count() == 0
    day = back.where(F.col("dt") == "2024-06-02")
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "dt" in plan


def test_missing_table_reads_as_typed_empty(spark, tmp_path):
    cols = schemas.LEDGER_COLUMNS + schemas.LANDED
    df = tables.scan_or_empty(spark, str(tmp_path / "not_there"), cols)
    assert df.count() == 0
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == cols


def test_keyed_upsert_is_idempotent(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("b", 1, "z")], "k string, v int, p string")
    path = str(tmp_path / "keyed")
    once = sorted(sinks.upsert_by_key(spark, rows, path, "k", ["v"], batch_id=0).collect())
    twice = sorted(sinks.upsert_by_key(spark, rows, path, "k", ["v"], batch_id=0).collect())
    assert once == twice == [("a", 2, "y"), ("b", 1, "z")]
    later = sinks.upsert_by_key(spark, rows.where("k = 'b'").withColumn("v", F.lit(5)), path, "k", ["v"], batch_id=1)
    assert sorted(later.collect()) == [("a", 2, "y"), ("b", 5, "z")]


def test_compaction_keeps_current_rows(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1), ("a", 3), ("b", 2)], "k string, v int")
    table = sinks.KeyedTable(str(tmp_path / "t"), "k", ["v"])
    table.write_batch(rows, 0)
    table.write_batch(rows.withColumn("v", F.col("v") + 10).where("k = 'b'"), 1)
    compacted = sinks.compact_to(spark, table, str(tmp_path / "t2"))
    assert sorted(compacted.read(spark).collect()) == sorted(table.read(spark).collect()) == [("a", 3), ("b", 12)]
    assert spark.read.parquet(compacted.path).select("batch").distinct().count() == 1
