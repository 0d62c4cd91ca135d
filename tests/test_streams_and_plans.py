"""Stream restarts keep results whole; scans push filters and prune columns."""

import datetime as dt
import re

import pytest

from pyspark.sql import functions as F

from packetlake import schemas
from packetlake.jobs import store
from packetlake.sources.stored import pick_version, stored_matches
from packetlake.streaming import ingest

T = dt.datetime


def _msg(offset, uid, money, when, event="sk_bill"):
    # Made-up ledger messages for this test.
    value = (f'{{"unique_id":"{uid}","app_code":"rbx","owner_code":"op1","event_code":" {event} ","id":1,'
             f'"user_id":"7","billt_id":8,"biz_id":null,"money":"{money}","intro":"x","create_time":"2024-01-01 00:00:00"}}')
    return ("sk_bill", 0, offset, when, uid, value)


def _land(spark, rows, folder, name):
    spark.createDataFrame(rows, schemas.ddl_of(schemas.MESSAGE_COLUMNS)).coalesce(1).write.parquet(f"{folder}/{name}")


def test_restart_resumes_from_saved_progress(spark, tmp_path):
    src = str(tmp_path / "landed")
    first = [_msg(0, "op1_1", "1.00", T(2024, 1, 1, 0)), _msg(1, "op1_2", "2.00", T(2024, 1, 1, 1))]
    second = [_msg(2, "op1_1", "3.00", T(2024, 1, 1, 2)), _msg(3, "op1_1", "4.00", T(2024, 1, 1, 3)),
              ("sk_bill", 0, 4, T(2024, 1, 1, 4), None, "not json")]
    paths = ingest.StreamPaths(str(tmp_path / "run"))

    def stream():
        return (spark.readStream.schema(schemas.struct_of(schemas.MESSAGE_COLUMNS))
                .option("maxFilesPerTrigger", 1).parquet(src))

    _land(spark, first, src, "part=1")
    ingest.ingest_ledger(stream(), paths)
    _land(spark, second, src, "part=2")
    ingest.ingest_ledger(stream(), paths)
    ingest.ingest_ledger(stream(), paths)
    table = ingest.ledger_table(paths).read(spark)
    got = {r["unique_id"]: r["money"] for r in table.collect()}
    assert {k: str(v) for k, v in got.items()} == {"op1_1": "4.00", "op1_2": "2.00"}
    assert {r["event_code"] for r in table.collect()} == {"sk_bill"}
    assert spark.read.parquet(paths.rejects).count() == 1
    batches = spark.read.parquet(paths.table("ledger")).select("batch").distinct().count()
    assert batches == 2


def test_scan_pushes_filters_and_prunes_columns(spark, sf001):
    plan = store.scan_time_range(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "app_code" in plan and "create_time" in plan
    pruned = store.scan_time_range(spark, sf001).select("unique_id")
    text = pruned._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<unique_id:string,app_code:string,create_time:timestamp>" in text


def test_version_pick_keeps_one_row_under_a_hot_key(spark):
    rows = [("hot", i % 5, i) for i in range(2000)] + [("cold", 1, 1)]
    df = spark.createDataFrame(rows, "k string, v int, w int")
    got = {r["k"]: (r["v"], r["w"]) for r in pick_version(df, "k", ["v"], latest=True).collect()}
    assert got == {"hot": (4, 1999), "cold": (1, 1)}
    assert pick_version(df, "k", ["v"], latest=False).where(F.col("k") == "hot").collect()[0]["w"] == 0


def test_batch_metrics_cover_every_ledger_message(spark, sf001):
    from packetlake.jobs import streams
    metrics = streams.stream_batch_metrics(spark, sf001).collect()
    messages = spark.read.parquet(f"{sf001}/messages.parquet").where(F.col("topic") == "sk_bill")
    assert sum(r["row_count"] for r in metrics) == messages.count()
    bounds = {(r["topic"], r["partition"]): (r["start_offset"], r["end_offset"]) for r in metrics}
    for r in messages.groupBy("topic", "partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).collect():
        assert bounds[(r["topic"], r["partition"])] == (r["lo"], r["hi"])
    assert all(r["duration_ms"] >= 0 and r["batch_id"] >= 0 for r in metrics)


@pytest.mark.parametrize("name", ["daily_report", "game_stats", "geo_enrich", "jdbc_window_extract",
                                  "grab_details", "rank_recharges", "registration_geo"])
def test_plans_have_no_pairwise_joins_or_row_expansion(spark, sf001, name):
    from packetlake.jobs import extraction, report, store
    fn = next(getattr(m, name) for m in (report, store, extraction) if hasattr(m, name))
    plan = fn(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for node in ("BroadcastNestedLoopJoin", "CartesianProduct", "Expand "):
        assert node not in plan, (name, node)


def test_stream_over_an_empty_folder_gives_typed_empty_table(spark, tmp_path):
    from packetlake.jobs import streams
    src = tmp_path / "landed"
    src.mkdir()
    df = streams.stream_ingest(spark, str(src))
    assert df.count() == 0 and df.columns == ingest.LEDGER_NAMES


def test_batch_metrics_read_a_table_of_several_files(spark, tmp_path):
    from packetlake.jobs import streams
    rows = [_msg(i, f"op1_{i}", "1.00", T(2024, 1, 1, i)) for i in range(4)]
    for part in (rows[:2], rows[2:]):
        spark.createDataFrame(part, schemas.ddl_of(schemas.MESSAGE_COLUMNS)).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landed/messages.parquet")
    (found,) = streams.stream_batch_metrics(spark, f"{tmp_path}/landed").collect()
    assert (found.start_offset, found.end_offset, found.row_count) == (0, 3, 4)
    (tmp_path / "none").mkdir()
    none = streams.stream_batch_metrics(spark, f"{tmp_path}/none")
    assert none.count() == 0 and none.columns == [name for name, _ in ingest.METRICS]


def test_dedupe_reads_a_table_of_several_files(spark, tmp_path):
    from packetlake.jobs import streams
    rows = [_msg(i, key, "1.00", T(2024, 1, 1, i)) for i, key in enumerate(["op1_1", "op1_1", "op1_2"])]
    spark.createDataFrame(rows, schemas.ddl_of(schemas.MESSAGE_COLUMNS)).repartition(2).write.parquet(f"{tmp_path}/landed/messages.parquet")
    assert sorted(r.offset for r in streams.stream_dedupe(spark, f"{tmp_path}/landed").collect()) == [0, 2]
    (tmp_path / "none").mkdir()
    none = streams.stream_dedupe(spark, f"{tmp_path}/none")
    assert none.count() == 0 and none.columns == ingest.DEDUPE_OUTPUT


def test_replay_without_messages_gives_typed_empty_table(spark, sf0001, tmp_path):
    from packetlake.jobs import streams
    spark.read.parquet(f"{sf0001}/ledger.parquet").write.parquet(f"{tmp_path}/ledger.parquet")
    none = streams.stream_replay(spark, str(tmp_path))
    assert none.count() == 0 and none.columns == ingest.LEDGER_NAMES


def test_stored_matches_probe_the_store_with_a_broadcast(spark):
    stored_keys = spark.createDataFrame([(f"op1_{i}",) for i in range(1000)], "unique_id string")
    keys = spark.createDataFrame([("op1_5",), ("op1_5000",), (None,)], "unique_id string")
    hits = stored_matches(stored_keys, keys)
    assert [r[0] for r in hits.collect()] == ["op1_5"]
    assert "BroadcastHashJoin" in hits._jdf.queryExecution().executedPlan().toString()


def test_short_range_shuffles_only_its_keys(spark, sf001):
    from packetlake.jobs import report
    settings = {"spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    entries = report.read_ledger(spark, sf001, "2024-06-10", "2024-06-12")  # a job applies its own settings, so those below come after
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        plan = entries._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert "might_contain" in plan


def test_manual_adjustments_leave_the_history_unshuffled(spark, sf001):
    from packetlake.jobs import report
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    try:
        spark.conf.set(name, "20000")  # less than the ledger, more than the keys of its adjustments
        plan = report.manual_adjustments(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(name, before)
    assert re.search(r"BroadcastHashJoin \[unique_id#\d+\], \[unique_id#\d+\], LeftSemi", plan)


def test_manual_adjustments_follow_the_first_landed_type(spark, sf0001, tmp_path):
    from packetlake.jobs import report
    members = spark.read.parquet(f"{sf0001}/members.parquet").where("user_id >= 0 AND owner_code != ''")
    members.write.parquet(f"{tmp_path}/members.parquet")
    user = members.select("app_code", "owner_code", "user_id").first().asDict()
    # Made-up entries: key, type, money and landing day.
    rows = [("a", 7, 5, 1), ("a", 8, 5, 2), ("b", 8, 70, 1), ("b", 7, 70, 2), ("c", 7, -3, 1), ("c", 7, -3, 1), ("d", 8, 900, 1), ("e", 7, None, 1), ("f", None, 40, 1)]
    made = spark.createDataFrame(rows, "unique_id string, billt_id int, money int, day int")
    made = made.withColumns({name: F.lit(value) for name, value in user.items()} | {"landed_at": F.make_timestamp(F.lit(2024), F.lit(7), "day", *[F.lit(0)] * 3), "create_time": F.lit(T(2024, 6, 5))})
    stored = spark.read.parquet(f"{sf0001}/ledger.parquet").limit(0)
    made.select([(F.col(c) if c in made.columns else F.lit(None)).cast(kind).alias(c) for c, kind in stored.dtypes]).write.parquet(f"{tmp_path}/ledger.parquet")
    (day,) = report.manual_adjustments(spark, str(tmp_path)).collect()
    assert (day.increase_member_money_out + day.increase_in_money, day.reduce_member_money_In + day.reduce_in_money) == (5, 3)


def test_extraction_carries_on_in_its_folder(spark, sf0001, tmp_path):
    from datetime import timedelta

    from pyspark.sql import functions as F

    from packetlake.jobs import extraction
    from packetlake.sources import extract
    end = spark.read.parquet(f"{sf0001}/extract_log.parquet").agg(F.max("condition_etime")).first()[0]
    extraction.scheduled_extraction(spark, sf0001, minutes=(10,), folder=str(tmp_path / "x"))
    once = end + timedelta(minutes=10, seconds=-2)
    again = extraction.scheduled_extraction(spark, sf0001, minutes=(60,), folder=str(tmp_path / "x"))
    later = again.where(F.col("condition_etime") > F.lit(once))
    assert later.agg(F.min("condition_stime")).first()[0] == once - timedelta(seconds=360)
    assert {row.last_etime for row in extract.latest_watermark(again).collect()} == {once + timedelta(minutes=60, seconds=-2)}
    assert again.where("status != 1").count() == 0


def test_runs_of_one_call_read_each_table_once(spark, sf0001, tmp_path, monkeypatch):
    from packetlake.jobs import extraction
    reads, found = [], extraction.stored.with_version_in
    monkeypatch.setattr(extraction.stored, "with_version_in", lambda landed, near: reads.append(landed) or found(landed, near))
    together = extraction.scheduled_extraction(spark, sf0001, folder=str(tmp_path / "together"))
    assert 0 < len(reads) <= len(extraction.FACTS | extraction.STATES)
    assert together.where("status != 1").count() == 0 and together.agg(F.sum("data_count")).first()[0] > 0


def test_shared_rows_reach_back_for_an_earlier_slice(spark):
    from packetlake.jobs.extraction import SharedRows
    landed = spark.sql("SELECT id AS unique_id, timestamp_seconds(at) AS create_time, timestamp_seconds(landing) AS landed_at "
                       "FROM VALUES ('a', 10, 1), ('a', 900, 2), ('b', 500, 1), ('b', 500, 1), ('c', 700, 1), (NULL, 500, 1) t(id, at, landing)")
    shared = SharedRows(until=800)
    keys = lambda first, last: sorted(r.unique_id for r in shared.rows("ledger", landed, "create_time", ["landed_at"], False, first, last).collect())
    assert keys(400, 600) == ["b", "c"]
    assert keys(650, 800) == ["b", "c"]
    assert keys(5, 20) == ["a", "b", "c"]
    assert keys(None, None) == []
