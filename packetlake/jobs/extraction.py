"""Extraction jobs: incremental loads, backfills, retries and sliced reads, all logged.

The stored ledger stands in for the source database: a slice's rows are the
stored entries (first landed version per key) of the feed's tenant whose
time falls in the slice.  Loaded rows go to a keyed target table (insert if
absent, so a slice read twice loads each entry once) and every slice to an
extraction log, both below the session's shared folder.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packetlake import codes
from packetlake.jobs.common import Tables
from packetlake.session import materialize, run_folder
from packetlake.sources import extract, sinks, stored
from packetlake.sources.tables import as_timestamp, in_time_range

TENANT = ["app_code", "owner_code"]
LEDGER_OUT = ["unique_id", "app_code", "owner_code", "event_code", "id", "user_id", "billt_id", "biz_id",
              "create_by", "money", "money_before", "money_after", "intro", "create_time"]


def _latest_log_time(log: DataFrame, plus_seconds: int = 0):
    """Greatest slice end in the log plus an offset, as a timestamp literal.

    The value travels as epoch seconds, so no local time zone is involved.
    """
    seconds = log.agg(F.max(F.unix_seconds("condition_etime"))).first()[0]
    return F.timestamp_seconds(F.lit(seconds + plus_seconds))


def _load_slices(spark: SparkSession, name: str, slices: DataFrame, rows: DataFrame, step: int, remark, now,
                 log_started: bool = True) -> DataFrame:
    """Logs slices as started, loads their rows into the target, logs them done with counts."""
    folder = run_folder(spark, name)
    log_path, target = f"{folder}/extract_log", sinks.KeyedTable(f"{folder}/target", "unique_id",
                                                                  ["landed_at", "money"], keep="first")
    if log_started:
        extract.log_rows(slices, extract.STATUS_STARTED, remark, now).write.mode("append").parquet(log_path)
    paired = extract.rows_in_slices(rows, slices, step, TENANT)
    try:
        target.write_batch(paired.select(*rows.columns).distinct(), 0)
    except Exception:
        extract.log_rows(slices, extract.STATUS_WRITE_FAILED, remark, now).write.mode("append").parquet(log_path)
        raise
    counted = extract.count_slices(slices, paired, TENANT)
    extract.log_rows(counted, extract.STATUS_DONE, remark, now).write.mode("append").parquet(log_path)
    done = spark.read.parquet(log_path).where(F.col("status") == extract.STATUS_DONE)
    return done


def latest_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Per extraction feed, the end of its latest successful slice."""
    return extract.latest_watermark(Tables(spark, root).extract_log)


def feed_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per extraction feed: last success, failures to retry, exhausted failures, rows loaded."""
    return extract.feed_freshness(Tables(spark, root).extract_log)


def extraction_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per extraction feed, the time ranges that no successful slice ever loaded."""
    return extract.extraction_gaps(Tables(spark, root).extract_log)


def jdbc_window_extract(spark: SparkSession, root: str, start="2024-06-01 00:00:00", end="2024-06-02 00:00:00",
                        step: int = 600) -> DataFrame:
    """The stored ledger read in consecutive time slices, each row with its slice bounds."""
    return extract.jdbc_window_extract(Tables(spark, root).ledger, start, end, step)


def incremental_extract(spark: SparkSession, root: str, now=None, step: int = 3600) -> DataFrame:
    """Loads each ledger feed from its last successful slice up to ``now`` in logged slices."""
    t = Tables(spark, root)
    log = t.extract_log
    if now is None:
        now = _latest_log_time(log, 6 * 3600)
    feeds = extract.latest_watermark(log).where(F.col("event_code") == codes.EVENT_LEDGER)
    slices = extract.incremental_slices(feeds, now, step)
    rows = stored.stored_ledger(t.ledger)
    done = _load_slices(spark, "incremental_extract", slices, rows, step, None, now)
    return done.select(*extract.FEED, "condition_stime", "condition_etime", "data_count", "status")


def backfill_extract(spark: SparkSession, root: str, app_code: str = codes.DEFAULT_APP_CODE,
                     owner_code: str = "gd01", start="2024-06-10", end="2024-06-11", step: int = 3600,
                     data_source: str | None = None, now=None) -> DataFrame:
    """Reloads ``[start, end)`` of one ledger feed in fixed slices, ignoring recorded progress."""
    t = Tables(spark, root)
    log = t.extract_log
    if now is None:
        now = _latest_log_time(log)
    known = (log.where((F.col("app_code") == app_code) & (F.col("owner_code") == owner_code)
                       & (F.col("event_code") == codes.EVENT_LEDGER))
             .groupBy(*TENANT).agg(F.min("data_source").alias("known_source")))
    feed = (spark.range(1).select(F.lit(app_code).alias("app_code"), F.lit(owner_code).alias("owner_code"))
            .join(known, TENANT, "left")
            .select(*TENANT, F.lit(codes.EVENT_LEDGER).alias("event_code"),
                    F.coalesce(F.lit(data_source), F.col("known_source"), F.lit("")).alias("data_source")))
    slices = extract.fixed_slices(feed, as_timestamp(start), as_timestamp(end), step)
    rows = stored.stored_ledger(t.ledger).where(
        (F.col("app_code") == app_code) & (F.col("owner_code") == owner_code))
    done = _load_slices(spark, "backfill_extract", slices, rows, step, "renew", now, log_started=False)
    return done.select(*extract.FEED, "condition_stime", "condition_etime", "data_count", "remark", "status")


# The landed table of each extracted event code: facts keep their first landed version, states their latest.
FACTS = {codes.EVENT_LEDGER: "ledger", codes.EVENT_PACKETS: "packets", codes.EVENT_GRABS: "grabs"}
STATES = {codes.EVENT_USERS: "members", codes.EVENT_CASH_DRAWS: "cash_draws", codes.EVENT_RECHARGE_ORDERS: "recharge_orders"}


def _rows_of_slices(slices: DataFrame, rows: DataFrame, time_col: str) -> DataFrame:
    """Rows with the ``slice`` that holds them, joined on tenant and hour so that a tenant's rows don't meet all its slices."""
    hour = lambda time: F.floor(F.unix_seconds(time) / 3600)
    hours = slices.withColumn("_hour", F.explode(F.sequence(hour("condition_stime"), hour("condition_etime"))))
    hours = hours.select(F.col("id").alias("slice"), *TENANT, "condition_stime", "condition_etime", "_hour")
    held = rows.withColumn("_hour", hour(time_col)).join(hours, [*TENANT, "_hour"])
    inside = (F.col(time_col) >= F.col("condition_stime")) & (F.col(time_col) < F.col("condition_etime"))
    return held.where(inside).select("slice", *rows.columns)


def _stored_rows(landed: DataFrame, time_col: str, order: list[str], latest: bool, first: int | None, last: int | None) -> DataFrame:
    """The stored version of each key that has any version between the epoch seconds ``first`` and ``last``."""
    near = in_time_range(time_col, *(F.timestamp_seconds(F.lit(second)) for second in (first, last)))
    return stored.pick_version(stored.with_version_in(landed, near), "unique_id", order, latest)


@dataclass
class SharedRows:
    """Stored rows of the landed tables, shared by extraction runs up to the epoch second ``until``.

    A table is read when a run first has slices of it, from the earliest of them to ``until``.
    Later runs use these rows; only slices outside that time make them read the table again.
    """
    until: int
    kept: dict[str, tuple[int, int, DataFrame]] = field(default_factory=dict)

    def rows(self, table: str, landed: DataFrame, time_col: str, order: list[str], latest: bool, first: int | None, last: int | None) -> DataFrame:
        if first is None or last is None:
            return landed.limit(0)
        if table not in self.kept or first < self.kept[table][0] or last > self.kept[table][1]:
            end = max(last, self.until)
            self.kept[table] = first, end, materialize(_stored_rows(landed, time_col, order, latest, first, end), f"stored_{table}")
        return self.kept[table][2]


def reload_slices(spark: SparkSession, root: str, due: DataFrame, folder: str, targets: str, batch: int = 0,
                  shared: SharedRows | None = None) -> DataFrame:
    """(id, data_count) of the slices in ``due`` whose rows were written to the target of their event code.

    Each event code has a keyed table below ``targets``, which gets the rows as ``batch``.
    Slices of a table that can't be read or written are missing from the result.
    ``shared`` keeps what is read for the runs that follow.
    """
    t, counts = Tables(spark, root), due.select("id", F.lit(0).cast("bigint").alias("data_count")).limit(0)
    spans = due.groupBy("event_code").agg(F.unix_seconds(F.min("condition_stime")), F.unix_seconds(F.max("condition_etime"))).collect()
    for event, first, last in spans:
        fact, table = event in FACTS, {**FACTS, **STATES}.get(event)
        order, time_col = (["landed_at", "money"], "create_time") if fact else (["last_update_time", "landed_at"], "last_update_time")
        if table is None:
            continue
        slices = due.where(F.col("event_code") == event)
        try:
            wanted = getattr(t, table), time_col, order, not fact, first, last
            rows = shared.rows(table, *wanted) if shared else _stored_rows(*wanted)
            _rows_of_slices(slices, rows, time_col).write.parquet(f"{folder}/loaded/{table}")
            found = spark.read.parquet(f"{folder}/loaded/{table}")
            target = sinks.KeyedTable(f"{targets}/{table}", "unique_id", order, "first" if fact else "last")
            target.write_batch(found.drop("slice").distinct(), batch)
        except PySparkException:
            continue
        n = found.groupBy(F.col("slice").alias("id")).agg(F.count("*").alias("data_count"))
        counts = counts.unionByName(slices.select("id").join(n, "id", "left").select("id", F.coalesce("data_count", F.lit(0)).alias("data_count")))
    return counts


def run_extraction(spark: SparkSession, root: str, log: sinks.KeyedTable, folder: str, now, step: int = 3600,
                   shared: SharedRows | None = None) -> None:
    """One scheduled run: every feed from its last successful slice to ``now``, and the failed slices that are due.

    New slices are logged as started before they are read.  A slice that could not be loaded is
    logged as failed if it is new and keeps its status otherwise; its attempt counts.
    """
    known = log.read(spark)
    batch = log.log(spark).agg(F.max("batch")).first()[0] + 1
    new = extract.log_rows(extract.incremental_slices(extract.latest_watermark(known), now, step), extract.STATUS_STARTED, None, now)
    log.write_batch(new.select(known.columns), batch)
    started = log.log(spark).where(F.col("batch") == batch).select("id", F.lit(0).alias("retry")).distinct()
    attempts = started.unionByName(extract.due_retries(known, now).select("id", "retry"))
    todo = materialize(log.read(spark).drop("retry", "data_count").join(attempts, "id"), "extraction_slices")
    loaded = reload_slices(spark, root, todo, f"{folder}/run={batch}", f"{folder}/target", batch, shared)
    status = (F.when(F.col("data_count").isNotNull(), extract.STATUS_DONE).when(F.col("retry") == 0, extract.STATUS_WRITE_FAILED)
              .otherwise(F.col("status")).cast("int"))
    ended = todo.join(loaded, "id", "left").withColumns({"status": status, "update_time": as_timestamp(now)})
    log.write_batch(ended.select(known.columns), batch + 1)


def scheduled_extraction(spark: SparkSession, root: str, minutes: tuple[int, ...] = (10, 180, 360), step: int = 3600,
                         folder: str | None = None) -> DataFrame:
    """Extraction runs so many ``minutes`` after the newest logged slice, each on the log that the run before left.

    The log and the target tables lie in ``folder``; a later call with the same folder carries
    on from there.  Returns every slice added or retried by the runs, in its last state.
    """
    folder = folder or run_folder(spark, "scheduled_extraction")
    log = sinks.KeyedTable(f"{folder}/extract_log", "id", [])
    if log.log(spark) is None:
        log.write_batch(extract.current_slices(Tables(spark, root).extract_log), 0)
    newest = log.read(spark).agg(F.max(F.unix_seconds("condition_etime"))).first()[0]
    times = [newest + 60 * after for after in minutes]
    shared = SharedRows(until=max(times, default=newest))
    for now in times:
        run_extraction(spark, root, log, folder, F.timestamp_seconds(F.lit(now)), step, shared)
    touched = log.log(spark).where("batch > 0").select("id")
    return log.read(spark).join(touched, "id", "left_semi").select(
        *extract.FEED, "condition_stime", "condition_etime", "data_count", "status", "retry")


def retry_failed_windows_reload(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Due slices after their reload: rows loaded from the table of their event code, status and attempts.

    The log gets a new row per slice: finished with its count, or, if its rows could not be
    loaded, with the old status.  The attempt counts either way.
    """
    log = Tables(spark, root).extract_log
    now = _latest_log_time(log, 10 * 60) if now is None else now
    folder = run_folder(spark, "retry_failed_windows")
    due = extract.due_retries(log, now)
    loaded = reload_slices(spark, root, due, folder, f"{folder}/target")
    updated = (extract.current_slices(log).drop("retry", "data_count").join(due.select("id", "retry"), "id").join(loaded, "id", "left")
               .withColumn("status", F.when(F.col("data_count").isNotNull(), extract.STATUS_DONE).otherwise(F.col("status")).cast("int"))
               .withColumn("update_time", as_timestamp(now)))
    updated.select(*log.columns).write.mode("append").parquet(f"{folder}/extract_log")
    return spark.read.parquet(f"{folder}/extract_log").select(
        "id", *extract.FEED, "condition_stime", "condition_etime", "data_count", "status", "retry")


def retry_failed_windows(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Reloads failed or unfinished slices that are due, and logs the attempt with retry + 1."""
    return retry_failed_windows_reload(spark, root, now).drop("data_count", "status")


def extract_with_overlap(spark: SparkSession, root: str, start="2024-06-01", end="2024-06-02",
                         step: int = 3600, overlap: int = codes.LATENESS_SECONDS) -> DataFrame:
    """Stored entries of ``[start, end)`` with the start of the first overlapping poll that read them."""
    rows = stored.stored_ledger(Tables(spark, root).ledger).select(*LEDGER_OUT)
    return extract.overlap_first_slice(rows, as_timestamp(start), as_timestamp(end), step, overlap)
