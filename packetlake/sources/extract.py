"""Extraction from a source database in time slices, with an extraction log.

A feed is (app_code, owner_code, event_code, data_source).  Each slice is one
parallel read: against a database, one JDBC partition per slice predicate;
against a stored table, slices are assigned by arithmetic on the row's time,
so assigning rows to slices is a projection and counting them one
aggregation, never a range join.  Every slice is logged with its row count
and status (0 started, 1 done, -2 query failed, -3 write failed).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from packetlake import codes
from packetlake.sources.stored import pick_version
from packetlake.sources.tables import as_timestamp

FEED = ["app_code", "owner_code", "event_code", "data_source"]
STATUS_STARTED, STATUS_DONE, STATUS_QUERY_FAILED, STATUS_WRITE_FAILED = 0, 1, -2, -3
MAX_RETRIES = 3
RETRY_MIN_AGE_MINUTES = 3
RETRY_MAX_AGE_MINUTES = 120


def _seconds(ts: Column) -> Column:
    return F.unix_seconds(ts)


def _from_seconds(s: Column) -> Column:
    return F.timestamp_seconds(s)


def slice_index(t: Column, origin: Column, step: int) -> Column:
    """Index of the slice ``[origin + k*step, origin + (k+1)*step)`` that holds ``t``."""
    return F.floor((_seconds(t) - _seconds(origin)) / F.lit(step)).cast("bigint")


def jdbc_window_extract(source: DataFrame, start, end, step: int = 600, time_col: str = "create_time") -> DataFrame:
    """Source rows of ``[start, end)`` with the bounds of their slice.

    The range is first clamped to the source's least and greatest time (the
    end to one second past the greatest), as a source query for its bounds
    would; the two bounds come back as epoch seconds and become a filter that
    reaches the scan.  Slices start at the clamped start and are cut at the
    clamped end.
    """
    lo, hi = source.agg(F.min(F.unix_seconds(time_col)), F.max(F.unix_seconds(time_col))).first()
    if lo is None:
        return source.limit(0).select(F.lit(None).cast("timestamp").alias("slice_start"),
                                      F.lit(None).cast("timestamp").alias("slice_end"),
                                      *[c for c in source.columns if c != "landed_at"])
    s = F.greatest(as_timestamp(start), F.timestamp_seconds(F.lit(lo)))
    e = F.least(as_timestamp(end), F.timestamp_seconds(F.lit(hi + 1)))
    rows = source.where((F.col(time_col) >= s) & (F.col(time_col) < e))
    k = slice_index(F.col(time_col), s, step)
    slice_start = _from_seconds(_seconds(s) + k * step)
    slice_end = F.least(_from_seconds(_seconds(s) + (k + 1) * step), e)
    cols = [c for c in source.columns if c != "landed_at"]
    return rows.select(slice_start.alias("slice_start"), slice_end.alias("slice_end"), *cols)


def jdbc_slice_predicates(time_col: str, start: datetime, end: datetime, step: int) -> list[str]:
    """One WHERE predicate per slice, for ``spark.read.jdbc(..., predicates=...)``.

    Each predicate becomes one partition of the read.  The list length is
    ``(end - start) / step``, a bounded schedule, not data.
    """
    preds = []
    t = start
    while t < end:
        u = min(t + timedelta(seconds=step), end)
        preds.append(f"{time_col} >= '{t:%Y-%m-%d %H:%M:%S}' AND {time_col} < '{u:%Y-%m-%d %H:%M:%S}'")
        t = u
    return preds


def read_jdbc_slices(spark: SparkSession, url: str, table: str, time_col: str, start: datetime, end: datetime,
                     step: int, properties: dict | None = None) -> DataFrame:
    """A source table read in consecutive time slices, one JDBC partition per slice."""
    return spark.read.jdbc(url, table, predicates=jdbc_slice_predicates(time_col, start, end, step),
                           properties=properties or {})


def latest_watermark(log: DataFrame) -> DataFrame:
    """Per feed, the end of its latest successful slice, where the next load resumes."""
    return (log.where(F.col("status") == STATUS_DONE).groupBy(*FEED)
            .agg(F.max("condition_etime").alias("last_etime")))


def feed_freshness(log: DataFrame) -> DataFrame:
    """Per feed: last success, open failures still to retry, exhausted failures, rows loaded."""
    retry = F.coalesce(F.col("retry"), F.lit(0))
    failed = F.col("status") <= 0
    done = F.col("status") == STATUS_DONE
    return log.groupBy(*FEED).agg(
        F.max(F.when(done, F.col("condition_etime"))).alias("last_etime"),
        F.count_if(failed & (retry < MAX_RETRIES)).alias("open_failures"),
        F.count_if(failed & (retry >= MAX_RETRIES)).alias("exhausted"),
        F.coalesce(F.sum(F.when(done, F.coalesce(F.col("data_count"), F.lit(0)))), F.lit(0)).cast("bigint")
        .alias("rows_loaded"),
    )


def extraction_gaps(log: DataFrame) -> DataFrame:
    """Per feed, the longest time ranges of its span that no successful slice covers.

    ``failed_slices`` counts the failed or unfinished slices that overlap the gap and
    ``exhausted_slices`` those of them without retries left.  Slices are swept in time order,
    so no slice is compared with another one.
    """
    real = F.col("condition_stime") < F.col("condition_etime")
    ends = log.groupBy(*FEED).agg(F.max("condition_etime").alias("end"), F.min("condition_stime").alias("start"))
    edges = ends.where("start < end").select(*FEED, F.explode(F.array("start", "end")).alias("at")).withColumn("until", F.col("at"))
    covers = log.where(real & (F.col("status") == STATUS_DONE)).select(*FEED, "condition_stime", "condition_etime")
    before = Window.partitionBy(*FEED).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    gaps = (edges.union(covers).withColumn("gap_start", F.max("until").over(before)).where("gap_start < at")
            .select(*FEED, "gap_start", F.col("at").alias("gap_end")))

    # Slices that overlap a gap: those begun before its end less those ended by its start.
    exhausted = (F.coalesce("retry", F.lit(0)) >= MAX_RETRIES).cast("int")
    failed = log.where(real & (F.col("status") <= 0)).select("*", exhausted.alias("spent"))
    nothing = F.lit(None).cast("timestamp")
    marks = (failed.select(*FEED, F.col("condition_stime").alias("at"), F.lit(1).alias("turn"), F.lit(1).alias("begun"), F.col("spent").alias("begun_spent"),
                           F.lit(0).alias("ended"), F.lit(0).alias("ended_spent"), nothing.alias("gap_start"), nothing.alias("gap_end"))
             .union(failed.select(*FEED, "condition_etime", F.lit(1), F.lit(0), F.lit(0), F.lit(1), "spent", nothing, nothing))
             .union(gaps.select(*FEED, "gap_end", F.lit(0), *[F.lit(0)] * 4, "gap_start", "gap_end"))
             .union(gaps.select(*FEED, "gap_start", F.lit(2), *[F.lit(0)] * 4, "gap_start", "gap_end")))
    so_far = Window.partitionBy(*FEED).orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, 0)
    sums = marks.withColumns({c: F.sum(c).over(so_far) for c in ("begun", "begun_spent", "ended", "ended_spent")}).where("gap_start IS NOT NULL")
    at_end, at_start = F.col("turn") == 0, F.col("turn") == 2
    return sums.groupBy(*FEED, "gap_start", "gap_end").agg(
        (F.max(F.when(at_end, F.col("begun"))) - F.max(F.when(at_start, F.col("ended")))).alias("failed_slices"),
        (F.max(F.when(at_end, F.col("begun_spent"))) - F.max(F.when(at_start, F.col("ended_spent")))).alias("exhausted_slices"))


def current_slices(log: DataFrame) -> DataFrame:
    """The current row of each slice: the one updated last, and of equals the finished one."""
    ranked = log.withColumn("_done", (F.col("status") == STATUS_DONE).cast("int"))
    return pick_version(ranked, "id", ["update_time", "_done"], latest=True).drop("_done")


def due_retries(log: DataFrame, now) -> DataFrame:
    """Failed or unfinished slices logged 3 to 120 minutes before ``now`` with retries left."""
    log = current_slices(log)
    now_ts = as_timestamp(now)
    retry = F.coalesce(F.col("retry"), F.lit(0))
    due = ((F.col("status") <= 0) & (retry < MAX_RETRIES)
           & (F.col("create_time") >= now_ts - F.expr(f"INTERVAL {RETRY_MAX_AGE_MINUTES} MINUTES"))
           & (F.col("create_time") <= now_ts - F.expr(f"INTERVAL {RETRY_MIN_AGE_MINUTES} MINUTES")))
    return log.where(due).select("id", *FEED, "condition_stime", "condition_etime",
                                 (retry + 1).cast("int").alias("retry"))


def incremental_slices(watermarks: DataFrame, now, step: int = 3600,
                       overlap: int = codes.LATENESS_SECONDS) -> DataFrame:
    """Slices from each feed's watermark ``w`` to ``now - 2 s``.

    Slice k is ``[w + k*step - overlap, w + (k+1)*step)``, the last one cut at
    ``now - 2 s``; a feed already at ``now - 2 s`` gets none.
    """
    stop = _seconds(as_timestamp(now)) - 2
    w = _seconds(F.col("last_etime"))
    n = F.ceil((stop - w) / F.lit(step)).cast("int")
    ks = watermarks.where(w < stop).select(*FEED, "last_etime", F.explode(F.sequence(F.lit(0), n - 1)).alias("k"))
    wk = _seconds(F.col("last_etime"))
    return ks.select(*FEED, "k", F.col("last_etime").alias("_origin"),
                     _from_seconds(wk + F.col("k") * step - overlap).alias("condition_stime"),
                     _from_seconds(F.least(wk + (F.col("k") + 1) * step, stop)).alias("condition_etime"))


def fixed_slices(feeds: DataFrame, start, end, step: int) -> DataFrame:
    """Slices ``[start + k*step, start + (k+1)*step)`` cut at ``end`` for each feed row."""
    s, e = _seconds(as_timestamp(start)), _seconds(as_timestamp(end))
    n = F.ceil((e - s) / F.lit(step)).cast("int")
    ks = feeds.where(s < e).select("*", F.explode(F.sequence(F.lit(0), n - 1)).alias("k"))
    return ks.select("*", as_timestamp(start).alias("_origin"), _from_seconds(s + F.col("k") * step).alias("condition_stime"),
                     _from_seconds(F.least(s + (F.col("k") + 1) * step, e)).alias("condition_etime"))


def rows_in_slices(rows: DataFrame, slices: DataFrame, step: int, keys: list[str],
                   time_col: str = "create_time", overlap: int = codes.LATENESS_SECONDS) -> DataFrame:
    """Rows paired with each slice (of the same ``keys``) that holds them.

    ``slices`` carry ``_origin``, ``k``, ``condition_stime`` and
    ``condition_etime``: slice k's own step is ``[_origin + k*step,
    _origin + (k+1)*step)``, and it may start up to ``overlap`` seconds earlier
    and end earlier (a cut).  A row can sit in the slice of its own step and in
    the following ones that reach back to it; these candidates come from
    arithmetic and are checked against the slice bounds, so the join is an
    equi-join on ``keys``, ``_origin`` and ``k``.
    """
    origins = slices.select(*keys, "_origin").distinct()
    with_origin = rows.join(origins, on=keys, how="inner")
    k0 = slice_index(F.col(time_col), F.col("_origin"), step)
    cand = with_origin.withColumn("k", F.explode(F.array(*(k0 + i for i in range(-(-overlap // step) + 1)))))
    bounds = slices.select(*keys, "_origin", "k", "condition_stime", "condition_etime").distinct()
    joined = cand.join(bounds, on=keys + ["_origin", "k"], how="inner")
    return joined.where((F.col(time_col) >= F.col("condition_stime")) & (F.col(time_col) < F.col("condition_etime")))


def count_slices(slices: DataFrame, paired: DataFrame, keys: list[str]) -> DataFrame:
    """Each slice with ``data_count``, the number of rows paired with it (0 if none)."""
    counts = paired.groupBy(*keys, "_origin", "k").agg(F.count(F.lit(1)).alias("data_count"))
    return (slices.join(counts, on=keys + ["_origin", "k"], how="left")
            .withColumn("data_count", F.coalesce(F.col("data_count"), F.lit(0)).cast("bigint")))


def log_rows(slices: DataFrame, status: int, remark: str | None, now, retry: int | None = 0) -> DataFrame:
    """Extraction log rows for slices, keyed by a hash of feed and slice bounds."""
    key = F.md5(F.concat_ws("|", *[F.col(c) for c in FEED], F.col("condition_stime").cast("string"),
                            F.col("condition_etime").cast("string")))
    now_ts = as_timestamp(now)
    return slices.select(
        key.alias("id"), *FEED, "condition_stime", "condition_etime",
        (F.col("data_count") if "data_count" in slices.columns else F.lit(None)).cast("bigint").alias("data_count"),
        F.lit(status).cast("int").alias("status"), F.lit(remark).cast("string").alias("remark"),
        F.lit(retry).cast("int").alias("retry"), now_ts.alias("create_time"), now_ts.alias("update_time"))


def overlap_first_slice(rows: DataFrame, start, end, step: int = 3600, overlap: int = codes.LATENESS_SECONDS,
                        time_col: str = "create_time") -> DataFrame:
    """Rows of ``[start, end)`` with the start of the first poll that read them.

    Poll k reads ``[start + k*step - overlap, start + (k+1)*step)`` (no overlap
    for k = 0), cut at ``end``.  The first poll to read a row is the one whose
    own step holds it, so later polls skip it: none is loaded twice.
    """
    s = as_timestamp(start)
    in_range = (F.col(time_col) >= s) & (F.col(time_col) < as_timestamp(end))
    k = slice_index(F.col(time_col), s, step)
    first = _from_seconds(_seconds(s) + k * step - F.when(k > 0, F.lit(overlap)).otherwise(F.lit(0)))
    return rows.where(in_range).select(first.alias("first_slice_start"), *rows.columns)
