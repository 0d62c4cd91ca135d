"""Jobs of the landed store: scans, keyed states, messages, binlog rows, checks, writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packetlake import codes, schemas
from packetlake.functions import calendar, geo, text
from packetlake.jobs.common import DEFAULT_END, DEFAULT_START, Tables
from packetlake.operators import ledger, quality, segments
from packetlake.session import materialize, run_folder
from packetlake.sources import cdc, messages, sinks, stored, tables

SCAN_START = "2024-06-01 00:00:00"
SCAN_END = "2024-06-08 00:00:00"


# Scans.

def scan_time_range(spark: SparkSession, root: str, app_code: str = codes.DEFAULT_APP_CODE, start=SCAN_START,
                    end=SCAN_END) -> DataFrame:
    """Ledger rows of one product with ``start <= create_time < end``, unchanged."""
    return tables.scan_time_range(Tables(spark, root).ledger, "create_time", start, end, app_code)


def scan_or_empty(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The ledger at ``path`` (by default the folder's ledger), or a typed empty table if absent."""
    Tables(spark, root)
    return tables.scan_or_empty(spark, path or tables.table_path(root, "ledger"),
                                schemas.LEDGER_COLUMNS + schemas.LANDED)


def write_partitioned(spark: SparkSession, root: str, max_rows: int = 1_000_000) -> DataFrame:
    """Appends the ledger to date-partitioned files and returns it as read back."""
    t = Tables(spark, root)
    path = run_folder(spark, "write_partitioned")
    sinks.write_partitioned(t.ledger, path, "create_time", max_rows)
    return spark.read.parquet(path)


# Keyed current states of mutable tables.

def _current(spark: SparkSession, root: str, name: str) -> DataFrame:
    t = Tables(spark, root)
    df = getattr(t, name)
    path = run_folder(spark, f"current_{name}")
    return sinks.upsert_by_key(spark, stored.current_versions(df), path, "unique_id",
                               ["last_update_time", "landed_at"]).select(*df.columns)


def current_cash_draws(spark: SparkSession, root: str) -> DataFrame:
    """Writes the keyed withdrawal-request table (latest version per key) and returns it."""
    return _current(spark, root, "cash_draws")


def current_recharge_orders(spark: SparkSession, root: str) -> DataFrame:
    """Writes the keyed recharge-order table (latest version per key) and returns it."""
    return _current(spark, root, "recharge_orders")


# Messages.

def parse_json_messages(spark: SparkSession, root: str) -> DataFrame:
    """Typed ledger messages; malformed ones are written to a rejects table."""
    t = Tables(spark, root)
    rows, rejects = messages.parse_ledger_messages(t.messages)
    sinks.write_rejects(rejects, run_folder(spark, "parse_json_messages") + "/rejects")
    return rows.drop("broker_time")


def filter_event(spark: SparkSession, root: str, event: str = codes.EVENT_LEDGER) -> DataFrame:
    """Messages of one event code, tolerant of padding white space."""
    return messages.filter_event(Tables(spark, root).messages, event)


def normalize_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Time text of ledger messages parsed to timestamps and formatted back."""
    msgs = Tables(spark, root).messages.where(F.col("topic") == codes.EVENT_LEDGER)
    ok = msgs.where(messages.is_json_object(F.col("value")))
    raw = F.get_json_object(F.col("value"), "$.create_time")
    parsed = ok.select(*messages.BROKER, raw.alias("raw")).withColumn("parsed", calendar.parse_time_text(F.col("raw")))
    return parsed.withColumn("formatted", calendar.format_time(F.col("parsed")))


def missing_rows(spark: SparkSession, root: str) -> DataFrame:
    """Incoming ledger messages (live and repair topics) whose entry is not stored; first message per key."""
    t = Tables(spark, root)
    rows, _ = messages.parse_ledger_messages(t.messages, (codes.EVENT_LEDGER, codes.EVENT_LEDGER + codes.REPLAY_SUFFIX))
    return messages.missing_rows(rows, t.ledger)


def reject_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Writes malformed messages and unreadable withdrawals to a rejects table and returns it."""
    t = Tables(spark, root)
    _, ledger_rejects = ledger.normalize_withdrawals(stored.read_ledger(t.ledger))
    rejects = messages.message_rejects(t.messages).unionByName(ledger_rejects)
    path = run_folder(spark, "reject_quarantine") + "/rejects"
    sinks.write_rejects(rejects, path)
    return spark.read.parquet(path)


def publish_json_messages(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """One JSON message per typed ledger entry of the range, keyed by ``unique_id``.

    The messages are written as text files (one JSON value per line) below the
    shared folder, as a broker sink would receive them, and returned.
    """
    t = Tables(spark, root)
    out = materialize(messages.to_json_messages(stored.read_ledger(t.ledger, start, end)), "json_messages")
    messages.publish_json(out, path=run_folder(spark, "publish_json_messages"))
    return out


def scan_json(spark: SparkSession, root: str) -> DataFrame:
    """Every field of the landed JSON documents per topic, with the kinds of value it holds."""
    t = Tables(spark, root)
    landed = [table.select("topic", "value") for table in (t.messages, t.feed_messages, t.cdc_messages)]
    return messages.json_fields(landed[0].union(landed[1]).union(landed[2]))


# Binlog envelopes.

def cdc_filter(spark: SparkSession, root: str, table: str = codes.EVENT_LEDGER) -> DataFrame:
    """Binlog envelopes that insert or update rows of one table, with their row counts."""
    return cdc.envelope_summary(cdc.cdc_filter(Tables(spark, root).cdc_messages, table))


def cdc_flatten(spark: SparkSession, root: str, table: str = codes.EVENT_LEDGER) -> DataFrame:
    """One typed ledger row per element of each kept binlog envelope."""
    return cdc.cdc_flatten(cdc.cdc_filter(Tables(spark, root).cdc_messages, table))


def stamp_lineage(spark: SparkSession, root: str, app_code: str = codes.DEFAULT_APP_CODE,
                  event_code: str = codes.EVENT_LEDGER) -> DataFrame:
    """Flattened binlog rows with tenant, event code and global key columns."""
    rows = cdc.cdc_flatten(cdc.cdc_filter(Tables(spark, root).cdc_messages, event_code))
    return cdc.stamp_lineage(rows, app_code, event_code)


# Checks.

def validation_counts(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Distinct source ids per tenant and event code of the ledger in ``[start, end)``."""
    return quality.validation_counts(Tables(spark, root).ledger, start, end)


def validation_report(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Distinct-id counts of users, ledger, packets and grabs stacked and sorted."""
    t = Tables(spark, root)
    return quality.validation_report([t.members, t.ledger, t.packets, t.grabs], start, end)


def time_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count, earliest and latest event time and latest landing per table and tenant."""
    t = Tables(spark, root)
    names = ["members", "ledger", "packets", "grabs", "cash_draws", "recharge_orders"]
    return quality.time_profile({n: getattr(t, n) for n in names})


# Column functions over users and entries.

def _members(spark: SparkSession, root: str) -> DataFrame:
    return stored.current_members(Tables(spark, root).members)


def with_surrogate_key(spark: SparkSession, root: str) -> DataFrame:
    """Current users with a hash key of tenant and user, and the tenant's hash id."""
    return text.with_surrogate_key(_members(spark, root)).select("unique_id", "key_id", "tenant_id")


def strip_whitespace(spark: SparkSession, root: str) -> DataFrame:
    """Current users' nicknames with all ASCII white space removed."""
    return _members(spark, root).select("unique_id", "nick", text.strip_whitespace(F.col("nick")).alias("nick_clean"))


def extract_first_number(spark: SparkSession, root: str) -> DataFrame:
    """First run of digits in each entry text after removing thousands commas."""
    return Tables(spark, root).ledger.select("unique_id", "intro",
                                             text.extract_first_number(F.col("intro")).alias("number_text"))


def localize_utc(spark: SparkSession, root: str, zone: str = "Asia/Shanghai") -> DataFrame:
    """Entry times written as UTC ISO text and read back as wall-clock time of ``zone``."""
    rows = Tables(spark, root).ledger.select("unique_id", calendar.utc_text(F.col("create_time")).alias("utc_text"))
    return rows.withColumn("local_time", calendar.localize_utc(F.col("utc_text"), zone))


def shift_times(spark: SparkSession, root: str, unit: str = "month", n: int = 1) -> DataFrame:
    """Entry times shifted by ``n`` calendar ``unit``s, clamping to month end."""
    return Tables(spark, root).ledger.select("unique_id", "create_time",
                                             calendar.shift_time(F.col("create_time"), unit, n).alias("shifted"))


def with_elapsed(spark: SparkSession, root: str) -> DataFrame:
    """Time from each user's creation to its latest update in seconds, days and hours."""
    a, b = F.col("create_time"), F.col("last_update_time")
    return _members(spark, root).select(
        "unique_id", calendar.elapsed_seconds(a, b).alias("elapsed_seconds"),
        calendar.elapsed_days(a, b).alias("elapsed_days"), calendar.elapsed_hours(a, b).alias("elapsed_hours"))


def with_months_elapsed(spark: SparkSession, root: str, at: str = "2024-07-01 00:00:00") -> DataFrame:
    """One-month steps from each user's creation needed to reach ``at``."""
    return _members(spark, root).select(
        "unique_id", calendar.months_elapsed(F.col("create_time"), tables.as_timestamp(at)).alias("months"))


def with_age(spark: SparkSession, root: str, at: str = "2024-07-01") -> DataFrame:
    """Age of users in years, months and days at ``at``."""
    rows = _members(spark, root).where(F.col("birthday").isNotNull())
    y, m, d = calendar.age_parts(F.col("birthday"), tables.as_date(at))
    return rows.select("unique_id", y.alias("age_years"), m.alias("age_months"), d.alias("age_days"))


def with_calendar_fields(spark: SparkSession, root: str) -> DataFrame:
    """Minute of day, weekday, week of year and text parts of each entry time."""
    ts = F.col("create_time")
    return Tables(spark, root).ledger.select(
        "unique_id", (F.hour(ts) * 60 + F.minute(ts)).cast("int").alias("minute_of_day"),
        calendar.weekday_sunday0(ts).alias("weekday"), calendar.week_of_year(ts).alias("week_of_year"),
        F.minute(ts).cast("int").alias("minute"), F.second(ts).cast("int").alias("second"),
        F.date_format(ts, "yyyyMMdd").alias("ymd"), F.date_format(ts, "HH").alias("hh"))


def with_period_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Week, month and year bounds around each entry time."""
    ts = F.col("create_time")
    return Tables(spark, root).ledger.select(
        "unique_id", calendar.week_start(ts).alias("week_start"), calendar.week_end(ts).alias("week_end"),
        calendar.month_start(ts).alias("month_start"), calendar.month_end(ts).alias("month_end"),
        calendar.year_start(ts).alias("year_start"), calendar.year_end(ts).alias("year_end"))


def compare_times(spark: SparkSession, root: str) -> DataFrame:
    """Same-day flag and day and second order of each user's creation and latest update."""
    a, b = F.col("create_time"), F.col("last_update_time")
    return _members(spark, root).select("unique_id", calendar.same_day(a, b).alias("same_day"),
                                        calendar.day_order(a, b).alias("day_order"),
                                        calendar.second_order(a, b).alias("second_order"))


def geo_enrich(spark: SparkSession, root: str, language: str = "CN") -> DataFrame:
    """Country, region and city of each current user's registration address."""
    t = Tables(spark, root)
    users = stored.current_members(t.members).select("unique_id", "register_ip")
    return geo.geo_enrich(users, "register_ip", t.ip_ranges, language)


def registration_geo(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END,
                     language: str = "CN") -> DataFrame:
    """New users per tenant, day and country of their registration address."""
    t = Tables(spark, root)
    users = (stored.valid_current_members(t.members).where(tables.in_day_range("create_time", start, end))
             .select(*segments.TENANT, "user_id", "register_ip", F.to_date("create_time").alias("create_date")))
    located = geo.geo_enrich(users, "register_ip", t.ip_ranges, language)
    return located.groupBy(*segments.TENANT_DAY, "country").agg(F.count_distinct("user_id").alias("users"))
