"""Jobs of the daily report and its parts: users, ledger, recharges and games."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packetlake import codes
from packetlake.jobs.common import DEFAULT_END, DEFAULT_START, Tables, details, normalized_entries
from packetlake.operators import corrections, games, ledger, quality, recharge, retention, segments
from packetlake.plans import daily_report as report_plan
from packetlake.session import materialize, run_folder
from packetlake.sources import sinks, stored
from packetlake.sources.first_versions import FirstVersions
from packetlake.sources.tables import as_date, in_day_range


# Users and the report grid.

def current_members(spark: SparkSession, root: str) -> DataFrame:
    """Writes the keyed user table (latest version per key) and returns it as read back."""
    t = Tables(spark, root)
    path = run_folder(spark, "current_members")
    cols = t.members.columns
    return sinks.upsert_by_key(spark, stored.current_members(t.members), path, "unique_id",
                               ["last_update_time", "landed_at"]).select(*cols)


def read_members(spark: SparkSession, root: str, end=DEFAULT_END) -> DataFrame:
    """Typed current users created before ``end``; missing flags read as 0, missing texts as ''."""
    return stored.read_members(Tables(spark, root).members, end)


def classify_accounts(spark: SparkSession, root: str, end=DEFAULT_END) -> DataFrame:
    """Each current user marked real or house (robot, operator-run and immunity flags), with its segment."""
    return segments.classify_accounts(stored.read_members(Tables(spark, root).members, end))


def tenant_registry(spark: SparkSession, root: str, end=DEFAULT_END) -> DataFrame:
    """Writes the tenant table keyed by its hash id and returns it as read back."""
    t = Tables(spark, root)
    path = run_folder(spark, "tenant_registry")
    return sinks.upsert_by_key(spark, segments.tenant_registry(t.members, end), path, "id", ["create_date"])


def report_spine(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The dense grid of tenant x day in ``[start, end)`` from the tenant's first day x segments 1-3."""
    t = Tables(spark, root)
    return segments.report_spine(segments.tenant_registry(t.members, end), start, end)


def daily_registrations(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Users who registered per tenant, day and segment (current flags)."""
    t = Tables(spark, root)
    users = (stored.valid_current_members(t.members).where(in_day_range("create_time", start, end))
             .select(*segments.TENANT, "user_id", F.to_date("create_time").alias("create_date"),
                     segments.is_real_flag().alias("is_real")))
    return (segments.with_segments(users).groupBy(*segments.TENANT_DAY_SEGMENT)
            .agg(F.count_distinct("user_id").alias("regi_user_count")))


def cumulative_registrations(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """New and running total registered users per tenant, day and segment on the report grid."""
    t = Tables(spark, root)
    spine = segments.report_spine(segments.tenant_registry(t.members, end), start, end)
    return report_plan.registrations(report_plan.registered_members(t.members), spine, start, end)


# Ledger.

def read_ledger(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Typed ledger entries of ``[start, end)``, first landed version per key, with defaults for missing values."""
    return stored.read_ledger(Tables(spark, root).ledger, start, end)


def ledger_days(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END, path: str | None = None) -> DataFrame:
    """Typed ledger entries of ``[start, end)`` from a table of first landed versions kept by day.

    The table at ``path`` (a new one by default) is first brought up to date with what landed
    since the last call; then only the files of the range's days are read.
    """
    kept = FirstVersions(path or run_folder(spark, "ledger_days"))
    kept.update(stored.filter_valid_rows(Tables(spark, root).ledger))
    return stored.read_ledger(kept, start, end)


def classify_ledger(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Typed entries of the range flagged as activity, reward or commission by type code."""
    return ledger.classify_ledger(stored.read_ledger(Tables(spark, root).ledger, start, end))


def normalize_withdrawals(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Normalized entries of the range; the unreadable withdrawals are written to a rejects table."""
    t = Tables(spark, root)
    kept, rejects = ledger.normalize_withdrawals(materialize(stored.read_ledger(t.ledger, start, end), "typed_ledger"))
    sinks.write_rejects(rejects, run_folder(spark, "normalize_withdrawals") + "/rejects")
    return kept


def filter_valid_rows(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows of a tenant with a non-negative user id; repeats stay."""
    return stored.filter_valid_rows(Tables(spark, root).ledger)


def distinct_facts(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows without redelivered copies; conflicting versions of one key all remain."""
    return stored.distinct_facts(Tables(spark, root).ledger)


def ledger_details(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Entries of the range after withdrawal normalization, with their current user's flags."""
    return details(Tables(spark, root), start, end)


def daily_activity(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Distinct active, rewarded and commission-earning users per tenant, day and segment."""
    return ledger.daily_activity(details(Tables(spark, root), start, end))


def daily_user_profit(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Net money of users per tenant, day and segment over all entry types."""
    return ledger.daily_user_profit(details(Tables(spark, root), start, end))


def approx_daily_active_users(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Approximate distinct users with any entry per tenant, day and segment (HyperLogLog++, 1% error)."""
    return ledger.approx_daily_active_users(details(Tables(spark, root), start, end))


def ledger_by_type(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Money, distinct users and entries per tenant, day, segment and entry type."""
    return ledger.ledger_by_type(details(Tables(spark, root), start, end))


def daily_withdrawals(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Completed withdrawals per tenant, day and segment: money, users and requests."""
    return ledger.daily_withdrawals(details(Tables(spark, root), start, end))


def manual_adjustments(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Manual adjustments per tenant and day: credits and debits of real and house accounts."""
    return ledger.manual_adjustments(details(Tables(spark, root), start, end, codes.MANUAL_ADJUSTMENT))


def daily_balances(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Profit with opening and closing balances on the spine, from the whole ledger history."""
    t = Tables(spark, root)
    spine = segments.report_spine(segments.tenant_registry(t.members, end), start, end)
    history = ledger.ledger_details(normalized_entries(t, None, end), ledger.user_dimension(t.members))
    return ledger.running_balances(ledger.daily_user_profit(history), spine)


# Recharges.

def filter_recharges(spark: SparkSession, root: str) -> DataFrame:
    """Writes the lifetime recharge subset table and returns it as read back."""
    t = Tables(spark, root)
    rows = recharge.filter_recharges(stored.read_ledger(t.ledger))
    path = run_folder(spark, "filter_recharges")
    rows.write.parquet(path)
    return spark.read.parquet(path)


def _recharge_details(t: Tables, end) -> DataFrame:
    users = ledger.user_dimension(t.members, recharge.CONTACT_COLUMNS)
    return recharge.recharge_details(recharge.filter_recharges(stored.read_ledger(t.ledger, None, end)), users, end)


def recharge_details(spark: SparkSession, root: str, end=DEFAULT_END) -> DataFrame:
    """Recharge entries before ``end`` with their user's segment and contact fields."""
    return _recharge_details(Tables(spark, root), end)


def rank_recharges(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Recharges of ``[start, end)`` with their lifetime ordinal per user by entry id."""
    history = materialize(_recharge_details(Tables(spark, root), end), "recharge_history")
    return recharge.rank_recharges(history, start, end)


def recharge_totals(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Recharging users, recharge entries and money per tenant, day and segment."""
    return recharge.recharge_totals(rank_recharges(spark, root, start, end))


def recharge_lifecycle(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """First, second and renewal recharges per tenant, day and segment."""
    return recharge.recharge_lifecycle(rank_recharges(spark, root, start, end))


def recharge_by_channel(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Recharge users, entries and money per tenant, day and segment for each channel."""
    return recharge.recharge_by_channel(rank_recharges(spark, root, start, end))


def first_second_recharges(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Writes the first/second recharge detail table keyed by id and returns it as read back."""
    rows = recharge.first_second_recharges(rank_recharges(spark, root, start, end))
    path = run_folder(spark, "first_second_recharges")
    return sinks.upsert_by_key(spark, rows, path, "id", ["create_date"])


def recharge_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Paid recharge orders against recharges booked in the ledger, per tenant, day and channel type."""
    t = Tables(spark, root)
    return recharge.reconcile_orders(stored.current_versions(t.recharge_orders), recharge.filter_recharges(stored.read_ledger(t.ledger)))


def registration_retention(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Newly registered users who play on each later day, per tenant, registration day and segment."""
    t = Tables(spark, root)
    users = ledger.user_dimension(t.members, ("create_time",))
    return retention.registration_retention(users, stored.read_ledger(t.ledger, start, end), start, end)


def report_days_to_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Report days left incomplete because facts landed after the last scheduled refresh of their day."""
    t = Tables(spark, root)
    return quality.days_to_rebuild(t.ledger, t.packets, t.grabs)


def repair_stored_report(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END, path: str | None = None) -> DataFrame:
    """The stored daily figures with missing and incomplete days computed anew, and the running totals that follow.

    The report kept at ``path`` starts as the landed one; the repaired days are upserted into
    it by tenant, day and segment and returned as read back.  A later call with the same
    ``path`` repairs what became incomplete since.
    """
    t = Tables(spark, root)
    table = sinks.KeyedTable(path or run_folder(spark, "stored_report"), segments.TENANT_DAY_SEGMENT, [], "last")
    if table.log(spark) is None:
        table.write_batch(corrections.unrepaired(t.stored_report), 0)
    spine = segments.report_spine(segments.tenant_registry(t.members, end), start, end)
    late = materialize(quality.late_facts(t.ledger).select(*segments.TENANT_DAY).distinct(), "late_days")
    figures = table.read(spark)
    entries = corrections.without_days(stored.read_ledger(t.ledger), corrections.complete_days(figures, late))
    kept, _ = ledger.normalize_withdrawals(entries)
    profits = ledger.daily_user_profit(ledger.ledger_details(kept, ledger.user_dimension(t.members)))
    repaired = corrections.repaired(figures, late, daily_registrations(spark, root, None, None), profits, spine)
    table.write_batch(repaired, table.log(spark).agg(F.max("batch")).first()[0] + 1)
    return table.read(spark).where(F.col("recomputed").isNotNull() & in_day_range("create_date", start, end))


# Games.

def _game_window(start, end):
    return (F.to_timestamp(as_date(start)) - F.expr("INTERVAL 1 HOUR"), F.to_timestamp(as_date(end)))


def _packet_rows(t: Tables, d: DataFrame, start, end) -> DataFrame:
    lo, hi = _game_window(start, end)
    return games.packet_details(stored.stored_packets(t.packets, lo, hi), d)


def _grab_rows(t: Tables, start, end) -> DataFrame:
    d = details(t, start, end)
    lo, hi = _game_window(start, end)
    return games.grab_details(_packet_rows(t, d, start, end), stored.stored_grabs(t.grabs, lo, hi), d)


def packet_details(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Packets of the range joined to their sender's settling entries, with the sender's flags."""
    t = Tables(spark, root)
    return _packet_rows(t, details(t, start, end), start, end)


def grab_details(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Grabs of the range's packets joined to the grabber's entries; cross-segment pairs only."""
    return _grab_rows(Tables(spark, root), start, end)


def bull_net_per_grab(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Net bull-game stake and settlement per grabber and grab."""
    return games.bull_net_per_grab(_grab_rows(Tables(spark, root), start, end))


def bull_payouts(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Bull-game money the platform takes in and pays out per tenant and day."""
    return games.bull_payouts(games.bull_net_per_grab(_grab_rows(Tables(spark, root), start, end)))


def mine_payouts(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Mine-game penalties per tenant and day by grabber segment and immunity."""
    return games.mine_payouts(_grab_rows(Tables(spark, root), start, end))


def mine_grabs(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Money grabbed from mine-game packets per tenant and day by grabber segment and immunity."""
    return games.mine_grabs(_grab_rows(Tables(spark, root), start, end))


def nograb_payouts(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """No-grab payouts to real senders per tenant and day of the payout entry."""
    t = Tables(spark, root)
    return games.nograb_payouts(_packet_rows(t, details(t, start, end), start, end))


def nograb_grabs(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Money grabbed from real senders' no-grab packets per tenant and day."""
    return games.nograb_grabs(_grab_rows(Tables(spark, root), start, end))


def welfare_grabs(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Welfare-packet money grabbed per tenant and day by grabber segment."""
    return games.welfare_grabs(_grab_rows(Tables(spark, root), start, end))


def game_stats(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Cross-segment game volume per tenant, day, game and segment from both roles."""
    return games.game_stats(_grab_rows(Tables(spark, root), start, end))


def game_pivot(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Game volume per tenant, day and segment with one column set per game."""
    return games.game_pivot(games.game_stats(_grab_rows(Tables(spark, root), start, end)))


def mirror_payouts(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Bull and mine payouts spread over the three segments as paid and received money."""
    rows = _grab_rows(Tables(spark, root), start, end)
    return games.mirror_payouts(games.bull_payouts(games.bull_net_per_grab(rows)), games.mine_payouts(rows))


# The report.

def _inputs(t: Tables) -> report_plan.ReportInputs:
    return report_plan.ReportInputs(members=t.members, ledger=t.ledger, packets=t.packets, grabs=t.grabs)


def daily_report(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The 141-column daily report of ``[start, end)``, running totals from all history."""
    return report_plan.daily_report(_inputs(Tables(spark, root)), start, end)


def report_json_export(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The daily report as JSON documents keyed by ``id``, written as text files and returned.

    The documents are what the report store receives: ``create_date`` as
    ``yyyy-MM-dd 00:00:00`` and every metric present.
    """
    docs = materialize(report_plan.report_documents(daily_report(spark, root, start, end)), "report_documents")
    path = run_folder(spark, "report_json_export")
    docs.select("value").write.text(path)
    return docs


def platform_money_flow(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Platform money in and out per tenant, day and segment, from the report's 33 terms."""
    return report_plan.platform_money_flow(daily_report(spark, root, start, end))


def refresh_daily_report(spark: SparkSession, root: str, now: str = "2024-06-30 00:10:00", report_path: str | None = None,
                         ledger_path: str | None = None) -> DataFrame:
    """Scheduled run: recompute yesterday and today after ``now`` on top of the stored report.

    The report kept at ``report_path`` (none yet on a first run) seeds the running totals.  If
    facts or users of earlier days first landed since the last run, the report is recomputed
    from the first of these days, so a series of runs ends like one run over all days.  The
    days are upserted by ``id`` and the whole report is returned as read back.

    With ``ledger_path`` the ledger's first versions are kept there by day, and a run reads
    only new landings, the recomputed days and all recharges.
    """
    t = Tables(spark, root)
    start, end = report_plan.refresh_window(now)
    table = sinks.KeyedTable(report_path or run_folder(spark, "st_day"), "id", [], "last")
    inputs = _inputs(t)
    if ledger_path:
        inputs.ledger = FirstVersions(ledger_path)
        inputs.ledger.update(stored.filter_valid_rows(t.ledger))
    log, history = table.log(spark), None
    # Batches are numbered by the time of their run, with room for repeated runs.
    batch = int(datetime.fromisoformat(now).replace(tzinfo=timezone.utc).timestamp()) * 1000
    before = repeated = None
    if log is not None:
        before, repeated = log.agg(F.max(F.when(F.col("batch") < batch, F.col("batch"))), F.max(F.when(F.col("batch") >= batch, F.col("batch")))).first()
    if before is not None:
        last = datetime.fromtimestamp(before // 1000, timezone.utc).replace(tzinfo=None)
        start = min(start, report_plan.first_incomplete_day(inputs, last, start) or start)
        history = table.read(spark).where(F.col("create_date") < as_date(start))
    fresh = materialize(report_plan.daily_report(inputs, start, end, history=history), "refreshed_days")
    table.write_batch(fresh, batch if repeated is None else repeated + 1)
    return table.read(spark).select(*report_plan.REPORT_COLUMNS)
