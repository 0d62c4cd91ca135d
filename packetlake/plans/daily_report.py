"""The daily report: one row per tenant, day and segment with 141 columns.

The plan is declared once as DataFrames over the landed tables.  The typed
ledger, its user join and the game joins are each built once and feed every
aggregate; within the single final plan Spark reuses their shuffles instead of
recomputing them.  All aggregates are small (tenants x days x segments), and
the spine is left-joined to them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from packetlake import codes
from packetlake.operators import games, ledger, recharge
from packetlake.operators.segments import (TENANT, TENANT_DAY, TENANT_DAY_SEGMENT, is_real_flag, report_spine,
                                           tenant_registry, with_segments)
from packetlake.schemas import MONEY_SUM
from packetlake.session import materialize
from packetlake.sources.first_versions import FirstVersions
from packetlake.sources.stored import pick_version, read_ledger, stored_grabs, stored_packets, valid_current_members, with_version_in
from packetlake.sources.tables import as_date, as_timestamp, in_day_range

BIGINT = "bigint"

REGISTRATION_COLUMNS = ["regi_user_count", "regi_user_count_all"]
BALANCE_COLUMNS = ["active_user_count", "user_profit", "final_balance", "initial_balance"]
CASH_COLUMNS = ["cash_count", "cash_user_count", "cash_money"]
MIRROR_COLUMNS = ["niu_payout_money", "niu_get_payout_money", "lei_payout_money", "lei_get_payout_money"]
GAME_COLUMNS = [f"{p}_{m}" for p in ("lei", "niu", "jin") for m, _ in games.GAME_METRICS]
PAYOUT_COLUMNS = ["niu_payout_money_in", "niu_payout_money_out", "lei_grab_money_out", "lei_payout_money_death_in",
                  "lei_payout_money_other_in", "lei_grab_money_death_in", "lei_payout_money_death_out",
                  "lei_grab_money_other_in", "lei_payout_money_other_out"]
OTHER_GAME_COLUMNS = ["jin_payout_money_out", "jin_grab_money_in", "reward_grab_money_in", "reward_grab_money_out"]
ADJUSTMENT_COLUMNS = ["increase_member_money_out", "reduce_member_money_In", "increase_in_money", "reduce_in_money"]
FLOW_COLUMNS = ["platform_money_in", "platform_money_out"]


def pivot_columns(types=codes.REPORTED_TYPES) -> list[str]:
    return ([f"sumall_{t}" for t in types] + [f"count_id_{t}" for t in types] + [f"count_{t}" for t in types])


REPORT_COLUMNS = (
    ["id", "app_code", "owner_code", "create_date", "user_flag"] + REGISTRATION_COLUMNS
    + ["recharge_user_count", "recharge_count", "first_recharge_count", "second_recharge_count",
       "renewal_recharge_count", "recharge_money", "first_recharge_money", "second_recharge_money",
       "renewal_recharge_money"]
    + recharge.CHANNEL_COLUMNS + CASH_COLUMNS + BALANCE_COLUMNS + pivot_columns()
    + ["reward_user_count", "commision_user_count"] + MIRROR_COLUMNS + GAME_COLUMNS + PAYOUT_COLUMNS
    + OTHER_GAME_COLUMNS + ADJUSTMENT_COLUMNS + FLOW_COLUMNS
)

# Terms of the platform's money in and out.  Ledger type sums enter as absolute
# values; the rest are already absolute.
MONEY_IN_TYPES = (codes.BULL_FEE, codes.SLOT_BET)
MONEY_IN_TERMS = ["niu_payout_money_in", "lei_payout_money_death_in", "lei_payout_money_other_in",
                  "lei_grab_money_death_in", "lei_grab_money_other_in", "jin_grab_money_in", "reward_grab_money_in",
                  "reduce_member_money_In"]
MONEY_OUT_TYPES = (codes.SLOT_WIN, codes.LUCKY_WHEEL) + codes.REWARD_TYPES
MONEY_OUT_TERMS = ["niu_payout_money_out", "lei_grab_money_out", "lei_payout_money_death_out",
                   "lei_payout_money_other_out", "jin_payout_money_out", "reward_grab_money_out",
                   "increase_member_money_out"]


def _money_type(name: str) -> str:
    return BIGINT if ("count" in name) else MONEY_SUM


def platform_money_flow_sql() -> dict[str, str]:
    """SQL of ``platform_money_in`` and ``platform_money_out`` over report columns (33 terms)."""
    def total(types, terms):
        parts = [f"abs(sumall_{t})" for t in types] + list(terms)
        return f"CAST({' + '.join(parts)} AS {MONEY_SUM})"
    return {"platform_money_in": total(MONEY_IN_TYPES, MONEY_IN_TERMS),
            "platform_money_out": total(MONEY_OUT_TYPES, MONEY_OUT_TERMS)}


def report_documents(report: DataFrame) -> DataFrame:
    """The report as the report store receives it: one JSON document per row, keyed by ``id``.

    ``create_date`` is written as ``yyyy-MM-dd 00:00:00``; money keeps its exact
    decimal value; every metric is present (none is null).
    """
    fields = [F.col(c) if c != "create_date" else F.concat(F.date_format("create_date", "yyyy-MM-dd"),
                                                           F.lit(" 00:00:00")).alias("create_date")
              for c in report.columns]
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return report.select(F.col("id").alias("key"), value.alias("value"))


def platform_money_flow(report: DataFrame) -> DataFrame:
    """Platform money in and out per tenant, day and segment from a report."""
    return report.select(*TENANT_DAY_SEGMENT, *FLOW_COLUMNS)


@dataclass
class ReportInputs:
    """The landed tables the report reads."""
    members: DataFrame
    ledger: DataFrame | FirstVersions
    packets: DataFrame
    grabs: DataFrame


def registered_members(members: DataFrame) -> DataFrame:
    """Current members of a tenant with their segment flag and creation time, one row per member key."""
    current = valid_current_members(members)
    return current.select(*TENANT, "user_id", "create_time", is_real_flag().alias("is_real"))


def stored_totals(history: DataFrame, start) -> DataFrame:
    """Each tenant's running totals on its last stored day before ``start``, by segment."""
    earlier = history.where(F.col("create_date") < as_date(start))
    last = earlier.groupBy(*TENANT).agg(F.max("create_date").alias("last_day"))
    totals = earlier.select(*TENANT_DAY_SEGMENT, F.col("regi_user_count_all").alias("opening_users"), F.col("final_balance").alias("opening_balance"))
    return totals.join(last, TENANT).where(F.col("create_date") == F.col("last_day")).drop("create_date")


def _after_stored_days(rows: DataFrame, totals: DataFrame | None) -> DataFrame:
    """Rows with a ``create_date`` after their tenant's last stored day; all rows of a tenant without one."""
    if totals is None:
        return rows
    last = totals.select(*TENANT, "last_day").distinct()
    joined = rows.join(last, TENANT, "left")
    return joined.where(F.col("last_day").isNull() | (F.col("create_date") > F.col("last_day"))).select(rows.columns)


def registrations(users: DataFrame, spine: DataFrame, start, end, totals: DataFrame | None = None) -> DataFrame:
    """New and cumulative registered users on the spine.

    ``users`` holds current members with ``create_time`` and ``is_real``.  The cumulative
    count starts from the first user or, with ``totals``, continues from the tenant's stored ones.
    """
    rows = (users.where(in_day_range("create_time", None, end))
            .select(*TENANT, "user_id", F.to_date("create_time").alias("create_date"), "is_real"))
    seg = with_segments(_after_stored_days(rows, totals))
    daily = seg.groupBy(*TENANT_DAY_SEGMENT).agg(F.count_distinct("user_id").alias("regi_user_count"))
    firsts = (seg.groupBy(*TENANT, "user_flag", "user_id").agg(F.min("create_date").alias("create_date"))
              .groupBy(*TENANT_DAY_SEGMENT).agg(F.count(F.lit(1)).alias("new_users")))
    grid = spine.select(*TENANT_DAY_SEGMENT).withColumn("on_spine", F.lit(True))
    days = (grid.withColumn("new_users", F.lit(0).cast(BIGINT))
            .unionByName(firsts.withColumn("on_spine", F.lit(False)))
            .groupBy(*TENANT_DAY_SEGMENT)
            .agg(F.sum("new_users").alias("new_users"), F.max("on_spine").alias("on_spine")))
    if totals is not None:
        days = days.join(totals.select(*TENANT, "user_flag", F.col("opening_users").alias("opening")), TENANT + ["user_flag"], "left")
    else:
        days = days.withColumn("opening", F.lit(0).cast(BIGINT))
    w = Window.partitionBy(*TENANT, "user_flag").orderBy("create_date").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = days.withColumn(
        "regi_user_count_all",
        (F.sum("new_users").over(w) + F.coalesce(F.col("opening"), F.lit(0))).cast(BIGINT)).where("on_spine")
    return (cumulative.join(daily, TENANT_DAY_SEGMENT, "left")
            .select(*TENANT_DAY_SEGMENT,
                    F.coalesce("regi_user_count", F.lit(0)).cast(BIGINT).alias("regi_user_count"),
                    "regi_user_count_all"))


def assemble(spine: DataFrame, tds: list[tuple[DataFrame, list[str]]],
             td: list[tuple[DataFrame, list[str]]]) -> DataFrame:
    """The spine with every metric column; missing metrics are 0.

    ``tds`` frames are keyed by tenant, day and segment, ``td`` frames by
    tenant and day (their values repeat on all three segments).  All frames
    are stacked with one column set and folded into one row per key with a
    single aggregation, then joined to the spine once: one shuffle of small
    rows instead of a chain of joins.  The whole step is one SQL statement
    over the frames, so Spark analyzes it once.
    """
    columns = [c for _, cols in tds + td for c in cols]
    keys = ", ".join(TENANT_DAY_SEGMENT)
    segments = "explode(array(" + ", ".join(str(s) for s in codes.SEGMENTS) + ")) AS user_flag"
    frames, parts = {"spine": spine}, []
    for i, (frame, cols) in enumerate(tds + td):
        name = f"m{i}"
        frames[name] = frame
        own = set(cols)
        values = ", ".join(f"`{c}`" if c in own else f"CAST(NULL AS {_money_type(c)}) AS `{c}`" for c in columns)
        key_sql = keys if i < len(tds) else f"{', '.join(TENANT_DAY)}, {segments}"
        parts.append(f"SELECT {key_sql}, {values} FROM {{{name}}}")
    folded = ", ".join(f"max(`{c}`) AS `{c}`" for c in columns)
    filled = ", ".join(f"CAST(coalesce(f.`{c}`, 0) AS {_money_type(c)}) AS `{c}`" for c in columns)
    on = " AND ".join(f"s.{k} = f.{k}" for k in TENANT_DAY_SEGMENT)
    sql = (f"SELECT {', '.join('s.' + k for k in TENANT_DAY_SEGMENT)}, {filled} FROM {{spine}} s LEFT JOIN "
           f"(SELECT {keys}, {folded} FROM ({' UNION ALL '.join(parts)}) u GROUP BY {keys}) f ON {on}")
    return spine.sparkSession.sql(sql, **frames)


def earlier_entries(entries: DataFrame | FirstVersions, users: DataFrame, start, totals: DataFrame | None = None) -> DataFrame:
    """What the report needs of the days before ``start``: each recharge, and the other money summed per tenant, day and kind of user.

    Money that is in a tenant's stored ``totals`` is left out.  Summed rows have no ``id`` and no user.
    """
    rows, _ = ledger.normalize_withdrawals(read_ledger(entries, None, start))
    single = F.col("billt_id").isin(list(codes.RECHARGE_TYPES))
    if totals is not None:
        last = totals.select(*TENANT, "last_day").distinct()
        open_ = F.col("last_day").isNull() | (F.to_date("create_time") > F.col("last_day"))
        rows = rows.join(last, TENANT, "left").withColumn("open", open_).where(single | F.col("open"))
    else:
        rows = rows.withColumn("open", F.lit(True))
    kept = [F.when(single, F.col(c)).alias(c) for c in ("user_id", "id", "billt_id", "create_time")]
    flagged = rows.join(users.select(*TENANT, "user_id", "is_real"), [*TENANT, "user_id"])
    return (flagged.groupBy(*TENANT, F.to_date("create_time").alias("create_date"), "is_real", "open", *kept)
            .agg(ledger.money_sum("money").alias("money")))


def daily_report(tables: ReportInputs, start, end, history: DataFrame | None = None) -> DataFrame:
    """The daily report for days ``[start, end)``.

    Without ``history`` the running totals (registered users, balances) are
    computed from all earlier rows of the tables.  With ``history``, a stored
    report, each tenant continues from its own last stored day before ``start``; days
    after that one are summed, and a tenant without a stored day starts from its first
    row.  Recharge ranks always read all earlier recharges.

    Four inputs feed many aggregates: the user dimension, the ledger details of
    the range, the reduced earlier entries and the grab details.  Each is written once below the session's shared
    checkpoint folder and read back, so every aggregate reads it instead of
    recomputing its shuffles, and a lost executor costs a re-read, not a
    recompute.
    """
    users = materialize(ledger.user_dimension(tables.members), "report_users")
    spine = report_spine(tenant_registry(tables.members, end), start, end)
    window_start = F.to_timestamp(as_date(start)) - F.expr("INTERVAL 1 HOUR")
    window_end = F.to_timestamp(as_date(end))

    entries, _ = ledger.normalize_withdrawals(read_ledger(tables.ledger, start, end))
    details = materialize(ledger.ledger_details(entries, users).drop("intro"), "report_ledger_details")
    totals = None if history is None else materialize(stored_totals(history, start), "report_totals")
    older = materialize(earlier_entries(tables.ledger, users, start, totals), "report_earlier_entries")

    regs = registrations(registered_members(tables.members), spine, start, end, totals)

    # One shared aggregate per user and type feeds activity, types, withdrawals and profit.
    user_types = ledger.per_user_type(details)
    by_type = ledger.by_type_from(user_types)
    pivot = ledger.ledger_type_pivot(by_type)
    cash = ledger.withdrawals_from(by_type)
    activity = ledger.activity_from(user_types)
    before = with_segments(older.where("open")).groupBy(*TENANT_DAY_SEGMENT).agg(ledger.money_sum("money").alias("user_profit"))
    profit = ledger.profit_from(user_types).unionByName(before)
    balances = ledger.running_balances(profit, spine, totals)
    adjust = ledger.manual_adjustments(details)

    # Recharges: ranks need every recharge before the end.
    ranked = [*TENANT, "user_id", "id", "billt_id", "money", "create_time", "is_real"]
    recharge_rows = recharge.filter_recharges(details).select(ranked).unionByName(older.where("id IS NOT NULL").select(ranked))
    recharges_daily = recharge.recharge_metrics(recharge.rank_recharges(recharge_rows, start, end))

    # Games.
    packets = stored_packets(tables.packets, window_start, window_end)
    grabs = stored_grabs(tables.grabs, window_start, window_end)
    packet_rows = games.packet_details(packets, details)
    grab_rows = materialize(games.grab_details(packet_rows, grabs, details), "report_grab_details")
    bull = games.bull_payouts(games.bull_net_per_grab(grab_rows))
    grab_money = games.grab_money_by_day(grab_rows)
    mirror = games.mirror_payouts(bull, grab_money)
    nograb_out = games.nograb_payouts(packet_rows)
    game = games.game_pivot(games.game_stats(grab_rows))

    tds = [
        (regs, REGISTRATION_COLUMNS),
        (recharges_daily, ["recharge_user_count", "recharge_count", "first_recharge_count", "second_recharge_count",
                           "renewal_recharge_count", "recharge_money", "first_recharge_money",
                           "second_recharge_money", "renewal_recharge_money"] + recharge.CHANNEL_COLUMNS),
        (cash, CASH_COLUMNS),
        (activity, ["active_user_count", "reward_user_count", "commision_user_count"]),
        (balances, ["user_profit", "final_balance", "initial_balance"]),
        (pivot, pivot_columns()),
        (mirror, MIRROR_COLUMNS),
        (game, GAME_COLUMNS),
    ]
    td = [
        (bull, ["niu_payout_money_in", "niu_payout_money_out"]),
        (grab_money, ["lei_payout_money_death_in", "lei_payout_money_other_in", "lei_payout_money_death_out",
                      "lei_payout_money_other_out", "lei_grab_money_death_in", "lei_grab_money_other_in",
                      "lei_grab_money_out", "jin_grab_money_in", "reward_grab_money_in", "reward_grab_money_out"]),
        (nograb_out, ["jin_payout_money_out"]),
        (adjust, ADJUSTMENT_COLUMNS),
    ]
    report = assemble(spine, tds, td)
    key = "md5(concat(app_code, owner_code, date_format(create_date, 'yyyy-MM-dd'), CAST(user_flag AS string))) AS id"
    flow = [f"{sql} AS {name}" for name, sql in platform_money_flow_sql().items()]
    report = report.selectExpr("*", key, *flow)
    return report.select(*REPORT_COLUMNS)


def refresh_window(now) -> tuple[date, date]:
    """Days a scheduled run recomputes: from the day of ``now - 31 min`` to the day after ``now``."""
    if isinstance(now, str):
        now = datetime.fromisoformat(now)
    first = (now - timedelta(minutes=31)).date()
    return first, now.date() + timedelta(days=1)


def first_incomplete_day(tables: ReportInputs, since, start) -> date | None:
    """The first day before ``start`` whose report changes through what first landed from ``since`` on.

    That is the day of a late entry, packet, grab or user; a day with entries of a new user,
    who may have played before the account's own time; or an earlier day on which a user's
    recharges lose their rank to a late one.
    """
    arrived, earlier = F.col("landed_at") >= as_timestamp(since), in_day_range("create_time", None, start)

    def new(facts: DataFrame | FirstVersions, *columns: str) -> DataFrame:
        rows = facts.read() if isinstance(facts, FirstVersions) else with_version_in(facts, arrived)
        return pick_version(rows.select("unique_id", "landed_at", "create_time", *columns), "unique_id", ["landed_at"], latest=False).where(arrived)

    entries, users = new(tables.ledger, *TENANT, "user_id", "id", "billt_id").where(earlier), new(tables.members, *TENANT, "user_id")
    played = tables.ledger.read(None, start) if isinstance(tables.ledger, FirstVersions) else tables.ledger.where(earlier)
    least = recharge.filter_recharges(entries).groupBy(*TENANT, "user_id").agg(F.min("id").alias("least"))
    ranked = recharge.filter_recharges(read_ledger(tables.ledger, None, start)).join(least, [*TENANT, "user_id"]).where("id > least")
    late = [entries, users.where(earlier), new(tables.packets).where(earlier), new(tables.grabs).where(earlier), ranked,
            played.join(users, [*TENANT, "user_id"], "left_semi")]
    return reduce(DataFrame.union, (x.select(F.to_date("create_time").alias("day")) for x in late)).agg(F.min("day")).first()[0]
