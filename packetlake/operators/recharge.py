"""Recharge operators: the lifetime recharge subset, its ranks and daily totals.

A recharge's rank is its lifetime ordinal for the user by entry id (not by
time), so ranking reads all history before the range end and only then keeps
the range.  Ranking is bucketed (see ``ordinal``) so a user with a huge
history does not load one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packetlake import codes
from packetlake.schemas import MONEY, MONEY_SUM
from packetlake.operators.ordinal import ordinal_within
from packetlake.operators.segments import TENANT, TENANT_DAY_SEGMENT, segment_of, with_segments
from packetlake.sources.stored import valid_rows
from packetlake.sources.tables import in_day_range

CHANNEL_SUFFIX = {codes.RECHARGE_ONLINE: 1, codes.RECHARGE_BANK_CARD: 2, codes.RECHARGE_MANUAL: 3}


def filter_recharges(entries: DataFrame, types=codes.RECHARGE_TYPES) -> DataFrame:
    """Recharge entries (online, bank card, manual) of the typed ledger."""
    return entries.where(F.col("billt_id").isin(list(types)))


CONTACT_COLUMNS = ("nick", "mobile", "invitecode")


def recharge_details(recharges: DataFrame, users: DataFrame, end=None) -> DataFrame:
    """Recharges before ``end`` joined to their current user's segment and contact fields.

    ``users`` is a user dimension carrying the contact columns.
    """
    rows = recharges.where(in_day_range("create_time", None, end))
    return rows.join(users.select(*TENANT, "user_id", "is_real", *CONTACT_COLUMNS), on=TENANT + ["user_id"],
                     how="inner").select(
        "unique_id", "app_code", "owner_code", "id", "user_id", "billt_id", "money", "create_time", "is_real",
        "nick", "mobile", "invitecode",
    )


def rank_recharges(details: DataFrame, start, end) -> DataFrame:
    """Lifetime ordinal of each recharge per tenant and user by id, kept for ``[start, end)``."""
    ranked = ordinal_within(details, TENANT + ["user_id"], "id", name="rank")
    return ranked.where(in_day_range("create_time", start, end))


def _per_user(ranked: DataFrame) -> DataFrame:
    """Step one of the daily recharge metrics: one row per group and user."""
    money = f"CAST(sum(money) AS {MONEY_SUM})"
    aggs = ["count(1) AS n", f"{money} AS m"]
    for name, cond in (("first", "`rank` = 1"), ("second", "`rank` = 2"), ("renewal", "`rank` >= 2")):
        aggs += [f"count_if({cond}) AS n_{name}", f"CAST(sum(CASE WHEN {cond} THEN money END) AS {MONEY_SUM}) AS m_{name}"]
    for t, s in CHANNEL_SUFFIX.items():
        aggs += [f"count_if(billt_id = {t}) AS n_{s}",
                 f"CAST(sum(CASE WHEN billt_id = {t} THEN money END) AS {MONEY_SUM}) AS m_{s}"]
    return (with_segments(ranked.withColumn("create_date", F.to_date("create_time")))
            .groupBy(*TENANT_DAY_SEGMENT, "user_id").agg(*[F.expr(a) for a in aggs]))


def recharge_metrics(ranked: DataFrame) -> DataFrame:
    """All daily recharge metrics per tenant, day and segment in one two-step aggregation."""
    def total(c):
        return f"CAST(coalesce(sum({c}), 0) AS bigint)"

    def money(c):
        return f"CAST(coalesce(sum({c}), 0) AS {MONEY_SUM})"

    aggs = [
        "count(1) AS recharge_user_count", f"{total('n')} AS recharge_count", f"{money('m')} AS recharge_money",
        f"{total('n_first')} AS first_recharge_count", f"{total('n_second')} AS second_recharge_count",
        f"{total('n_renewal')} AS renewal_recharge_count", f"{money('m_first')} AS first_recharge_money",
        f"{money('m_second')} AS second_recharge_money", f"{money('m_renewal')} AS renewal_recharge_money",
    ]
    for s in CHANNEL_SUFFIX.values():
        aggs += [f"count_if(n_{s} > 0) AS recharge_user_count_{s}", f"{total(f'n_{s}')} AS recharge_count_{s}",
                 f"{money(f'm_{s}')} AS recharge_money_{s}"]
    return _per_user(ranked).groupBy(*TENANT_DAY_SEGMENT).agg(*[F.expr(a) for a in aggs])


TOTAL_COLUMNS = ["recharge_user_count", "recharge_count", "recharge_money"]
LIFECYCLE_COLUMNS = ["first_recharge_count", "second_recharge_count", "renewal_recharge_count",
                     "first_recharge_money", "second_recharge_money", "renewal_recharge_money"]
CHANNEL_COLUMNS = [f"{m}_{s}" for s in (1, 2, 3) for m in ("recharge_user_count", "recharge_count", "recharge_money")]


def recharge_totals(ranked: DataFrame) -> DataFrame:
    """Recharging users, recharge entries and money per tenant, day and segment."""
    return recharge_metrics(ranked).select(*TENANT_DAY_SEGMENT, *TOTAL_COLUMNS)


def recharge_lifecycle(ranked: DataFrame) -> DataFrame:
    """First (rank 1), second (rank 2) and renewal (rank >= 2) recharges per tenant, day and segment."""
    return recharge_metrics(ranked).select(*TENANT_DAY_SEGMENT, *LIFECYCLE_COLUMNS)


def recharge_by_channel(ranked: DataFrame) -> DataFrame:
    """Recharge users, entries and money per channel: _1 online, _2 bank card, _3 manual."""
    return recharge_metrics(ranked).select(*TENANT_DAY_SEGMENT, *CHANNEL_COLUMNS)


def reconcile_orders(orders: DataFrame, recharges: DataFrame) -> DataFrame:
    """Paid recharge orders beside the recharges booked in the ledger, per tenant, day and channel type.

    ``orders`` holds the current state of each order; an order counts on the day it was paid.
    A side without rows gives 0.
    """
    paid = orders.where((F.col("paid_flag") == 1) & F.col("paid_time").isNotNull() & valid_rows(orders)
                        & F.col("type").isin(list(codes.RECHARGE_TYPES)))
    sides = (paid.select(*TENANT, F.to_date("paid_time").alias("create_date"), "type", F.lit(1).alias("o"), F.col("amount").alias("order_money"),
                         F.lit(0).alias("e"), F.lit(0).cast(MONEY).alias("entry_money"))
             .union(recharges.select(*TENANT, F.to_date("create_time"), "billt_id", F.lit(0), F.lit(0).cast(MONEY), F.lit(1), "money")))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM)
    return (sides.groupBy(*TENANT, "create_date", "type")
            .agg(F.sum("o").alias("order_count"), total("order_money").alias("order_amount"),
                 F.sum("e").alias("entry_count"), total("entry_money").alias("entry_amount"))
            .withColumn("difference", (F.col("entry_amount") - F.col("order_amount")).cast(MONEY_SUM)))


def first_second_recharges(ranked: DataFrame) -> DataFrame:
    """Each user's first and second lifetime recharge in the range, keyed by a hash."""
    rows = ranked.where(F.col("rank").isin(1, 2))
    key = F.md5(F.concat(F.col("app_code"), F.col("owner_code"), F.col("user_id").cast("string"),
                         F.col("rank").cast("string")))
    return rows.select(
        key.alias("id"), "app_code", "owner_code", "user_id", F.col("create_time").alias("create_date"),
        F.col("rank").cast("int").alias("rank"), "nick", "mobile", "invitecode",
        F.col("money").alias("amount"), segment_of(F.col("is_real")).cast("int").alias("user_flag"),
    )
