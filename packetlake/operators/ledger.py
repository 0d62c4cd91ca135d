"""Ledger operators: entry classes, withdrawal amounts, user joins and daily metrics.

Every daily metric is grouped per tenant, day and segment.  Distinct user
counts are computed in two steps: first one row per (group, user) with the
flags that matter, then plain counts, so no aggregate needs Spark's
row-copying rewrite for several distinct counts.  Both steps aggregate
map-side first, which also absorbs a dominant house account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from packetlake import codes
from packetlake.operators.segments import TENANT, TENANT_DAY, TENANT_DAY_SEGMENT, is_real_flag, with_segments
from packetlake.schemas import MONEY, MONEY_SUM
from packetlake.sources.stored import pick_version, valid_rows

WITHDRAWAL_REJECT_REASON = "bad_withdrawal_text"
# Words removed from withdrawal entry texts before the amount is read: the
# thousands separator, "withdrawal succeeded" and the currency unit.
WITHDRAWAL_TEXT_NOISE = [",", "提现成功", "元"]
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def money_sum(col: Column | str) -> Column:
    """Exact sum of money, as decimal(32,2)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(MONEY_SUM)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY_SUM)


def classify_ledger(entries: DataFrame, active=codes.ACTIVE_TYPES, reward=codes.REWARD_TYPES,
                    commission=codes.COMMISSION_TYPES) -> DataFrame:
    """Flags each entry as activity, reward or commission by its type code."""
    return entries.withColumns({
        "is_active": F.col("billt_id").isin(list(active)),
        "is_reward": F.col("billt_id").isin(list(reward)),
        "is_commision": F.col("billt_id").isin(list(commission)),
    })


def _withdrawal_text(intro: Column) -> Column:
    text = intro
    for word in WITHDRAWAL_TEXT_NOISE:
        text = F.replace(text, F.lit(word), F.lit(""))
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def normalize_withdrawals(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Withdrawal amounts read from the entry text; returns (kept entries, rejects).

    Completed withdrawals (type 14) take minus the number written in ``intro``;
    an empty text gives 0.  Frozen and refunded ones (11, 15) become 0.  A
    completed withdrawal whose text holds no plain decimal number is left out
    and returned in the rejects, with its ``unique_id``, reason and text.
    """
    text = _withdrawal_text(F.coalesce(F.col("intro"), F.lit("")))
    is_done = F.col("billt_id") == codes.WITHDRAWAL_DONE
    readable = (text == F.lit("")) | (text.rlike(PLAIN_DECIMAL) & text.try_cast(MONEY).isNotNull())
    marked = entries.withColumn("_ok", ~is_done | readable)
    amount = F.when(text == F.lit(""), F.lit(0).cast(MONEY)).otherwise(-text.try_cast(MONEY))
    kept = marked.where("_ok").withColumn(
        "money",
        F.when(is_done, amount.cast(MONEY))
        .when(F.col("billt_id").isin(list(codes.WITHDRAWAL_ZEROED)), F.lit(0).cast(MONEY))
        .otherwise(F.col("money")),
    ).drop("_ok")
    rejects = marked.where(~F.col("_ok")).select(
        F.lit("ledger").alias("source"), F.col("unique_id").alias("ref"),
        F.lit(WITHDRAWAL_REJECT_REASON).alias("reason"), F.col("intro").alias("raw"),
    )
    return kept, rejects


def user_dimension(members: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One current user per tenant and user id, with segment flag, immunity flag and ``extra`` columns.

    The current version of every member key is taken first; when several
    member keys of a tenant carry the same user id, the most recently updated
    one (then the latest landed, then the greatest key) stands for the user,
    so every entry joins one user and every user has one segment.  Only the
    columns needed are carried through the version picks.
    """
    cols = ["unique_id", "app_code", "owner_code", "user_id", "robot_flag", "innernum_flag", "death_flag",
            "last_update_time", "landed_at"] + [c for c in extra if c != "create_time"]
    if "create_time" in extra:
        cols.append("create_time")
    current = pick_version(members.select(*cols), "unique_id", ["last_update_time", "landed_at"], latest=True)
    per_user = pick_version(current.where(valid_rows(current)), TENANT + ["user_id"],
                            ["last_update_time", "landed_at", "unique_id"], latest=True)
    return per_user.select(
        *TENANT, "user_id", is_real_flag().alias("is_real"),
        F.coalesce(F.col("death_flag"), F.lit(0)).cast("int").alias("death_flag"), *extra)


def ledger_details(entries: DataFrame, users: DataFrame) -> DataFrame:
    """Entries joined to their current user's segment flag and immunity flag.

    ``entries`` are normalized ledger rows; ``users`` is a user dimension
    (see ``user_dimension``), whose extra columns are carried along.  The join
    is on tenant and user id; entries of unknown users drop out.  The user
    side is one row per user, so at runtime adaptive execution either
    broadcasts it (when its measured size is small) or splits the partitions
    of hot users.
    """
    base = TENANT + ["user_id", "is_real", "death_flag"]
    extra = [c for c in users.columns if c not in base and c not in entries.columns]
    return entries.join(users.select(*base, *extra), on=TENANT + ["user_id"], how="inner").select(
        "unique_id", "app_code", "owner_code", "id", "user_id", "billt_id", "biz_id", "money", "intro",
        "create_time", "is_real", "death_flag", *extra,
    )


def _by_day(df: DataFrame) -> DataFrame:
    return df.withColumn("create_date", F.to_date("create_time"))


def per_user_type(details: DataFrame) -> DataFrame:
    """Money and entries per tenant, day, segment, user and entry type.

    The one shuffle of the details that the activity, type, withdrawal and
    profit metrics share; partial aggregation collapses each task's rows
    first, so a dominant account sends one row per day and type per task.
    Details hold one row per entry, so entries are counted as rows.
    """
    return (with_segments(_by_day(details)).groupBy(*TENANT_DAY_SEGMENT, "user_id", "billt_id")
            .agg(money_sum("money").alias("m"), F.count(F.lit(1)).alias("n")))


def activity_from(user_types: DataFrame, active=codes.ACTIVE_TYPES, reward=codes.REWARD_TYPES,
                  commission=codes.COMMISSION_TYPES) -> DataFrame:
    per_user = user_types.groupBy(*TENANT_DAY_SEGMENT, "user_id").agg(
        F.max(F.col("billt_id").isin(list(active))).alias("a"),
        F.max(F.col("billt_id").isin(list(reward))).alias("r"),
        F.max(F.col("billt_id").isin(list(commission))).alias("c"))
    return per_user.groupBy(*TENANT_DAY_SEGMENT).agg(
        F.count_if("a").alias("active_user_count"),
        F.count_if("r").alias("reward_user_count"),
        F.count_if("c").alias("commision_user_count"),
    )


def by_type_from(user_types: DataFrame) -> DataFrame:
    return user_types.groupBy(*TENANT_DAY_SEGMENT, "billt_id").agg(
        money_sum("m").alias("money"),
        F.count(F.lit(1)).alias("user_count"),
        F.sum("n").cast("bigint").alias("entry_count"),
    )


def profit_from(user_types: DataFrame) -> DataFrame:
    return user_types.groupBy(*TENANT_DAY_SEGMENT).agg(money_sum("m").alias("user_profit"))


def withdrawals_from(by_type: DataFrame) -> DataFrame:
    return by_type.where(F.col("billt_id") == codes.WITHDRAWAL_DONE).select(
        *TENANT_DAY_SEGMENT, F.abs(F.col("money")).cast(MONEY_SUM).alias("cash_money"),
        F.col("user_count").alias("cash_user_count"), F.col("entry_count").alias("cash_count"))


def daily_activity(details: DataFrame) -> DataFrame:
    """Distinct active, rewarded and commission-earning users per tenant, day and segment."""
    return activity_from(per_user_type(details))


def daily_user_profit(details: DataFrame) -> DataFrame:
    """Signed sum of all entries per tenant, day and segment, recharges and withdrawals included."""
    return with_segments(_by_day(details)).groupBy(*TENANT_DAY_SEGMENT).agg(money_sum("money").alias("user_profit"))


def approx_daily_active_users(details: DataFrame, precision: int = 14) -> DataFrame:
    """Approximate distinct users with any entry per tenant, day and segment.

    A sketch keeps the users themselves while they are few, so small counts are exact;
    with 2^14 registers the standard error is under 1%.
    """
    return with_segments(_by_day(details)).groupBy(*TENANT_DAY_SEGMENT).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", precision)).cast("bigint").alias("approx_users"))


def ledger_by_type(details: DataFrame) -> DataFrame:
    """Signed money, distinct users and distinct entries per tenant, day, segment and type."""
    return by_type_from(per_user_type(details))


def ledger_type_pivot(by_type: DataFrame, types=codes.REPORTED_TYPES) -> DataFrame:
    """One column triple per reported type: ``sumall_N`` money, ``count_N`` users, ``count_id_N`` entries.

    The listed pivot values keep Spark from running a job to discover them.
    """
    wide = (
        by_type.where(F.col("billt_id").isin(list(types)))
        .groupBy(*TENANT_DAY_SEGMENT)
        .pivot("billt_id", list(types))
        .agg(F.first("money").alias("sumall"), F.first("user_count").alias("count"),
             F.first("entry_count").alias("count_id"))
    )
    cols = [f"CAST(coalesce(`{t}_{name}`, 0) AS {typ}) AS {name}_{t}"
            for name, typ in (("sumall", MONEY_SUM), ("count_id", "bigint"), ("count", "bigint")) for t in types]
    return wide.selectExpr(*TENANT_DAY_SEGMENT, *cols)


def daily_withdrawals(details: DataFrame) -> DataFrame:
    """Completed withdrawals per tenant, day and segment: money, users and requests."""
    return withdrawals_from(by_type_from(per_user_type(details.where(F.col("billt_id") == codes.WITHDRAWAL_DONE))))


def manual_adjustments(details: DataFrame) -> DataFrame:
    """Manual adjustments per tenant and day: credits and debits of real and house accounts."""
    adj = _by_day(details.where(F.col("billt_id") == codes.MANUAL_ADJUSTMENT))
    real, credit, debit = F.col("is_real"), F.col("money") > 0, F.col("money") < 0

    def part(cond: Column) -> Column:
        return F.coalesce(money_sum(F.when(cond, F.abs("money"))), zero_money())

    return adj.groupBy(*TENANT_DAY).agg(
        part(real & credit).alias("increase_member_money_out"),
        part(real & debit).alias("reduce_member_money_In"),
        part(~real & credit).alias("increase_in_money"),
        part(~real & debit).alias("reduce_in_money"),
    )


def running_balances(daily_profit: DataFrame, spine: DataFrame, opening: DataFrame | None = None) -> DataFrame:
    """Opening and closing balances on the spine from a series of daily profits.

    ``daily_profit`` holds ``user_profit`` per tenant, day and segment for
    every day up to the spine's last day (days before the spine included).
    ``opening`` may give, per tenant and segment, a balance carried in from
    days that ``daily_profit`` leaves out.  The window runs per tenant and
    segment over days, a series of a few hundred rows each.
    """
    zero = F.lit(0).cast(MONEY_SUM)
    grid = spine.select(*TENANT_DAY_SEGMENT).withColumn("on_spine", F.lit(True))
    profits = daily_profit.select(*TENANT_DAY_SEGMENT, "user_profit").withColumn("on_spine", F.lit(False))
    days = (
        grid.withColumn("user_profit", zero)
        .unionByName(profits)
        .groupBy(*TENANT_DAY_SEGMENT)
        .agg(money_sum("user_profit").alias("user_profit"), F.max("on_spine").alias("on_spine"))
    )
    if opening is not None:
        days = days.join(opening.select(*TENANT, "user_flag", "opening_balance"), TENANT + ["user_flag"], "left")
    else:
        days = days.withColumn("opening_balance", zero)
    w = (Window.partitionBy(*TENANT, "user_flag").orderBy("create_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    balances = days.withColumn(
        "final_balance",
        (F.sum("user_profit").over(w) + F.coalesce(F.col("opening_balance"), zero)).cast(MONEY_SUM),
    )
    return balances.where("on_spine").select(
        *TENANT_DAY_SEGMENT, F.col("user_profit").cast(MONEY_SUM).alias("user_profit"),
        (F.col("final_balance") - F.col("user_profit")).cast(MONEY_SUM).alias("initial_balance"),
        "final_balance",
    )
