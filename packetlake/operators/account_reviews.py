"""Reviews of single accounts: value of payers, former segments, and stakes before a withdrawal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from packetlake import codes
from packetlake.operators.ledger import money_sum, zero_money
from packetlake.operators.segments import TENANT, is_real_flag, segment_of
from packetlake.session import materialize
from packetlake.sources.stored import pick_version
from packetlake.sources.tables import as_date

USER = [*TENANT, "user_id"]


def recharge_rfm(details: DataFrame, end) -> DataFrame:
    """Recency, frequency and amount of each payer's recharges against the means of its tenant.

    A figure equal to the mean is on neither side, so a tenant's only payer has no flag set.
    Figures times payers are compared with sums, which needs no rounded mean.
    """
    payers = materialize(details.groupBy(*USER, segment_of(F.col("is_real")).cast("int").alias("user_flag")).agg(
        F.date_diff(as_date(end), F.to_date(F.max("create_time"))).alias("no_recharge_days"),
        F.count("*").alias("recharge_count"), money_sum("money").alias("recharge_money")), "recharge_rfm")
    sums = payers.groupBy(*TENANT).agg(F.count("*").alias("n"), F.sum("no_recharge_days").alias("days"),
                                       F.sum("recharge_count").alias("times"), F.sum("recharge_money").alias("amount"))
    return payers.join(sums, TENANT).select(
        *USER, "user_flag", "no_recharge_days", "recharge_count", "recharge_money",
        (F.col("no_recharge_days") * F.col("n") < F.col("days")).alias("is_recent"),
        (F.col("recharge_count") * F.col("n") > F.col("times")).alias("is_frequent"),
        (F.col("recharge_money") * F.col("n") > F.col("amount")).alias("is_valuable"))


def segment_periods(members: DataFrame, users: DataFrame) -> DataFrame:
    """When each of ``users`` was a real or a house account, by all versions of its member key.

    ``users`` names one ``unique_id`` per user.  Of versions with one update time the last landed
    one counts, on ties a house one.  The first period has no lower and the last no upper bound.
    """
    versions = pick_version(members.select("unique_id", "last_update_time", "landed_at", (~is_real_flag()).alias("house")),
                            ["unique_id", "last_update_time"], ["landed_at", "house"], latest=True)
    in_time = Window.partitionBy("unique_id").orderBy("last_update_time")
    turns = versions.withColumn("_before", F.lag("house").over(in_time)).where("_before IS NULL OR _before != house")
    number = F.row_number().over(in_time)
    periods = turns.select("unique_id", segment_of(~F.col("house")).cast("int").alias("user_flag"), number.alias("period_number"),
                           F.when(number > 1, F.col("last_update_time")).alias("valid_from"),
                           F.lead("last_update_time").over(in_time).alias("valid_to"))
    return users.select("unique_id", *USER).join(periods, "unique_id").drop("unique_id")


def segment_history(periods: DataFrame, entries: DataFrame) -> DataFrame:
    """``periods`` with the number and the money of the user's entries in each.

    Entries without a time count in the first period.
    """
    time = F.col("create_time")
    inside = ((F.col("valid_from").isNull() | (time >= F.col("valid_from"))) & (F.col("valid_to").isNull() | (time < F.col("valid_to")))
              | F.col("valid_from").isNull() & time.isNull())
    sums = entries.select(*USER, "create_time", "money").join(periods, USER).where(inside).groupBy(*USER, "period_number").agg(
        F.count("*").alias("n"), money_sum("money").alias("m"))
    return periods.join(sums, [*USER, "period_number"], "left").select(
        *USER, "period_number", "user_flag", "valid_from", "valid_to",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("entry_count"), F.coalesce("m", zero_money()).alias("user_profit"))


def _sums_before(moves: DataFrame, points: DataFrame, sums: list[str]) -> DataFrame:
    """``points`` with the user's ``sums`` over all ``moves`` before the point's time ``at``.

    Running sums are formed within a day and over a user's days apart, so an account with a
    large share of all moves is spread over many tasks.
    """
    dated = moves.withColumn("day", F.to_date("at")).unionByName(points.withColumn("day", F.to_date("at")), allowMissingColumns=True)
    earlier = Window.partitionBy(*USER, "day").orderBy(F.unix_micros("at")).rangeBetween(Window.unboundedPreceding, -1)
    in_day = dated.select("*", *(F.sum(c).over(earlier).alias(f"_{c}") for c in sums)).where("sign IS NOT NULL")
    days = dated.groupBy(*USER, "day").agg(*(F.sum(c).alias(c) for c in sums))
    past = Window.partitionBy(*USER).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select(*USER, "day", *(F.sum(c).over(past).alias(f"_past_{c}") for c in sums))
    whole = [(F.coalesce(f"_{c}", zero_money()) + F.coalesce(f"_past_{c}", zero_money())).alias(c) for c in sums]
    return in_day.join(before, [*USER, "day"]).select(*points.columns, *whole)


def withdrawal_turnover(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """What each withdrawing user recharged, won as rewards and staked since the last paid withdrawal.

    ``requests`` holds the current state of each request.  An entry can count for several requests.
    """
    earlier = Window.partitionBy(*TENANT, "target_id").orderBy(F.unix_micros("create_time")).rangeBetween(Window.unboundedPreceding, -1)
    paid = F.max(F.when(F.col("status") == 2, F.col("create_time"))).over(earlier)
    asked = materialize(requests.where((F.col("target_id") >= 0) & (F.col("owner_code") != "")).select(
        "unique_id", *TENANT, "target_id", "status", "money", "create_time", paid.alias("previous_paid_time")), "withdrawal_turnover")
    kind, money = F.col("billt_id"), F.col("money")
    parts = {"recharge_money": F.when(kind.isin(list(codes.RECHARGE_TYPES)), money),
             "reward_money": F.when(kind.isin(list(codes.REWARD_TYPES)), money),
             "stake_money": F.when(kind.isin(list(codes.ACTIVE_TYPES)) & (money < 0), -money)}
    moves = entries.select(*USER, F.col("create_time").alias("at"), *(part.alias(name) for name, part in parts.items()))
    moves = materialize(moves.where(F.coalesce(*parts).isNotNull() & F.col("at").isNotNull()), "withdrawal_turnover")
    ends = F.explode(F.array(F.struct(F.lit(1).alias("sign"), F.col("create_time").alias("at")),
                             F.struct(F.lit(-1).alias("sign"), F.col("previous_paid_time").alias("at"))))
    points = asked.select("unique_id", *TENANT, F.col("target_id").alias("user_id"), ends.alias("end")).select("unique_id", *USER, "end.*")
    sums = _sums_before(moves, points.where("at IS NOT NULL"), list(parts)).groupBy("unique_id").agg(
        *(money_sum(F.col("sign") * F.col(name)).alias(f"_{name}") for name in parts))
    return asked.join(sums, "unique_id", "left").select(*asked.columns, *(F.coalesce(f"_{name}", zero_money()).alias(name) for name in parts))
