"""Account segments, the tenant registry and the dense report grid.

A tenant is (``app_code``, ``owner_code``).  Report rows exist per tenant, day
and segment: 1 all users, 2 real players, 3 house accounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packetlake.codes import SEGMENT_ALL, SEGMENT_HOUSE, SEGMENT_REAL
from packetlake.sources.tables import as_date, in_day_range

TENANT = ["app_code", "owner_code"]
TENANT_DAY = TENANT + ["create_date"]
TENANT_DAY_SEGMENT = TENANT_DAY + ["user_flag"]


def is_real_flag(robot: str = "robot_flag", inner: str = "innernum_flag", death: str = "death_flag") -> Column:
    """A real player has robot, operator-run and immunity flags all 0 (null counts as 0)."""
    zero = F.lit(0)
    return (F.coalesce(F.col(robot), zero) == 0) & (F.coalesce(F.col(inner), zero) == 0) & \
        (F.coalesce(F.col(death), zero) == 0)


def segment_of(is_real: Column) -> Column:
    return F.when(is_real, F.lit(SEGMENT_REAL)).otherwise(F.lit(SEGMENT_HOUSE))


def classify_accounts(users: DataFrame) -> DataFrame:
    """Users marked real or house, with their immunity flag and segment."""
    return users.select(
        "unique_id", "app_code", "owner_code", "user_id",
        is_real_flag().alias("is_real"),
        F.coalesce(F.col("death_flag"), F.lit(0)).cast("int").alias("death_flag"),
        segment_of(is_real_flag()).cast("int").alias("user_flag"),
    )


def with_segments(df: DataFrame, is_real: str = "is_real") -> DataFrame:
    """Each row once for segment 1 (all) and once for its own segment (2 or 3).

    The copy is a projection inside the scan's code-generated stage, ahead of
    any partial aggregation, so it doubles no shuffle volume of grouped keys.
    """
    return df.withColumn(
        "user_flag",
        F.explode(F.array(F.lit(SEGMENT_ALL), segment_of(F.col(is_real)))),
    )


def tenant_id(app_code: Column, owner_code: Column) -> Column:
    """MD5 of app code then owner code, as hex of an unsigned number (leading zeros dropped)."""
    return F.regexp_replace(F.md5(F.concat(app_code, owner_code)), "^0+", "")


def tenant_registry(members: DataFrame, end=None) -> DataFrame:
    """Every tenant with the date of its earliest user, keyed by a hash of the tenant.

    All stored versions count; users of no tenant or with a negative id, and
    users created on or after ``end``, are ignored.
    """
    rows = members.where((F.col("user_id") >= 0) & (F.col("owner_code") != F.lit("")))
    if end is not None:
        rows = rows.where(in_day_range("create_time", None, end))
    firsts = rows.groupBy(*TENANT).agg(F.min(F.to_date("create_time")).alias("create_date"))
    return firsts.select(tenant_id(F.col("app_code"), F.col("owner_code")).alias("id"), "app_code", "owner_code",
                         "create_date")


def report_spine(tenants: DataFrame, start, end) -> DataFrame:
    """Tenant x day in ``[start, end)`` on or after the tenant's first day x segments 1-3.

    The tenant list is one row per tenant; days are generated per tenant with
    ``sequence``, so no join against a day table is needed.
    """
    first = F.greatest(F.col("create_date"), as_date(start))
    last = F.date_sub(as_date(end), 1)
    return (
        tenants.where(first <= last)
        .select(*TENANT, F.explode(F.sequence(first, last)).alias("create_date"))
        .select(*TENANT, "create_date", F.explode(F.array(*[F.lit(s) for s in (1, 2, 3)])).alias("user_flag"))
    )
