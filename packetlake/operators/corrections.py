"""Corrections of stored daily figures, carried into every later running total.

A stored day can be missing, hold null figures, or have been computed before all of its
facts had landed.  Such days are computed anew; all others keep their stored figures.
Running totals are sums over the whole corrected series, so a correction reaches each
later day without that day's facts being read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from packetlake.operators.segments import TENANT, TENANT_DAY, TENANT_DAY_SEGMENT
from packetlake.schemas import MONEY_SUM

#: Columns of a repaired report and their types.
REPORT = {"regi_user_count": "bigint", "regi_user_count_all": "bigint", "user_profit": MONEY_SUM, "initial_balance": MONEY_SUM,
          "final_balance": MONEY_SUM, "recomputed": "boolean"}


def unrepaired(stored: DataFrame) -> DataFrame:
    """A stored report's own figures in the columns of a repaired one; what only a repair can tell is null."""
    columns = [(F.col(c) if c in stored.columns else F.lit(None)).cast(kind).alias(c) for c, kind in REPORT.items()]
    return stored.select(*TENANT, F.col("create_date").cast("date").alias("create_date"), "user_flag", *columns)


def complete_days(figures: DataFrame, late: DataFrame) -> DataFrame:
    """The tenants' days whose stored figures all stand: three segments without nulls, and no late facts."""
    whole = F.col("regi_user_count").isNotNull() & F.col("user_profit").isNotNull()
    days = figures.groupBy(*TENANT_DAY).agg(F.count_if(whole).alias("n")).where("n = 3").drop("n")
    return days.join(late, TENANT_DAY, "left_anti")


def without_days(entries: DataFrame, days: DataFrame) -> DataFrame:
    """Ledger entries of all other days of their tenant."""
    dated = entries.withColumn("create_date", F.to_date("create_time"))
    return dated.join(days, TENANT_DAY, "left_anti").select(entries.columns)


def repaired(figures: DataFrame, late: DataFrame, registrations: DataFrame, profits: DataFrame, spine: DataFrame) -> DataFrame:
    """The spine with repaired figures and running totals.

    ``registrations`` and ``profits`` are computed figures of at least the days that aren't
    complete; a day without any is 0.  ``late`` names the tenants' days whose stored figures
    no longer stand.  Totals include days before the spine.
    """
    keys = [F.col(c) for c in TENANT_DAY_SEGMENT]
    rows = (figures.select(*keys, "regi_user_count", "user_profit")
            .unionByName(registrations.select(*keys, F.col("regi_user_count").alias("new_count")), allowMissingColumns=True)
            .unionByName(profits.select(*keys, F.col("user_profit").alias("new_profit")), allowMissingColumns=True)
            .unionByName(spine.select(*keys, F.lit(True).alias("on_spine")), allowMissingColumns=True))
    values = ("regi_user_count", "user_profit", "new_count", "new_profit", "on_spine")
    days = rows.groupBy(*TENANT_DAY_SEGMENT).agg(*(F.max(c).alias(c) for c in values))
    days = days.join(late.select(*TENANT_DAY, F.lit(True).alias("late")), TENANT_DAY, "left")
    stands = {c: F.col("late").isNull() & F.col(c).isNotNull() for c in ("regi_user_count", "user_profit")}
    figure = lambda c, new: F.when(stands[c], F.col(c)).otherwise(F.coalesce(new, F.lit(0))).cast(REPORT[c])
    days = days.withColumns({"regi_user_count": figure("regi_user_count", "new_count"), "user_profit": figure("user_profit", "new_profit"),
                             "recomputed": ~(stands["regi_user_count"] & stands["user_profit"])})
    # A series has one row per day.
    so_far = Window.partitionBy(*TENANT, "user_flag").orderBy("create_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda c, name: F.sum(c).over(so_far).cast(REPORT[name])
    days = days.withColumns({"regi_user_count_all": total("regi_user_count", "regi_user_count_all"), "final_balance": total("user_profit", "final_balance")})
    return days.where("on_spine").withColumn("initial_balance", (F.col("final_balance") - F.col("user_profit")).cast(MONEY_SUM)).select(
        *TENANT_DAY_SEGMENT, *REPORT)
