"""Data checks: distinct-id counts for reconciliation, coverage profiles, rejects."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packetlake.schemas import MONEY_SUM
from packetlake.sources.messages import message_rejects
from packetlake.sources.stored import pick_version, valid_rows
from packetlake.sources.tables import in_day_range



def validation_counts(df: DataFrame, start=None, end=None) -> DataFrame:
    """Distinct source ids per tenant and event code in ``[start, end)``, rows as stored.

    ``app_code`` groups but is not output, so two rows may share owner and event.
    """
    return (df.where(in_day_range("create_time", start, end))
            .groupBy("app_code", "owner_code", "event_code")
            .agg(F.count_distinct("id").alias("data_count"))
            .select("owner_code", "event_code", "data_count"))


def validation_report(tables: list[DataFrame], start=None, end=None) -> DataFrame:
    """The distinct-id counts of several tables stacked and sorted by owner and event code."""
    parts = [validation_counts(t, start, end) for t in tables]
    return reduce(DataFrame.unionAll, parts).orderBy("owner_code", "event_code")


def time_profile(tables: dict[str, DataFrame], time_col: str = "create_time") -> DataFrame:
    """Row count, earliest and latest event time and latest landing per table and tenant."""
    parts = [
        df.groupBy("app_code", "owner_code").agg(
            F.count(F.lit(1)).alias("row_count"), F.min(time_col).alias("min_time"),
            F.max(time_col).alias("max_time"), F.max("landed_at").alias("max_landed"))
        .select(F.lit(name).alias("table_name"), "app_code", "owner_code", "row_count", "min_time", "max_time",
                "max_landed")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


#: How long after the start of a day its report is computed for the last time.
LAST_REFRESH = "INTERVAL '1 00:31:00' DAY TO SECOND"


def late_facts(facts: DataFrame, grace: str = LAST_REFRESH) -> DataFrame:
    """(tenant, create_date, money, landed_at) of facts that first landed after the last scheduled refresh of their day.

    A fact that landed in time and again later isn't late.
    """
    first = pick_version(facts.select("unique_id", "app_code", "owner_code", "user_id", "money", "create_time", "landed_at"),
                         "unique_id", ["landed_at", "money"], latest=False)
    day = F.to_date("create_time")
    return (first.where(valid_rows(first) & (F.col("landed_at") >= F.to_timestamp(day) + F.expr(grace)))
            .select("app_code", "owner_code", day.alias("create_date"), "money", "landed_at"))


def days_to_rebuild(ledger: DataFrame, packets: DataFrame, grabs: DataFrame) -> DataFrame:
    """Report days with late facts, and how many there are of each kind."""
    late = reduce(DataFrame.union, (late_facts(facts).withColumn("fact", F.lit(name))
                                    for name, facts in (("entries", ledger), ("packets", packets), ("grabs", grabs))))
    of = lambda name: F.col("fact") == name
    return late.groupBy("app_code", "owner_code", "create_date").agg(
        F.count_if(of("entries")).alias("late_entries"),
        F.coalesce(F.sum(F.when(of("entries"), F.col("money"))), F.lit(0)).cast(MONEY_SUM).alias("late_money"),
        F.count_if(of("packets")).alias("late_packets"), F.count_if(of("grabs")).alias("late_grabs"),
        F.max("landed_at").alias("last_landed_at"))
