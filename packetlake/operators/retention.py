"""Retention: how many newly registered users still play on later days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packetlake import codes
from packetlake.operators.segments import TENANT, with_segments
from packetlake.sources.tables import as_date, in_day_range


def registration_retention(users: DataFrame, entries: DataFrame, start, end, active=codes.ACTIVE_TYPES) -> DataFrame:
    """Active users per tenant, registration day, segment and day since registration, up to ``end``.

    ``users`` is a user dimension with ``create_time``; ``entries`` are ledger rows of the range.
    Entries are reduced to one row per user and day before they meet the users, so a dominant
    account is one row a day.
    """
    new = users.where(in_day_range("create_time", start, end)).select(
        *TENANT, "user_id", "is_real", F.to_date("create_time").alias("regi_date"))
    group = [*TENANT, "regi_date", "user_flag"]
    registered = with_segments(new).groupBy(*group).agg(F.count("*").alias("regi_user_count"))
    days = F.sequence(F.lit(0), F.date_diff(as_date(end), "regi_date") - 1)
    played = entries.where(F.col("billt_id").isin(list(active))).select(*TENANT, "user_id", F.to_date("create_time").alias("day")).distinct()
    returned = played.join(new, [*TENANT, "user_id"]).where("day >= regi_date").withColumn("day_number", F.date_diff("day", "regi_date"))
    counts = with_segments(returned).groupBy(*group, "day_number").agg(F.count("*").alias("active_user_count"))
    return (registered.select(*group, F.explode(days).alias("day_number"), "regi_user_count")
            .join(counts, [*group, "day_number"], "left")
            .select(*group, "day_number", "regi_user_count", F.coalesce("active_user_count", F.lit(0)).alias("active_user_count")))
