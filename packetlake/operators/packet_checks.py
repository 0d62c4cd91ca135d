"""Checks of red packets: bookings against packets and grabs, and money moved between players."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packetlake.operators.ledger import money_sum, zero_money
from packetlake.operators.segments import TENANT
from packetlake.schemas import MONEY_SUM
from packetlake.session import materialize


def with_booking(moves: DataFrame, entries: DataFrame) -> DataFrame:
    """``moves`` (packets or grabs) with ``entry_state``: how the ledger booked them.

    An entry belongs to a move if it has its tenant and the id in ``bill_id``.  The state is
    'missing' without any entry, 'equal' if one has the move's money whatever its sign, else
    'different'.  A source id names few entries, so their amounts fit in a list.
    """
    booked = entries.groupBy(*TENANT, F.col("id").alias("bill_id")).agg(F.collect_set(F.abs("money")).alias("_booked"))
    state = (F.when(F.col("_booked").isNull(), "missing").when(F.array_contains("_booked", F.col("money")), "equal")
             .otherwise("different"))
    return moves.join(booked, [*TENANT, "bill_id"], "left").withColumn("entry_state", state).drop("_booked")


def reconcile_packets(packets: DataFrame, grabs: DataFrame, entries: DataFrame) -> DataFrame:
    """Every packet beside the sum of its grabs, and how the ledger booked both.

    ``open_shares`` and ``open_money`` are what nobody has grabbed yet; below 0, too much was given out.
    """
    taken = with_booking(grabs, entries).groupBy(*TENANT, F.col("redb_id").alias("id")).agg(
        F.count("*").alias("n"), money_sum("money").alias("m"),
        F.count_if(F.col("entry_state") == "missing").alias("missing"),
        F.count_if(F.col("entry_state") == "different").alias("different"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return with_booking(packets, entries).join(taken, [*TENANT, "id"], "left").select(
        "unique_id", *TENANT, "id", "user_id", "type", "money", "total", "create_time",
        count("n").alias("grab_count"), F.coalesce("m", zero_money()).alias("grab_money"),
        (F.col("total") - count("n")).alias("open_shares"),
        (F.col("money") - F.coalesce("m", zero_money())).cast(MONEY_SUM).alias("open_money"),
        "entry_state", count("missing").alias("missing_entries"), count("different").alias("different_entries"))


def player_transfers(packets: DataFrame, grabs: DataFrame, users: DataFrame) -> DataFrame:
    """Packet money that two real players took from each other, one row per pair ``user_a`` < ``user_b``.

    A share tells how much of all that a player grabbed from real players came from the other
    one; two accounts of one person show high shares on both sides.  Grabs are summed per sender
    and grabber before pairs and shares are formed.
    """
    real = users.where("is_real").select(*TENANT, "user_id")
    sent = packets.join(real, [*TENANT, "user_id"], "left_semi").select(*TENANT, F.col("id").alias("redb_id"), F.col("user_id").alias("sender"))
    got = grabs.join(real, [*TENANT, "user_id"], "left_semi").select(*TENANT, "redb_id", F.col("user_id").alias("grabber"), "money")
    moved = materialize(
        got.join(sent, [*TENANT, "redb_id"]).where("sender != grabber").groupBy(*TENANT, "sender", "grabber")
        .agg(F.count("*").alias("n"), F.coalesce(money_sum("money"), zero_money()).alias("m")), "player_transfers")
    up = F.col("sender") < F.col("grabber")
    count = lambda on: F.coalesce(F.sum(F.when(on, F.col("n"))), F.lit(0)).cast("bigint")
    money = lambda on: F.coalesce(money_sum(F.when(on, F.col("m"))), zero_money())
    pairs = moved.groupBy(*TENANT, F.least("sender", "grabber").alias("user_a"), F.greatest("sender", "grabber").alias("user_b")).agg(
        count(up).alias("a_to_b_grabs"), money(up).alias("a_to_b_money"), count(~up).alias("b_to_a_grabs"), money(~up).alias("b_to_a_money"))
    grabbed = moved.groupBy(*TENANT, "grabber").agg(money_sum("m").cast("double").alias("all"))
    for side, part in (("a", "b_to_a_money"), ("b", "a_to_b_money")):
        whole = grabbed.select(*TENANT, F.col("grabber").alias(f"user_{side}"), F.col("all").alias("_all"))
        share = F.when(F.col("_all") != 0, F.col(part).cast("double") / F.col("_all")).otherwise(0.0)
        pairs = pairs.join(whole, [*TENANT, f"user_{side}"], "left").withColumn(f"share_of_{side}", share).drop("_all")
    return pairs.select(*TENANT, "user_a", "user_b", "a_to_b_grabs", "a_to_b_money", "b_to_a_grabs", "b_to_a_money", "share_of_a", "share_of_b")
