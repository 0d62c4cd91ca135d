"""Jobs for payment and fraud reviews over all dates of the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from packetlake.jobs import report
from packetlake.jobs.common import DEFAULT_END, Tables, normalized_entries
from packetlake.operators import account_reviews, ledger, packet_checks
from packetlake.sources import stored


def _valid_facts(landed: DataFrame) -> DataFrame:
    facts = stored.stored_facts(landed)
    return facts.where(stored.valid_rows(facts))


def packet_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every packet beside its grabs and the ledger entries of both, to find missing or wrong bookings."""
    t = Tables(spark, root)
    return packet_checks.reconcile_packets(_valid_facts(t.packets), _valid_facts(t.grabs), stored.read_ledger(t.ledger))


def player_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Packet money that real players took from each other, to find pairs that shift money between accounts."""
    t = Tables(spark, root)
    return packet_checks.player_transfers(_valid_facts(t.packets), _valid_facts(t.grabs), ledger.user_dimension(t.members))


def recharge_rfm(spark: SparkSession, root: str, end=DEFAULT_END) -> DataFrame:
    """Payers by recency, frequency and amount of their recharges before ``end``, for campaigns and win-back."""
    return account_reviews.recharge_rfm(report.recharge_details(spark, root, end), end)


def segment_history(spark: SparkSession, root: str) -> DataFrame:
    """When each user was a real or a house account, with the money result of each period."""
    t = Tables(spark, root)
    periods = account_reviews.segment_periods(t.members, ledger.user_dimension(t.members, ("unique_id",)))
    return account_reviews.segment_history(periods, normalized_entries(t))


def withdrawal_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Recharges, rewards and stakes since the last paid withdrawal, for the check before paying a request."""
    t = Tables(spark, root)
    return account_reviews.withdrawal_turnover(stored.current_versions(t.cash_draws), stored.read_ledger(t.ledger))
