"""Shared pieces of the jobs: table loading, default range and the typed inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from packetlake.operators import ledger as ledger_ops
from packetlake.session import configure
from packetlake.sources.stored import read_ledger
from packetlake.sources.tables import load

DEFAULT_START = "2024-06-01"
DEFAULT_END = "2024-07-01"


class Tables:
    """Lazy access to the landed tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return load(self.spark, self.root, name)


def normalized_entries(t: Tables, start=None, end=None, billt_id: int | None = None) -> DataFrame:
    """Typed ledger entries of the range, of one type or all, with withdrawal amounts read from their text."""
    kept, _ = ledger_ops.normalize_withdrawals(read_ledger(t.ledger, start, end, billt_id))
    return kept


def details(t: Tables, start=DEFAULT_START, end=DEFAULT_END, billt_id: int | None = None) -> DataFrame:
    """Ledger details of the range: normalized entries, of one type or all, with their user's flags."""
    return ledger_ops.ledger_details(normalized_entries(t, start, end, billt_id), ledger_ops.user_dimension(t.members))
