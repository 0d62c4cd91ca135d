"""Writers: keyed tables with idempotent batch writes, date-partitioned appends, rejects.

A keyed table is an append log of batches plus a keyed reduction on read.
Each batch is written to its own folder named by its batch id, replacing that
folder if the batch runs again, so a retried or restarted batch writes the
same rows once.  Reading keeps, per key, the last (or first) row by an
explicit order, so the result does not depend on write order.  With a
table format that supports ``MERGE INTO`` the same behaviour maps onto a merge.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from packetlake.sources.stored import pick_version


@dataclass
class KeyedTable:
    """A table with one current row per ``key``, a column or a list of columns.

    ``order`` names the columns that decide which row is current; ``keep`` is
    ``"last"`` (upsert: the greatest order wins) or ``"first"`` (insert if
    absent: the least order wins).
    """
    path: str
    key: str | list[str]
    order: list[str]
    keep: str = "last"

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Writes one batch of rows, replacing an earlier attempt of the same batch.

        Later batches have greater ids; ids order rows that tie on ``order``.
        """
        df.write.mode("overwrite").parquet(f"{self.path}/batch={int(batch_id):012d}")

    def log(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.parquet(self.path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The current row per key over all batches, without the batch column."""
        rows = self.log(spark)
        if rows is None:
            return None
        rows = rows.withColumn("batch", F.col("batch").cast("bigint"))
        current = pick_version(rows, self.key, self.order + ["batch"], latest=(self.keep == "last"))
        return current.drop("batch")


def compact_to(spark: SparkSession, table: KeyedTable, path: str) -> KeyedTable:
    """Writes ``table``'s current rows as the first batch of a new keyed table at ``path``.

    A long-running stream can move to the compacted table (as its seed batch)
    so reads no longer merge every earlier batch; nothing is deleted here.
    """
    current = table.read(spark)
    compacted = KeyedTable(path, table.key, table.order, table.keep)
    if current is not None:
        compacted.write_batch(current, 0)
    return compacted


def upsert_by_key(spark: SparkSession, df: DataFrame, path: str, key: str, order: list[str],
                  batch_id: int = 0) -> DataFrame:
    """Writes ``df`` as one batch of the keyed table at ``path`` and returns the table as read back."""
    table = KeyedTable(path, key, order, "last")
    table.write_batch(df, batch_id)
    return table.read(spark)


def write_partitioned(df: DataFrame, path: str, time_col: str = "create_time", max_rows: int = 1_000_000,
                      mode: str = "append") -> None:
    """Appends rows under ``dt=<date>`` folders in files of at most ``max_rows`` rows.

    Rows are range-partitioned on (day, time), so a heavy day spreads over
    several tasks while each task holds few days and writes few files.
    """
    dated = df.withColumn("dt", F.to_date(time_col))
    (dated.repartitionByRange("dt", time_col)
     .write.mode(mode).partitionBy("dt").option("maxRecordsPerFile", max_rows).parquet(path))


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Appends reject rows (source, ref, reason, raw)."""
    rejects.write.mode("append").parquet(path)
