"""Reading landed tables: plain scans, time-range scans, optional tables, JSON.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
All readers stay lazy so that Catalyst pushes filters and column pruning into
the Parquet scan.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from packetlake import schemas
from packetlake.codes import DEFAULT_APP_CODE


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The landed table ``name`` of the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def as_timestamp(value) -> Column:
    """A literal timestamp from a date, datetime or ``yyyy-MM-dd[ HH:mm:ss]`` text."""
    if isinstance(value, Column):
        return value
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.to_timestamp(F.lit(str(value)))


def as_date(value) -> Column:
    if isinstance(value, Column):
        return value
    return F.to_date(F.lit(str(value)[:10]))


def in_time_range(col: str, start, end) -> Column:
    """Half-open ``start <= col < end`` on timestamps; either bound may be None."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= as_timestamp(start))
    if end is not None:
        cond = cond & (F.col(col) < as_timestamp(end))
    return cond


def in_day_range(col: str, start, end) -> Column:
    """Half-open day range ``start <= date(col) < end``; either bound may be None.

    Written on the timestamp itself (midnight bounds) so the scan can push it down.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= F.to_timestamp(as_date(start)))
    if end is not None:
        cond = cond & (F.col(col) < F.to_timestamp(as_date(end)))
    return cond


def scan_time_range(df: DataFrame, time_col: str, start, end, app_code: str | None = DEFAULT_APP_CODE) -> DataFrame:
    """Rows of one product with ``start <= time_col < end``, otherwise unchanged."""
    cond = in_time_range(time_col, start, end)
    if app_code is not None:
        cond = cond & (F.col("app_code") == F.lit(app_code))
    return df.where(cond)


def scan_or_empty(spark: SparkSession, path: str, columns: list[tuple[str, str]]) -> DataFrame:
    """The table at ``path``, or no rows of the given columns when nothing is there yet.

    Only a missing path gives the empty table; any other read failure raises.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if getattr(exc, "getCondition", lambda: None)() == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schemas.struct_of(columns))
        raise
