"""Position of each row within its group, safe for groups of any size.

A plain ``row_number()`` over ``partitionBy(group)`` puts a whole group into
one task.  A house account can own a large share of all rows, so the order
key is cut into fixed-width buckets: one aggregation counts rows per (group,
bucket), a running sum over those counts (a few rows per group) gives each
bucket's offset, and the row number runs per (group, bucket) only.  The result
is exact whenever the order key is unique within a group, which holds for
ledger ids within a tenant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DEFAULT_BUCKET_WIDTH = 1 << 20


def ordinal_within(df: DataFrame, keys: list[str], order_col: str, name: str = "rank",
                   bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """``df`` with ``name`` = 1-based position of the row in its ``keys`` group by ``order_col``.

    No task holds more than ``bucket_width`` rows of one group.
    """
    bucketed = df.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket_width)).cast("bigint"))
    counts = bucketed.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*keys, "_bucket").orderBy(order_col)
    return (
        bucketed.join(offsets, on=keys + ["_bucket"], how="inner")
        .withColumn(name, (F.col("_offset") + F.row_number().over(within)).cast("int"))
        .select(*[F.col(f"`{c}`") for c in df.columns], name)
    )
