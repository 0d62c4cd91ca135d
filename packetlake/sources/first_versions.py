"""A kept table of facts as first landed, in one folder per day.

A stored fact never changes: of all landings of a key, the first one counts.  Finding it
anew for every report means reading all landings.  This table holds the first versions
already found, so a range of days is read from the files of these days alone, and an update
reads only what landed since the last one.

An update writes its rows below ``rows/until=<time>/dt=<day>`` and then notes the time in
``updates``.  If it fails on the way, the next one finds its rows and adds what is missing.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructType

from packetlake.sources.stored import pick_version
from packetlake.sources.tables import as_date, as_timestamp, scan_or_empty


@dataclass(frozen=True)
class FirstVersions:
    """The table of first versions at ``path``, one row per ``key``.

    ``order`` names the columns that decide which landing is first; the first of them is the
    landing time.  ``created`` is the time by which rows are dealt to days, and ``cluster``
    names columns that order a day's rows, so filters on them skip files.
    """
    path: str
    key: str = "unique_id"
    order: tuple[str, ...] = ("landed_at", "money")
    created: str = "create_time"
    cluster: tuple[str, ...] = ("billt_id",)

    def _last_update(self, spark: SparkSession) -> Row | None:
        """The latest finished update: its ``until`` in microseconds and the columns of the rows."""
        updates = scan_or_empty(spark, f"{self.path}/updates", [("until", "bigint"), ("columns", "string")])
        return updates.orderBy(F.desc("until")).first()

    def update(self, landings: DataFrame, until=None) -> None:
        """Adds the first versions among ``landings`` that landed before ``until``, by default all.

        Rows may no longer land before ``until``.  Rows that landed before the last update's
        ``until`` aren't read.  Keys already kept stay as they are, whatever day their later
        versions name.
        """
        spark, landed, last = landings.sparkSession, F.unix_micros(self.order[0]), self._last_update(landings.sparkSession)
        new = landings if last is None else landings.where(F.col(self.order[0]) >= F.timestamp_micros(F.lit(last.until)))
        if until is None:
            end = new.agg(F.max(landed) + 1).first()[0] or 0
        else:
            end = spark.range(1).select(F.unix_micros(as_timestamp(until))).first()[0]
        if last is not None and end <= last.until:
            return
        first = pick_version(new.where(landed < end), self.key, list(self.order), latest=False)
        if last is not None:
            kept = self._rows(spark, last).where(F.col("until") != end)
            first = first.join(kept.select(self.key), self.key, "left_anti").select(landings.columns)
        (first.withColumn("dt", F.to_date(self.created)).repartitionByRange("dt", *self.cluster, self.created)
         .sortWithinPartitions("dt", *self.cluster).write.mode("overwrite").partitionBy("dt").parquet(f"{self.path}/rows/until={end}"))
        note = spark.range(1).select(F.lit(end).cast("bigint").alias("until"), F.lit(landings.schema.json()).alias("columns"))
        note.coalesce(1).write.mode("append").parquet(f"{self.path}/updates")

    def _rows(self, spark: SparkSession, last: Row) -> DataFrame:
        columns = StructType.fromJson(json.loads(last.columns)).add("until", LongType()).add("dt", DateType())
        return spark.read.schema(columns).parquet(f"{self.path}/rows")

    def read(self, start=None, end=None) -> DataFrame:
        """The kept rows of days ``[start, end)``, from the files of these days alone."""
        spark = SparkSession.active()
        last = self._last_update(spark)
        if last is None:
            raise FileNotFoundError(f"no facts are kept at {self.path}; call update first")
        days = [F.col("dt") >= as_date(start)] * (start is not None) + [F.col("dt") < as_date(end)] * (end is not None)
        return reduce(DataFrame.where, days, self._rows(spark, last)).drop("until", "dt")
