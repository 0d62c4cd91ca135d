"""Session settings and shared storage locations.

Every job reads wall-clock times that are stored as UTC instants, so the session
time zone is pinned to UTC.  Adaptive execution is switched on so that Spark
re-plans joins from runtime sizes (a side is broadcast only once its measured
size is below the threshold), coalesces small shuffle partitions and splits
skewed join partitions, such as the one holding a dominant house account.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Runtime SQL settings applied by every job.  All are session-level and safe to
# set on a running session.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    # A dominant account's join partition is split even where an aggregation by user follows,
    # at the price of one more shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    # Keys of a date range filter the history they are joined to, however large the table.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "100TB",
    # Below this size a history is cheap to shuffle; above it only the range's keys are.
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "64MB",
    # JSON objects that repeat a field keep its last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Keep ANSI semantics; all text-to-number conversions use try_ functions.
    "spark.sql.ansi.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on and return the session."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "packetlake", master: str | None = None) -> SparkSession:
    """A session for command-line runs; on a cluster the master comes from spark-submit."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in RUNTIME_SETTINGS.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and stream progress.

    It is the folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``), else the session's warehouse folder.  On a cluster
    a warehouse that lies in a local folder by default is refused: every executor would
    write to its own disk, and nobody could read the whole table.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir", "")
        # Spark's own choice is a folder of this name where the driver runs.
        unnamed = root.startswith(("file:", "/")) and root.rstrip("/").endswith("/spark-warehouse")
        if not root or unnamed and not context.master.startswith("local"):
            raise RuntimeError("no folder that all executors share: set spark.checkpoint.dir")
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared root for one run of the job ``name``."""
    return f"{shared_root(spark)}/packetlake/{name}/run-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet to a fresh folder below the shared root and reads it back.

    Used for intermediates that several aggregates read: they are computed
    once, the lineage is cut (a lost executor costs a re-read, not a
    recompute), and the file sizes give adaptive execution real statistics
    for its join choices.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
