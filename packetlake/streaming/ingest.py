"""Structured Streaming ingestion of broker messages and binlog envelopes.

Every stream writes with ``foreachBatch``: each micro-batch is parsed once
(kept in memory for the batch), malformed messages go to a rejects table, and
rows go to keyed tables whose batch folders are replaced when a batch runs
again.  Progress is committed to the checkpoint only after the batch's writes
succeed, so a restart re-runs at most the last batch and the keyed write
absorbs the repeat.  The current row per key is chosen by broker order (or
envelope order), never by arrival order.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from packetlake import codes, schemas
from packetlake.sources import cdc, messages
from packetlake.sources.sinks import KeyedTable
from packetlake.sources.stored import stored_matches
from packetlake.sources.tables import table_path

LEDGER_NAMES = [n for n, _ in schemas.LEDGER_COLUMNS]
MEMBER_NAMES = [n for n, _ in schemas.MEMBER_COLUMNS]
CDC_ORDER = ["es", "envelope_id", "pos"]


def file_message_stream(spark: SparkSession, folder: str, table: str = "messages",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Broker records landed as ``<folder>/<table>.parquet``, a file or a folder of files, read as a stream."""
    reader = spark.readStream.schema(schemas.struct_of(schemas.MESSAGE_COLUMNS))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream takes a plain path for a folder; a pattern may also name a single file.
    return reader.parquet(table_path(folder, f"{{{table}}}"))


def kafka_message_stream(spark: SparkSession, servers: str, topics: list[str], starting: str = "earliest",
                         max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Broker records from Kafka with the same columns (needs the Kafka connector)."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", ",".join(topics)).option("startingOffsets", starting))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        "topic", "partition", "offset", F.col("timestamp").alias("broker_time"),
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


@dataclass
class StreamPaths:
    """Where one stream keeps its progress, rejects and keyed tables."""
    folder: str

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/checkpoint"

    @property
    def rejects(self) -> str:
        return f"{self.folder}/rejects"

    def table(self, name: str) -> str:
        return f"{self.folder}/{name}"


def write_batch_rejects(rejects: DataFrame, paths: StreamPaths, batch_id: int) -> None:
    rejects.write.mode("overwrite").parquet(f"{paths.rejects}/batch={batch_id:012d}")


def run_until_caught_up(stream: DataFrame, paths: StreamPaths, handler, name: str) -> None:
    """Runs ``handler(batch_df, batch_id)`` over everything available, then stops."""
    query = (stream.writeStream.queryName(name).foreachBatch(handler)
             .option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ledger_table(paths: StreamPaths, name: str = "ledger") -> KeyedTable:
    """Keyed ledger table: the last message per ``unique_id`` in broker order wins."""
    return KeyedTable(paths.table(name), "unique_id", messages.BROKER_ORDER, keep="last")


def ingest_ledger(stream: DataFrame, paths: StreamPaths, recharges: bool = False,
                  name: str = "ledger_ingest") -> None:
    """Keeps a keyed ledger table (and optionally its recharge subset) from ledger messages."""
    table = ledger_table(paths)
    recharge_table = ledger_table(paths, "recharges")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        rows, rejects = messages.parse_ledger_messages(batch)
        rows = messages.keep_event(rows, codes.EVENT_LEDGER)
        write_batch_rejects(rejects, paths, batch_id)
        table.write_batch(rows, batch_id)
        if recharges:
            recharge_table.write_batch(rows.where(F.col("billt_id").isin(list(codes.RECHARGE_TYPES))), batch_id)
        batch.unpersist()

    run_until_caught_up(stream.where(F.col("topic") == codes.EVENT_LEDGER), paths, handle, name)


def ingest_table(stream: DataFrame, paths: StreamPaths, event: str, columns: list[tuple[str, str]],
                 name: str = "table_ingest") -> None:
    """Keeps a keyed table of one landed table (packets, grabs, ...) from its messages.

    The last message per ``unique_id`` in broker order wins.
    """
    table = KeyedTable(paths.table(event), "unique_id", messages.BROKER_ORDER, keep="last")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        rows, rejects = messages.parse_messages(batch, columns)
        write_batch_rejects(rejects, paths, batch_id)
        table.write_batch(messages.keep_event(rows, event), batch_id)
        batch.unpersist()

    run_until_caught_up(stream.where(F.col("topic") == event), paths, handle, name)


def ingest_cdc(stream: DataFrame, paths: StreamPaths, app_code: str = codes.DEFAULT_APP_CODE,
               table: str = codes.EVENT_LEDGER, name: str = "cdc_ingest") -> None:
    """Applies insert and update envelopes of one table to a keyed table; deletes and DDL are ignored."""
    keyed = KeyedTable(paths.table("ledger"), "unique_id", CDC_ORDER, keep="last")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch_rejects(cdc.envelope_rejects(batch), paths, batch_id)
        rows = cdc.stamp_lineage(cdc.cdc_flatten(cdc.cdc_filter(batch, table)), app_code, table)
        keyed.write_batch(rows, batch_id)
        batch.unpersist()

    run_until_caught_up(stream, paths, handle, name)


def replay_ledger(stream: DataFrame, stored: DataFrame, paths: StreamPaths, name: str = "ledger_replay") -> None:
    """Repair feed: inserts ledger facts that are not stored yet; stored facts never change.

    New facts keep their first message in broker order and are also routed to
    the recharge table when they are recharges.  No event-time horizon drops
    anything, so late repairs are applied too.
    """
    inserted = KeyedTable(paths.table("inserted"), "unique_id", messages.BROKER_ORDER, keep="first")
    recharge_table = KeyedTable(paths.table("recharges"), "unique_id", messages.BROKER_ORDER, keep="first")
    seen = paths.table("seen")
    stored_keys = stored.select("unique_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        rows, rejects = messages.parse_ledger_messages(batch, (codes.EVENT_LEDGER + codes.REPLAY_SUFFIX,))
        write_batch_rejects(rejects, paths, batch_id)
        keys = rows.select("unique_id").distinct()
        keys.write.mode("overwrite").parquet(f"{seen}/batch={batch_id:012d}")
        new = rows.join(stored_matches(stored_keys, keys), "unique_id", "left_anti")
        inserted.write_batch(new, batch_id)
        recharge_table.write_batch(new.where(F.col("billt_id").isin(list(codes.RECHARGE_TYPES))), batch_id)
        batch.unpersist()

    topic = codes.EVENT_LEDGER + codes.REPLAY_SUFFIX
    run_until_caught_up(stream.where(F.col("topic") == topic), paths, handle, name)


def users_table(paths: StreamPaths) -> KeyedTable:
    """Keyed user table: greatest ``last_update_time``; on ties a message beats the stored row,
    and a later message beats an earlier one."""
    return KeyedTable(paths.table("users"), "unique_id",
                      ["last_update_time", "_from_stream"] + messages.BROKER_ORDER, keep="last")


def seed_users(current: DataFrame, paths: StreamPaths) -> None:
    """Writes the stored current users as the table's first batch."""
    rows = current.select(*MEMBER_NAMES).select(
        F.lit(None).cast("string").alias("topic"), F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"), F.lit(None).cast("timestamp").alias("broker_time"),
        "*", F.lit(0).alias("_from_stream"))
    users_table(paths).write_batch(rows, 0)


def ingest_users(stream: DataFrame, paths: StreamPaths, topic: str = codes.EVENT_USERS,
                 keep_event: str | None = codes.EVENT_USERS, name: str = "users_ingest") -> None:
    """Upserts user messages of ``topic`` into the keyed user table (batches after the seed)."""
    table = users_table(paths)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        rows, rejects = messages.parse_user_messages(batch, (topic,))
        if keep_event:
            rows = messages.keep_event(rows, keep_event)
        write_batch_rejects(rejects, paths, batch_id)
        table.write_batch(rows.withColumn("_from_stream", F.lit(1)), batch_id + 1)
        batch.unpersist()

    run_until_caught_up(stream.where(F.col("topic") == topic), paths, handle, name)


def keyed_rows(batch: DataFrame, event: str, columns: list[tuple[str, str]]) -> tuple[DataFrame, DataFrame]:
    """(typed rows of ``event``, rejects) of a batch; a message without a ``unique_id`` is a reject too."""
    keyed = F.get_json_object("value", "$.unique_id").isNotNull()
    rows, malformed = messages.parse_messages(batch, columns)
    unkeyed = batch.where(messages.is_json_object(F.col("value")) & ~keyed)
    return (messages.keep_event(rows.where("unique_id IS NOT NULL"), event),
            malformed.unionByName(messages.reject_rows(unkeyed, messages.MISSING_KEY)))


def state_table(paths: StreamPaths, event: str) -> KeyedTable:
    """Keyed table of mutable rows, ordered as the user table."""
    return KeyedTable(paths.table(event), "unique_id", users_table(paths).order, keep="last")


def ingest_states(stream: DataFrame, current: DataFrame, paths: StreamPaths, event: str,
                  columns: list[tuple[str, str]], name: str = "states_ingest") -> None:
    """Upserts the messages of ``event`` into a keyed table that starts from the ``current`` rows."""
    table = state_table(paths, event)
    broker = [F.lit(None).cast(kind).alias(c) for c, kind in schemas.MESSAGE_COLUMNS[:4]]
    table.write_batch(current.select(*broker, *(c for c, _ in columns), F.lit(0).alias("_from_stream")), 0)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows, rejects = keyed_rows(batch, event, columns)
        write_batch_rejects(rejects, paths, batch_id)
        table.write_batch(rows.withColumn("_from_stream", F.lit(1)), batch_id + 1)

    run_until_caught_up(stream.where(F.col("topic") == event), paths, handle, name)


def replay_facts(stream: DataFrame, paths: StreamPaths, event: str, columns: list[tuple[str, str]],
                 name: str = "facts_replay") -> KeyedTable:
    """The first message of each key in the repair feed of ``event``, however late it comes."""
    table = KeyedTable(paths.table(event), "unique_id", messages.BROKER_ORDER, keep="first")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows, rejects = keyed_rows(batch, event, columns)
        write_batch_rejects(rejects, paths, batch_id)
        table.write_batch(rows, batch_id)

    run_until_caught_up(stream.where(F.col("topic") == event + codes.REPLAY_SUFFIX), paths, handle, name)
    return table


METRICS = [("batch_id", "bigint"), ("topic", "string"), ("partition", "int"), ("start_offset", "bigint"), ("end_offset", "bigint"),
           ("row_count", "bigint"), ("duration_ms", "bigint")]


def batch_metrics(stream: DataFrame, paths: StreamPaths, name: str = "ledger_metrics") -> None:
    """Ledger ingestion that also records per batch: rows and offset range per partition, duration."""
    table = ledger_table(paths)
    metrics = paths.table("metrics")

    def handle(batch: DataFrame, batch_id: int) -> None:
        began = time.monotonic()
        batch.persist()
        rows, rejects = messages.parse_ledger_messages(batch)
        write_batch_rejects(rejects, paths, batch_id)
        table.write_batch(messages.keep_event(rows, codes.EVENT_LEDGER), batch_id)
        spent = int((time.monotonic() - began) * 1000)
        (batch.groupBy("topic", "partition")
         .agg(F.min("offset").alias("start_offset"), F.max("offset").alias("end_offset"),
              F.count(F.lit(1)).alias("row_count"))
         .select(F.lit(batch_id).cast("bigint").alias("batch_id"), "*", F.lit(spent).cast("bigint").alias("duration_ms"))
         .write.mode("overwrite").parquet(f"{metrics}/batch={batch_id:012d}"))
        batch.unpersist()

    run_until_caught_up(stream.where(F.col("topic") == codes.EVENT_LEDGER), paths, handle, name)


DEDUPE_COLUMNS = [(c, t) for c, t in schemas.MESSAGE_COLUMNS if c in messages.BROKER] + schemas.LEDGER_COLUMNS
DEDUPE_OUTPUT = [c for c, _ in DEDUPE_COLUMNS]


def _dedupe_group(horizon: int):
    """Per key: keep the first message in broker order, then drop any message whose time is
    within ``horizon`` seconds of the last kept one."""
    def step(key, frames, state):
        rows = pd.concat(list(frames), ignore_index=True).sort_values(messages.BROKER_ORDER, kind="stable")
        last = state.get[0] if state.exists else None
        seen = state.exists
        keep = []
        for t in rows["create_time"]:
            t_sec = None if pd.isna(t) else pd.Timestamp(t).value // 1_000_000_000
            close = seen and t_sec is not None and last is not None and abs(t_sec - last) <= horizon
            keep.append(not close)
            if not close:
                last, seen = t_sec, True
        state.update((last,))
        out = rows[keep]
        yield out[DEDUPE_OUTPUT]
    return step


def dedupe_ledger(stream: DataFrame, paths: StreamPaths, horizon: int = codes.LATENESS_SECONDS,
                  name: str = "ledger_dedupe") -> None:
    """Drops ledger messages repeated within ``horizon`` seconds of event time of the last kept one.

    State is one number per key (the last kept time), kept by Spark's state
    store and partitioned by key; a key's messages are ordered by broker order
    inside each batch.
    """
    out = paths.table("kept")
    parsed = _parse_stream(stream.where(F.col("topic") == codes.EVENT_LEDGER))
    kept = parsed.groupBy("unique_id").applyInPandasWithState(
        _dedupe_group(horizon), schemas.struct_of(DEDUPE_COLUMNS), "last_kept bigint", "append", GroupStateTimeout.NoTimeout)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id:012d}")

    run_until_caught_up(kept, paths, handle, name)


def _parse_stream(stream: DataFrame) -> DataFrame:
    """Ledger messages parsed inside the streaming plan (malformed ones dropped here)."""
    rows, _ = messages.parse_ledger_messages(stream)
    return rows
