"""Binlog (change-data-capture) envelopes: filter, flatten to typed rows, stamp lineage.

An envelope holds one statement's rows as a list of string maps.  Rows are
exploded with their position, values cast to the table's types (time text as
``yyyy-MM-dd HH:mm:ss``), and keyed by the source database, which is the
owner code.  Text such as ``intro`` is kept whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packetlake import codes, schemas
from packetlake.sources.messages import BROKER, is_json_object, typed_field

ENVELOPE_SCHEMA = (
    "`database` string, `table` string, `type` string, `sql` string, `id` bigint, `es` bigint, `ts` bigint, "
    "`isDdl` boolean, `data` array<map<string,string>>, `old` array<map<string,string>>, `pkNames` array<string>"
)
APPLIED_TYPES = ("INSERT", "UPDATE")
MALFORMED_ENVELOPE = "malformed_json"


def parse_envelopes(messages: DataFrame) -> DataFrame:
    """Envelopes that are JSON objects, parsed, with broker coordinates."""
    return messages.where(is_json_object(F.col("value"))).select(
        *BROKER, "broker_time", F.from_json(F.col("value"), ENVELOPE_SCHEMA).alias("e"))


def envelope_rejects(messages: DataFrame) -> DataFrame:
    """Envelopes that are not JSON objects, as reject rows."""
    return messages.where(~is_json_object(F.col("value"))).select(
        F.lit("cdc_messages").alias("source"),
        F.concat_ws(":", "topic", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("ref"),
        F.lit(MALFORMED_ENVELOPE).alias("reason"), F.col("value").alias("raw"))


def cdc_filter(messages: DataFrame, table: str = codes.EVENT_LEDGER) -> DataFrame:
    """Insert and update envelopes of one table; deletes and DDL are dropped."""
    env = parse_envelopes(messages)
    kept = env.where((F.col("e.table") == F.lit(table)) & ~F.coalesce(F.col("e.isDdl"), F.lit(False))
                     & F.col("e.type").isin(list(APPLIED_TYPES)))
    return kept.select(*BROKER, "broker_time", "e")


def envelope_summary(kept: DataFrame) -> DataFrame:
    """Broker coordinates and envelope fields of kept envelopes, with their row count."""
    return kept.select(*BROKER, F.col("e.database").alias("database"), F.col("e.type").alias("type"),
                       F.col("e.es").alias("es"), F.col("e.id").alias("envelope_id"),
                       F.coalesce(F.size("e.data"), F.lit(0)).cast("int").alias("row_count"))


def cdc_flatten(kept: DataFrame, fields=schemas.CDC_LEDGER_FIELDS) -> DataFrame:
    """One typed row per element of each kept envelope, with its 0-based position."""
    rows = kept.select(F.col("e.database").alias("database"), F.col("e.id").alias("envelope_id"),
                       F.col("e.es").alias("es"), F.posexplode("e.data").alias("pos", "_row"))
    return rows.select("database", "envelope_id", "es", F.col("pos").cast("int").alias("pos"),
                       *[typed_field(F.col("_row").getItem(n), t).alias(n) for n, t in fields])


def stamp_lineage(rows: DataFrame, app_code: str = codes.DEFAULT_APP_CODE,
                  event_code: str = codes.EVENT_LEDGER) -> DataFrame:
    """Adds ``owner_code`` (the source database), ``app_code``, ``event_code`` and ``unique_id``."""
    return rows.withColumns({
        "owner_code": F.col("database"),
        "app_code": F.lit(app_code),
        "event_code": F.lit(event_code),
        "unique_id": F.concat(F.col("database"), F.lit("_"), F.col("id").cast("string")),
    })
