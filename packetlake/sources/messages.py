"""Broker messages: flat JSON rows of a table, parsed to typed columns.

Values are parsed once with ``from_json`` into text fields and then cast with
``try_`` conversions, so a quoted number reads as a number and a bad value
becomes null instead of failing the batch.  A value that is not one JSON
object is a reject, kept with its raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packetlake import codes, schemas
from packetlake.functions.calendar import format_time, parse_time_text
from packetlake.sources.stored import pick_version, stored_matches

MALFORMED_JSON = "malformed_json"
MISSING_KEY = "missing_key"
BROKER = ["topic", "partition", "offset"]
BROKER_ORDER = ["broker_time", "partition", "offset"]


def is_json_object(value: Column) -> Column:
    """True when the text is one JSON object with nothing after it.

    Spark's readers stop at the end of the first value.  As the only element of a list and
    as the only field of an object, a text with anything more is malformed or counts as two.
    """
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    field = F.size(F.json_object_keys(F.concat(F.lit('{"v":'), value, F.lit("}")))) == 1
    return F.coalesce(value.rlike(r"^\s*\{") & alone & field, F.lit(False))


def json_fields(documents: DataFrame) -> DataFrame:
    """Every top-level field of the JSON objects in ``value``, per topic, with the kinds of value it holds.

    Texts that are not one JSON object are skipped.
    """
    parsed = documents.where(is_json_object(F.col("value"))).select("topic", F.try_parse_json("value").alias("doc"))
    fields = documents.sparkSession.sql(
        "SELECT topic, key AS field, regexp_extract(schema_of_variant(value), '^[A-Z]+', 0) AS kind FROM {parsed}, LATERAL variant_explode(doc)", parsed=parsed)
    kinds = {"nulls": ["VOID"], "texts": ["STRING"], "booleans": ["BOOLEAN"], "objects": ["OBJECT"], "lists": ["ARRAY"]}
    number = ~F.col("kind").isin([kind for names in kinds.values() for kind in names])
    of = {name: F.count_if(F.col("kind").isin(names)).alias(name) for name, names in kinds.items()}
    return fields.groupBy("topic", "field").agg(
        F.count("*").alias("documents"), of["nulls"], of["texts"], F.count_if(number).alias("numbers"),
        of["booleans"], of["objects"], of["lists"])


def reject_rows(messages: DataFrame, reason: str) -> DataFrame:
    """Messages as reject rows with the raw value."""
    return messages.select(
        F.lit("messages").alias("source"),
        F.concat_ws(":", "topic", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("ref"),
        F.lit(reason).alias("reason"), F.col("value").alias("raw"))


def message_rejects(messages: DataFrame) -> DataFrame:
    """Messages whose value is not one JSON object, as reject rows."""
    return reject_rows(messages.where(~is_json_object(F.col("value"))), MALFORMED_JSON)


def typed_field(text: Column, sql_type: str) -> Column:
    """A text field cast to ``sql_type``; time text keeps its first 19 characters."""
    if sql_type == "string":
        return text
    if sql_type == "timestamp":
        return parse_time_text(text, fallbacks=False)
    return text.try_cast(sql_type)


def parse_messages(messages: DataFrame, columns: list[tuple[str, str]]) -> tuple[DataFrame, DataFrame]:
    """(typed rows with broker coordinates, rejects) of JSON messages of one table."""
    ok = messages.where(is_json_object(F.col("value")))
    fields = F.from_json(F.col("value"), schemas.text_schema(columns))
    parsed = ok.select(*BROKER, "broker_time", fields.alias("_f"))
    typed = parsed.select(*BROKER, "broker_time",
                          *[typed_field(F.col(f"_f.`{n}`"), t).alias(n) for n, t in columns])
    return typed, message_rejects(messages)


def parse_ledger_messages(messages: DataFrame, topics=(codes.EVENT_LEDGER,)) -> tuple[DataFrame, DataFrame]:
    """Ledger messages of ``topics`` as typed rows, and the rejects among them."""
    return parse_messages(messages.where(F.col("topic").isin(list(topics))), schemas.LEDGER_COLUMNS)


def parse_user_messages(messages: DataFrame, topics=(codes.EVENT_USERS,)) -> tuple[DataFrame, DataFrame]:
    return parse_messages(messages.where(F.col("topic").isin(list(topics))), schemas.MEMBER_COLUMNS)


def trim_space(col: Column) -> Column:
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def filter_event(messages: DataFrame, event: str) -> DataFrame:
    """Messages of one event code, compared after trimming edge white space on both sides."""
    code = trim_space(F.get_json_object(F.col("value"), "$.event_code"))
    return messages.where(is_json_object(F.col("value")) & (code == F.lit(event.strip()))).select(*BROKER, "value")


def keep_event(rows: DataFrame, event: str) -> DataFrame:
    """Typed rows whose trimmed ``event_code`` is ``event``; the column then holds ``event``."""
    return rows.where(trim_space(F.col("event_code")) == F.lit(event)).withColumn("event_code", F.lit(event))


def missing_rows(parsed: DataFrame, stored: DataFrame) -> DataFrame:
    """Incoming rows whose ``unique_id`` is not stored yet; the first message per key.

    The stored keys are probed with the incoming keys (broadcast when their
    number is within a fixed bound), so the store's key column is not shuffled.
    """
    keys = parsed.select("unique_id").distinct()
    new = parsed.join(stored_matches(stored.select("unique_id"), keys), on="unique_id", how="left_anti")
    first = pick_version(new, "unique_id", BROKER_ORDER, latest=False)
    return first.select(*BROKER, *[n for n, _ in schemas.LEDGER_COLUMNS])


def to_json_messages(entries: DataFrame, event_code: str = codes.EVENT_LEDGER, key: str = "unique_id") -> DataFrame:
    """One flat JSON message per row: ``key`` and ``value``; times as text, nulls as JSON null."""
    fields = []
    for name, typ in entries.dtypes:
        if typ == "timestamp":
            fields.append(format_time(F.col(name)).alias(name))
        else:
            fields.append(F.col(f"`{name}`"))
    fields.append(F.lit(event_code).alias("event_code"))
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return entries.select(F.col(key).alias("key"), value.alias("value"))


def publish_json(messages: DataFrame, path: str | None = None, kafka_options: dict | None = None) -> None:
    """Sends key/value messages to a broker topic, or writes them as text files.

    ``kafka_options`` needs the Kafka connector on the classpath
    (``kafka.bootstrap.servers`` and ``topic``).
    """
    if kafka_options:
        messages.write.format("kafka").options(**kafka_options).save()
    elif path:
        messages.select("value").write.mode("errorifexists").text(path)
    else:
        raise ValueError("give a path or kafka options")
