"""Declared schemas of the landed tables, the typed readers and the messages.

Each table is described once as an ordered list of (column, Spark SQL type).
Messages carry the same rows as JSON text; they are parsed as text and cast to
these types, so quoted numbers are read and bad values become null.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = "decimal(20,2)"
MONEY_SUM = "decimal(32,2)"

LEDGER_COLUMNS = [
    ("unique_id", "string"), ("app_code", "string"), ("owner_code", "string"), ("event_code", "string"),
    ("id", "bigint"), ("user_id", "bigint"), ("billt_id", "bigint"), ("biz_id", "bigint"),
    ("create_by", "bigint"), ("money", MONEY), ("money_before", MONEY), ("money_after", MONEY),
    ("intro", "string"), ("create_time", "timestamp"),
]
LANDED = [("landed_at", "timestamp")]

MEMBER_COLUMNS = [
    ("unique_id", "string"), ("app_code", "string"), ("owner_code", "string"), ("event_code", "string"),
    ("id", "bigint"), ("user_id", "bigint"), ("nick", "string"), ("mobile", "string"),
    ("invitecode", "string"), ("email", "string"), ("avatar", "string"), ("register_ip", "string"),
    ("login_ip", "string"), ("gender", "int"), ("status", "int"), ("robot_flag", "int"),
    ("death_flag", "int"), ("innernum_flag", "int"), ("shutup_flag", "int"), ("forbid_flag", "int"),
    ("agent_flag", "int"), ("del_flag", "int"), ("create_by", "bigint"), ("birthday", "timestamp"),
    ("create_time", "timestamp"), ("last_update_time", "timestamp"),
]

PACKET_COLUMNS = [
    ("unique_id", "string"), ("app_code", "string"), ("owner_code", "string"), ("event_code", "string"),
    ("id", "bigint"), ("user_id", "bigint"), ("chatg_id", "bigint"), ("bill_id", "bigint"),
    ("version", "bigint"), ("money", MONEY), ("total", "int"), ("type", "int"), ("ip", "string"),
    ("create_time", "timestamp"),
]

GRAB_COLUMNS = [
    ("unique_id", "string"), ("app_code", "string"), ("owner_code", "string"), ("event_code", "string"),
    ("id", "bigint"), ("user_id", "bigint"), ("redb_id", "bigint"), ("bill_id", "bigint"),
    ("create_by", "bigint"), ("money", MONEY), ("order", "int"), ("create_time", "timestamp"),
]

# Columns of a typed ledger entry after reading (read_ledger).
READ_LEDGER_COLUMNS = [
    "unique_id", "app_code", "owner_code", "id", "user_id", "billt_id", "biz_id", "money", "intro", "create_time",
]

# Ledger columns carried by a binlog row.
CDC_LEDGER_FIELDS = [
    ("id", "bigint"), ("user_id", "bigint"), ("billt_id", "bigint"), ("biz_id", "bigint"),
    ("create_by", "bigint"), ("money", MONEY), ("money_before", MONEY), ("money_after", MONEY),
    ("intro", "string"), ("create_time", "timestamp"),
]

MESSAGE_COLUMNS = [
    ("topic", "string"), ("partition", "int"), ("offset", "bigint"), ("broker_time", "timestamp"),
    ("key", "string"), ("value", "string"),
]

TABLE_COLUMNS = {
    "ledger": LEDGER_COLUMNS + LANDED,
    "members": MEMBER_COLUMNS + LANDED,
    "packets": PACKET_COLUMNS + LANDED,
    "grabs": GRAB_COLUMNS + LANDED,
    "messages": MESSAGE_COLUMNS,
    "cdc_messages": MESSAGE_COLUMNS,
}


_SIMPLE_TYPES = {
    "string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(),
    "boolean": T.BooleanType(), "timestamp": T.TimestampType(), "date": T.DateType(),
}


def spark_type(sql_type: str) -> T.DataType:
    """The Spark type of a simple SQL type name such as ``bigint`` or ``decimal(20,2)``."""
    if sql_type.startswith("decimal("):
        precision, scale = sql_type[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[sql_type]


def struct_of(columns: list[tuple[str, str]]) -> T.StructType:
    """A StructType from (name, SQL type) pairs."""
    return T.StructType([T.StructField(n, spark_type(t), True) for n, t in columns])


def ddl_of(columns: list[tuple[str, str]]) -> str:
    """A DDL schema string from (name, SQL type) pairs, names quoted."""
    return ", ".join(f"`{n}` {t}" for n, t in columns)


def text_schema(columns: list[tuple[str, str]]) -> str:
    """DDL of the same columns read as text, used to parse JSON before casting."""
    return ", ".join(f"`{n}` string" for n, _ in columns)
