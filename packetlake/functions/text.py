"""Text transforms as whole-column expressions: hash keys, white space, numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packetlake.operators.segments import tenant_id

# ASCII white space: space, tab, line feed, carriage return, vertical tab, form feed.
ASCII_WHITESPACE = "[ \\t\\n\\r\\x0B\\f]"


def surrogate_key(*cols: Column) -> Column:
    """Lower-case MD5 hex of the columns' text joined with no separator."""
    return F.md5(F.concat(*[c.cast("string") for c in cols]))


def with_surrogate_key(df: DataFrame) -> DataFrame:
    """Adds ``key_id`` (tenant and user) and ``tenant_id`` (tenant, leading zeros dropped)."""
    return df.withColumns({
        "key_id": surrogate_key(F.col("app_code"), F.col("owner_code"), F.col("user_id")),
        "tenant_id": tenant_id(F.col("app_code"), F.col("owner_code")),
    })


def strip_whitespace(col: Column) -> Column:
    """Removes every ASCII white-space character; a missing value becomes ''."""
    return F.regexp_replace(F.coalesce(col, F.lit("")), ASCII_WHITESPACE, "")


def extract_first_number(col: Column) -> Column:
    """First run of ASCII digits after removing thousands commas, else '0'."""
    digits = F.regexp_extract(F.replace(col, F.lit(","), F.lit("")), "[0-9]+", 0)
    return F.coalesce(F.nullif(digits, F.lit("")), F.lit("0"))
