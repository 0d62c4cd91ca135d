"""The keyed store as read back: one version per key, typed, with defaults.

Landed tables may hold repeated rows and several versions of one key.  Facts
(ledger, packets, grabs) keep their first landed version: a stored fact never
changes.  Dimensions (users, withdrawal requests, recharge orders) keep their
latest version.  Both reductions are one hash-partitioned shuffle on the key
with a per-key row pick; repeated rows collapse before the shuffle.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from packetlake.session import materialize
from packetlake.sources.tables import in_day_range, in_time_range

if TYPE_CHECKING:
    from packetlake.sources.first_versions import FirstVersions


def pick_version(df: DataFrame, key: str | list[str], order: list[str], latest: bool) -> DataFrame:
    """One row per ``key`` (a column or a list of columns): the row with the least (or greatest) ``order`` values.

    Ties on ``order`` fall to the remaining columns, so the pick is
    deterministic, and rows equal in all columns count once.  Nulls sort
    first.  Written as ``row_number() = 1`` per key: rows are hash-partitioned
    on the key and sorted in parallel on the reduce side, and Spark's group
    limit keeps only each map partition's best row per key before the
    shuffle, so repeated rows collapse early.  Keys hold a few versions each,
    so no group is large.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = df.columns
    rest = [c for c in cols if c not in keys and c not in order]
    ordering = [F.col(f"`{c}`").desc_nulls_last() if latest else F.col(f"`{c}`").asc_nulls_first()
                for c in order + rest]
    ranked = df.withColumn("_version", F.row_number().over(Window.partitionBy(*keys).orderBy(*ordering)))
    return ranked.where(F.col("_version") == 1).drop("_version")


def with_version_in(df: DataFrame, in_range: Column, key: str = "unique_id", few: bool = False) -> DataFrame:
    """All versions of the keys that have any version in the range.

    A key without one can't have its picked version there, so a version pick over these rows,
    filtered by the range afterwards, gives the same rows as one over all history.  The keys
    are found by a filter that reaches the scan, and Spark's runtime filters keep other keys
    out of the shuffle.  Where only ``few`` keys are expected they are written first: Spark then
    knows their size when it plans the join, and need not shuffle the history to find it out.
    """
    keys = df.where(in_range).select(key)
    return df.join(materialize(keys, "version_keys") if few else keys, key, "left_semi")


def valid_rows(df: DataFrame, user_col: str = "user_id") -> Column:
    """Rows that belong to a tenant and to a user id that is not negative (0 is valid)."""
    return (F.col(user_col) >= 0) & (F.col("owner_code") != F.lit(""))


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Ledger rows with ``user_id >= 0`` and a non-empty ``owner_code``; repeats stay."""
    return df.where(valid_rows(df))


def distinct_facts(ledger: DataFrame) -> DataFrame:
    """Ledger rows with redelivered copies removed; conflicting versions all remain."""
    return ledger.drop("landed_at").distinct()


def stored_ledger(ledger: DataFrame) -> DataFrame:
    """Every stored ledger entry as first landed, one row per ``unique_id``, all columns."""
    return pick_version(ledger, "unique_id", ["landed_at", "money"], latest=False)


def read_ledger(ledger: DataFrame | FirstVersions, start=None, end=None, billt_id: int | None = None) -> DataFrame:
    """Typed ledger entries of the day range ``[start, end)``, one per ``unique_id``; of one type if ``billt_id`` names it.

    ``ledger`` holds all landings, or is a kept table of first versions of valid rows, of
    which only the files of the range are read.

    Rows of no tenant or of a negative user are dropped; the first landed
    version of each entry wins (ties: the smaller money, null first).  Missing
    money and ``biz_id`` read as 0 and a missing ``intro`` as ''.
    """
    of_type = F.lit(True) if billt_id is None else F.col("billt_id") == billt_id
    if not isinstance(ledger, DataFrame):
        return typed_entries(ledger.read(start, end).where(of_type))
    cols = ["unique_id", "app_code", "owner_code", "id", "user_id", "billt_id", "biz_id", "money", "intro",
            "create_time", "landed_at"]
    rows, in_range = ledger.where(valid_rows(ledger)).select(*cols), in_day_range("create_time", start, end) & of_type
    if start is not None:
        rows = with_version_in(rows, in_range, few=billt_id is not None)
    return typed_entries(pick_version(rows, "unique_id", ["landed_at", "money"], latest=False).where(in_range))


def typed_entries(first: DataFrame) -> DataFrame:
    """First landed ledger entries with missing money and ``biz_id`` as 0 and a missing ``intro`` as ''."""
    return first.select(
        "unique_id", "app_code", "owner_code", "id", "user_id", "billt_id",
        F.coalesce("biz_id", F.lit(0).cast("bigint")).alias("biz_id"),
        F.coalesce("money", F.lit(0).cast("decimal(20,2)")).alias("money"),
        F.coalesce("intro", F.lit("")).alias("intro"),
        "create_time",
    )


def current_members(members: DataFrame) -> DataFrame:
    """The current state of every user: its latest version per ``unique_id``.

    Latest means the greatest ``last_update_time``, then the greatest
    ``landed_at``.  No validity filter is applied.
    """
    return pick_version(members, "unique_id", ["last_update_time", "landed_at"], latest=True)


def valid_current_members(members: DataFrame) -> DataFrame:
    """Current users that belong to a tenant and have a non-negative user id."""
    current = current_members(members)
    return current.where(valid_rows(current))


def read_members(members: DataFrame, end=None) -> DataFrame:
    """Typed current users created before ``end``; missing flags read as 0, texts as ''."""
    current = current_members(members)
    if end is not None:
        current = current.where(in_day_range("create_time", None, end))
    zero = F.lit(0).cast("int")
    return current.select(
        "unique_id", "app_code", "owner_code", "id", "user_id",
        F.coalesce("nick", F.lit("")).alias("nick"),
        F.coalesce("mobile", F.lit("")).alias("mobile"),
        F.coalesce("invitecode", F.lit("")).alias("invitecode"),
        F.coalesce("robot_flag", zero).alias("robot_flag"),
        F.coalesce("death_flag", zero).alias("death_flag"),
        F.coalesce("innernum_flag", zero).alias("innernum_flag"),
        "create_time",
    )


def stored_facts(df: DataFrame) -> DataFrame:
    """Packets or grabs as stored: first landed version per key, tenant rows only."""
    first = pick_version(df, "unique_id", ["landed_at", "money"], latest=False)
    return first.where(F.col("owner_code") != F.lit(""))


def stored_packets(packets: DataFrame, start=None, end=None) -> DataFrame:
    """Stored packets created in ``[start, end)`` (timestamps or dates)."""
    in_range = in_time_range("create_time", start, end)
    return stored_facts(packets if start is None else with_version_in(packets, in_range)).where(in_range)


def stored_grabs(grabs: DataFrame, start=None, end=None) -> DataFrame:
    """Stored grabs created in ``[start, end)`` (timestamps or dates)."""
    in_range = in_time_range("create_time", start, end)
    return stored_facts(grabs if start is None else with_version_in(grabs, in_range)).where(in_range)


def current_versions(df: DataFrame) -> DataFrame:
    """Keyed current state of a mutable table (withdrawal requests, recharge orders).

    One row per ``unique_id``: the greatest ``last_update_time``, then the
    greatest ``landed_at``.  Re-running on the output changes nothing.
    """
    return pick_version(df, "unique_id", ["last_update_time", "landed_at"], latest=True)


def stored_matches(stored_keys: DataFrame, keys: DataFrame) -> DataFrame:
    """The incoming keys that are already stored.

    Spark broadcasts the incoming keys when their measured size allows it and shuffles
    both sides otherwise.
    """
    return stored_keys.join(keys, "unique_id", "left_semi")
