"""Sharding through a fixed number of virtual slots and a versioned map from slots to shards.

A record's slot depends on its key alone and never changes.  Which shard holds a slot is
written in a small map, made from the bytes in each slot.  To rebalance, a new version of the
map moves some slots; records of the others stay where they are.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packetlake.session import materialize

SLOTS = 4096


def slot(key: str, slots: int = SLOTS) -> Column:
    """The virtual slot of a record."""
    return F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(slots)).cast("int")


def slot_loads(records: DataFrame, size: Column, slots: int = SLOTS) -> tuple[list[int], list[int]]:
    """Bytes and rows of every slot, from the column ``vslot`` of ``records``; one small row per slot is collected."""
    sums, rows = [0] * slots, [0] * slots
    for row in records.groupBy("vslot").agg(F.sum(size).alias("load"), F.count("*").alias("n")).collect():
        sums[row.vslot], rows[row.vslot] = row.load, row.n
    return sums, rows


def first_map(loads: list[int], shards: int) -> list[int]:
    """Shard of each slot: the heaviest slot left goes to the lightest shard; empty slots are dealt in turn."""
    heap, held = [(0, shard) for shard in range(shards)], [at % shards for at in range(len(loads))]
    for at in sorted((i for i, load in enumerate(loads) if load), key=lambda i: (-loads[i], i)):
        load, held[at] = heap[0]
        heapq.heapreplace(heap, (load + loads[at], held[at]))
    return held


def with_shard_added(held: list[int], loads: list[int]) -> list[int]:
    """The next version of a map: slots move from the fullest shards to one new shard until it has its share."""
    new, held = max(held) + 1, list(held)
    weight, own = [0] * new, [[] for _ in range(new)]
    for at in sorted(range(len(loads)), key=lambda i: (loads[i], i)):
        weight[held[at]] += loads[at]
        own[held[at]].append(at)
    got, share = 0, sum(loads) / (new + 1)
    while True:
        full = max(range(new), key=lambda i: weight[i])
        while own[full] and got + loads[own[full][-1]] > share:
            own[full].pop()
        if not own[full]:
            weight[full] = -1
            if max(weight) < 0:
                return held
            continue
        at = own[full].pop()
        held[at], got, weight[full] = new, got + loads[at], weight[full] - loads[at]


def numbers(spark: SparkSession, **columns: list[int]) -> DataFrame:
    """A row per slot (``vslot``) with one number of each list."""
    lists = [F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>").alias(name) for name, values in columns.items()]
    return spark.range(1).select(F.posexplode(F.arrays_zip(*lists)).alias("vslot", "x")).select("vslot", *(f"x.{name}" for name in columns))


def write_map(spark: SparkSession, path: str, version: int, held: list[int]) -> None:
    """Stores one version of a map; versions are never changed."""
    numbers(spark, shard=held).write.mode("errorifexists").parquet(f"{path}/version={version}")


def read_map(spark: SparkSession, path: str, version: int) -> list[int]:
    rows = spark.read.parquet(f"{path}/version={version}").orderBy("vslot").collect()
    return [row.shard for row in rows]


def _sized(records: DataFrame, key: str, text: str, slots: int) -> DataFrame:
    """(``key``, size, text_crc32, vslot) for every record, written once."""
    value = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    small = records.select(key, (F.octet_length(value) + 1).cast("bigint").alias("size"), F.crc32(value).alias("text_crc32"))
    return materialize(small.withColumn("vslot", slot(key, slots)), "sharding")


def _placed(small: DataFrame, held: list[int], rows: list[int], key: str) -> DataFrame:
    """The records with their shard by the map ``held`` and their place there."""
    before, start = [0] * (max(held) + 1), [0] * len(held)
    for at, own in enumerate(held):
        start[at], before[own] = before[own], before[own] + rows[at]
    places = small.withColumn("n", F.expr(f"row_number() OVER (PARTITION BY vslot ORDER BY `{key}`, text_crc32, size)"))
    return (places.join(numbers(small.sparkSession, shard=held, start=start), "vslot")
            .select(key, "size", "text_crc32", "vslot", F.col("shard").cast("int"), (F.col("start") + F.col("n") - 1).alias("slot")))


def shard(records: DataFrame, shards: int, map_path: str | None = None, key: str = "doc_id", text: str = "text",
          slots: int = SLOTS) -> DataFrame:
    """(``key``, size, text_crc32, vslot, shard, slot) for every record.

    ``size`` is the text's UTF-8 bytes plus 1; a null text counts as empty.  ``shard`` follows
    from a new map that balances bytes, stored as version 1 below ``map_path`` if given.
    ``slot`` is a record's place in its shard, without gaps from 0.  Places are numbered
    within virtual slots and moved by the rows of the shard's earlier slots, so no task sorts
    a whole shard.  Records with equal keys share a virtual slot.
    """
    small = _sized(records, key, text, slots)
    loads, rows = slot_loads(small, F.col("size"), slots)
    held = first_map(loads, shards)
    if map_path:
        write_map(records.sparkSession, map_path, 1, held)
    return _placed(small, held, rows, key)


def rebalance(records: DataFrame, map_path: str, version: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The columns of ``shard`` after one more shard took its share of the virtual slots.

    Reads ``version`` of the map below ``map_path``, moves slots to the new shard, stores the
    result as the next version and places all records by it.
    """
    held = read_map(records.sparkSession, map_path, version)
    small = _sized(records, key, text, len(held))
    loads, rows = slot_loads(small, F.col("size"), len(held))
    held = with_shard_added(held, loads)
    write_map(records.sparkSession, map_path, version + 1, held)
    return _placed(small, held, rows, key)
