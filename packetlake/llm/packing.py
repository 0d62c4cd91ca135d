"""Packing of texts into training sequences by conflict-constrained best fit.

A sequence never holds two pieces of one source or of one group of duplicates.  Open
sequences are ordered by the room left in them.  Each piece, longest first, looks for the
least room that it fits in and goes on to the next larger one until the source and
duplicate bitmaps of a sequence have no bit in common with its own.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packetlake.session import materialize

#: Pieces packed together by one task.
GROUP = 20_000


def best_fit(lengths: list[int], marks: list[int], capacity: int) -> list[int]:
    """The sequence number of each piece; ``marks`` are bitmaps that must not overlap in a sequence.

    Sequences with equal room and equal bitmaps are interchangeable and kept together, so a
    source that is in most sequences is passed over in one step.
    """
    rooms: defaultdict[int, dict[int, list[int]]] = defaultdict(dict)
    used, placed, opened = 0, [0] * len(lengths), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        size, mark = lengths[i], marks[i]
        later, room, taken = used >> size, size - 1, None
        while later and taken is None:
            step = (later & -later).bit_length()
            later, room = later >> step, room + step
            taken = next((held for held in rooms[room] if not held & mark), None)
        if taken is None:
            placed[i], room, taken, opened = opened, capacity, 0, opened + 1
        else:
            same = rooms[room][taken]
            placed[i] = same.pop()
            if not same:
                del rooms[room][taken]
            if not rooms[room]:
                used &= ~(1 << room)
        if room > size:
            rooms[room - size].setdefault(taken | mark, []).append(placed[i])
            used |= 1 << (room - size)
    return placed


def pack(docs: DataFrame, length: Column, source: Column, cluster: Column, key: str = "doc_id",
         capacity: int = 1024) -> DataFrame:
    """(``key``, start, length, sequence_id, position): every text's pieces and their places.

    ``length`` is a text's size in the units of ``capacity``.  A longer text is cut into
    pieces of ``capacity``, which fill a sequence each, and a rest.  ``position`` numbers the
    pieces of a sequence from 0, and ``start`` is a piece's offset in its text.  Texts of
    length 0 or null have no piece.  A null source or cluster conflicts with nothing.

    Texts are dealt at random into groups of about ``GROUP`` pieces that are packed apart, so
    a task's memory doesn't grow with the table; each group leaves a few sequences unfilled.
    """
    own = F.xxhash64(F.lit("own"), key)
    mark = lambda value: F.when(value.isNull(), own).otherwise(F.xxhash64(value.cast("string")))
    rows = docs.select(F.col(key).alias("id"), length.cast("bigint").alias("size"), mark(source).alias("s"), mark(cluster).alias("c"))
    rows = materialize(rows, "packing")
    whole = F.floor(F.col("size") / capacity)
    full = (rows.where(whole > 0).select("id", F.explode(F.sequence(F.lit(0).cast("bigint"), whole - 1)).alias("n"))
            .select("id", (F.col("n") * capacity).alias("start"), F.lit(capacity).cast("bigint").alias("size"),
                    F.concat_ws("-", F.lit("f"), "id", "n").alias("sequence_id"), F.lit(0).alias("position")))
    rest = rows.select("id", (whole * capacity).alias("start"), (F.col("size") % capacity).alias("size"), "s", "c").where("size > 0")
    groups = rest.count() // GROUP + 1

    def packed(group: tuple[int], frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["size", "id", "start"], ascending=[False, True, True], ignore_index=True)
        bits: dict[tuple[str, int], int] = {}
        marks = [0] * len(frame)
        for column in ("s", "c"):
            common = frame[column].map(frame[column].value_counts()) > 1
            for i, value in frame[column][common].items():
                marks[i] |= 1 << bits.setdefault((column, value), len(bits))
        frame["bin"] = best_fit(frame["size"].tolist(), marks, capacity)
        frame["position"] = frame.groupby("bin").cumcount()
        return frame.assign(sequence_id=f"g{group[0]}-" + frame.bin.astype(str))[["id", "start", "size", "sequence_id", "position"]]

    kind = rows.schema["id"].dataType.simpleString()
    mixed = (rest.groupBy(F.pmod(F.xxhash64("id", "start"), F.lit(groups)).alias("group"))
             .applyInPandas(packed, f"id {kind}, start bigint, size bigint, sequence_id string, position int"))
    return full.unionByName(mixed).toDF(key, "start", "length", "sequence_id", "position")
