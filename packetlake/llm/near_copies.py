"""Groups of near copies by MinHash: texts that share most of their runs of words.

Of each text's word runs, the least value under each of many hash functions is kept.  Two
texts have equal least values as often as their runs overlap.  The values are cut into
bands, and texts that agree in a whole band are linked: almost surely if four fifths of
their runs are common, and hardly ever if under a quarter are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType
from xxhash import xxh64_intdigest

from packetlake.llm.components import components
from packetlake.session import materialize

#: Words in a run.
RUN = 5
#: Bands of a signature, and least values in a band.
BANDS, ROWS = 16, 5

_rng = np.random.default_rng(1)
_STEPS = _rng.integers(0, 1 << 63, RUN, np.uint64) * 2 + 1
_HASHES = _rng.integers(0, 1 << 31, (BANDS * ROWS, 1), np.uint32) * 2 + 1
_MIX = _rng.integers(0, 1 << 63, (BANDS, ROWS), np.uint64) * 2 + 1


def bands(text: bytes | None) -> np.ndarray:
    """A number for each band of a UTF-8 text; all 0 for a text without words.

    A-Z are lower-cased and words are split at ASCII white space.  A text with fewer words
    than a run is one run.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(BANDS, np.int64)
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    count = max(len(words) - RUN + 1, 1)
    runs = np.zeros(count, np.uint64)
    for step, at in zip(_STEPS, range(min(RUN, len(words)))):
        runs += step * hashes[at:at + count]
    runs = (runs >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, (1 << 32) - 1, np.uint32)
    for at in range(0, count, 1 << 12):
        np.minimum(least, (_HASHES * runs[at:at + (1 << 12)]).min(axis=1), out=least)
    return (_MIX * least.reshape(BANDS, ROWS)).sum(axis=1, dtype=np.uint64).view(np.int64)


def grouped(rows: DataFrame, text: str = "text") -> DataFrame:
    """``rows`` with a number ``copies`` in place of ``text``; near copies have the same one.

    Texts are linked through the least text of each band, so no pairs are made, and equal
    texts are linked once.  Blank and null texts are one group.
    """
    others = [field for field in rows.schema if field.name != text]

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [bands(x.as_py()) for x in batch.column(len(others))]
            values = np.concatenate(found) if found else np.zeros(0, np.int64)
            whole = (values.reshape(-1, BANDS) * _MIX[:, 0].view(np.int64)).sum(axis=1)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(values) + 1, BANDS, dtype=np.int32)), pa.array(values))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(whole), lists], [*(x.name for x in others), "print", "bands"])

    kept = StructType([*others, StructField("print", LongType()), StructField("bands", ArrayType(LongType()))])
    prints = materialize(rows.select(*(F.col(f"`{x.name}`") for x in others), F.col(text).cast("binary")).mapInArrow(signed, kept), "near_copies")
    held = prints.select("print", F.explode("bands").alias("band")).distinct()
    least = held.groupBy("band").agg(F.min("print").alias("least"), F.count("*").alias("n")).where("n > 1").drop("n")
    groups = components(held.join(least, "band").where("print > least").select("least", "print").distinct(), "least", "print")
    return prints.join(groups, prints.print == groups.node, "left").select(*(F.col(f"`{x.name}`") for x in others), F.coalesce("component", "print").alias("copies"))
