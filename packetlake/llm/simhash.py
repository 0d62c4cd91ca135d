"""Near-duplicate texts by SimHash fingerprints, matched through a Golay code.

A fingerprint of 64 bits is cut into three segments.  Two fingerprints at most two
bits apart agree fully in at least one segment, and differ in at most two bits in the
next one.  That next segment is decoded with the binary Golay code: every word within
one bit of it is decoded to the index of its nearest codeword, which gives one to six
indices.  Two words at most two bits apart have a word within one bit of both, so they
share an index.  The exact segment and one index form a key of 33 or 34 bits; equal
keys are joined and the bits compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from packetlake.llm.components import components
from packetlake.session import materialize

MAX_BITS = 2
#: (lowest bit, width) of the segments.
SEGMENTS = ((42, 22), (21, 21), (0, 21))
#: Keys held by more fingerprints than this are matched by one-bit neighbours instead of pairs.
PAIR_LIMIT = 64

#: The generator polynomial of the binary Golay code of length 23.
GENERATOR = 0b110001110101


def _remainders(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word divided by the generator polynomial."""
    rest = words.astype(np.int64)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - 11)), rest)
    return rest


class Golay:
    """Decodes 23-bit words to the index (0 to 4095) of the only codeword within three bits."""

    def __init__(self):
        self.high = _remainders(np.arange(4096) << 11)
        bits = [0, *(1 << i for i in range(23))]
        errors = np.unique([a | b | c for a in bits for b in bits for c in bits])
        self.error = np.zeros(2048, np.int64)
        self.error[_remainders(errors)] = errors

    def index(self, words: np.ndarray) -> np.ndarray:
        return (words ^ self.error[self.high[words >> 11] ^ (words & 2047)]) >> 11

    def near(self, words: np.ndarray, width: int) -> np.ndarray:
        """A row per word: the indices of all words of ``width`` bits within one bit, repeats as -1."""
        flips = np.array([0, *(1 << i for i in range(width))])
        found = np.sort(self.index(words[:, None] ^ flips[None]), axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        return found


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit number; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, grams, repeat(42)), ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """(``key``, fp): the SimHash of each whole text over shingles of ``shingle`` words.

    A-Z are lower-cased and words are split at ASCII white space.  A text with fewer words
    is one shingle; null and blank texts have fingerprint 0.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array((fingerprint(x.as_py(), shingle) for x in batch.column(1)), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), values], ["id", "fp"])

    rows = docs.select(F.col(key).alias("id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(hashed, f"id {rows.schema['id'].dataType.simpleString()}, fp bigint").withColumnRenamed("id", key)


def code_keys(prints: DataFrame) -> DataFrame:
    """(key, fp) of the distinct fingerprints ``fp``: at most 18 keys each."""
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Golay()
        for batch in batches:
            fp = batch.column(0).to_numpy(zero_copy_only=False)
            parts = [(fp >> low) & ((1 << width) - 1) for low, width in SEGMENTS]
            for i, exact in enumerate(parts):
                near = code.near(parts[(i + 1) % 3], SEGMENTS[(i + 1) % 3][1])
                row, col = np.nonzero(near >= 0)
                keys = (i << 34) | (exact[row] << 12) | near[row, col]
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(fp[row])], ["key", "fp"])

    return prints.select("fp").mapInArrow(keyed, "key bigint, fp bigint")


def links(prints: DataFrame) -> DataFrame:
    """(a, b): links that connect all distinct fingerprints at most two bits apart.

    Fingerprints of a key with few holders are compared in pairs.  Those of a key with more
    than ``PAIR_LIMIT`` holders are linked through the values one bit away from them: two
    fingerprints are within two bits exactly if they share such a value, so each one is
    linked to the least holder of each of its 65 values and no pairs are made.
    """
    keys = materialize(code_keys(prints), "simhash")
    held = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = materialize(keys.join(held, "key"), "simhash")
    few = shared.where(F.col("n") <= PAIR_LIMIT).select("key", "fp")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS
    pairs = (few.withColumnRenamed("fp", "a").join(few.withColumnRenamed("fp", "b"), "key")
             .where((F.col("a") < F.col("b")) & near).select("a", "b"))
    many = shared.where(F.col("n") > PAIR_LIMIT).select("fp").distinct()
    flips = F.array(F.lit(0).cast("bigint"), *(F.lit(1 << i if i < 63 else -1 << 63) for i in range(64)))
    values = many.withColumn("flip", F.explode(flips)).select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("value"))
    first = values.groupBy("value").agg(F.min("fp").alias("least"), F.count("*").alias("n")).where("n > 1")
    stars = values.join(first, "value").where("fp > least").select("least", "fp")
    return pairs.union(stars).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """(``key``, fingerprint, component_id) for every row of ``docs``.

    Texts link when their fingerprints differ in at most two bits; ``component_id`` is the
    least ``key`` reachable over links.  ``fingerprint`` has 16 hex digits.  Equal
    fingerprints are matched once, so copies cost nothing beyond their own row.  Rows
    with equal keys are kept; an empty table gives an empty result.
    """
    rows = materialize(fingerprints(docs, key, text, shingle), "simhash")
    prints = materialize(rows.groupBy("fp").agg(F.min(key).alias("least")), "simhash")
    joined = components(links(prints), "a", "b")
    rooted = prints.join(joined, prints.fp == joined.node, "left").select("fp", "least", F.coalesce("component", "fp").alias("root"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = rooted.join(named, "root").select("fp", "component_id")
    return rows.join(groups, "fp").select(key, F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
