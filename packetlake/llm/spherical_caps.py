"""Near-duplicate vectors by spherical-cap filters with structured random product codes.

The dimensions are cut into blocks, each with its own random unit directions.  A filter is
one direction per block, so a few small codes span millions of filters, and the best
filter of a vector is the best direction of each block.  A vector is stored under its
best filter and looks under every filter that it exceeds its own best score on, less a
margin.  The list of those filters is decoded block by block without visiting the others.
Vectors that meet under a filter are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packetlake.llm.components import components
from packetlake.session import materialize

#: Blocks of dimensions and directions in each: 65,536 filters.  More directions suit tables of many millions of vectors of one label.
BLOCKS = 4
DIRECTIONS = 16
#: Vectors of cosine 0.98 were at most 0.06 apart in the score of the other's best filter.
MARGIN = 0.075
SEED = 7
#: Vectors of one filter that one task compares with each other at a time.
SIDE = 1024


def codes(size: int) -> list[np.ndarray]:
    """Unit directions for each block of a vector with ``size`` components."""
    rng, found = np.random.default_rng(SEED), []
    for part in np.array_split(np.arange(size), min(BLOCKS, size)):
        drawn = rng.standard_normal((DIRECTIONS, len(part)))
        found.append(drawn / np.linalg.norm(drawn, axis=1, keepdims=True) / np.sqrt(min(BLOCKS, size)))
    return found


def decode(units: np.ndarray, book: list[np.ndarray], margin: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best filter of each unit vector, and (row, filter) of all filters within ``margin`` of its score."""
    best, at = np.zeros(len(units), np.int64), 0
    rows, filters, lost = np.arange(len(units)), np.zeros(len(units), np.int64), np.zeros(len(units))
    for code in book:
        scores = units[:, at:at + code.shape[1]] @ code.T
        at += code.shape[1]
        best = best * DIRECTIONS + scores.argmax(axis=1)
        short = (scores.max(axis=1, keepdims=True) - scores)[rows] + lost[:, None]
        take, pick = np.nonzero(short <= margin)
        rows, filters, lost = rows[take], filters[take] * DIRECTIONS + pick, short[take, pick]
    return best, rows, filters


def filtered(vectors: DataFrame, margin: float) -> DataFrame:
    """(rep, weight, label, cap, home): each vector's filters; ``home`` marks the one that it is stored under."""
    def listed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        books: dict[int, list[np.ndarray]] = {}
        for frame in frames:
            for size, rows in frame.groupby(frame.embedding.map(len)):
                for at in range(0, len(rows), 256):
                    part = rows.iloc[at:at + 256]
                    units = np.stack(part.embedding.to_numpy()).astype(float)
                    units /= np.linalg.norm(units, axis=1, keepdims=True)
                    best, row, caps = decode(units, books.setdefault(size, codes(size)), margin)
                    yield part[["rep", "weight", "label"]].iloc[row].assign(cap=caps, home=caps == best[row])

    kind = vectors.schema["label"].dataType.simpleString()
    return vectors.mapInPandas(listed, f"rep bigint, weight bigint, label {kind}, cap bigint, home boolean")


def _roots(near: np.ndarray) -> np.ndarray:
    """Least row reachable from each row over the symmetric links ``near``."""
    root = np.arange(len(near))
    while True:
        new = np.where(near, root[None], len(near)).min(axis=1, initial=len(near))
        new = np.minimum(new, root)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def compare(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links among the rows of one filter: per vector that looks, the weight found and one linked vector.

    Counted are vectors stored under the filter (``home``) by those that look under it;
    a stored vector also looks.  ``other`` names the least vector of the vector's group
    among these rows, which keeps every group connected.
    """
    units = np.stack(rows.embedding.to_numpy()).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= cosine
    stored, looks = rows.stored.to_numpy(), rows.looks.to_numpy()
    np.fill_diagonal(near, False)
    counted = near & looks[:, None] & stored[None]
    rep = rows.rep.to_numpy()
    found = (counted * rows.weight.to_numpy()[None]).sum(axis=1)
    return pd.DataFrame({"rep": rep, "found": found, "other": rep[_roots(counted | counted.T)]})


def near_duplicates(vectors: DataFrame, key: str = "vec_id", embedding: str = "embedding", label: str = "label",
                    cosine: float = 0.98, margin: float = MARGIN) -> DataFrame:
    """(``key``, n_links, component_id, kept) for every row of ``vectors``.

    Vectors of equal label link when their cosine is at least ``cosine``.  ``n_links`` counts
    the other vectors linked directly, ``component_id`` is the least ``key`` reachable over
    links, and ``kept`` marks the row that stands for its group.  Vectors without a label,
    null or zero vectors and those with a null or non-finite component link with nothing.
    Equal vectors are compared once and count by their number.  A filter with many vectors
    is compared in blocks of ``SIDE`` by ``SIDE``, spread over tasks.
    """
    value = F.col(embedding).cast("array<double>")
    sound = (F.col(label).isNotNull() & F.exists(value, lambda x: x != 0)
             & F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    rows = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), F.when(sound, value).alias("embedding"))
    distinct = rows.where("embedding IS NOT NULL").groupBy("label", "embedding")
    distinct = materialize(distinct.agg(F.min("id").alias("rep"), F.count("*").alias("weight")), "vectors")
    looks = materialize(filtered(distinct, margin), "vectors")
    stored = looks.where("home").groupBy("label", "cap").agg(F.count("*").alias("n_stored"))
    met = looks.join(stored, ["label", "cap"])
    sizes = met.groupBy("label", "cap").agg(F.first("n_stored").alias("n_stored"), F.count("*").alias("n_looks")).where("n_looks > 1")
    sizes = sizes.select("label", "cap", F.ceil(F.col("n_stored") / SIDE).alias("s"), F.ceil(F.col("n_looks") / SIDE).alias("l"))
    spread = looks.join(sizes, ["label", "cap"])
    own = lambda n: F.pmod(F.xxhash64("rep"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    sides = (spread.where("home").withColumn("a", own("s")).withColumn("b", every("l")).withColumn("stored", F.lit(True))
             .unionByName(spread.withColumn("b", own("l")).withColumn("a", every("s")).withColumn("stored", F.lit(False))))
    blocks = sides.groupBy("label", "cap", "a", "b", "rep", "weight").agg(F.max("stored").alias("stored"), F.min("stored").alias("all_stored"))
    blocks = blocks.withColumn("looks", ~F.col("all_stored")).drop("all_stored").join(distinct.select("rep", "embedding"), "rep")

    def compared(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([compare(x, cosine) for _, x in frame.groupby(["label", "cap", "a", "b"])])

    blocks = materialize(blocks, "vectors")
    tasks = blocks.count() // SIDE + 1
    found = (blocks.groupBy(F.pmod(F.xxhash64("label", "cap", "a", "b"), F.lit(tasks)).alias("task"))
             .applyInPandas(compared, "rep bigint, found bigint, other bigint"))
    found = materialize(found, "vectors")
    counts = found.groupBy("rep").agg(F.sum("found").alias("found"))
    groups = components(found, "rep", "other")
    classes = (distinct.join(counts, "rep", "left").join(groups.withColumnRenamed("node", "rep"), "rep", "left")
               .select("label", "embedding", (F.coalesce("found", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                       F.coalesce("component", "rep").alias("component")))
    return (rows.join(classes, ["label", "embedding"], "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(key) == F.col("component_id")))
