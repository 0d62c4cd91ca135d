"""Text quality by regularised quadratic discriminant analysis of document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packetlake.session import materialize

UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
MARKS = b"!?"
SYMBOLS = b"#*$%&|<>{}[]=+~^_\\/@"
STATISTICS = ("upper", "digits", "marks", "symbols", "word_length", "repeats")


def statistics(text: bytes | None) -> list[float]:
    """Transformed statistics of a UTF-8 text, in the order of ``STATISTICS``.

    Shares are logarithms of rates with a floor, and rates are drawn to a fixed level in
    short texts, so that a few characters can't make a text stand out.  Length is not
    among them: a text is no better for being long.
    """
    text = text or b""
    words = text.split()
    size, count = len(text), len(words)
    share = lambda n, of, most=30: float(np.log(n / (of + most) + 0.003))
    found = [share(size - len(text.translate(None, kind)), size) for kind in (UPPER, DIGITS, MARKS, SYMBOLS)]
    return [*found, float(np.log((size + 100) / (count + 15))),
            share(sum(map(eq, words, words[1:])), count)]


def with_statistics(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(``key``, x): the statistics of each whole text."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pa.array((statistics(value.as_py()) for value in batch.column(1)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), x], ["id", "x"])

    rows = docs.select(F.col(key).alias("id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(measured, f"id {rows.schema['id'].dataType.simpleString()}, x array<double>").withColumnRenamed("id", key)


@dataclass
class Gaussian:
    """A class's share of the labelled rows, its mean and the Cholesky factor of its covariance."""
    share: float
    mean: np.ndarray
    factor: np.ndarray

    def log_density(self, x: np.ndarray) -> np.ndarray:
        away = np.linalg.solve(self.factor, (x - self.mean).T)
        return np.log(self.share) - np.log(np.diag(self.factor)).sum() - 0.5 * (away ** 2).sum(axis=0)


def fit(labelled: DataFrame, label: Column, shrinkage: float = 0.1) -> dict[int, Gaussian]:
    """One Gaussian per class (0 and 1) present in ``labelled``, from sums over all its rows.

    Covariances are drawn by ``shrinkage`` to the diagonal of the pooled variances.
    """
    size = len(STATISTICS)
    pairs = list(combinations_with_replacement(range(size), 2))
    x = [F.get("x", F.lit(i)) for i in range(size)]
    sums = labelled.where(label.isin(0, 1)).groupBy(label.cast("int").alias("label")).agg(
        F.count("*").alias("n"), *(F.avg(v).alias(f"m{i}") for i, v in enumerate(x)),
        *(F.covar_pop(x[i], x[j]).alias(f"c{i}_{j}") for i, j in pairs)).collect()
    total = sum(row.n for row in sums)
    spreads = {}
    for row in sums:
        spread = spreads[row.label] = np.zeros((size, size))
        for i, j in pairs:
            spread[i, j] = spread[j, i] = row[f"c{i}_{j}"]
    pooled = np.diag(sum(row.n / total * np.diag(spreads[row.label]) for row in sums) + 1e-3) if sums else None
    return {row.label: Gaussian(row.n / total, np.array([row[f"m{i}"] for i in range(size)]),
                                np.linalg.cholesky((1 - shrinkage) * spreads[row.label] + shrinkage * pooled)) for row in sums}


def score(rows: DataFrame, classes: dict[int, Gaussian]) -> Column:
    """The probability of label 1 for the statistics ``x``; with one class known, 1 or 0 as it is that class."""
    @F.pandas_udf("double")
    def scored(x: pd.Series) -> pd.Series:
        if len(classes) < 2:
            return pd.Series(float(classes.keys() != {0}), index=x.index)
        values = np.stack(x.to_numpy())
        odds = classes[0].log_density(values) - classes[1].log_density(values)
        return pd.Series(1 / (1 + np.exp(np.clip(odds, -700, 700))), index=x.index)

    return scored("x")


def classify(docs: DataFrame, labels: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text",
             label: str = "quality", threshold: float = 0.3) -> DataFrame:
    """(``key``, held_out, score, predicted) for every row of ``docs``.

    The classes are learned from the rows of ``labels`` for which ``held_out`` is false; a
    score depends on the text alone.  ``predicted`` is 1 from ``threshold`` on.  Null and
    empty texts are scored like any other.  Without any label every text scores 1.
    """
    rows = materialize(with_statistics(docs, key, text), "quality").withColumn("held_out", held_out)
    known = labels.select(key, F.col(label).alias("__label"))
    classes = fit(rows.where(~F.col("held_out")).join(known, key), F.col("__label"))
    return (rows.select(key, "held_out", score(rows, classes).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
