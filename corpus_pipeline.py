"""From raw documents to packed training sequences.

``STAGES`` names the steps in order.  Each takes (spark, docs, folder) and returns a table,
which is written and read again as the ``docs`` of the next step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packetlake.llm import jobs, mixing, quality_model, simhash, site_lines
from packetlake.session import materialize


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    judged = quality_model.classify(docs, spark.read.parquet(f"{folder}/labels.parquet"), jobs.held_out())
    return docs.join(judged.where("predicted = 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that recur across their source."""
    return site_lines.drop_site_lines(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def one_per_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the least id."""
    groups = simhash.near_duplicates(docs)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mixed_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document at least once, and more often where its language is short of its weight."""
    return mixing.mix(docs, mixing.rates(docs, docs, jobs.LANGUAGE_WEIGHTS, least=1.0))


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents packed into training sequences."""
    return jobs.pack_documents(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_boilerplate),
    ("simhash near-dedup", one_per_group),
    ("mixing to target weights", mixed_languages),
    ("best-fit packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
