"""Corpus jobs over a folder of tables: ``documents``, ``labels``, ``embeddings`` and ``pages``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packetlake.llm import (class_ngrams, html_text, license_scan, mixing, near_copies, packing, quality_model, quality_rules, sharding, simhash,
                            site_lines, spherical_caps, token_alignment)
from packetlake.session import materialize, run_folder

#: Target share of each language in a mixed corpus.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}
#: Words in a training sequence.
SEQUENCE_WORDS = 1024


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_read(spark, folder, "documents"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether the rules keep it."""
    return quality_rules.judge(_read(spark, folder, "documents"))


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return spherical_caps.near_duplicates(_read(spark, folder, "embeddings"))


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is taken for a corpus of ``LANGUAGE_WEIGHTS``: at least once each.

    The languages are learned from the reviewed documents.
    """
    docs = _read(spark, folder, "documents")
    return mixing.rates(docs, docs.join(_read(spark, folder, "labels"), "doc_id", "left_semi"), LANGUAGE_WEIGHTS, least=1.0)


def boilerplate_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that recur across its source."""
    return site_lines.drop_site_lines(_read(spark, folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Training sequences of ``SEQUENCE_WORDS`` words; near copies of a text never share one."""
    words = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), r"\s+"), ""))
    groups = near_copies.grouped(docs.select("doc_id", "source", words.alias("words"), "text"))
    return packing.pack(groups, F.col("words"), F.col("source"), F.col("copies"), capacity=SEQUENCE_WORDS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of every document and their places in training sequences."""
    return pack_documents(_read(spark, folder, "documents"))


def held_out(key: str = "doc_id") -> Column:
    """A fixed fifth of all documents, kept from learning."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fifth."""
    return quality_model.classify(_read(spark, folder, "documents"), _read(spark, folder, "labels"), held_out())


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Shard of every document and its place there; shards have nearly equal bytes.

    The map from virtual slots to shards is stored below the shared folder, for ``sharding.rebalance``.
    """
    placed = sharding.shard(_read(spark, folder, "documents"), shards, run_folder(spark, "shard_map"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "vslot")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return license_scan.scan(_read(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract(_read(spark, folder, "pages"))


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learned from about six sevenths of them."""
    docs = _read(spark, folder, "documents")
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    ids = class_ngrams.score(docs, ~held)
    return ids.select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_links(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers align in every document, and how usual its links are.

    ``tokenizers`` is the folder of the vocabulary files, by default that named by ``TOKENIZER_DIR``.
    """
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    found = token_alignment.align(_read(spark, folder, "documents"), f"{files}/byte_bpe_50k.json", f"{files}/piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    number = F.size("links").cast("bigint")
    rows = found.select("doc_id", "n_a", "n_b", number.alias("n_groups"), number.alias("n_links"), digest.alias("groups_sha256"), "links")
    return token_alignment.rate_links(materialize(rows, "token_links")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
