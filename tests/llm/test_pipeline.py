"""The corpus pipeline on odd and on empty tables, and the languages of a mixed corpus."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from packetlake.llm import jobs
from tests.conftest import data_root

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _tables(spark, folder, docs, labels):
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_pipeline_takes_odd_rows(spark, tmp_path):
    # Made-up texts: sentences that are good, noise that is bad, then null, empty and repeated rows.
    good = [(i, f"The river number {i} runs slowly past the old mill, and people of town {i * 7} walk there in the evening. " * 4, "en", "a", None) for i in range(60)]
    bad = [(100 + i, f"$$ {i} ## click >>> {i} " * 30, "de", None, 1) for i in range(60)]
    odd = [(200, None, None, None, None), (201, "", "en", "a", 0), (None, "no key", "en", "a", 6), good[0], (202, good[0][1], "fr", "b", 9)]
    packed = _tables(spark, tmp_path, good + bad + odd, [(r[0], int(r[0] < 100), 0) for r in good + bad])
    assert packed.count() > 0


def test_pipeline_takes_empty_tables(spark, tmp_path):
    assert _tables(spark, tmp_path, [], []).count() == 0


def test_mixed_languages_have_their_weights(spark):
    folder = str(data_root() / "sf0.1")
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").distinct()
    tokens = jobs.language_mix(spark, folder).join(known, "doc_id").groupBy("lang").agg(F.sum(F.col("rate") * F.col("tokens")).alias("n")).collect()
    whole = sum(row.n for row in tokens)
    assert {row.lang: row.n / whole for row in tokens} == pytest.approx(jobs.LANGUAGE_WEIGHTS, abs=0.01)
