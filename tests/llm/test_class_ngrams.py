"""Class model scores: exact base scores, a true probability, and held-out texts that get likelier."""

import re
from collections import Counter
from itertools import product
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from packetlake.llm import class_ngrams

DOCS = "n_tokens string, text string, doc_id bigint"
ODD = [None, "", " \t\n", "ONE one Öne ÖNE", "never seen before", "one", "one"]


def made_up(number):
    """Sentences of two invented languages, each with words of its own, and odd texts."""
    rng = np.random.default_rng(5)
    words = [[f"{kind}{i}" for i in range(60)] for kind in "ab"]
    return [" ".join(rng.choice(words[i % 2], rng.integers(3, 40))) for i in range(number)] + ODD


@pytest.mark.parametrize("share", [1e-6, 5e-3])
def test_base_scores_are_exact_and_held_out_texts_likelier(spark, monkeypatch, share):
    monkeypatch.setattr(class_ngrams, "SHARE", share)
    texts = made_up(400)
    table = spark.createDataFrame([("x", t, i) for i, t in enumerate(texts)], DOCS).repartition(3)
    found = {r.doc_id: r for r in class_ngrams.score(table, F.col("doc_id") % 4 != 0).collect()}
    split = [[re.sub("[A-Z]", lambda x: x[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + ["\n"] for t in texts]
    count = Counter(w for i, words in enumerate(split) if i % 4 for w in words)
    total = sum(count.values())
    for i, words in enumerate(split):
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in count for w in words), total)
        assert r.base_score == pytest.approx(sum(log10((count[w] + 1) / (total + len(count) + 1)) for w in words))
    held = [found[i] for i in range(0, 400, 4)]
    assert sum(r.score - r.base_score for r in held) > 0.2 * sum(r.n_tokens for r in held)


def test_scores_are_probabilities(spark):
    """The probabilities of all texts of up to three words, unseen words included, add up to most of 1."""
    texts = ["a b", "b a", "c", "a", "", "b", "c c a"] * 5 + ["once"]
    words = ["a", "b", "c", "once", "unseen"]
    asked = [" ".join(x) for n in range(4) for x in product(words, repeat=n)]
    table = spark.createDataFrame([("", t, i) for i, t in enumerate(texts + asked)], DOCS)
    rows = class_ngrams.score(table, F.col("doc_id") < len(texts)).where(F.col("doc_id") >= len(texts)).collect()
    for name in ("base_score", "score"):
        assert 0.7 < sum(10 ** r[name] for r in rows) < 1


def test_nothing_to_learn_from(spark):
    table = spark.createDataFrame([("", "some text", 1), ("", None, None)], DOCS)
    rows = class_ngrams.score(table, F.lit(False)).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in rows) == [(1, 0, 0, 0, 0), (3, 0, 0, 0, 0)]
    assert class_ngrams.score(table.limit(0), F.lit(True)).count() == 0
