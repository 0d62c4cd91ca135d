"""Mixing a corpus to target weights per domain, with soft membership.

A naive Bayes classifier learned from a labelled table gives each text a probability per
domain.  Words of a text aren't independent, so its probabilities are too sure; how sure they
may be is fitted on the labelled texts too, until domains get the tokens that they have there.
A text counts towards every domain by its probability.  Projected
gradient steps of a least-squares fit then find a rate for every text so that the
expected tokens of the domains meet their targets.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packetlake.session import materialize

#: Labelled texts that the classifier learns from (about; drawn by a hash of the key), and words that it knows.
LABELLED = 20_000
VOCABULARY = 300
#: Shares of a text's summed evidence; the one that makes the labelled texts likeliest is taken.
SHARES = [2.0 ** -i for i in range(13)]
STEPS = 60
TOLERANCE = 1e-4


def _words(text: Column) -> Column:
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+")


def _drawn(labelled: DataFrame, domain: str, domains: list[str], key: str) -> DataFrame:
    """About ``LABELLED`` of the rows that belong to one of ``domains``."""
    known = labelled.where(F.col(domain).isin(domains))
    share = LABELLED / max(known.count(), 1)
    return known.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share * 1_000_000)


def learn(labelled: DataFrame, domain: str, domains: list[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """(word, l0, l1, ...): for the most frequent words, the log-probability in each of ``domains``."""
    words = _drawn(labelled, domain, domains, key).select(F.col(domain).alias("domain"), F.explode(_words(F.col(text))).alias("word")).where("word != ''")
    counts = words.groupBy("word").agg(*(F.count_if(F.col("domain") == name).alias(f"n{i}") for i, name in enumerate(domains)))
    total = reduce(add, (F.col(f"n{i}") for i in range(len(domains))))
    top = materialize(counts.orderBy(total.desc(), "word").limit(VOCABULARY), "mixing")
    sums = top.agg(*(F.coalesce(F.sum(f"n{i}"), F.lit(0)) for i in range(len(domains)))).first()
    return top.select("word", *(F.log((F.col(f"n{i}") + 1) / (sums[i] + VOCABULARY)).alias(f"l{i}") for i in range(len(domains))))


def _evidence(docs: DataFrame, model: DataFrame, size: int, kept: list[str], text: str) -> DataFrame:
    """(``kept``, tokens, s0, s1, ...): the summed log-probabilities of each text's known words per domain."""
    known = [row.word for row in model.select("word").collect()]
    split = docs.select(F.monotonically_increasing_id().alias("row"), *kept, _words(F.col(text)).alias("w"))
    held = split.select("row", *kept, F.size(F.array_remove("w", "")).cast("bigint").alias("tokens"),
                        F.filter("w", lambda x: x.isin(known)).alias("held"))
    each = held.select("row", *kept, "tokens", F.explode_outer("held").alias("word")).join(F.broadcast(model), "word", "left")
    return each.groupBy("row", *kept, "tokens").agg(*(F.coalesce(F.sum(f"l{i}"), F.lit(0.0)).alias(f"s{i}") for i in range(size))).drop("row")


def _probabilities(share: float, lean: list[float]) -> list[Column]:
    """The probability of each domain, by a ``share`` of the evidence and what speaks for the domain beforehand."""
    scores = [share * F.col(f"s{i}") + x for i, x in enumerate(lean)]
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    odds = [F.exp(score - best) for score in scores]
    return [x / reduce(add, odds) for x in odds]


def fit_probabilities(labelled: DataFrame, model: DataFrame, domains: list[str], domain: str, key: str = "doc_id",
                      text: str = "text") -> tuple[float, list[float]]:
    """(share, lean) for which labelled texts are likeliest and each domain gets its true tokens.

    Each step is one aggregation to a number per domain.
    """
    drawn = _drawn(labelled, domain, domains, key).select(F.col(domain).alias("domain"), F.col(text).alias("text"))
    rows = materialize(_evidence(drawn, model, len(domains), ["domain"], "text"), "mixing")
    own = lambda ps: reduce(add, (F.when(F.col("domain") == name, p).otherwise(0.0) for name, p in zip(domains, ps)))
    lean = [0.0] * len(domains)
    likely = rows.agg(*(F.sum(F.col("tokens") * F.log(own(_probabilities(x, lean)) + 1e-9)) for x in SHARES)).first()
    if likely[0] is None:
        return 1.0, lean
    share = max(zip(likely, SHARES))[1]
    true = [float(x or 0) for x in rows.agg(*(F.sum(F.when(F.col("domain") == name, F.col("tokens"))) for name in domains)).first()]
    for _ in range(STEPS):
        given = rows.agg(*(F.sum(F.col("tokens") * p) for p in _probabilities(share, lean))).first()
        off = [math.log(t / g) if t and g else 0.0 for t, g in zip(true, given)]
        if max(map(abs, off)) <= TOLERANCE:
            break
        lean = [x + step for x, step in zip(lean, off)]
    return share, lean


def memberships(docs: DataFrame, model: DataFrame, domains: list[str], key: str = "doc_id", text: str = "text",
                share: float = 1.0, lean: list[float] | None = None) -> DataFrame:
    """(``key``, tokens, p0, p1, ...) for every row of ``docs``, see ``fit_probabilities``.

    Texts without a known word belong to the domains by ``lean`` alone, by default to all alike.
    """
    found = _probabilities(share, lean or [0.0] * len(domains))
    return _evidence(docs, model, len(domains), [key], text).select(key, "tokens", *(p.alias(f"p{i}") for i, p in enumerate(found)))


def fit_rates(members: DataFrame, weights: list[float], total: float | None = None, least: float = 0.0) -> DataFrame:
    """``members`` with the column rate (``least`` or more).

    The expected tokens of domain i, the sum of rate * tokens * p_i, come to ``weights``[i] of
    ``total``, as nearly as ``least`` allows.  By default ``total`` is the least for which no
    domain has to shrink.  Each step is one aggregation to a number per domain; the rates stay distributed.
    """
    size, rows = len(weights), members.withColumn("rate", F.lit(1.0))
    expected = lambda table: [float(x or 0) for x in table.agg(*(F.sum(F.col("rate") * F.col("tokens") * F.col(f"p{i}")) for i in range(size))).first()]
    start = now = expected(rows)
    weights = [w / sum(weights) for w in weights]
    total = total or max((a / w for a, w in zip(start, weights) if w), default=0.0)
    before: list[float] = []
    for step in range(1, STEPS + 1):
        away = [(a - w * total) / max(b, 1e-9) if b else 0.0 for a, w, b in zip(now, weights, start)]
        if max(map(abs, away)) <= TOLERANCE or before and max(abs(x - y) for x, y in zip(away, before)) <= TOLERANCE / 10:
            break
        before = away
        slope = reduce(add, (F.col(f"p{i}") * F.lit(x) for i, x in enumerate(away)))
        rows = rows.withColumn("rate", F.greatest(F.lit(least), F.col("rate") - slope))
        if step % 8 == 0:
            rows = materialize(rows, "mixing")
        now = expected(rows)
    return rows


def rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], domain: str = "lang", key: str = "doc_id",
          text: str = "text", total: float | None = None, least: float = 0.0) -> DataFrame:
    """(``key``, tokens, p_<domain> for each of ``targets``, rate, copies) for every row of ``docs``.

    ``copies`` is the rate rounded up or down by a hash of ``key``, so that sums are kept on
    average.  Null and empty texts have no tokens and the rate of a text without known words.
    """
    names = list(targets)
    model = materialize(learn(labelled, domain, names, key, text), "mixing")
    share, lean = fit_probabilities(labelled, model, names, domain, key, text)
    members = materialize(memberships(docs, model, names, key, text, share, lean), "mixing")
    fitted = fit_rates(members, list(targets.values()), total, least)
    draw = F.pmod(F.xxhash64(F.lit("copies"), key), F.lit(1_000_000)) / 1_000_000
    return fitted.select(key, "tokens", *(F.col(f"p{i}").alias(f"p_{name}") for i, name in enumerate(names)), "rate",
                         F.floor(F.col("rate") + draw).cast("int").alias("copies"))


def mix(docs: DataFrame, fitted: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` with every row repeated as often as ``copies`` says; rows with equal keys share a number."""
    copies = fitted.groupBy(F.col(key).alias("__key")).agg(F.max("copies").alias("__copies")).where("__copies > 0")
    repeated = docs.join(copies, F.col(key).eqNullSafe(F.col("__key"))).withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies")))
    return repeated.select(*(F.col(f"`{c}`") for c in docs.columns))
