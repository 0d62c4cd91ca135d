"""Quality rules on plain counts and on how far a text's make-up is from its language's.

Two histograms describe a text: its characters by class, and its words by the most common
words of its language.  Each is compared with the mean histogram of the language's texts
by the Jensen-Shannon distance, which is 0 for equal and 1 for disjoint histograms.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packetlake.session import materialize

#: Ten of the most common words of each language; texts in other languages are judged by characters alone.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "a", "in", "is", "that", "for", "it"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "une", "du"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "se", "del", "las"],
}
N_COMMON = 10
WHITE = r"[ \t-\r]+"
#: Characters that are kept apart in the histogram; all others in words are letters and rare signs.
CLASSES = {"upper": r"[^\p{Lu}]+", "digits": "[^0-9]+", "marks": r"[^.,;:!?'\"()-]+", "n_symbols": "[^#*$%&|<>]+"}
#: A text needs so many words for its histograms to say something.
MIN_WORDS = 50
MAX_REPEATED = 0.5
#: The sum of both distances that is still ordinary in a long text, and what chance adds in one of a single word;
#: it falls with the square root of the number of words.
MAX_DISTANCE = 0.35
CHANCE = 1.2


def _windows() -> Column:
    """Sorted hashes of all three-word windows of ``w``, each with its place in the low ``bits`` bits."""
    shifted = lambda x: F.call_function("shiftleft", x, F.col("bits"))
    hashed = lambda word, i: shifted(F.xxhash64(word, F.get("w", i + 1), F.get("w", i + 2))).bitwiseOR(i.cast("bigint"))
    # An array that can't hold nulls is sorted as plain numbers.
    return F.sort_array(F.transform("w", lambda word, i: F.coalesce(hashed(word, i), F.lit(0).cast("bigint"))))


def _repeated_places() -> Column:
    """First words of the windows that occur twice or more: equal ones are neighbours in ``windows``."""
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("bits")) - 1
    place = lambda x: x.bitwiseAND(mask).cast("int")
    three = lambda x: F.slice("w", place(x) + 1, 3)
    following = lambda i: F.get("windows", i + 1)
    same = lambda x, i: ((F.call_function("shiftrightunsigned", x.bitwiseXOR(following(i)), F.col("bits")) == 0)
                         & (three(x) == three(following(i))))
    return F.flatten(F.array_compact(F.transform("windows", lambda x, i: F.when(same(x, i), F.array(place(x), place(following(i)))))))


def measured(docs: DataFrame, key: str, text: str, lang: str) -> DataFrame:
    """(``key``, lang, n_words, word_chars, n_dup_lines, n_repeat_words, the character classes, common) of every text.

    ``common`` counts each common word of the text's language.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key), F.col(lang).alias("lang"), value.alias("text"), F.array_remove(F.split(value, WHITE), "").alias("w"),
                       F.filter(F.split(value, "\n"), lambda x: F.regexp_like(x, F.lit(r"[^ \t-\r]"))).alias("lines"))
    rows = rows.withColumn("bits", F.length(F.bin(F.size("w"))))
    rows = rows.withColumn("windows", _windows())
    rows = rows.withColumn("places", _repeated_places())
    every = sorted({word for words in COMMON_WORDS.values() for word in words})
    rows = rows.withColumn("held", F.filter("w", lambda x: x.isin(every))).withColumn("signs", F.regexp_replace("text", r"[\p{Ll} ]+", ""))
    count = lambda word: F.size(F.filter("held", lambda x: x == word))
    common = reduce(lambda rest, one: F.when(F.col("lang") == one[0], F.array(*map(count, one[1]))).otherwise(rest),
                    COMMON_WORDS.items(), F.lit(None).cast("array<int>"))
    covered = F.array_distinct(F.flatten(F.transform("places", lambda x: F.array(x, x + 1, x + 2))))
    long = lambda x: x.cast("bigint")
    return rows.select(
        key, "lang", long(F.size("w")).alias("n_words"), long(F.length(F.array_join("w", ""))).alias("word_chars"),
        long(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"), long(F.size(covered)).alias("n_repeat_words"),
        *(long(F.length(F.regexp_replace("signs", rest, ""))).alias(name) for name, rest in CLASSES.items()),
        common.alias("common"))


def _shares(counts: list[Column], total: Column) -> list[Column]:
    """The counts and the rest of ``total`` as shares."""
    rest = total - reduce(add, counts)
    return [F.try_divide(x, total) for x in [*counts, F.greatest(rest, F.lit(0))]]


def js_distance(p: list[Column], q: list[Column]) -> Column:
    """The Jensen-Shannon distance of two histograms given as shares."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    both = [part(x, (x + y) / 2) + part(y, (x + y) / 2) for x, y in zip(p, q)]
    return F.sqrt(F.greatest(reduce(add, both) / 2, F.lit(0.0)))


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Counts and verdict of every row of ``docs``: ``key``, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    character_distance, word_distance, kept.

    ``base_failed`` marks texts of under ``MIN_WORDS`` words or with over half of their words in
    repeated three-word windows; the others are kept unless their distances are beyond what
    is ordinary for their length.
    References are medians over all texts of the language that pass the base rules,
    so a minority of odd texts doesn't move them.  Texts with
    a null language have a reference of their own; null texts are empty and fail.
    """
    rows = materialize(measured(docs, key, text, lang), "quality_rules")
    rows = rows.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")))
    characters = _shares([F.col(c) for c in CLASSES], F.col("word_chars"))
    words = _shares([F.get("common", F.lit(i)) for i in range(N_COMMON)], F.col("n_words"))
    named = [f"c{i}" for i in range(len(characters))], [f"w{i}" for i in range(len(words))]
    reference = rows.where(~F.col("base_failed")).groupBy(F.col("lang").alias("of")).agg(
        *(F.percentile_approx(x, 0.5).alias(name) for x, name in zip([*characters, *words], [*named[0], *named[1]])))
    for names in named:
        reference = reference.withColumn(names[-1], 1 - reduce(add, map(F.col, names[:-1])))
    judged = rows.join(reference, F.col("lang").eqNullSafe(F.col("of")), "left")
    judged = judged.withColumn("character_distance", js_distance(characters, [F.col(x) for x in named[0]]))
    judged = judged.withColumn("word_distance", js_distance(words, [F.col(x) for x in named[1]]))
    odd = F.col("character_distance") + F.coalesce("word_distance", F.lit(0.0)) > MAX_DISTANCE + CHANCE / F.sqrt("n_words")
    return judged.select(key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "character_distance", "word_distance", (~F.col("base_failed") & ~F.coalesce(odd, F.lit(False))).alias("kept"))
