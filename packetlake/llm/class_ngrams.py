"""Language model scores of texts by a Brown class-based bigram model.

Every word has a class.  A word's probability is that of its class after the class of the
word before, times that of the word within its class.  Classes are learned by exchange: in
each pass, half of the words move to the class under which the words that follow them are
likeliest while all other words stay.

Word counts cover all words of the learning texts.  Words that make up less than a millionth
of these share one class with words never seen, as they show too little of what follows
them; so at most a million words have a class of their own choice, and their table fits into
every task.  Counts of the rarer words are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from packetlake.session import materialize

#: The share of all tokens from which a word chooses its class.
SHARE = 1e-6
#: Classes in all.  The first two hold the end of a text, and rare and unseen words.
CLASSES = 64
#: Passes of the exchange.
PASSES = 10
#: Tokens' worth of evidence that a class is followed by others as the whole corpus is.
SMOOTH = 10
#: The end of a text, as a word; no word holds white space.
END = np.uint64(xxh64_intdigest(b"\n")).view(np.int64)
#: Parts into which followers of the first two classes are dealt.
PARTS = 64
#: Words whose followers are held by a task at once.
WORDS_AT_ONCE = 256


def tokens(text: bytes | None) -> np.ndarray:
    """A 64-bit number for each word of a UTF-8 text, and the end; A-Z are lower-cased, words split at ASCII white space."""
    words = (text or b"").lower().split()
    return np.append(np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)).view(np.int64), END)


@dataclass
class Vocabulary:
    """The words that choose a class, ordered by number, with their counts and classes."""
    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray

    def places(self, found: np.ndarray) -> np.ndarray:
        """Each word's place, or the number of places for a rare word."""
        if not len(self.words):
            return np.zeros(len(found), np.int64)
        at = np.minimum(np.searchsorted(self.words, found), len(self.words) - 1)
        return np.where(self.words[at] == found, at, len(self.words))


def _word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) of all tokens of the column ``text``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = np.unique(np.concatenate([np.zeros(0, np.int64), *(tokens(x.as_py()) for x in batch.column(0))]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], ["word", "n"])

    return texts.mapInArrow(counted, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _followers(texts: DataFrame, known: Vocabulary) -> DataFrame:
    """(word, others, n): the places of all words that follow a word, and how often; rare words and ends have several rows."""
    size = len(known.words) + 1

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [known.places(np.append(END, tokens(x.as_py()))) for x in batch.column(0)]
            before, after = (np.concatenate([np.zeros(0, np.int64), *(x[part] for x in rows)]) for part in (slice(-1), slice(1, None)))
            dealt = np.where(known_classes[before] < 2, after % PARTS, 0)
            codes, n = np.unique((before * PARTS + dealt) * size + after, return_counts=True)
            words, starts = np.unique(codes // size, return_index=True)
            stops = pa.array(np.append(starts, len(codes)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(stops, pa.array(x.astype(np.int32))) for x in (codes % size, n)]
            yield pa.RecordBatch.from_arrays([pa.array(words), *lists], ["word", "others", "n"])

    known_classes = np.append(known.classes, 1)
    dealt = texts.mapInArrow(paired, "word bigint, others array<int>, n array<int>").repartition("word")
    pairs = dealt.select("word", F.explode(F.arrays_zip("others", "n")).alias("x")).groupBy("word", "x.others").agg(F.sum("x.n").alias("n"))
    lists = pairs.groupBy("word").agg(F.collect_list(F.struct("others", "n")).alias("x"))
    return lists.select(F.floor(F.col("word") / PARTS).alias("word"), F.col("x.others").alias("others"), F.col("x.n").alias("n"))


def _exchange(followers: DataFrame, known: Vocabulary, follows: np.ndarray | None, turn: int) -> tuple[np.ndarray, np.ndarray]:
    """One pass: how often each class follows each one, and the new classes of the words.

    ``follows`` has the counts of the pass before.  Without it no word moves.  Words of even
    and odd places take turns, after a first pass for all.
    """
    classes = np.append(known.classes, 1)
    likely = None if follows is None else np.log((follows + 0.1) / (follows.sum(axis=1, keepdims=True) + 0.1 * CLASSES))

    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CLASSES, CLASSES), np.int64)
        for batch in batches:
            words = batch.column(0).to_numpy()
            row = np.repeat(np.arange(len(words)), batch.column(1).value_lengths().to_numpy())
            others, n = (batch.column(x).flatten().to_numpy() for x in (1, 2))
            after = np.bincount(row * CLASSES + classes[others], n, len(words) * CLASSES).reshape(-1, CLASSES)
            np.add.at(total, classes[words], after.astype(np.int64))
            if likely is not None:
                moving = (classes[words] > 1) & ((turn == 0) | (words % 2 == turn % 2))
                best = (after[moving] @ likely[2:].T).argmax(axis=1) + 2
                yield pa.RecordBatch.from_arrays([pa.array(words[moving]), pa.array(best)], ["key", "value"])
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(-1 - cells), pa.array(total.ravel()[cells])], ["key", "value"])

    found = followers.mapInArrow(passed, "key bigint, value bigint").groupBy("key").agg(F.sum("value").alias("value")).toPandas()
    key, value = found.key.to_numpy(np.int64), found.value.to_numpy(np.int64)
    total, moved = np.zeros(CLASSES * CLASSES), known.classes.copy()
    total[-1 - key[key < 0]] = value[key < 0]
    moved[key[key >= 0]] = value[key >= 0]
    return total.reshape(CLASSES, CLASSES), moved


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Hands long rows to Python a few at a time."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(WORDS_AT_ONCE, int(before)) if int(before) > 0 else WORDS_AT_ONCE))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _learn_classes(texts: DataFrame, frequent: DataFrame) -> tuple[Vocabulary, np.ndarray]:
    """The vocabulary with its classes, and how often each class follows each one."""
    table = frequent.toPandas().sort_values("word")
    words, counts = table.word.to_numpy(np.int64), table.n.to_numpy(np.int64)
    # The most frequent words start with a class each, all others with the last one.
    rank = np.empty(len(words), np.int64)
    rank[np.lexsort((words, -np.where(words == END, 0, counts)))] = np.arange(len(words))
    known = Vocabulary(words, counts, np.where(words == END, 0, np.minimum(rank + 2, CLASSES - 1)))
    followers = materialize(_followers(texts, known), "class_ngrams")
    with _small_batches(texts.sparkSession):
        follows, _ = _exchange(followers, known, None, 0)
        for turn in range(PASSES):
            follows, known.classes = _exchange(followers, known, follows, turn)
        return known, _exchange(followers, known, None, 0)[0]


def score(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    Tokens are a text's words and its end.  The model learns from the rows where ``learn`` is
    true.  ``base_score`` is the text's log10 probability by word counts alone, one more than
    found and one for all unseen words; ``score`` is that by the class model.  Both are
    probabilities over the same vocabulary, so they compare.  n_known counts tokens that occur
    in the learning texts, and train_tokens all tokens of these.

    Null and empty texts have one token, their end.  Repeated rows and keys are kept.  Words
    are told apart by a hash of 64 bits.  With nothing to learn from, all scores are 0.
    """
    whole = F.col(text).cast("binary").alias("text")
    texts = docs.where(F.coalesce(learn, F.lit(False))).select(whole)
    words = materialize(_word_counts(texts), "class_ngrams")
    number, distinct = (x or 0 for x in words.agg(F.sum("n"), F.count("*")).first())
    often = F.col("n") >= max(2.0, SHARE * number)
    known, follows = _learn_classes(texts, words.where(often | (F.col("word") == int(END))))
    types = number + distinct + 1
    shares = np.bincount(known.classes, known.counts + 1, CLASSES)
    shares[1] = types - shares.sum() + shares[1]
    shares = np.maximum(shares, 1) / types
    gain = np.log10((follows + SMOOTH * shares) / (follows.sum(axis=1, keepdims=True) + SMOOTH) / shares)
    classes, singles = np.append(known.classes, 1), np.append(np.log10(known.counts + 1), 0)
    fields = [("n_tokens", pa.int64()), ("n_frequent", pa.int64()), ("logs", pa.float64()), ("gain", pa.float64())]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            found, rare = [], []
            for x in batch.column(1):
                own = tokens(x.as_py())
                at = known.places(own)
                group = classes[at]
                found.append((len(own), int((at < len(known.words)).sum()), singles[at].sum(), gain[np.append(0, group[:-1]), group].sum()))
                rare.append(own[at == len(known.words)])
            stops = pa.array(np.cumsum([0, *map(len, rare)], dtype=np.int32))
            lists = pa.ListArray.from_arrays(stops, pa.array(np.concatenate([np.zeros(0, np.int64), *rare])))
            columns = [pa.array(list(x), kind) for x, (_, kind) in zip(zip(*found), fields)] if found else [pa.array([], kind) for _, kind in fields]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(row + np.arange(len(rare))), *columns, lists],
                                             ["id", "row", *(name for name, _ in fields), "rare"])
            row += len(rare)

    rows = docs.select(F.col(key).alias("id"), whole)
    kind = rows.schema["id"].dataType.simpleString()
    found = materialize(rows.mapInArrow(scored, f"id {kind}, row bigint, n_tokens bigint, n_frequent bigint, logs double, gain double, rare array<bigint>"),
                        "class_ngrams")
    seen = found.select("row", F.explode("rare").alias("word")).join(words.where(~often), "word")
    others = seen.groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"))
    joined = found.drop("rare").join(others, "row", "left").fillna(0, ["n_rare", "rare_logs"])
    base = F.col("logs") + F.col("rare_logs") - F.col("n_tokens") * F.log10(F.lit(float(types)))
    return joined.select(F.col("id").alias(key), "n_tokens", (F.col("n_frequent") + F.col("n_rare")).alias("n_known"),
                         F.lit(number).cast("bigint").alias("train_tokens"), base.alias("base_score"), (base + F.col("gain")).alias("score"))
