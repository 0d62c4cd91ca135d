"""Alignment of the tokens that two tokenizers make of the same texts.

Both token rows spell the same bytes.  Where a token of each ends at the same byte, the text
can be cut for both.  The cuts are found by divide and conquer: from the middle of a run of
tokens, bisection leaps between the two lists of ends until they meet; the parts on both
sides are searched alike.  A part without a common end is one group of tokens.  All texts
of a batch are searched at once, level by level.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import LongType, StructField, StructType

#: How byte-level BPE splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text aligned at once.
BLOCK = 1 << 18


class ByteTokenizer:
    """Byte-level BPE from the JSON of a ``tokenizers`` file; special tokens are plain text."""

    def __init__(self, content: bytes):
        model = json.loads(content)
        special = {x["content"] for x in model["added_tokens"]}
        # Printable bytes stand for themselves, the others for the characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = [x for x in range(256) if x not in plain]
        letters = {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(other)}
        ids = {bytes(map(letters.__getitem__, x)): i for x, i in model["model"]["vocab"].items() if x not in special}
        merged = ["".join(x.split(" ") if isinstance(x, str) else x) for x in model["model"]["merges"]]
        ranks = [model["model"]["vocab"][x] for x in merged]
        if ranks != sorted(ranks):
            raise ValueError("the tokens' ids don't follow the order of merges")
        self.bytes = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.bytes[i] = token
        self._encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ids, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return self._encoding.encode_ordinary(" " + text)


class PieceTokenizer:
    """A ``sentencepiece`` model, which puts a space before a text itself."""

    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = map(self._model.id_to_piece, range(self._model.get_piece_size()))
        self.bytes = [bytes([int(x[3:5], 16)]) if self._model.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(pieces)]

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text)


def common_ends(a: np.ndarray, b: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Indices in ``a`` of the ends that are in ``b`` too, in order.

    ``a`` and ``b`` are rising and end alike; ``first`` and ``last`` bound the runs of ``a`` to search.
    """
    found = [np.zeros(0, np.int64)]
    while True:
        rest = first < last
        if not rest.any():
            return np.sort(np.concatenate(found))
        first, last = first[rest], last[rest]
        middle = (first + last) >> 1
        at, open_ = middle.copy(), np.arange(len(middle))
        while len(open_):
            here = a[at[open_]]
            there = b[np.searchsorted(b, here)]
            apart = there != here
            open_ = open_[apart]
            at[open_] = np.searchsorted(a, there[apart])
            open_ = open_[at[open_] < last[open_]]
        found.append(at[at < last])
        first, last = np.concatenate([first, at + 1]), np.concatenate([middle, last])


class Aligner:
    """Encodes texts with both tokenizers and groups their tokens."""

    def __init__(self, a: bytes, b: bytes):
        self._files = a, b

    def __reduce__(self):
        return Aligner, self._files

    @cached_property
    def _kinds(self) -> tuple[ByteTokenizer, PieceTokenizer]:
        return ByteTokenizer(self._files[0]), PieceTokenizer(self._files[1])

    @cached_property
    def _sizes(self) -> list[np.ndarray]:
        return [np.array([len(x) for x in kind.bytes], np.int64) for kind in self._kinds]

    @cached_property
    def _written(self) -> list[str]:
        """Each id of both tokenizers followed by the mark within a group and by the mark at its end."""
        a, b = (len(kind.bytes) for kind in self._kinds)
        return [f"{i}{mark}" for i in range(a) for mark in ",|"] + [f"{i}{mark}" for i in range(b) for mark in ",;"]

    def _encoded(self, text: bytes | None) -> tuple[list[int], list[int]]:
        """The ids of both kinds; none if either doesn't spell the text."""
        if not text:
            return [], []
        plain = text.decode("utf-8", "replace")
        rows = [kind.encode(plain) for kind in self._kinds]
        whole = b" " + text
        same = all(b"".join(map(kind.bytes.__getitem__, ids)) == whole for kind, ids in zip(self._kinds, rows))
        return tuple(rows) if same else ([], [])

    def align(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, list[str], list[np.ndarray]]:
        """Per text: the number of tokens of both kinds, the groups as text, and the pair of ids that ends each group."""
        rows = [self._encoded(x) for x in texts]
        counts = [np.array([len(row[k]) for row in rows], np.int64) for k in (0, 1)]
        ids = [np.fromiter(chain.from_iterable(row[k] for row in rows), np.int64, counts[k].sum()) for k in (0, 1)]
        ends = [np.cumsum(size[x]) for size, x in zip(self._sizes, ids)]
        stops = [np.cumsum(x) for x in counts]
        a_cuts = common_ends(*ends, stops[0] - counts[0], stops[0])
        b_cuts = np.searchsorted(ends[1], ends[0][a_cuts])
        # A group's tokens of A are written before its tokens of B.
        signs = [x * 2 for x in ids]
        signs[0][a_cuts] += 1
        signs[1][b_cuts] += 1
        order = np.zeros(len(ids[0]) + len(ids[1]), np.int64)
        in_group = [np.diff(np.concatenate([[-1], x])) for x in (a_cuts, b_cuts)]
        order[np.arange(len(ids[0])) + np.repeat(b_cuts + 1 - in_group[1], in_group[0])] = signs[0]
        order[np.arange(len(ids[1])) + np.repeat(a_cuts + 1, in_group[1])] = signs[1] + 2 * len(self._sizes[0])
        written = list(map(self._written.__getitem__, order.tolist()))
        places = np.concatenate([[0], stops[0] + stops[1]]).tolist()
        groups = ["".join(written[i:j])[:-1] for i, j in zip(places, places[1:])]
        pairs = (ids[0][a_cuts] << 32) + ids[1][b_cuts]
        return *counts, groups, np.split(pairs, np.searchsorted(a_cuts, stops[0])[:-1])


def align(docs: DataFrame, byte_bpe: str, piece_bpe: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, n_a, n_b, groups, links) for every row of ``docs``.

    ``byte_bpe`` is the path of a byte-level BPE file (tokenizer A) and ``piece_bpe`` that of a
    sentencepiece model (B); only the driver reads them.  Both encode a space and the whole
    text.  ``groups`` has the ids of A and B between common cuts, as in ``5,7|12;8|3,4``.  The
    last tokens of a group end together; ``links`` has each such pair as the id of A times
    2^32 plus the id of B.

    Null and empty texts, and texts that a tokenizer changes, have no tokens.  Repeated rows
    and keys are kept, and an empty table gives an empty result.
    """
    with open(byte_bpe, "rb") as a, open(piece_bpe, "rb") as b:
        aligner = Aligner(a.read(), b.read())

    def block(ids: list, texts: list[bytes | None]) -> pa.RecordBatch:
        n_a, n_b, groups, links = aligner.align(texts)
        stops = np.cumsum([0, *map(len, links)], dtype=np.int32)
        lists = pa.ListArray.from_arrays(pa.array(stops), pa.array(np.concatenate(links)))
        return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(n_a), pa.array(n_b), pa.array(groups), lists],
                                          ["id", "n_a", "n_b", "groups", "links"])

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, size = [], [], 0
            for i, x in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(i)
                texts.append(x.as_py())
                size += len(texts[-1] or b"")
                if size > BLOCK:
                    yield block(ids, texts)
                    ids, texts, size = [], [], 0
            if ids:
                yield block(ids, texts)

    rows = docs.select(F.col(key).alias("id"), F.col(text).cast("binary").alias("text"))
    kind = to_arrow_type(rows.schema["id"].dataType)
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_a bigint, n_b bigint, groups string, links array<bigint>"
    return rows.mapInArrow(aligned, schema).withColumnRenamed("id", key)


def rate_links(aligned: DataFrame, links: str = "links") -> DataFrame:
    """``aligned`` with n_best and count_sum in place of ``links``.

    A pair's count is how often it is linked in the whole table.  ``count_sum`` adds the counts
    of a text's links, and ``n_best`` is the number of its links whose count is the greatest
    that their id of B has with any id of A.

    The counts pass through the driver.  Their number is bounded by the vocabularies: tokens
    that end together end alike, so there are fewer pairs than bytes in all tokens.
    """
    counts = aligned.select(F.explode(links).alias("link")).groupBy("link").agg(F.count("*").alias("n")).toPandas().sort_values("link")
    pairs, number = counts.link.to_numpy(np.int64), counts.n.to_numpy(np.int64)
    best = number == counts.groupby(counts.link & 0xFFFFFFFF).n.transform("max").to_numpy(np.int64)
    others = [field for field in aligned.schema if field.name != links]

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(len(others))
            stops = np.cumsum([0, *pc.fill_null(pc.list_value_length(lists), 0).to_pylist()])
            at = np.searchsorted(pairs, lists.flatten().to_numpy(zero_copy_only=False))
            sums = [np.diff(np.concatenate([[0], np.cumsum(x[at])])[stops]) for x in (best, number)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *(pa.array(x, pa.int64()) for x in sums)], [*(x.name for x in others), "n_best", "count_sum"])

    kept = StructType([*others, StructField("n_best", LongType()), StructField("count_sum", LongType())])
    return aligned.select(*(F.col(f"`{x.name}`") for x in others), links).mapInArrow(rated, kept)
