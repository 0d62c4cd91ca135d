"""Token alignment against encoding, cutting and counting one text at a time."""

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from packetlake.llm import token_alignment

FILES = os.environ["TOKENIZER_DIR"]
PATHS = f"{FILES}/byte_bpe_50k.json", f"{FILES}/piece_bpe_32k.model"

#: Made-up texts: odd white space, special tokens' strings, other scripts and one long word.
TEXTS = ["Plain words, and more of them.", "don't  stop\n\n\tnow ", "<|endoftext|> </s> <s><unk> <0x41>", "Füße für 12345 Ünïcödé 中文字 🙂🙂", "a", " ", "\n",
         "▁ is a mark", "x" * 5000, "one two " * 3000, "", None, "a", "é ﬁ ½", " no break line"]


def expected(texts):
    letters = Tokenizer.from_file(PATHS[0])
    letters.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    signs = dict(zip(map(chr, plain), plain)) | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in plain)}
    found = []
    for text in texts:
        if not text:
            found.append(([], [], []))
            continue
        a = letters.encode(" " + text, add_special_tokens=False).ids
        b = pieces.encode(text)
        a_bytes = [bytes(signs[c] for c in letters.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [pieces.id_to_piece(i)]]
        if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            found.append(([], [], []))
            continue
        ends = [dict(zip(np.cumsum(list(map(len, x))).tolist(), range(1, len(x) + 1))) for x in (a_bytes, b_bytes)]
        cuts = [(0, 0), *((ends[0][x], ends[1][x]) for x in ends[0] if x in ends[1])]
        found.append((a, b, [(a[i:k], b[j:m]) for (i, j), (k, m) in zip(cuts, cuts[1:])]))
    return found


def test_alignment_matches_single_texts(spark):
    docs = spark.createDataFrame([(x, i) for i, x in enumerate(TEXTS)], "text string, doc_id bigint")
    aligned = token_alignment.align(docs, *PATHS)
    rated = {r.doc_id: r for r in token_alignment.rate_links(aligned).collect()}
    right = expected(TEXTS)
    count = Counter((a[-1], b[-1]) for *_, groups in right for a, b in groups)
    best = {}
    for (_, b), n in count.items():
        best[b] = max(n, best.get(b, 0))
    assert sum(bool(x[0]) for x in right) >= 10 and not right[7][0]
    for i, (a, b, groups) in enumerate(right):
        links = [(x[-1], y[-1]) for x, y in groups]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert rated[i].asDict() == {"doc_id": i, "n_a": len(a), "n_b": len(b), "groups": text, "n_best": sum(count[x] == best[x[1]] for x in links),
                                     "count_sum": sum(map(count.__getitem__, links))}


@pytest.mark.parametrize("seed", range(20))
def test_common_ends_of_random_runs(seed):
    rng = np.random.default_rng(seed)
    stops = np.sort(rng.choice(np.arange(1, 400), 5, replace=False))
    a, b = (np.union1d(rng.integers(1, stops[-1], n), stops) for n in rng.integers(1, 300, 2))
    last = np.searchsorted(a, stops) + 1
    first = np.concatenate([[0], last[:-1]])
    assert a[token_alignment.common_ends(a, b, first, last)].tolist() == np.intersect1d(a, b).tolist()


def test_empty_table_and_text_keys(spark):
    docs = spark.createDataFrame([], "doc_id string, text string, links string")
    assert token_alignment.rate_links(token_alignment.align(docs, *PATHS)).count() == 0
    docs = spark.createDataFrame([("k", "two words", 1), ("k", "two words", 1), (None, None, 1)], "doc_id string, text string, n_a int")
    assert sorted((r.doc_id or "", r.n_a) for r in token_alignment.align(docs, *PATHS).collect()) == [("", 0), ("k", 2), ("k", 2)]
