"""Corpus operators against brute-force versions on small rows, with nulls, empty texts, repeats and empty tables."""

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from packetlake.llm import html_text, jobs, license_scan, mixing, packing, quality_model, quality_rules, sharding, simhash, site_lines, spherical_caps
from packetlake.llm.components import components

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = "red green blue fast slow river stone cloud light dark north south early late warm cold old new tall small".split()


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: plain ones, copies, near copies, and odd ones."""
    rows = [(i, prose(i, 40 + 7 * i), "en", f"s{i % 3}") for i in range(30)]
    long = prose(99, 900).split()
    rows += [(100 + i, " ".join([*long[:i], "changed", *long[i + 1:]]), "en", "s0") for i in range(80)]
    rows += [(200, None, None, None), (201, "", "en", "s1"), (202, " \n\t ", "xx", "s1"), (203, "one", "de", "s2"), (204, "one", "de", "s2"),
             (205, "Released under the MIT License. CC-BY-NC and cc by nc", "en", "s1"), (206, "word " * 30_000, "en", "s0")]
    return spark.createDataFrame([(*r, None if r[1] is None else len(r[1])) for r in rows], DOCS)


def smallest_reachable(keys, linked):
    root = {k: k for k in keys}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (1, 0), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint"), "a", "b").collect()}
    assert found == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}}


def test_golay_indices_meet_within_two_bits():
    code, rng = simhash.Golay(), np.random.default_rng(1)
    words = rng.integers(0, 1 << 21, 3000)
    a, b = rng.integers(0, 21, (2, 3000))
    near, other = code.near(words, 21), code.near(words ^ (1 << a) ^ np.where(a == b, 0, 1 << b), 21)
    assert all(set(x) & set(y) - {-1} for x, y in zip(near, other))
    assert (near >= 0).sum(axis=1).max() <= 6


@pytest.mark.parametrize("limit", [simhash.PAIR_LIMIT, 2])
def test_near_duplicates_match_all_pairs(docs, monkeypatch, limit):
    monkeypatch.setattr(simhash, "PAIR_LIMIT", limit)
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {k: int(r.fingerprint, 16) for k, r in rows.items()}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    assert len(rows) == docs.count() and prints[200] == prints[201] == prints[202] == 0
    assert {k: r.component_id for k, r in rows.items()} == smallest_reachable(prints, linked)


def test_rules_match_plain_counts(docs):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in quality_rules.judge(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id])
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        count = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if count[w] > 1 for j in (i, i + 1, i + 2)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words)) and not (r.kept and r.base_failed)


def test_vector_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spherical_caps, "SIDE", 16)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((6, 64))
    rows = [(i, (centres[i % 6] + 0.11 * rng.standard_normal(64)).tolist(), i % 2) for i in range(150)]
    rows += [(200, rows[0][1], 0), (201, rows[0][1], None), (202, None, 0), (203, [0.0] * 64, 0), (204, [float("nan")] * 64, 0), (205, [None] * 64, 0)]
    found = {r.vec_id: r for r in spherical_caps.near_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")).collect()}
    sound = [(i, np.array(v, np.float32).astype(float), label) for i, v, label in rows if i < 201]
    cosine = lambda x, y: x @ y / np.linalg.norm(x) / np.linalg.norm(y)
    linked = [(a, b) for a, x, k in sound for b, y, m in sound if a < b and k == m and cosine(x, y) >= 0.98]
    degree = Counter(x for pair in linked for x in pair)
    assert linked and {k: r.n_links for k, r in found.items()} == {r[0]: degree[r[0]] for r in rows}
    assert {k: r.component_id for k, r in found.items()} == smallest_reachable([r[0] for r in rows], linked)


def test_mix_meets_targets(spark):
    rows = [(i, ("the of and " if i % 4 else "der die und ") * (5 + i % 7), "en" if i % 4 else "de") for i in range(400)] + [(900, None, None), (901, "", "en")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    fitted = mixing.rates(docs, docs, {"en": 0.5, "de": 0.5}, least=1.0)
    total = fitted.agg(*(F.sum(F.col("rate") * F.col("tokens") * F.col(f"p_{k}")).alias(k) for k in ("en", "de"))).first()
    assert total.en == pytest.approx(total.de, rel=0.01) and fitted.where("copies < 1").count() == 0
    assert mixing.mix(docs, fitted).count() == fitted.agg(F.sum("copies")).first()[0]


def test_site_lines_go_only_where_frequent(spark):
    rows = [(i, f"Menu\nstory {i}\n\n Menu", "big") for i in range(40)] + [(100, "Menu\nother", "small"), (101, "Menu", "big"), (102, None, "big"), (103, "x", None)]
    pages = spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumn("marks", F.lit(1))
    cleaned = site_lines.drop_site_lines(pages)
    found = {r.doc_id: r.text for r in cleaned.collect()}
    assert cleaned.columns == pages.columns and found[3] == "story 3\n"
    assert (found[100], found[101], found[102], found[103]) == ("Menu\nother", "Menu", None, "x")


def test_near_copies_of_an_article_keep_its_lines(spark):
    article = [prose(900 + i, 30) for i in range(6)]
    rows = [(i, "\n".join(["Menu", *article, f"changed {i}"]), "news") for i in range(30)]
    rows += [(100 + i, f"Menu\n{prose(i, 60)}", "news") for i in range(40)]
    found = {r.doc_id: r.text for r in site_lines.drop_site_lines(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert found[3] == "\n".join([*article, "changed 3"]) and found[103] == prose(3, 60)


def test_lines_of_few_pages_go(spark):
    rows = [(i, f"Home\n{prose(i, 50)}", "small") for i in range(4)]
    rows += [(100 + i, ("Imprint\n" if i < 8 else "") + prose(100 + i, 50), "big") for i in range(400)]
    found = {r.doc_id: r.text for r in site_lines.drop_site_lines(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert found[2] == prose(2, 50) and found[103] == prose(103, 50)


def test_sequences_hold_every_word_once_without_conflicts(docs):
    size = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), r"\s+"), ""))
    sizes = {r.doc_id: r.n for r in docs.select("doc_id", size.alias("n")).collect()}
    source = {r.doc_id: r.source for r in docs.collect()}
    rows = packing.pack(docs, size, F.col("source"), F.col("text"), capacity=1024).collect()
    pieces, held = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, r.length))
        held[r.sequence_id].append(r)
    assert all(sum(n for _, n in v) == sizes[k] for k, v in pieces.items()) and set(pieces) == {k for k, n in sizes.items() if n}
    for own in held.values():
        assert sum(r.length for r in own) <= 1024 and sorted(r.position for r in own) == list(range(len(own)))
        assert max(Counter(source[r.doc_id] for r in own).values()) == 1


def test_near_copies_never_share_a_sequence(spark):
    text = prose(5, 200).split()
    rows = [(i, " ".join([*text[:20 * i], "changed", *text[20 * i + 1:]]), f"s{i}") for i in range(4)] + [(9, prose(9, 200), "s9")]
    found = jobs.pack_documents(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert len({r.sequence_id for r in found if r.doc_id < 9}) == 4 and len({r.sequence_id for r in found}) == 4


def test_best_fit_takes_the_tightest_compatible_sequence():
    assert packing.best_fit([7, 6, 3, 3], [1, 2, 1, 0], 10) == [0, 1, 1, 0]


def test_quality_model_on_held_out_rows(spark):
    rows = [(i, prose(i, 80) if i % 3 else "***$$$ ### " * (20 + i % 9), int(i % 3 > 0)) for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None, 1), (901, "", 1)], "doc_id bigint, text string, quality int")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = {r.doc_id: r for r in quality_model.classify(docs.drop("quality"), docs.select("doc_id", "quality"), held).collect()}
    assert all(r.held_out == (zlib.crc32(str(k).encode()) % 5 == 0) for k, r in found.items()) and len(found) == 302
    assert all(found[i].predicted == label for i, _, label in rows if found[i].held_out) and all(0 <= r.score <= 1 for r in found.values())


def test_shards_are_even_gapless_and_grow_by_moves(docs, spark, tmp_path):
    rows = sharding.shard(docs, 4, str(tmp_path / "map")).collect()
    places, loads = defaultdict(list), Counter()
    for r in rows:
        places[r.shard].append(r.slot)
        loads[r.shard] += r.size
    assert all(sorted(v) == list(range(len(v))) for v in places.values()) and len(rows) == docs.count()
    first = sharding.read_map(spark, str(tmp_path / "map"), 1)
    assert all(first[r.vslot] == r.shard for r in rows)
    assert min(Counter(first).values()) > 900
    even = sharding.first_map([10] * 4096, 4)
    grown = sharding.with_shard_added(even, [10] * 4096)
    assert {b for a, b in zip(even, grown) if a != b} == {4} and set(Counter(grown).values()) <= {819, 820}


def test_rebalancing_places_records_by_the_next_map(docs, spark, tmp_path):
    path = str(tmp_path / "map")
    before = {r.doc_id: r.shard for r in sharding.shard(docs, 3, path).collect()}
    rows = sharding.rebalance(docs, path, 1).collect()
    held, places = sharding.read_map(spark, path, 2), defaultdict(list)
    for r in rows:
        places[r.shard].append(r.slot)
    assert all(held[r.vslot] == r.shard and r.shard in (3, before[r.doc_id]) for r in rows) and len(rows) == len(before)
    assert 3 in places and all(sorted(v) == list(range(len(v))) for v in places.values())


def test_licences_with_changes_and_places(docs, spark):
    found = {r.doc_id: r for r in license_scan.scan(docs).collect()}
    assert len(found) == docs.count() and (found[200].n_words, found[200].labels, found[200].score) == (0, "", 0.0)
    r = found[205]
    assert (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) == (3, 1, 9, "cc-by-nc,mit", "cc-by-nc,mit")
    text = license_scan.TEMPLATES["mit"][0].split()
    changed = " ".join([*text[:20], "really", *text[20:]]).upper()
    r = license_scan.scan(spark.createDataFrame([(1, "Before. " + changed), (1, "nothing")], "doc_id bigint, text string")).orderBy("n_words").collect()
    assert (r[0].labels, r[1].labels, r[1].n_base) == ("", "mit", 0) and 0.8 <= r[1].score < 1


def test_licence_notices(spark):
    gpl = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
           "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    texts = [gpl.format(3), gpl.format(2).replace("free software:", "free and open software:"), "Under the Mozilla Public License, v. 2.0.",
             "GNU General Public License as published by the Free Software Foundation, either version 3"]
    rows = license_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.labels for r in rows} == {0: "gpl-3", 1: "gpl-2", 2: "mpl-2", 3: "gpl-3"}


def test_page_text(spark):
    page = ("<html><body class='has-sidebar'><header><h1>Site</h1></header><div id=page><div class='site-nav'><a href=x>Home</a></div><div class=content>"
            "<h2>Title &amp; more</h2><p>First part, with\n text.<p>Second <b>bold</b><br>part.<ul><li>one<li>two</ul></div>"
            "<div class=comments><p>I disagree, strongly.</div></div><footer>End</footer>")
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id bigint, url string, html string")
    found = {r.page_id: r.text for r in html_text.extract(pages).collect()}
    assert found == {1: "Title & more\n\nFirst part, with text.\n\nSecond bold part.\n\none\n\ntwo", 2: "", 3: ""}


def test_names_alone_remove_no_text_of_an_article():
    story = f"{prose(1, 60)}, {prose(2, 60)}."
    page = (f"<article><h2 id=search-methods>Search</h2><p>{story}</p><section id=related-work><h2>Related work</h2><p>Short, too.</p></section>"
            f"<div class=share-buttons><a href=x>Tweet</a></div><div class=notice>{story}</div><div class=comments-area><p>{story}</p></div></article>")
    assert html_text.main_text(page) == f"Search\n\n{story}\n\nRelated work\n\nShort, too.\n\n{story}"
    assert html_text.main_text(f"<div class='post category-social'><h1>Title</h1><p>{story}</p></div><div class=sidebar>Other, short.</div>") == f"Title\n\n{story}"


def test_a_story_outside_of_article_elements_wins_over_teasers():
    story = f"{prose(1, 80)}, {prose(2, 80)}."
    teasers = "".join(f"<article><h3>Next</h3><p>{prose(i, 8)}.</p></article>" for i in range(4))
    assert html_text.main_text(f"<body><div class=post><p>{story}</p><p>{story}</p></div><div>{teasers}</div></body>") == f"{story}\n\n{story}"


def test_short_parts_of_an_article_stay():
    story = f"{prose(1, 200)}, {prose(2, 200)}."
    parts = f"<header><h1>Title</h1><p>Lead</p></header><div class=body><p>{story}</p><p>{story}</p></div><div><p>The end.</p></div>"
    for page in (f"<article>{parts}</article>", f"<main>{parts}</main>", f"<div>{parts.replace('header>', 'div>')}</div><ul><li><a href=x>Elsewhere</a></ul>"):
        assert html_text.main_text(f"<body>{page}</body>") == f"Title\n\nLead\n\n{story}\n\n{story}\n\nThe end."


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    size = F.length("text")
    for result in (simhash.near_duplicates(none), quality_rules.judge(none), site_lines.drop_site_lines(none), sharding.shard(none, 3), license_scan.scan(none),
                   packing.pack(none, size, F.col("source"), F.col("text")), mixing.rates(none, none, {"en": 1.0, "de": 1.0}),
                   quality_model.classify(none, spark.createDataFrame([], "doc_id bigint, quality int"), F.lit(False)),
                   spherical_caps.near_duplicates(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int"))):
        assert result.count() == 0
