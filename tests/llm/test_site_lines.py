"""Removal of site boilerplate against a plain count of pages per line."""

from collections import Counter, defaultdict

import numpy as np

from packetlake.llm import site_lines


def test_lines_go_by_their_share_of_a_site(spark):
    """Made-up pages of a large, a small and a nameless site; every page has words of its own."""
    rng = np.random.default_rng(7)
    pages = []
    for site, number in (("large", 500), ("small", 12), (None, 40)):
        for i in range(number):
            own = " ".join(f"w{x}" for x in rng.integers(0, 10**6, 30))
            shared = [line for line, share in (("All rights reserved.", 0.1), ("  Read more", 0.02), ("And.", 3 / 500)) if rng.random() < share]
            pages.append((len(pages), site, "\n".join([*shared, own, "", *shared[:1]])))
        pages += [(len(pages) + i, site, "And.\nAll rights reserved." + f"\n{site} {i} end") for i in range(3)]
    seen, total = defaultdict(set), Counter(site for _, site, _ in pages)
    for i, site, text in pages:
        for line in text.split("\n"):
            seen[site, line.strip()].add(i)

    def kept(site, text):
        lines = text.split("\n")
        rest = [x for x in lines if not x.strip() or not (len(seen[site, x.strip()]) >= 3 and len(seen[site, x.strip()]) > 0.01 * total[site])]
        return "\n".join(rest) if any(map(str.strip, rest)) else text

    table = spark.createDataFrame([(i, s, t, "x") for i, s, t in pages], "doc_id int, source string, text string, mark string")
    found = {r.doc_id: r.text for r in site_lines.drop_site_lines(table).collect()}
    assert found == {i: kept(site, text) for i, site, text in pages}
    assert any(t != found[i] for i, _, t in pages)
