"""Main text of pages: what stays and goes within an article, and broken pages."""

import time

import pytest

from packetlake.llm import html_text

STORY = "A long paragraph, with much text; and some punctuation. " * 8
CLEAN = STORY.strip()


def page(part):
    return f"<body><nav>Menu</nav><article><p>{STORY}</p>{part}</article><footer>Imprint</footer></body>"


@pytest.mark.parametrize("part, text", [
    ("<div class='cookie-recipe'><p>Mix flour.</div>", "Mix flour."),
    ("<p class='notice-period'>The notice period is one month.</p>", "The notice period is one month."),
    ("<div class='search-method'><p>We searched two databases.</div>", "We searched two databases."),
    ("<div class='related-work'><ul><li><a href=x>A source</a></ul></div>", "A source"),
])
def test_parts_of_an_article_stay(part, text):
    assert html_text.main_text(page(part)) == f"{CLEAN}\n\n{text}"


@pytest.mark.parametrize("part", [
    "<div class='share-buttons'><a>Share</a> this</div>", "<div class='cookie-notice'>We use cookies.</div>", "<div class=ad-slot>Buy this now!</div>",
    "<div class='related-posts'><a>One</a><a>Two</a></div>", "<ul class=menu><li><a>Home</a></ul>", "<div id=comments>I agree.</div>",
    "<form>Your name</form>", "<div class='newsletter signup'>Get our letter.</div>",
])
def test_parts_beside_the_text_go(part):
    assert html_text.main_text(page(part)) == CLEAN


def test_all_articles_of_a_page_stay_if_none_has_most_text():
    assert html_text.main_text(f"<main><article><p>{STORY}</p></article><article><p>{STORY}</p></article></main>") == f"{CLEAN}\n\n{CLEAN}"


@pytest.mark.parametrize("broken", ["<div>", "<a ", "<a x=\"", "<!--", "<script", "<ul><li>x", "</x>", "<!x"])
def test_broken_pages_take_time_in_proportion(broken):
    """Twenty times the page would take 400 times as long if time grew with its square."""
    seconds = []
    for n in (5_000, 100_000):
        start = time.process_time()
        html_text.main_text(f"<p>{STORY}</p>" + broken * n)
        seconds.append(time.process_time() - start)
    assert seconds[1] < 100 * max(seconds[0], 0.01)


def test_tags_without_an_end_are_no_text():
    assert html_text.main_text(f"<p>{STORY}<b class=x <i>more</i> text</p>") == f"{CLEAN} more text"


def test_empty_and_null_pages(spark):
    pages = spark.createDataFrame([(1, None, None, "x"), (2, "u", "", "x"), (2, "u", "<p>a &amp; b", "x")], "page_id int, url string, html string, text string")
    assert sorted((r.page_id, r.text, r.n_chars) for r in html_text.extract(pages).collect()) == [(1, "", 0), (2, "", 0), (2, "a & b", 5)]
    assert html_text.extract(pages.limit(0)).count() == 0
