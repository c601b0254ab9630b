"""Articles of whole pages, written out for the test beside what must be left of them."""

import re
import time
from html import unescape

import pytest

from sensorfield.llm.jobs import extracted_pages
from sensorfield.llm.main_text import extract_main_text, main_text

FIRST = "First paragraph, with commas, and enough text to count as part of an article."
# Pages made up for the test.
PAGES = {
    "named parts": (
        f"""<html><head><title>T</title></head><body class="has-sidebar"><header class="site-header"><h1>Site</h1></header>
        <div id="cookie-notice"><p>We use cookies, ok?</p></div><div class="content"><h1>Title</h1><div class="entry"><p>{FIRST}</p>
        <ul><li>one<li>two</ul><p>Last <a href="#">link</a> a<br>b &amp; c&nbsp;d</p></div><form><input><button>Go</button></form>
        <div class="comments"><p>Nice, long, comment, really.</p></div></div><div class="sidebar"><p>Side, text</p></div><footer>(c)</footer>""",
        f"Title\n{FIRST}\none\ntwo\nLast link a b & c d"),
    "unnamed menu": (
        f"<body><div><div><p>{FIRST}<p>More, text.</div><div><p>Short one.</p></div><div><a href=x>Menu one</a> <a href=y>Menu two</a></div></div>",
        f"{FIRST}\nMore, text.\nShort one."),
    "article in full": ("<main><article><header><h1>H</h1></header><p>T</p><section><p>U</p></section><footer>x</footer></article></main>", "H\nT\nU"),
    "comment articles": (f"<article><p>{FIRST}</article><section id='comments'><article class='comment'><p>c, c, c, c</article></section>", FIRST),
    "table rows": ("<article><table><tr><td>1<td>2<tr><td>3</table></article>", "1 2\n3"),
    "raw text": ("<article>a<script>if (a < b) x = '<p>'</script>b<!-- <p>c</p> --><style>p{}</style><p>d</article>", "ab\nd"),
    "no markup": ("plain < text &lt; more", "plain < text < more"),
    "open quote": ('<p>one</p><a title="open><p>two</p>', "one\ntwo"),
    "hidden span": ("<article><p>a <span class='ad'>b <span>c</span> d</span> e</article>", "a e"),
    "nothing": ("<nav><a href=x>Menu</a></nav>", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_article_is_kept_whole_and_alone(name):
    html, expected = PAGES[name]
    assert main_text(html) == expected


@pytest.mark.parametrize("html", ['<a "' * 200_000, "<div>" * 50_000 + "x", "<p>a, b<li>x" * 50_000, "<b class=x>x</i>" * 50_000, "<div>x</p>" * 50_000, "<!--" * 200_000])
def test_time_grows_with_the_page_alone(html):
    start = time.process_time()
    main_text(html)
    assert time.process_time() - start < 10


def test_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, 1), (2, "", 1), (None, "<p>x", 1), (3, "<p>y", 1), (3, "<p>y", 1)], "page_id long, html string, text int")
    assert sorted(map(tuple, extract_main_text(pages).collect()), key=str) == [(1, ""), (2, ""), (3, "y"), (3, "y"), (None, "x")]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_stored_pages_match_their_article_elements(spark, sf001):
    html = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    found = extracted_pages(spark, sf001).collect()
    assert len(found) == len(html)
    for row in found:
        article = re.search("<article>(.*)</article>", html[row.page_id], re.DOTALL)[1]
        blocks = (" ".join(unescape(re.sub("<[^>]*>", " ", part)).split()) for part in re.split("</?(?:p|h1)>", article))
        assert row.text == "\n".join(filter(None, blocks)) and row.n_chars == len(row.text)
