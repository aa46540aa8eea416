"""Main text of made-up pages."""

from __future__ import annotations

import time

import pytest

from hearth.llm.page_text import extract_main_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/x">Menu</a></li></ul></nav><!-- ad --><div class="ad">Buy</div><div class='cookie-notice'>We use</div>
<article><header><h1>Title &amp; more</h1></header><p><b>First&nbsp; line<br>goes
on</b><p>Second <a href="a>b">link</a>.</p><aside>Box</aside><ul><li>one<li>two</ul>
<section id="comments"><article><p>A reader writes</p></article></section></article>
<form><p>Send</p></form><footer>&copy; F</footer></body></html>"""


def test_one_page():
    assert main_text(PAGE) == "Title & more\nFirst line goes on\nSecond link.\none\ntwo"
    assert main_text("<p>no main part<div class=sidebar>x</div> a < b") == "no main part\na < b"
    assert main_text("") == "" and main_text("<article><p>cut off") == "cut off"


def test_text_around_a_teaser_and_named_parts_of_an_article_stay():
    story = "<div><p>The story itself is told in a plain part of the page and is long.</p></div>"
    assert main_text(f"<article><p>A teaser</p></article>{story}") == "A teaser\nThe story itself is told in a plain part of the page and is long."
    page = '<article><header class="entry-header"><h1>Title</h1></header><p class="lead share-price">Shares rose.</p><div class="share">Tell</div></article>'
    assert main_text(page) == "Title\nShares rose."


@pytest.mark.parametrize("piece", ["<a ", "<script ", '<a "', "<", "<p><a "])
def test_a_million_unclosed_tags_take_seconds(piece):
    began = time.process_time()
    main_text(piece * (1_000_000 // len(piece)))
    assert time.process_time() - began < 20


def test_site_template_is_left_out(spark):
    def page(i: int, host: str) -> tuple:
        return (i, f"http://{host}/{i}", f"<body><div><p>Follow us every day</p></div><div><p>Story {i}</p><div><p>Read our guide</p></div></div></body>", "x")

    rows = [page(i, "a.example") for i in range(20)] + [page(i, "b.example") for i in range(100, 103)]
    rows += [(i, "http://c.example/", "<article><p>Copied story</p></article>", None) for i in range(200, 230)]  # copies of one page are no template
    rows += [(i, f"http://d.example/{i}", f"<p>Top</p><article><h1>Daily news</h1><p>Item {i}</p></article>", None) for i in range(400, 420)]
    rows += [(300, None, None, None), (301, "http://[bad", "<article>ok</article>", None)]
    got = {r.page_id: r.main_text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, main_text string")).collect()}
    assert len(got) == len(rows)
    assert all(got[i] == f"Story {i}" for i in range(20))
    assert all(got[i] == f"Follow us every day\nStory {i}\nRead our guide" for i in range(100, 103))
    assert all(got[i] == "Copied story" for i in range(200, 230))
    assert all(got[i] == f"Daily news\nItem {i}" for i in range(400, 420))  # an article keeps a title that recurs
    assert (got[300], got[301]) == ("", "ok")


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], "url string, html string")).count() == 0
