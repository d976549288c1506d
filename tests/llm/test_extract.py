"""Main texts of small pages."""

import html as markup
import re
import time

import pytest

from strata.llm.extract import extract, main_text, page_texts

LONG = "This is a sentence, with commas, that goes on for a while so that it scores as text."


def test_keeps_the_article_only():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head>
    <body class="home sidebar-left"><header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav>
    <div id="cookie-notice">We use cookies, lots, of, them.</div>
    <div class="content"><h1>Fish &amp; chips</h1><p>{LONG}<p><b>One<br>two <i>three</i><p>{LONG}
    <ul><li>first<li>second</ul><form>Name, please, now</form><div class="ad">Buy, buy, buy</div><p>x</p></div>
    <section id="comments"><p>{LONG * 5}</p></section><footer>&copy; me</footer></body></html>"""
    assert main_text(page) == "\n\n".join(["Fish & chips", LONG, "One two three", LONG, "first", "second", "x"])


def test_odd_pages():
    assert main_text(None) == main_text("") == main_text("<nav>a, b</nav>") == main_text("<!-- x -->") == ""
    assert main_text("just\n text") == "just text"
    assert main_text("<p>a</p></div></p><p>b") == "a\n\nb"
    assert main_text("<div>" * 30000 + "deep").endswith("deep")
    assert main_text(f"<main><h1>T</h1><div><p>{LONG}</p><p>{LONG}</p></div></main>") == f"T\n\n{LONG}\n\n{LONG}"


def test_keeps_short_parts_of_an_article():
    links = '<ul><li><a href="/a">Another page</a><li><a href="/b">One more page</a></ul>'
    page = f"""<body><main><article><header><h1><a href="/t">Title</a></h1></header>Lead.<div><section><p>{LONG * 4}</p><p>{LONG * 4}</p></section>
    <section><h2>End</h2><p>Short.</p></section></div>{links}<div><p>Last.</p></div></article></main>"""
    assert main_text(page) == "\n\n".join(["Title", "Lead.", LONG * 4, LONG * 4, "End", "Short.", "Last."])
    page = f"<body><div>Elsewhere</div><main><header><h1>Title</h1></header><div><p>{LONG * 4}</p></div><section>Short.</section>{links}</main>"
    assert main_text(page) == f"Title\n\n{LONG * 4}\n\nShort."


@pytest.mark.parametrize("page, rest", [
    ('<div class="has-sidebar"><article>{}</article></div>', ""),
    ('<div class="wrapper no-sidebar">{}</div>', ""),
    ('<article class="post comments-open">{}</article>', ""),
    ('<main><div class="related-layout">{}</div></main>', ""),
    ('<main><div class="login-help">{}</div></main>', ""),
    ('<article>{}<p>Use <code class="search">grep</code> here</p></article>', "Use grep here"),
    ('<article>{}<div class="entry-footer">Filed under, this, and, that</div></article>', ""),
    ('<main><article>{}</article><div class="content-sidebar"><p>More, to, read, here</p></div></main>', ""),
    ('<main><article>{}</article><article><p>Short one.</p></article></main>', "Short one."),
    ('<article>{}</article><div class="comments"><article class="comment"><p>' + 9 * LONG + "</p></article></div>", ""),
    ('<div class="ad">' + 9 * LONG + "</div><article>{}</article>", ""),
])
def test_classes_that_note_what_a_page_has(page, rest):
    assert main_text(page.format(f"<p>{LONG}</p>")) == "\n\n".join(filter(None, [LONG, rest]))


@pytest.mark.parametrize("page", ["<div>x" * 100_000, "<b></i>" * 100_000, "<p>" + "<b>" * 50_000 + "<hr>x" * 50_000])
def test_badly_nested_pages_take_linear_time(page):
    began = time.monotonic()
    main_text(page)
    assert time.monotonic() - began < 15


def test_pages_table(spark, sf001):
    html = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    rows = page_texts(spark, sf001).collect()
    assert len(rows) == len(html)
    for r in rows:
        article = re.sub(r"<[^>]+>", " ", html[r.page_id].split("<article>")[1].split("</article>")[0])
        assert r.text.split() == markup.unescape(article).split() and r.n_chars == len(r.text)


def test_columns_stay(spark):
    pages = spark.createDataFrame([(1, None, "a"), (1, "<p>x", None)], "page_id long, html string, n_chars string")
    assert {tuple(r) for r in extract(pages).collect()} == {(1, "", "a"), (1, "x", None)}
    assert {tuple(r) for r in extract(pages, text="n_chars").collect()} == {(1, ""), (1, "x")}
