"""Tests for article extraction on synthetic page layouts and the sample dataset."""

import re
from collections import Counter
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from helpsift.llm import queries
from helpsift.llm.html_article import ScoredPage
from helpsift.llm.html_extraction import extract_articles
from tests.llm.support import read_table_rows, count_tuples, with_conflicting_columns
from tests.support import frame

PAGES_SCHEMA = "page_id bigint, url string, html string"
ONE = "The first paragraph tells, at some length, what has happened here."
TWO = "The second one adds a little more."
BODY = f"<p>{ONE}</p><p>{TWO}</p>"
ARTICLE = f"Title {ONE} {TWO}"
LINKS = "".join(f'<li><a href="/{number}">Section {number}</a>' for number in range(5))
READER_COMMENT_HTML = (
    "<p>A reader has a great deal to say about all of this, and says it here.</p>"
)
HTML_FRAGMENTS = '<div> </div> <p> </p> <h1> <ul> <li> <td> <nav> </nav> <article> <a/href> <!-- <script> < > = " text &#'.split()

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><p>Motto</p></header><nav>{LINKS}</nav><main><article><header><h1>Title</h1>"
    f"<p>By someone</p></header>{BODY}<footer>Tags</footer></article><section id=comments><article>{READER_COMMENT_HTML * 9}"
    f"</article></section></main><aside>{READER_COMMENT_HTML}</aside><footer>Imprint</footer>",
    "named divisions": f'<div class="cookieBanner">{READER_COMMENT_HTML}</div><div class="page has-sidebar">'
    '<div class="post post-12">'
    f'<h1>Title</h1><div class="text"><p>{ONE}</p><div class="ad-slot">Buy now</div><p>{TWO}</p></div>'
    f'<div class="comment-list">{READER_COMMENT_HTML * 5}</div></div><div id="sidebar">{READER_COMMENT_HTML}</div></div>',
    "meaningless names": f'<div class="c1"><ul>{LINKS}</ul></div>'
    f'<div class="c2"><h1>Title</h1>{BODY}<ul>{LINKS}</ul></div>'
    f'<div class="c3">{f"<div class=c4>{READER_COMMENT_HTML}</div>" * 4}</div><div class="c5">All rights reserved.</div>',
    "bare divisions": f"<div>We use cookies.</div><div><h1>Title</h1><div>{ONE}</div><div>{TWO}</div></div>"
    "<div>Imprint</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td><h2>Title</h2>{ONE}<br><br>{TWO}<tr><td>Imprint</table>",
    "inside a form": f'<form><div class="menu">{LINKS}</div><div><h1>Title</h1>{BODY}</div></form>'
    f"<form>{READER_COMMENT_HTML}</form>",
    "sections": f"<div><h2>Title</h2><section><p>{ONE}</section><section><p>{TWO}</section></div><div>Imprint</div>",
    "no container": f"<nav>{LINKS}</nav><h1>Title</h1>{BODY}<p hidden>Unseen</p><footer>Imprint",
    "long menu in the same wrapper": f"<div><ul>{LINKS * 20}</ul><div><h2>Title</h2>{BODY}</div></div>",
    "article with a furniture word": f'<main><h1>Title</h1><div class="entry-content social-on">{BODY}</div></main>'
    f"<footer>{READER_COMMENT_HTML * 5}</footer>",
    "unnamed comments inside": f"<main><h1>Title</h1><div>{BODY}</div>{f'<div><b>Ann</b>{READER_COMMENT_HTML}</div>' * 5}</main>",
    "captioned comments inside": f"<div><h1>Title</h1>{BODY}<div><h3>12 comments</h3>{READER_COMMENT_HTML * 5}</div></div>",
    "in two parts": f"<div class=t><h1>Title</h1><p>{ONE}</div><div class=u>Buy now</div><div class=t><p>{TWO}</div>",
    "boxes around the body's text": f"<div>We use cookies.</div><h1>Title</h1>{BODY}<div>Imprint</div>",
    "misleading wrapper": f'<div class="layout-sidebar"><div><h1><a href=/>Title</a></h1>{BODY}</div>'
    "<aside>Beside</aside></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = '<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style><script>x="</p>"</script></head><body>'
    assert ScoredPage(head + LAYOUTS[layout]).article()[0] == ARTICLE


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a&amp;lt;b &#233;&#x1F600; &copy; &nosuch;</p>", "a&lt;b é😀 © &nosuch;"),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd", id="very long references"
        ),
        ("<P>un<B>bro</B>ken\n\t and<BR>broken<p>next", "unbroken and broken next"),
        ('<p title="a > b">1 < 2<!-- <p>not this</p> --></p>', "1 < 2"),
        (
            "<p>Read <a href=/x>this</a> first, please.<p><a href=/y>This too</a>",
            "Read this first, please. This too",
        ),
        (
            "<p>kept <span class=ad>not <span>this</span> either</span> kept</p></div></b>",
            "kept kept",
        ),
        (
            "<p>Rows</p><table><tr><th>a<td>b</table><ol><li>c<li>d</ol><pre> e\n f</pre>",
            "Rows a b c d e f",
        ),
    ],
)
def test_converts_markup_to_text(html, text):
    assert ScoredPage(f"<article>{html}</article>").article()[0] == text


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_parses_malformed_html(fragments):
    text, _ = ScoredPage("".join(fragments)).article()
    assert text == " ".join(text.split())


def test_host_consensus_overrides_misleading_page(spark, as_if_large):
    def make_page(page_id, body, n_comments):
        return f'<div class="x1 n-{page_id}">{body}</div><div class="x2">{READER_COMMENT_HTML * n_comments}</div>'

    misleading_html = make_page(99, "<p>Brief.</p>", 9)
    rows = [
        (page_id, f"http://Big.test/{page_id}", make_page(page_id, BODY, 1))
        for page_id in range(30)
    ]
    rows += [
        (30, "https://big.test/", misleading_html),
        (31, "http://big.test/", LAYOUTS["semantic"]),
    ]
    rows += [(32, "http://lone.test/", misleading_html)]
    articles = {
        row.page_id: row
        for row in extract_articles(frame(spark, PAGES_SCHEMA, rows)).collect()
    }
    assert (articles[30].text, articles[30].by_consensus) == ("Brief.", True)
    assert (articles[31].text, articles[31].by_consensus) == (ARTICLE, False)
    assert articles[32].text.startswith("A reader") and not articles[32].by_consensus


def test_consensus_path_matches_when_banner_shifts_element_positions():
    base_html = f"<div><h1>Title</h1>{BODY}</div>"
    assert (
        ScoredPage(f"<div>We use cookies.</div>{base_html}").article(
            [ScoredPage(base_html).best_path()]
        )[0]
        == ARTICLE
    )


def test_handles_edge_case_rows(spark):
    cases = {
        None: "",
        "": "",
        "<nav>Only a menu</nav>": "",
        "plain": "plain",
        "<div>" * 20_000 + "deep": "deep",
    }
    cases["<p>long" * 30_000] = " ".join(["long"] * 30_000)
    rows = [(page_id, None, html) for page_id, html in enumerate(cases)] + [
        (None, "http://a.test/", "plain")
    ] * 2
    articles_df = extract_articles(
        with_conflicting_columns(frame(spark, PAGES_SCHEMA, rows))
    )
    assert count_tuples(articles_df, "page_id", "url", "text") == Counter(
        (page_id, url, cases[html]) for page_id, url, html in rows
    )
    assert extract_articles(frame(spark, PAGES_SCHEMA, [])).count() == 0


def test_sample_text_matches_article_elements(spark, sample):
    def reference_text(html):
        inner_html = re.sub(
            "</?b>", "", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return " ".join(unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    rows = read_table_rows(sample.folder, "pages", "page_id", "url", "html")
    expected = Counter(
        (page_id, url, reference_text(html), len(reference_text(html)))
        for page_id, url, html in rows
    )
    assert (
        count_tuples(
            queries.article_texts(spark, sample.folder),
            "page_id",
            "url",
            "text",
            "n_chars",
        )
        == expected
    )
