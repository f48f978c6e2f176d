"""Tests for HTML main text extraction. All pages are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hireloom.llm import queries
from hireloom.llm.html_blocks import parse_page
from hireloom.llm.html_text import BlockRules, extract_main_text, main_text
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)

FIRST_PARAGRAPH = " ".join(
    ["The river rose in the night and the town woke to a flood."] * 4
)
SECOND_PARAGRAPH = " ".join(
    ["It was the third time in a year that the bridge had to be closed."] * 4
)
COMMENT_TEXT = " ".join(
    ["I was there and it was not as bad as they say in this story."] * 4
)
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a><li><a href="/a">About us</a><li><a href="/b">More stories</a></ul>'
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Not again.</p><h2>The bridge</h2><p>{SECOND_PARAGRAPH}</p><p>More soon.</p>"
ARTICLE_BLOCKS = [
    "Flood",
    FIRST_PARAGRAPH,
    "Not again.",
    "The bridge",
    SECOND_PARAGRAPH,
    "More soon.",
]

LAYOUTS = {
    "semantic tags": f"""<header><h1>Daily</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}<footer>By Kim</footer>
        </article><section id="comments"><article><p>{COMMENT_TEXT}</p></article></section></main>
        <aside><p>{COMMENT_TEXT}</p></aside><footer>{COMMENT_TEXT}</footer>""",
    "named boxes": f"""<div class="cookieNotice">{COMMENT_TEXT}</div><div class="page has-sidebar"><div>{ARTICLE_HTML}</div>
        <div class="user-comments"><p>{COMMENT_TEXT}</p></div><div id="sidebar">{COMMENT_TEXT}</div></div>
        <form><label>{COMMENT_TEXT}</label><button>Send</button></form>""",
    "no hints": f"""<div><div>Daily</div>{NAV_LINKS_HTML}</div><div>Sale today</div><div>{ARTICLE_HTML}</div>
        <div><h3>See also</h3>{NAV_LINKS_HTML}</div><div><p>All rights reserved</p></div>""",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}Search<td>{ARTICLE_HTML}<td>Weather<tr><td>Daily 2025</table>",
    "flat": f"{NAV_LINKS_HTML}<div>Sale today</div>{ARTICLE_HTML}<div>Daily 2025</div>",
    "wrapped in a form": f"<form><nav>{NAV_LINKS_HTML}</nav><div class='content-sidebar-wrap'><div>{ARTICLE_HTML}</div></div></form>",
    "content box": f"<div><p>{COMMENT_TEXT}</p></div><div id='main-content'>{ARTICLE_HTML}</div><div><p>{COMMENT_TEXT}</p></div>",
    "keyword list": f"{NAV_LINKS_HTML}<div>{'shoes boots sandals ' * 20}</div>{NAV_LINKS_HTML}<div>{ARTICLE_HTML}</div>",
}


def blocks(page):
    return [
        block
        for block in main_text(parse_page(page), BlockRules()).split("\n\n")
        if block
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = "<head><title>Daily</title><style>p{}</style><script>let a = '<p>no</p>';</script></head>"
    assert (
        blocks(f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}</body></html>")
        == ARTICLE_BLOCKS
    )


def test_short_block_inherits_label_from_neighbours():
    page = f"{NAV_LINKS_HTML}<p>Among links</p>{NAV_LINKS_HTML}<p>{FIRST_PARAGRAPH}</p><div>Among prose</div><p>{SECOND_PARAGRAPH}</p>"
    assert blocks(page) == [FIRST_PARAGRAPH, "Among prose", SECOND_PARAGRAPH]


def test_short_article_is_detected_by_its_container():
    assert blocks(
        f"<div>Daily</div>{NAV_LINKS_HTML}<div class='post'><h1>Flood</h1><p>Again.</div>"
    ) == ["Flood", "Again."]


def test_removes_boilerplate_inside_article():
    page = f"""<article><header><h1><a href="/">Flood</a></h1><p>By Kim</p></header><div class="ad">Buy</div>
        <p>Short.</p><div class="ad">Buy</div><p>{FIRST_PARAGRAPH} See <a href="/m">the map</a>.</p>{NAV_LINKS_HTML}
        <p hidden>no</p><p style="display: none">no</p><p>End<span class="share">Share</span>.</article>"""
    assert blocks(page) == [
        "Flood",
        "Short.",
        f"{FIRST_PARAGRAPH} See the map.",
        "End.",
    ]


@pytest.mark.parametrize("tag", ["div", "main"])
@pytest.mark.parametrize("teaser", ["<article>", "<article class='post'>"])
def test_teaser_article_does_not_replace_main_content(tag, teaser):
    assert (
        blocks(
            f"<{tag}>{ARTICLE_HTML}</{tag}>{NAV_LINKS_HTML}{teaser}<p>Next week: drought</p></article>"
        )
        == ARTICLE_BLOCKS
    )


def test_keeps_prose_continuing_outside_article():
    page = f"<article>{ARTICLE_HTML}</article><div><p>{SECOND_PARAGRAPH}</p></div>{NAV_LINKS_HTML}<div>Daily 2025</div>"
    assert blocks(page) == [*ARTICLE_BLOCKS, SECOND_PARAGRAPH]


@pytest.mark.parametrize(
    "tag, keywords", [("div", "shoes boots sandals "), ("p", "cheap shoes, boots, ")]
)
def test_removes_keyword_list_but_keeps_non_english_prose(tag, keywords):
    russian_text = " ".join(["Ночью река вышла из берегов, город затопило."] * 6)
    page = f"<article>{ARTICLE_HTML}<{tag}>{keywords * 20}</{tag}><{tag}>{russian_text}</{tag}></article>"
    assert blocks(page) == [*ARTICLE_BLOCKS, russian_text]


def test_decodes_html_entities_and_collapses_whitespace():
    page = "<article><p> a&amp;b\n\t&lt;i&gt; &#233;&#x4e2d; w<b>or</b>d<!-- no --><br>next<p><b>1 < 2<br> <br>last"
    assert blocks(page) == ["a&b <i> é中 word next", "1 < 2", "last"]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <a <![x <! <? </ > &# &#x0; x <svg> <title> <nav> <br> <td> '".split()
        )
    )
)
def test_malformed_markup_does_not_raise(fragments):
    assert all(
        block == " ".join(block.split())
        for block in blocks("<article>" + "".join(fragments))
    )


@pytest.mark.parametrize(
    "piece",
    ["<a ", "<!--", "<a b='", "</", "<script>", "<", "&#" + "1" * 5000],
    ids=len,
)
def test_parses_unclosed_markup_in_one_pass(piece):
    assert (
        blocks("<article><p>Kept</p>" + piece * (1_000_000 // len(piece)))[0] == "Kept"
    )


def test_handles_edge_case_rows(spark):
    nested_html = "<div>" * 20_000 + FIRST_PARAGRAPH
    long_html = f"<p>{FIRST_PARAGRAPH}" * 5000
    rows = [
        (1, None, None),
        (None, "u", ""),
        (3, "u", NAV_LINKS_HTML),
        (4, "u", nested_html),
        (4, "u", nested_html),
        (5, "u", long_html),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id bigint, url string, html string"), "text"
    )
    result_rows = extract_main_text(pages_df).collect()
    assert [row.text for row in result_rows] == [
        "",
        "",
        "",
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
        "\n\n".join([FIRST_PARAGRAPH] * 5000),
    ]
    assert all(row.n_chars == len(row.text) for row in result_rows)
    assert_conflicting_columns_preserved(result_rows)


def test_query_returns_full_text_of_each_article(spark, large_dir):
    def extract_article_text(page):
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        return "\n\n".join(filter(None, texts))

    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in pq.read_table(f"{large_dir}/pages.parquet").to_pylist()
    }
    assert {
        row.page_id: row.text for row in queries.page_texts(spark, large_dir).collect()
    } == expected
