"""Tests for HTML main-text extraction. The inline pages, with their ads, comments and malformed markup, are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    assert_extra_columns_preserved,
    add_conflicting_columns,
)
from tillroll.llm import queries
from tillroll.llm.html_extraction import extract_main_text, extract_page_text

FIRST_PARAGRAPH = " ".join(
    ["The river rose in the night, and by the morning it was at the door of the mill."]
    * 3
)
SECOND_PARAGRAPH = " ".join(
    ["It is said that the miller had to row to the town for a week or more."] * 3
)
USER_COMMENT = " ".join(
    ["I was there and it was not as bad as they say in this piece."] * 4
)
KEYWORDS = "flood mill river cheap boats waders pumps sandbags insurance quotes best prices online today"
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>News</a></ul>"


def blocks(page):
    return extract_page_text(page).split("\n\n")


def test_extracts_exact_article_text_from_sample(spark, sample):
    expected = []
    for page in pq.read_table(f"{sample}/pages.parquet").sort_by("page_id").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        parts = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, parts))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(queries.page_texts(spark, sample)) == expected


@pytest.mark.parametrize("wrapper", ["article", "main", "div class='post-body'", "div"])
def test_removes_boilerplate_around_article_even_if_prose(wrapper):
    page = f"""<title>a <b> c</title><body class="has-sidebar"><header><h1>The Daily</h1></header>{NAV_LINKS_HTML}
        <div id="cookieNotice"><p>{USER_COMMENT}</div>
        <{wrapper}><h1>Flood</h1><p>{FIRST_PARAGRAPH}<div class="ad">{USER_COMMENT}</div><p>Short one.<p>{SECOND_PARAGRAPH}
        <form><p>{USER_COMMENT}<input></form><script>write("<p>{USER_COMMENT}</p>")</script><!-- {USER_COMMENT} -->
        </{wrapper.split()[0]}><section class="comments"><article><p>{USER_COMMENT}</article></section>
        <aside>{USER_COMMENT}</aside><footer>{USER_COMMENT}</footer>"""
    assert blocks(page) == ["Flood", FIRST_PARAGRAPH, "Short one.", SECOND_PARAGRAPH]


def test_falls_back_to_text_heuristics_without_markup_hints():
    page = f"<div>Welcome</div>{NAV_LINKS_HTML}<div><p>{FIRST_PARAGRAPH}</div><div>{KEYWORDS}</div><div><a href=/>{SECOND_PARAGRAPH}</a></div>"
    assert blocks(page) == [FIRST_PARAGRAPH]


def test_keeps_text_despite_misleading_hint_and_truncated_tag():
    assert blocks(
        f"<div class=content>Hello</div>{NAV_LINKS_HTML}<p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}{'<a href=' * 50_000}"
    ) == [FIRST_PARAGRAPH, SECOND_PARAGRAPH]


def test_classifies_short_blocks_by_adjacent_blocks():
    page = f"""{NAV_LINKS_HTML}<div>Log in</div>{NAV_LINKS_HTML}<h2>Flood</h2><div><p>{FIRST_PARAGRAPH}</div><div>Then it fell.</div>
        <div><p>{SECOND_PARAGRAPH}<p>The end.</div><div>Back to top</div>{NAV_LINKS_HTML}"""
    assert blocks(page) == [
        "Flood",
        FIRST_PARAGRAPH,
        "Then it fell.",
        SECOND_PARAGRAPH,
        "The end.",
    ]


def test_keeps_non_prose_blocks_in_article_but_drops_link_lists():
    page = f"<article><h1><a href=/>Flood</a></h1><p>{KEYWORDS}<p>{FIRST_PARAGRAPH}{NAV_LINKS_HTML}<p>More</p>{NAV_LINKS_HTML}</article>"
    assert blocks(page) == ["Flood", KEYWORDS, FIRST_PARAGRAPH]


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<article><p> a &amp;amp;\n\t<b>b</b>c&#233;&lt;p&gt;<br>d <span hidden>x</span><br> <br>e</article>"
    assert blocks(page) == ["a &amp; bcé<p> d", "e"]


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *'<>&"= ',
                *"<![ <!-- <? </p> <p> <a <article> </b> &# x".split(),
                "9" * 5_000,
            ]
        )
    )
)
def test_malformed_markup_never_raises(parts):
    assert (text := extract_page_text("".join(parts))) == text.strip()


def test_handles_edge_case_pages(spark):
    long_page = f"{'<div>' * 5_000}<article><p>{LONG_TEXT}"
    pages = [
        (1, None),
        (2, ""),
        (3, NAV_LINKS_HTML),
        (4, long_page),
        (5, FIRST_PARAGRAPH),
        (5, FIRST_PARAGRAPH),
        (None, FIRST_PARAGRAPH),
    ]
    pages_df = add_conflicting_columns(
        make_df(spark, "page_id bigint, html string, text string", pages)
    )
    result_df = extract_main_text(pages_df)
    texts = [
        text for _, text in collect_sorted_rows(result_df.select("page_id", "text"))
    ]
    assert texts == [
        FIRST_PARAGRAPH,
        "",
        "",
        "",
        LONG_TEXT,
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
    ]
    assert_extra_columns_preserved(result_df)
    assert extract_main_text(pages_df.limit(0)).collect() == []
