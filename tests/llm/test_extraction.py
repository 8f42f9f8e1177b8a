"""Tests for main text extraction on synthetic pages and for LCS-based line alignment."""

from __future__ import annotations

from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from netcensus.functions.columns import create_small_dataframe
from netcensus.llm import sites
from netcensus.llm.extraction import (
    longest_common_subsequence,
    extract_main_text,
    extract_page_texts,
)
from netcensus.llm.markup import parse_lines
from tests.llm.corpus import random_text, with_conflicting_columns
from tests.support.tables import collect_sorted_rows

PAGE_SCHEMA = "page_id long, url string, html string"
SEQUENCES = st.lists(st.integers(0, 4), max_size=14)

SEMANTIC_HTML = """<!DOCTYPE html><html lang="en-GB"><head><title>Tab</title><style>p{}</style>
<script>var end = "</p>";</script></head><body class="comments-open"><form id="page">
<div class="has-sidebar"><header><h1>Site</h1></header><nav><a href="/">Home</a></nav>
<div id="cookie-notice">We use cookies.</div>
<main><article><header><h1>Fish &amp; chips</h1></header>
<p>First <b>bold<br>line<p title="a > b">Caf&eacute;&nbsp;&#65;\n  2 < 3<!-- <p>old</p> -->
<p class="ad">Buy now<p><a href="/x">A whole link</a><div hidden>Secret</div><svg/>
<ul><li>One<li>Two</ul><form><label>Mail</label><button>Send</button></form>
<section class="comments"><article><p>First!</p></article></section></article>
<p>Read next</p></main><aside>Popular</aside><footer>&copy; Site</footer></div></form>"""


def make_non_semantic_page(*paragraphs: str, site: str = "shop") -> str:
    """Build a page with no semantic markup to identify the main content."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f"<div>Welcome to the {site}.</div><div>{body}</div><div>The {site} thanks you.</div>"


def run_extraction(spark, pages: list[tuple]) -> list[tuple]:
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    result_df = extract_main_text(
        with_conflicting_columns(create_small_dataframe(spark, rows, PAGE_SCHEMA))
    )
    assert result_df.filter("n_chars != length(text)").isEmpty()
    return [row[1:] for row in collect_sorted_rows(result_df.drop("url", "n_chars"))]


@settings(deadline=None, database=None, max_examples=300)
@given(SEQUENCES, SEQUENCES)
def test_lcs_matches_reference_recurrence(left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if not i or not j:
            return 0
        diagonal = lcs_length(i - 1, j - 1) + (left[i - 1] == right[j - 1])
        return max(diagonal, lcs_length(i - 1, j), lcs_length(i, j - 1))

    indices = longest_common_subsequence(np.array(left), np.array(right))
    right_iter = iter(right)
    assert indices == sorted(set(indices)) and all(
        left[index] in right_iter for index in indices
    )
    assert len(indices) == lcs_length(len(left), len(right))


def test_removes_boilerplate_shared_with_nearest_url_path(spark, as_if_large):
    pages = [
        (
            "http://a.example/blog/1",
            make_non_semantic_page("One.", "Agreed.", "Two.", site="blog"),
        ),
        (
            "https://A.example:8080/blog/2#top",
            make_non_semantic_page("Three.", "Agreed.", "Four.", site="blog"),
        ),
        ("http://a.example/shop/1", make_non_semantic_page("Five.")),
        ("http://a.example/shop/1?utm_source=feed", make_non_semantic_page("Five.")),
        ("http://a.example/shop/20", make_non_semantic_page("Six.")),
        ("http://a.example/shop/20/print", make_non_semantic_page("Six.")),
        ("http://b.example/shop/3", make_non_semantic_page("Alone.")),
    ]
    assert run_extraction(spark, pages) == [
        ("One.\n\nAgreed.\n\nTwo.", 1, 2),
        ("Three.\n\nAgreed.\n\nFour.", 0, 2),
        ("Five.", 4, 2),
        ("Five.", 4, 2),
        ("Six.", 2, 2),
        ("Welcome to the shop.\n\nSix.\n\nThe shop thanks you.", None, 0),
        ("Welcome to the shop.\n\nAlone.\n\nThe shop thanks you.", None, 0),
    ]


def test_handles_host_spanning_many_partitions(spark, as_if_large):
    pages = [
        (f"http://big.example/{i:03}", make_non_semantic_page(random_text(9, i)))
        for i in range(300)
    ]
    assert [text for text, *_ in run_extraction(spark, pages)] == [
        random_text(9, i) for i in range(300)
    ]


def test_extracts_text_using_markup_only(spark):
    article = (
        "Fish & chips\n\nFirst bold line\n\nCafé A 2 < 3\n\nA whole link\n\nOne\n\nTwo"
    )
    paragraphs = [random_text(8, i) for i in range(20_000)]
    pages = [
        (None, SEMANTIC_HTML),
        ("x", None),
        ("x", ""),
        ("", "plain <"),
        ("y", "<p>".join(paragraphs)),
    ]
    expected = [article, "", "", "plain <", "\n\n".join(paragraphs)]
    assert run_extraction(spark, pages) == [(text, None, 0) for text in expected]
    duplicates_df = create_small_dataframe(
        spark, [(None, "u", SEMANTIC_HTML)] * 2, PAGE_SCHEMA
    )
    assert (
        collect_sorted_rows(extract_page_texts(duplicates_df))
        == [(None, "u", "en-GB", article)] * 2
    )
    assert (
        collect_sorted_rows(extract_main_text(duplicates_df).select("page_id", "text"))
        == [(None, article)] * 2
    )


def test_finds_content_by_class_name_and_inside_misleading_wrapper(spark):
    class_hint_html = '<div>Intro</div><div class="post-body"><p>The whole story.</div><div>Me too!</div>'
    wrapped_html = '<div class="sidebar-layout"><article>The story.<p class="ad">Buy</article>Tags</div>'
    actual = run_extraction(spark, [(None, class_hint_html), (None, wrapped_html)])
    assert [text for text, *_ in actual] == ["The whole story.", "The story."]


@pytest.mark.parametrize(
    "piece", ["<a b='", "<!--", "<script>", "<b>", "</i>", "<p x", "<div>"]
)
def test_parses_malformed_html_in_linear_time(piece):
    assert [line.text for line in parse_lines("text" + piece * 100_000)] == ["text"]


def test_extracts_url_components(spark):
    urls = ["HTTPS://me@News.Site.co.uk:80/world/a.html?id=1&utm_x=2#top", "feed", None]
    component_cols = [
        sites.extract_host(),
        sites.extract_domain(),
        sites.extract_tld(),
        sites.extract_section(),
    ]
    urls_df = create_small_dataframe(spark, [(url,) for url in urls], "url string")
    assert collect_sorted_rows(
        urls_df.select(*component_cols, sites.extract_path())
    ) == [
        ("", "", "", "", ""),
        ("feed", "feed", "", "", ""),
        ("news.site.co.uk", "site.co.uk", "uk", "world", "/world/a.html?id=1"),
    ]
