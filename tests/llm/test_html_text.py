"""Tests for HTML text extraction. All pages, including their adverts and reader comments, are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadsift.llm.html_lines import parse_html_lines
from loadsift.llm.html_text import (
    cluster_threshold,
    extract_main_text,
    gaussian_smooth,
    extract_article_text,
)
from tests.llm.corpus import collect_sorted, generate_text, with_conflicting_columns

PARAGRAPHS = [
    generate_text("aa", num_words, num_words) for num_words in (60, 3, 45, 80, 2)
]
PARAGRAPHS_HTML = "".join(f"\n<p>{text}</p>" for text in PARAGRAPHS)
BODY_HTML = f"<h1>Headline</h1>{PARAGRAPHS_HTML}"
ARTICLE_TEXT = "\n".join(["Headline", *PARAGRAPHS])
MENU_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text("bb", 2, n)}</a>' for n in range(7))
    + "</ul>"
)
NOTICE_HTML = f"<p>{generate_text('cc', 30, 1)}</p>"
COMMENTS_HTML = "".join(
    f"<div><b>reader{n}</b><p>{generate_text('cc', 70, n)}</p></div>" for n in range(5)
)

LAYOUTS = {
    "semantic": f"<header>{NOTICE_HTML}</header><nav>{MENU_HTML}</nav><main><article>{BODY_HTML}</article></main>"
    f"<aside>{NOTICE_HTML}</aside><form>{NOTICE_HTML}</form><footer>{NOTICE_HTML}</footer>",
    "named": f'<div id="cookieBar">{NOTICE_HTML}</div><div class="post">{BODY_HTML}<div class="ad-slot">{NOTICE_HTML}</div></div>'
    f'<div class="comments">{COMMENTS_HTML * 9}</div>',
    "unnamed": f"<div>{NOTICE_HTML}</div><div>{MENU_HTML}</div><div>{BODY_HTML}</div><div>{COMMENTS_HTML}</div><div>{MENU_HTML}{NOTICE_HTML}</div>",
    "generated names": f'<div class="ad2">{NOTICE_HTML * 9}</div><div class="c7ad3f">{BODY_HTML}</div>',
    "table": f"<table><tr><td colspan=2>{generate_text('cc', 5, 1)}<tr><td>{MENU_HTML}<td>{BODY_HTML}<tr><td>{NOTICE_HTML}</table>",
    "in a form": f'<form><div class="with-sidebar"><div>{BODY_HTML}</div><div class="side">{NOTICE_HTML}</div></div></form>',
    "headline apart": f"<div>{MENU_HTML}</div><div><div><h1>Headline</h1></div><div>{PARAGRAPHS_HTML}</div></div>",
    "header in article": f"<article><header><h1>Headline</h1><p>By someone</p></header>{PARAGRAPHS_HTML}"
    f'<section id="comments"><article>{NOTICE_HTML}</article></section></article>',
    "site name and byline": f'<div class="header"><h1>Site</h1></div><div><div class="post-header"><h1>Headline</h1>'
    f"<p>By someone</p></div><div>{PARAGRAPHS_HTML}</div></div>",
    "byline and advert": f"<div><div><h1>Headline</h1><p>By someone</p></div><div>{PARAGRAPHS_HTML}<div>Buy now</div></div>"
    f"</div><div>{NOTICE_HTML * 9}</div>",
    "line breaks": f"<div>{MENU_HTML}</div><div><h1>Headline</h1>{'<br><br>'.join(PARAGRAPHS)}</div><div>{MENU_HTML}</div>",
    "a div per paragraph": f"<div>{MENU_HTML}</div><div>{BODY_HTML.replace('p>', 'div>')}</div><div>{MENU_HTML}{NOTICE_HTML}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = '<head><title>Headline | Site</title><style>p{}</style><script>var t = "</p><p>code";</script></head>'
    assert (
        extract_article_text(
            f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}<!-- end --></body></html>"
        )
        == ARTICLE_TEXT
    )


def test_handles_entities_whitespace_and_inline_markup():
    page = '<p> Fish &amp;\n\t<b>ch</b>ips&nbsp;&#8364;5, <a href="/x">see</a> &lt;p&gt; <i hidden>no</i>here <p>Next'
    assert extract_article_text(page) == "Fish & chips €5, see <p> here\nNext"


def test_parsed_lines_include_tag_count_and_link_density():
    lines, _, _ = parse_html_lines(
        '<div><p>plain <i>text</i></p><p><a href="/">link</a></p></div>'
    )
    assert [(line.text, line.tags, line.link_share) for line in lines] == [
        ("plain text", 5, 0),
        ("link", 4, 1),
    ]


def test_smoothing_and_thresholding_select_contiguous_region():
    smoothed = gaussian_smooth(
        np.array([0, 0, 3, 0, 0, 0, 6, 6, 1, 6, 6, 0, 0, 0.0]), 1
    )
    assert np.flatnonzero(smoothed >= cluster_threshold(smoothed)).tolist() == [
        6,
        7,
        8,
        9,
        10,
    ]


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            "<p>|</p>|<div>|</div>|<li>|<td>|<tr>|<h1>|</h2>|<a href>|<nav>|<article>|</html>|<br/>|<div/>|<![x[|<!--"
            "|<script>|<|&#|&#x110000;|&amp|\0| |some words".split("|")
        )
    )
)
def test_malformed_html_yields_trimmed_lines(fragments):
    text = extract_article_text("".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_handles_oversized_numeric_character_references():
    assert (
        extract_article_text(f"<p>before &#{'9' * 5000}; and &#{'0' * 5000}65;fter</p>")
        == "before � and After"
    )


def test_handles_edge_case_long_and_duplicate_pages(spark):
    long_html = "<p>One of many lines.</p>" * 60_000
    nested_html = "<div>" * 20_000 + "Deep down."
    tied_html = "<div><div><p>First text.</p></div></div><div><div><p>Other text.</p></div></div>"
    rows = [
        (0, None),
        (1, ""),
        (2, f"<nav>{MENU_HTML}</nav>"),
        (3, long_html),
        (4, nested_html),
        (5, BODY_HTML),
        (5, BODY_HTML),
        (6, tied_html),
    ]
    result = extract_main_text(
        with_conflicting_columns(
            spark.createDataFrame(rows, "page_id long, html string"), "text", "n_chars"
        )
    )
    expected = [
        "",
        "",
        "",
        "\n".join(["One of many lines."] * 60_000),
        "Deep down.",
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        "First text.",
    ]
    assert [(row.text, row.n_chars) for row in collect_sorted(result, "page_id")] == [
        (text, len(text)) for text in expected
    ]
    assert extract_main_text(spark.createDataFrame([], "html string")).collect() == []
