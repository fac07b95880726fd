"""Tests for main-text extraction on synthetic pages with various layouts and on the sample pages."""

from __future__ import annotations

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagetide.llm import queries
from pagetide.llm.html_extraction import (
    cluster_threshold,
    extract_main_text,
    parse_main_text,
    gaussian_smooth,
)
from tests.llm.corpus import generate_prose, read_sample_rows, with_conflicting_columns
from tests.llm.sites import STYLES, SyntheticPage
from tests.support import as_multiset, make_df, collect_rows

BLOCKS = [
    "A title",
    "Short lead.",
    generate_prose(1, 80),
    "A section",
    "Yes.",
    generate_prose(2, 60),
    "one",
    "two",
    "The end.",
]
ARTICLE_HTML = "<h1>{}</h1><p>{}<p>{}</p><h2>{}</h2><p>{}</p><p>{}</p><ul><li>{}<li>{}</ul><p>{}</p>".format(
    *BLOCKS
)
LINKS = "".join(f'<li><a href="/{n}">{generate_prose(n, 2)}</a></li>' for n in range(8))
LONG = generate_prose(3, 300)
SHORT = generate_prose(4, 6)

LAYOUTS = {
    "semantic": f"""<html><head><title>{SHORT}</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
        <header><h1>{SHORT}</h1></header><nav><ul>{LINKS}</ul></nav><main><article>{ARTICLE_HTML}<footer>{SHORT}</footer>
        </article></main><aside><p>{LONG}</aside><form><label>{SHORT}</label><textarea>{LONG}</textarea></form>""",
    "named": f"""<body class="has-sidebar"><div id="cookieNotice">{LONG}</div><div class="post">{ARTICLE_HTML}
        <div class="ad-slot">{SHORT}</div></div><div id="comments"><article><p>{LONG}</p></article></div>""",
    "unnamed": f"""<div><div><b>{SHORT}</b></div><ul>{LINKS}</ul></div><div><div>{ARTICLE_HTML}</div>
        <div><h3>More</h3><ul>{LINKS}</ul><p>{SHORT}</p></div></div><div><span>{SHORT}</span></div>""",
    "unnamed comments": f"<div><div>{ARTICLE_HTML}</div><div>{f'<div><b>Reader</b><p>{generate_prose(5, 90)}</div>' * 4}</div></div>",
    "flat": f"<body><ul>{LINKS}</ul><div><i>{SHORT}</i></div>{ARTICLE_HTML}<div><i>{SHORT}</i></div><ul>{LINKS}</ul>",
    "table": f"<table><tr><td>{SHORT}<tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<td><b>{SHORT}</b><tr><td>{SHORT}</table>",
    "wrapped in a form": f'<form><div class="with-sidebar"><div>{ARTICLE_HTML}</div><div role="banner">{SHORT}</div></div>',
    "named after its topic": f'<div class="post tag-social has-comments">{ARTICLE_HTML.replace("h1", "h2")}</div>',
    "titled apart": "<div><div class=entry-header>{}</h1></div><div>{}</div></div>".format(
        *ARTICLE_HTML.split("</h1>")
    ),
    "wrapped and outweighed": f'<div class="sidebar-layout">{ARTICLE_HTML}</div><div class="comments"><p>{LONG}</div>',
    "comments in a list": f"<div>{ARTICLE_HTML}</div><div><h2>Replies</h2><ol>{f'<li><p>{generate_prose(5, 90)}' * 4}</ol></div>",
    "hidden parts": f'<article>{ARTICLE_HTML}<p hidden>{LONG}<div style="display: none">{LONG}</div><!-- {LONG} --></article>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article(layout):
    assert parse_main_text(LAYOUTS[layout]).split("\n") == BLOCKS


@pytest.mark.parametrize(
    "part",
    ["<section><h2>{}</h2><p>{}</p></section>", "<div><p>{}</div><div><p>{}</div>"],
)
def test_extracts_article_spanning_multiple_containers(part):
    blocks = [
        text for n in range(3) for text in (f"Part {n}", generate_prose(n, 50 + 20 * n))
    ]
    page = f"<ul>{LINKS}</ul><div><h1>Title</h1>{(part * 3).format(*blocks)}</div><div><i>{SHORT}</i></div>"
    assert parse_main_text(page).split("\n") == ["Title", *blocks]


@pytest.mark.parametrize("style", STYLES)
def test_exact_match_rate_on_synthetic_pages(style):
    pages = [SyntheticPage(seed, style) for seed in range(1000, 1100)]
    assert (
        sum(parse_main_text(page.html) == "\n".join(page.blocks) for page in pages)
        >= 95
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("  just\n text ", "just text"),
        (f"<nav>{LONG}</nav><ul>{LINKS}</ul>", ""),
        (
            "<p> a &amp;lt; &#233;&nbsp;&#x1F600;\t<b>bo</b>ld <a href=x>link</a>. </p>",
            "a &lt; é 😀 bold link.",
        ),
        (
            "<article><header><h1>Title</h1><p>Share this</p></header><p><b>one<br><p>two",
            "Title\none\ntwo",
        ),
        (f"<p>a&#{'9' * 5000};b&#{'0' * 5000}65;", "a�bA"),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
        (f"<article>{f'<p>{SHORT}' * 30_000}", "\n".join([SHORT] * 30_000)),
    ],
    ids=[
        "null",
        "plain",
        "no article",
        "references",
        "unclosed",
        "long references",
        "deep",
        "long",
    ],
)
def test_parses_edge_case_pages(page, text):
    assert parse_main_text(page) == text


MARKUP_FRAGMENTS = "<p> </p> <div> </div> <a> </a> <nav> <li> <td> <tr> <h1> <br/> <script> <![ <!-- </> &# < word".split()


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*MARKUP_FRAGMENTS, " ", "<p hidden>", "<article>", "<header>", "<form>"]
        )
    ).map("".join)
)
def test_malformed_html_yields_trimmed_non_empty_blocks(page):
    text = parse_main_text(page)
    assert not text or all(
        block and block == block.strip() for block in text.split("\n")
    )


def test_smoothing_and_clustering():
    assert gaussian_smooth(np.array([0, 0, 0, 1.0, 0, 0, 0]), 1)[2:5] == pytest.approx(
        [0.242, 0.399, 0.242], abs=1e-3
    )
    assert cluster_threshold(np.array([2, 90, 1, 70, 5, 100.0])) == 70
    assert cluster_threshold(np.array([90, 70, 100.0])) == 70


def test_extracts_article_blocks_from_sample_pages(spark, samples):
    expected = []
    for page_id, url, page in read_sample_rows(
        samples, "pages", "page_id", "url", "html", scale="sf0.1"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert as_multiset(
        queries.page_main_texts(spark, str(samples / "sf0.1"))
    ) == as_multiset(expected)


def test_handles_nulls_duplicates_and_empty_input(spark):
    schema = "page_id bigint, html string, text string"
    pages = with_conflicting_columns(
        make_df(spark, schema, [(None, "<p>a", "x"), (1, None, "x"), (1, None, "x")])
    )
    assert collect_rows(extract_main_text(pages).select("page_id", "text")) == [
        (None, "a"),
        (1, ""),
        (1, ""),
    ]
    assert extract_main_text(make_df(spark, schema, [])).count() == 0
