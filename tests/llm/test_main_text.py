"""Test main text extraction on synthetic pages, and check the min cut against brute force."""

import random
import re
from html import unescape
from itertools import product

import pytest

from shelfledger.llm import queries
from shelfledger.llm.main_text import (
    PRIOR_WEIGHTS,
    select_blocks_by_min_cut,
    fit_feature_weights,
    extract_page_text,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import generate_prose

FIRST, SECOND, THIRD, OTHER = (generate_prose(40, seed) for seed in range(4))
MENU = "".join(f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "Shop"))
BODY = f"""<h1>Title</h1><p>{FIRST}<h2>Part</h2><p>Yes.</p><ul><li>one<li>two</ul>
    <p>See <a href="/x">this</a> {SECOND}</p><blockquote>{THIRD}</blockquote>"""
EXPECTED_TEXT = f"Title\n{FIRST}\nPart\nYes.\none\ntwo\nSee this {SECOND}\n{THIRD}"
COMMENTS = f"<div><b>A reader</b><p>{OTHER}</p></div>" * 6

PAGES = {
    "semantic tags": f"""<header><h1>Site</h1><p>{OTHER}</header><nav><ul>{MENU}</ul></nav><main>
        <article>{BODY}<div class="ad-slot">{OTHER}</div><ul>{MENU}</ul><footer>Tags</footer>
        </article><section id="comments"><article>{COMMENTS}</article></section></main>
        <aside><p>{OTHER}</aside><form><p>{OTHER}<input></form><footer>{OTHER}</footer>""",
    "named containers": f"""<div class="cookieBanner">{OTHER}<button>OK</button></div>
        <div class="page has-sidebar"><div id="menu"><ul>{MENU}</ul></div>
        <div class="post">{BODY}</div><div class="sidebar"><p>{OTHER}</div></div>""",
    "a misleading name": f"""<article class="has-comments">{BODY}</article>
        <div id="comments">{COMMENTS}</div>""",
    "a form around everything": f"<form><ul>{MENU}</ul><div>{BODY}</div><div>© 2026</div></form>",
    "meaningless names": f"""<div class="x1"><ul>{MENU}</ul></div><div class="x2">{BODY}</div>
        <div class="x3">{COMMENTS}</div><div class="x4">{OTHER}</div>""",
    "a layout table": f"""<table><tr><td><ul>{MENU}</ul><td>{BODY}<td><a href="/">More</a>
        <tr><td>Contact us</table>""",
}


@pytest.fixture(scope="module")
def fitted_weights(spark, data_dir):
    return fit_feature_weights(spark.read.parquet(f"{data_dir}/pages.parquet"))


@pytest.mark.parametrize("kind", PAGES)
def test_extracts_article_from_page_layout(kind, fitted_weights):
    assert fitted_weights != PRIOR_WEIGHTS
    assert (
        extract_page_text(PAGES[kind])
        == extract_page_text(PAGES[kind], fitted_weights)
        == EXPECTED_TEXT
    )


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<P>a&amp;b &lt;p&gt; &#269;&nbsp;\n <i>x</i>y<BR/>1 < 2",
            "a&b <p> č xy\n1 < 2",
        ),
        ('<p>a<script>x = "</p>"</script><!-- <p>b --><style>p{}</style>c', "ac"),
        ('<p title="a > hidden b">a<span hidden><span>b</span>b</span>c<svg/>d', "acd"),
        ('<p>a<div style="display: none"><p>b</div><p>c<noscript>d</noscript>', "a\nc"),
        (f"<p>&#{'0' * 5_000}65;&#{'9' * 5_000};", "A\N{REPLACEMENT CHARACTER}"),
        ("<p>cut off in a <a hre", "cut off in a"),
        ("<p>cut off in a <script>var x", "cut off in a"),
        ("<header><h1>Title</h1></header><p>Text", "Title\nText"),
    ],
    ids=lambda value: value[:20],
)
def test_converts_article_markup_to_plain_text(html, text):
    assert extract_page_text(f"<title>Site</title><article>{html}") == text


@pytest.mark.parametrize(
    "paragraph",
    ["<p>{}</p>", "<div>{}</div>", "{}<br><br>", '<div class="x"><p>{}</div>'],
)
def test_title_distinguishes_short_article_from_longer_unlabelled_text(paragraph):
    article_body = "".join(
        map(paragraph.format, ["The first short line.", "And the second one."])
    )
    html = f"""<title>Big news | Site</title><div><h1>Site</h1><p>Our motto</div>
        <div><div><h2>Big news</h2><div>{article_body}</div></div><div>{COMMENTS}</div></div>"""
    assert (
        extract_page_text(html)
        == "Big news\nThe first short line.\nAnd the second one."
    )


def test_boilerplate_only_page_returns_empty_text():
    assert (
        extract_page_text(
            f"<header><h1>Site</h1></header><ul>{MENU}</ul><footer>{OTHER}"
        )
        == ""
    )


@pytest.mark.parametrize("seed", range(20))
def test_min_cut_finds_lowest_cost_labelling(seed):
    rng = random.Random(seed)
    scores = [rng.randint(-5, 5) for _ in range(8)]
    edges = [(*rng.sample(range(8), 2), rng.randint(0, 4)) for _ in range(10)]

    def compute_cost(labels):
        unary_cost = sum(
            abs(score) for score, label in zip(scores, labels) if label != (score > 0)
        )
        return unary_cost + sum(
            weight for u, v, weight in edges if labels[u] != labels[v]
        )

    content_blocks = select_blocks_by_min_cut(scores, edges)
    min_cost = min(map(compute_cost, product((False, True), repeat=8)))
    assert compute_cost([block in content_blocks for block in range(8)]) == min_cost


def test_page_texts_extracts_articles_from_corpus(spark, data_dir):
    expected = []
    for page in spark.read.parquet(f"{data_dir}/pages.parquet").collect():
        article = (page.html or "").partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(unescape(part).split()) for part in re.split("<[^>]*>?", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    assert collect_sorted_rows(queries.page_texts(spark, data_dir)) == sorted(expected)
