"""Tests for main text extraction on unseen hand-written pages, and for Viterbi decoding against brute force."""

import html
import re
from itertools import product
from random import Random

import pytest

from recurra.llm import queries
from recurra.llm.crf import LinearChainCRF
from recurra.llm.html_blocks import Block, extract_text_blocks
from recurra.llm.main_text import extract_main_text, fit_extractor, label_by_markup
from tests.llm.helpers import collect_by_id, table

PAGES_SCHEMA = "page_id long, url string, html string"

# The pages below are synthetic test data.
FIRST_PARAGRAPH = "The harbour reopened on Monday after three weeks of repairs, and the first ferries left well before dawn."
SECOND_PARAGRAPH = "Officials said that the new breakwater had cost less than planned, although more work will follow in spring."
READER_COMMENT = "I have taken this ferry for twenty years and I can honestly say that it has never once left on time."
MENU_HTML = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a><li><a href='/about'>About us</a></ul>"
ARTICLE_HTML = f"<h1>Harbour reopens</h1><p>{FIRST_PARAGRAPH}</p><h2>Costs</h2><p>{SECOND_PARAGRAPH}</p>"

LAYOUTS = {
    "semantic": f"""<header><h1>The Daily Tide</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}
        <footer>Filed under ships</footer></article><section id="comments"><h2>2 comments</h2>
        <article><p>{READER_COMMENT}</p></article></section></main><aside><p>{READER_COMMENT}</p></aside><footer>© Tide</footer>""",
    "classes": f"""<body class="single has-sidebar"><div id="cookieBar">We use cookies. <button>OK</button></div>
        <div class="navbar">{MENU_HTML}</div><div class="container"><div class="entry-content">{ARTICLE_HTML}</div>
        <div class="comment-list"><div class="comment-body"><p>{READER_COMMENT}</p></div></div>
        <div id="sidebar"><h3>Popular</h3>{MENU_HTML}</div></div><div id="footer">All rights reserved.</div>""",
    "interrupted": f"""<article><header><h1>Harbour reopens</h1></header><p>{FIRST_PARAGRAPH}
        <div class="ad-slot">Buy two life jackets and get a third one free, only this week at the chandlery.</div>
        <h2>Costs</h2><script>document.write("<p>no</p>")</script><p>{SECOND_PARAGRAPH}
        <form><p>Get our newsletter every morning.</p><input></form></article>""",
    "wrapped in a form": f"""<form id="page"><div class="menu">{MENU_HTML}</div><div class="content-sidebar-wrap">
        <div class="story">{ARTICLE_HTML}<ins class="ads">Sale now on!</ins></div><div class="sidebar"><p>{READER_COMMENT}""",
    "table": f"""<title>Harbour reopens - Tide</title><table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}
        <tr><td>© 1999 Tide. All rights reserved.</table>""",
    "meaningless names": f"""<title>Harbour reopens</title><div class="x1">{MENU_HTML}</div><div class="x2">{ARTICLE_HTML}</div>
        <div class="x3"><a href="/a">Terms</a> | <a href="/b">Privacy policy</a></div>""",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(label_by_markup(table(spark, [], PAGES_SCHEMA)))


def extract_main_lines(model, page):
    blocks = extract_text_blocks(page)
    return [
        block.text for block, is_main in zip(blocks, model.decode(blocks)) if is_main
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_unseen_layouts(model, layout):
    assert extract_main_lines(model, LAYOUTS[layout]) == [
        "Harbour reopens",
        FIRST_PARAGRAPH,
        "Costs",
        SECOND_PARAGRAPH,
    ]


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<p>a &amp; b&#33; &lt;c&gt; &copy;</p>", ["a & b! <c> ©"]),
        ("<p> un<b>broken</b>\n\t word<br>next </p>", ["unbroken word next"]),
        ("<div>before<p>inside</p>after</div>", ["before", "inside", "after"]),
        (
            "<p><b>open<p>again</i></span><li>one<li>two",
            ["open", "again", "one", "two"],
        ),
        (
            "<title>t</title><style>p{}</style><!-- c --><script>'</p>'</script><![odd]>seen",
            ["seen"],
        ),
        ("<body hidden><p hidden>no<p style='display: none'>no<p>shown", ["shown"]),
        ("<p>cut off" + "<a " * 50_000, ["cut off"]),
        (f"&#{'0' * 5000}65; &#{'1' * 5000};", ["A \ufffd"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=range(9),
)
def test_extract_text_blocks(page, texts):
    assert [block.text for block in extract_text_blocks(page)] == texts


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_matches_brute_force(seed):
    rng = Random(seed)
    blocks = [Block("", frozenset([str(i)]), rng.random() < 0.5) for i in range(7)]
    weights = {str(i): rng.gauss(0, 1) for i in range(7)}
    transitions = [
        [[rng.gauss(0, 1) for _ in range(2)] for _ in range(2)] for _ in range(2)
    ]

    def score(labels):
        transition_score = sum(
            transitions[block.continues][prev][curr]
            for block, prev, curr in zip(blocks[1:], labels, labels[1:])
        )
        return transition_score + sum(
            weights[str(i)] * label for i, label in enumerate(labels)
        )

    assert LinearChainCRF(weights, transitions).decode(blocks) == list(
        max(product([False, True], repeat=7), key=score)
    )


def test_learns_site_specific_markup_from_labelled_pages(spark, model):
    def make_page(page_id):
        return f'<article><p>{FIRST_PARAGRAPH} {page_id}</p><p class="werbung">{READER_COMMENT}</p><p>{SECOND_PARAGRAPH}</p></article>'

    labelled_pages = [
        (make_page(page_id), f"{FIRST_PARAGRAPH} {page_id}\n{SECOND_PARAGRAPH}")
        for page_id in range(40)
    ]
    site_model = fit_extractor(
        spark.createDataFrame(labelled_pages, "html string, main_text string")
    )

    assert READER_COMMENT in extract_main_lines(model, make_page(99))
    assert extract_main_lines(site_model, make_page(99)) == [
        f"{FIRST_PARAGRAPH} 99",
        SECOND_PARAGRAPH,
    ]


def test_edge_case_rows(spark, model):
    long_page = f"<article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}</article>"
    emoji_row = (3, "u", "<article><p>Smile 😀")
    rows = [
        (None, None, f"<nav>{MENU_HTML}</nav>"),
        (1, "u", None),
        (2, "u", ""),
        emoji_row,
        emoji_row,
        (4, "u", long_page),
    ]
    extracted = (
        extract_main_text(table(spark, rows, PAGES_SCHEMA), model)
        .orderBy("page_id")
        .collect()
    )

    expected_texts = [
        "",
        "",
        "",
        "Smile 😀",
        "Smile 😀",
        "\n".join([FIRST_PARAGRAPH] * 20_000),
    ]
    assert list(map(tuple, extracted)) == [
        (*row[:2], text, len(text)) for row, text in zip(rows, expected_texts)
    ]
    assert extract_main_text(table(spark, [], PAGES_SCHEMA), model).collect() == []


def test_extracts_article_text_from_sample_pages(spark, medium_sample):
    extracted = collect_by_id(queries.page_texts(spark, medium_sample))
    for page in queries.read_table(spark, medium_sample, "pages").collect():
        blocks = re.split(
            r"</?(?:p|h1)>", re.search(r"(?s)<article>(.*)</article>", page.html)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub(r"<[^>]*>", "", block)).split())
            for block in blocks
        )

        assert extracted[page.page_id].text == "\n".join(filter(None, lines))
