"""Tests for main-text extraction on hand-written, held-out pages and on the shared pages dataset."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from featuremill.llm.html_blocks import (
    ARTICLE,
    FEATURES,
    FURNITURE,
    TEXT_FEATURES,
    page_blocks,
)
from featuremill.llm.html_examples import (
    MAIN_WORD,
    ExamplePage,
    generate_example_blocks,
)
from featuremill.llm.html_text import (
    fit_block_tree,
    grow_tree,
    is_main_text,
    extract_main_text,
    extract_text_blocks,
)
from featuremill.llm.queries import page_main_texts
from tests.llm.texts import documents, collect_by_doc_id, generate_text
from tests.support import to_sorted_pandas, stored

FIRST = generate_text(0, 60)
SECOND = generate_text(1, 35)
NOISE = generate_text(2, 70)
BODY = f"<h1>A headline</h1><p>{FIRST}<p>Yes.</p><h2>Next</h2><p>See <a href='/x'>this page</a> too.</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"A headline {FIRST} Yes. Next See this page too. {SECOND}"
MENU = "<ul>" + "<li><a href='/'>Home page</a>" * 5 + "</ul>"

# Synthetic page layouts that all contain the same article.
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><article>{BODY}</article><aside><p>{NOISE}</aside>",
    "comments in articles": f"<article>{BODY}</article><section id=comments>{f'<article><p>{NOISE}</article>' * 9}",
    "comments inside": f"<article>{BODY}<div class='userComments'><p>{NOISE}</p></div><footer>Tags</footer></article>",
    "teasers": f"<main><article>{BODY}</article><article><h3><a href=/>Other</a></h3><p>{NOISE[:90]}</article></main>",
    "unnamed beside main": f"<div><p>{NOISE}</p></div><main>{BODY}</main><div class=x7><p>{NOISE}</p></div>",
    "named": f"<div id=top>{MENU}</div><div class=entry-content>{BODY}</div><div class=cookie-bar><p>{NOISE}</div>",
    "wrapped": f"<body class=sidebar><form><div class='page sidebar-left'><div id=story>{BODY}</div><div>{MENU}</div>",
    "anonymous": f"<div>{MENU}</div><div>Buy things now</div><div>{BODY}</div><div><div><p>{NOISE}</div></div>Legal",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<td>Our sponsor sells hats</table><div>All rights reserved</div>",
    "advert inside": f"<article>{BODY.replace('<h2>', f'<div class=ad-slot>{NOISE}</div><h2>')}</article>",
    "sections": f"<article><div>{BODY.replace('<h2>', '</div><section><div><h2>')}</div></section></article>{NOISE}",
    "own header": f"<article>{BODY.replace('<h1>', '<header><h1>').replace('</h1>', '</h1></header>')}</article>",
    "unseen": f"<title>T</title><script>a='</p>x'</script>{BODY}<!-- <p>no --><p hidden>no</p><noscript>no</noscript>",
}

# Fragments used to generate malformed HTML for fuzzing.
MARKUP_FRAGMENTS = [
    *"<>/!?[]&#;='\" -xa\0\n",
    "<![",
    "CDATA[",
    "<!--",
    "<!DOCTYPE",
    "&#",
    "&#xD800",
    "9" * 5000,
    " class",
]
MARKUP_FRAGMENTS += [
    f"<{slash}{tag}>"
    for tag in "html p a td h1 nav script title article br".split()
    for slash in ("", "/")
]


@pytest.fixture(scope="module")
def tree():
    return grow_tree(*generate_example_blocks())


def extract_page_text(tree, page):
    return " ".join(
        text
        for text, features in zip(*page_blocks(page))
        if is_main_text(tree, features)
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_across_layouts(tree, layout):
    assert extract_page_text(tree, LAYOUTS[layout]) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "name", ["side-effects", "binary-search", "share-price", "discussion", "search"]
)
def test_class_or_id_alone_does_not_drop_article_text(tree, name):
    inline_html = (
        f"<p>Acme's <span class='{name} ad'>rose to 42 dollars</span> today.</p>"
    )
    page = f"<article>{BODY}{inline_html}<section id={name}><h2>More</h2><p>{NOISE}</p></section></article>"
    assert (
        extract_page_text(tree, page)
        == f"{ARTICLE_TEXT} Acme's rose to 42 dollars today. More {NOISE}"
    )


def test_drops_link_heavy_section_with_ambiguous_id(tree):
    assert (
        extract_page_text(
            tree,
            f"<article>{BODY}<section id=discussion><h2>More</h2>{MENU}</section></article>",
        )
        == ARTICLE_TEXT
    )


def test_tree_relies_on_text_features(tree):
    blocks = [
        block
        for seed in range(1000, 1300)
        for block in zip(*page_blocks(ExamplePage(seed).html()))
    ]

    def count_errors(n_zeroed):
        return sum(
            is_main_text(tree, [0] * n_zeroed + [*features[n_zeroed:]])
            != (MAIN_WORD in text)
            for text, features in blocks
        )

    assert FEATURES[tree.feature] in TEXT_FEATURES and count_errors(
        len(TEXT_FEATURES)
    ) > 2 * count_errors(0)


@settings(max_examples=500, deadline=None, database=None)
@given(
    strategies.lists(strategies.sampled_from(MARKUP_FRAGMENTS), max_size=25).map(
        "".join
    )
)
def test_malformed_markup_does_not_raise(page):
    texts, features = page_blocks(page)
    assert len(texts) == len(features) and "".join(texts).encode().decode() == "".join(
        texts
    )


@pytest.mark.parametrize(
    ("style", "accuracy"), [("semantic", 0.99), ("named", 0.98), ("plain", 0.9)]
)
def test_held_out_accuracy_exceeds_threshold(tree, style, accuracy):
    pages = [
        page.html()
        for page in map(ExamplePage, range(1000, 1300))
        if page.style == style
    ]
    blocks = [block for page in pages for block in zip(*page_blocks(page))]
    assert (
        np.mean(
            [
                is_main_text(tree, features) == text.startswith(MAIN_WORD)
                for text, features in blocks
            ]
        )
        > accuracy
    )


def test_drops_boilerplate_and_keeps_plain_article_text(tree):
    rows = [
        dict(zip(FEATURES, row)) | {"in_core": False}
        for row in generate_example_blocks(60)[0]
    ]
    assert not any(
        is_main_text(tree, [*(row | {"furniture": FURNITURE}).values()]) for row in rows
    )
    article_features = {"furniture": 0, "landmark": ARTICLE, "link_density": 0}
    assert all(is_main_text(tree, [*(row | article_features).values()]) for row in rows)


def test_extracts_text_from_edge_case_pages(spark, tree):
    expected_by_page = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav><footer>{NOISE}": "",
        "<p>a&amp;b &lt;i&gt; &#233;&#x1F600; un<b>broken</b>\n\t line<br>break": "a&b <i> é😀 unbroken line break",
        f"</div></p><![if x]><P CLASS='a>b'>{FIRST} 1 < 2<a href": f"{FIRST} 1 < 2",
        f"<p>{FIRST} <![foo[ b ]]> &#{'9' * 5000}; &#{'0' * 5000}65;": f"{FIRST} \ufffd A",
        "<div>" * 20_000 + f"<p>{FIRST}": FIRST,
        "<article>" + f"<p>{FIRST}" * 10_000: " ".join([FIRST] * 10_000),
    }
    extracted_df = documents(spark, expected_by_page).withColumn(
        "text", extract_main_text(F.col("text"), tree)
    )
    assert collect_by_doc_id(extracted_df, "text") == [*expected_by_page.values()]
    assert (
        documents(spark, []).select(extract_main_text(F.col("text"), tree)).collect()
        == []
    )


def test_fits_tree_on_custom_labels(spark):
    pages_df = documents(spark, LAYOUTS.values())
    blocks_df = pages_df.select(
        F.inline(extract_text_blocks(F.col("text")))
    ).withColumn("is_main", F.expr("link_density = 1"))
    assert collect_by_doc_id(
        pages_df.withColumn(
            "text", extract_main_text(F.col("text"), fit_block_tree(blocks_df))
        ),
        "text",
    )[0] == " ".join(["Home page"] * 5)


def test_query_returns_article_text(spark, shared_dir):
    pages = stored(shared_dir, "pages").sort_values("page_id")
    articles = (
        re.search("<article>(.*)</article>", page, re.DOTALL)[1] for page in pages.html
    )
    expected = [
        " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        for article in articles
    ]
    result = to_sorted_pandas(page_main_texts(spark, shared_dir), "page_id")
    assert list(result.text) == expected and list(result.n_chars) == list(
        map(len, expected)
    )
