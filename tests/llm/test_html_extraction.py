"""All inline HTML pages in this file are synthetic test data."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import random_text, with_clashing_columns
from tests.support import explain_plan
from vigia.llm.corpus import read_corpus_table
from vigia.llm.html_blocks import extract_text_blocks
from vigia.llm.html_extraction import BlockTree, extract_main_text
from vigia.llm.labelled_pages import generate_labelled_pages
from vigia.llm.queries import page_texts
from vigia.session import create_small_dataframe

FIRST = random_text(1, 60)
SECOND = random_text(2, 45)
OTHER = random_text(3, 50)
LINKS = "<ul><li><a href=/>Home<li><a href=/a>News</a><li><a href=/b>About us</a></ul>"
ARTICLE_HTML = f"<h1>A headline</h1><p>{FIRST}<p>Yes.</p><p>{SECOND}</p>"

LAYOUTS = [
    f"<header>{OTHER}</header><nav>{LINKS}</nav><article>{ARTICLE_HTML}</article><aside>{OTHER}</aside><footer>{OTHER}",
    f'<div class="cookie-banner">{OTHER}</div><main>{ARTICLE_HTML}<section id="comments"><article>{OTHER}</article></section>',
    f'<body class="sidebar"><div class="has-sidebar"><div class="entry-content">{ARTICLE_HTML}</div><div>{OTHER}</div></div>',
    f"<form><main>{ARTICLE_HTML}<form><label>{OTHER}</label><select><option>1</select></form></main></form>",
    f"<article><header><h1>A headline</h1></header>{ARTICLE_HTML.partition('</h1>')[2]}<p hidden>{OTHER}</article>",
    f"<div>{LINKS}</div><div>{ARTICLE_HTML}</div><div>{LINKS}<p>Made in 2031</p></div>",
]


@pytest.fixture(scope="module")
def tree(spark):
    return BlockTree.default(spark)


def extract_texts(spark, tree, *pages):
    pages_df = with_clashing_columns(
        create_small_dataframe(spark, [(page,) for page in pages], "html string")
    )
    result = pages_df.select(extract_main_text("html", tree))
    assert "Exchange" not in explain_plan(result)
    return [row[0] for row in result.collect()]


def test_blocks_include_adjacent_word_counts_and_link_density():
    menu, paragraph = extract_text_blocks(
        '<div><a href="/">one two</a></div><p>ab <a href="/">cd</a></p>'
    )
    assert (menu["link_density"], menu["next_words"], menu["next_link_density"]) == (
        1.0,
        2,
        0.5,
    )
    assert (
        paragraph["previous_words"],
        paragraph["previous_link_density"],
        paragraph["next_words"],
    ) == (2, 1.0, 0)


def test_inline_svg_is_skipped_without_splitting_paragraph():
    (block,) = extract_text_blocks(
        "<p>before <svg><path/><text>icon</text></svg> after</p>"
    )
    assert block["text"] == "before after"


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *'<>/!-[]&#; "=x',
                "p",
                "li",
                "<a href",
                "<script>",
                "<![",
                "&#x",
                "</",
                "<td>",
            ]
        )
    )
)
def test_parser_handles_malformed_markup(fragments):
    assert all(block["text"] for block in extract_text_blocks("".join(fragments)))


def test_query_returns_exact_article_text(spark, medium_dir):
    texts = {
        row.page_id: (row.text, row.n_chars)
        for row in page_texts(spark, medium_dir).collect()
    }
    for page in read_corpus_table(spark, medium_dir, "pages").collect():
        article = page.html.partition("<article>")[2].partition("</article>")[0]
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        ]
        expected = "\n".join(filter(None, blocks))
        assert texts.pop(page.page_id) == (expected, len(expected))
    assert not texts


def test_extracts_same_article_from_different_layouts(spark, tree):
    assert extract_texts(spark, tree, *LAYOUTS) == [
        f"A headline\n{FIRST}\nYes.\n{SECOND}"
    ] * len(LAYOUTS)


def test_held_out_pages_meet_jaccard_threshold(spark, tree):
    pages, texts = zip(*generate_labelled_pages(500)[300:])
    pairs = [
        (set(actual.split("\n")), set(text.split("\n")))
        for actual, text in zip(extract_texts(spark, tree, *pages), texts)
    ]
    assert sum(len(actual & expected) for actual, expected in pairs) >= 0.97 * sum(
        len(actual | expected) for actual, expected in pairs
    )


def test_edge_case_pages(spark, tree):
    cases = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav><script>let a = '<p>{OTHER}</p>'</script><!-- {OTHER} -->": "",
        "<article><p> a&amp;b &lt;i&gt;\n\t&#233;<b>c</b><br>d <p>same<p>same<a href='cut": "a&b <i> éc d\nsame\nsame",
        "<article>" + "<div>" * 20_000 + "deep": "deep",
        "<article>" + f"<p>{FIRST}" * 10_000: "\n".join([FIRST] * 10_000),
    }
    assert extract_texts(spark, tree, *cases, *cases) == [*cases.values()] * 2
    assert extract_texts(spark, tree) == []
    assert BlockTree.fit(
        create_small_dataframe(spark, [(None, None)], "html string, text string")
    ) == BlockTree(keep=True)
