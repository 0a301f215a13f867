"""Tests for main text extraction, using synthetic HTML pages."""

from itertools import product

import numpy as np
import pytest

from fitmill.llm.extraction.cues import PageFeatures
from fitmill.llm.extraction.dom import join_blocks, parse_page
from fitmill.llm.extraction.main_text import (
    extract_main_text,
    fit_content_model,
    label_by_markup,
    sample_training_pages,
)
from fitmill.llm.extraction.tree_model import ContentModel, Forest, sum_product
from fitmill.llm.tables import read_corpus_table
from fitmill.runtime import create_local_dataframe
from tests.llm.corpora import generate_text, with_conflicting_columns

FIRST = f"{generate_text(1, 60)}."
LAST = f"{generate_text(2, 45)}."
REMARK = f"{generate_text(3, 70)}."
ARTICLE_HTML = f"""<h1>The  headline</h1><p>{FIRST}</p><h2>Part two</h2><p>So.</p>
    <ul><li>one item<li>see <a href="/x">this link</a></ul><blockquote>Fish &amp; chips</blockquote><p>{LAST}</p>"""
ARTICLE_TEXT = f"The headline\n{FIRST}\nPart two\nSo.\none item\nsee this link\nFish & chips\n{LAST}"
NAV_LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(6))
    + "</ul>"
)
COMMENTS_HTML = f"<div><b>reader</b><p>{REMARK}</p></div>" * 25
LAYOUTS = {
    "semantic": f"""<header><h1>Site name</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>
        <section id="comments">{COMMENTS_HTML}</section></main><aside><p>{REMARK}</p></aside><footer>Imprint</footer>""",
    "named divs": f"""<div class="cookie-notice"><p>{REMARK}</p></div><div id="topMenu">{NAV_LINKS_HTML}</div>
        <div class="wrap has-sidebar"><div class="post-body">{ARTICLE_HTML}</div>
        <div class="sidebar"><p>{REMARK}</p></div></div>
        <div class="comment_list">{COMMENTS_HTML}</div><div id="footer">All rights reserved.</div>""",
    "nameless divs": f"""<div class="x1">{NAV_LINKS_HTML}</div><div><div class="x2">{ARTICLE_HTML}</div>
        <div class="x3">{NAV_LINKS_HTML}</div></div><div class="x4">&copy; Example</div>""",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>&copy; Example</table>",
    "clutter inside": "<article>"
    + ARTICLE_HTML.replace("<h1>", "<header><h1>").replace(
        "</h1>", f'</h1></header><div class="advert"><p>{REMARK}</p></div>'
    )
    + f"<form><p>Sign up now.</p></form><div class='comments'><article>{COMMENTS_HTML}</article></div></article>",
    "all in a form": f"<form><nav>{NAV_LINKS_HTML}</nav><div role='main'>{ARTICLE_HTML}</div><footer>Imprint</footer></form>",
    "teasers": f"<article><a href='/a'>Other story</a><p>In short.</p></article><article>{ARTICLE_HTML}</article>",
}


def extract_all_text(html):
    return join_blocks(node for node in parse_page(html).nodes if node.text)


def run_extraction(spark, model, pages):
    pages_df = with_conflicting_columns(
        create_local_dataframe(spark, enumerate(pages), "page_id bigint, html string")
    )
    return [
        row.text
        for row in extract_main_text(pages_df, model).orderBy("page_id").collect()
    ]


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return fit_content_model(
        label_by_markup(read_corpus_table(spark, data_dir, "pages"))
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p> a \n\t b&nbsp;c </p><p> </p>d", "a b c\nd"),
        (
            "<p>un<b>bro</b><span class='x'>ken</span> <i class='y'>word</i></p>",
            "unbroken word",
        ),
        ("<p><b>open<p>next<div>inner</div>tail</b>", "open\nnext\ninner\ntail"),
        ("a<br>b<br> <br>c<hr>d", "a b\nc\nd"),
        (
            "&lt;p&gt; &amp;amp; &#233;&#xE9;&eacute; &unknown; 1 < 2",
            "<p> &amp; ééé &unknown; 1 < 2",
        ),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>c --><![if x]>a</i></div>',
            "a",
        ),
        (
            '<p>a<span hidden>b</span><button>c</button></p><div style="display: none"><p>d</div>e',
            "a\ne",
        ),
        ("<P TITLE='a>b'>cut sho", "cut sho"),
        ('a<a href="cut sho', "a"),
        ("a</di", "a"),
        ("a<!-- cut <p>sho", "a"),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd", id="endless numbers"
        ),
    ],
)
def test_parses_text_blocks_from_malformed_html(html, text):
    assert extract_all_text(html) == text


def test_sum_product_matches_brute_force():
    pages = [parse_page(html) for html in ("<div><p>a</p>b</div><p>c</p>", "")]
    forest = Forest((page, PageFeatures(page)) for page in pages)
    rng = np.random.default_rng(1)
    n_nodes = len(forest.parents)
    children = np.concatenate(forest.levels[1:])
    potentials = rng.normal(size=(n_nodes, 3))
    transitions = rng.normal(size=(2, 3, 3))
    marginals = np.zeros((n_nodes, 3))
    pair_marginals = np.zeros((2, 3, 3))
    for states in map(np.array, product(range(3), repeat=n_nodes)):
        edges = (
            forest.is_text[children].astype(int),
            states[forest.parents[children]],
            states[children],
        )
        weight = np.exp(
            potentials[range(n_nodes), states].sum() + transitions[edges].sum()
        )
        marginals[range(n_nodes), states] += weight
        np.add.at(pair_marginals, edges, weight)
    for actual, expected in zip(
        sum_product(forest, potentials, transitions), (marginals, pair_marginals)
    ):
        np.testing.assert_allclose(actual, expected / marginals[0].sum())


def test_model_generalizes_to_unseen_layouts(spark, model):
    pages = [
        f"<html><head><title>The headline | Site</title><body>{body}"
        for body in LAYOUTS.values()
    ]
    assert dict(zip(LAYOUTS, run_extraction(spark, model, pages))) == dict.fromkeys(
        LAYOUTS, ARTICLE_TEXT
    )


def test_model_learns_site_specific_class_names_from_labels(spark):
    def make_labelled_page(seed):
        article = [generate_text(seed + i, 30) for i in range(2)]
        comments = [generate_text(seed - i, 40) for i in range(1, 4)]
        sections = zip(("beitrag", "leserpost"), (article, comments))
        return "".join(
            f'<div class="{name}"><p>{"<p>".join(texts)}</div>'
            for name, texts in sections
        ), "\n".join(article)

    training_rows = [make_labelled_page(seed) for seed in range(10, 400, 10)] + [
        (None, "x"),
        ("<p>y", None),
    ]
    trained_model = fit_content_model(
        create_local_dataframe(spark, training_rows, "html string, main_text string")
    )
    pages, articles = zip(*(make_labelled_page(seed) for seed in range(1000, 1100, 10)))
    assert (
        run_extraction(spark, trained_model, pages)
        == list(articles)
        != run_extraction(spark, ContentModel.prior(), pages)
    )


def test_handles_empty_deeply_nested_and_long_pages(spark, model):
    lines = [f"Line {i}" for i in range(20_000)]
    nested_html = f"<article>{'<div>' * 5000}{FIRST}"
    long_html = f"<article><p>{'<p>'.join(lines)}"
    pages = [
        None,
        "",
        "<",
        f"<nav>{NAV_LINKS_HTML}</nav><footer>{REMARK}</footer>",
        nested_html,
        nested_html,
        long_html,
    ]
    assert run_extraction(spark, model, pages) == [
        "",
        "",
        "",
        "",
        FIRST,
        FIRST,
        "\n".join(lines),
    ]
    assert run_extraction(spark, model, []) == []


def test_training_sample_is_bounded_and_empty_training_set_returns_prior(spark):
    pages_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 'copy', string(id)) AS html"
    )
    assert sample_training_pages(pages_df, 20).distinct().count() == 20
    untrained_model = fit_content_model(label_by_markup(pages_df))
    assert np.array_equal(untrained_model.weights, ContentModel.prior().weights)
