"""Train the content model on labelled pages and use it to extract the main text of each page."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitmill.llm.common.expressions import hash_uniform
from fitmill.llm.common.tasks import Columns, add_columns
from fitmill.llm.extraction.cues import PageFeatures
from fitmill.llm.extraction.dom import Node, join_blocks, parse_page
from fitmill.llm.extraction.tree_model import ContentModel, Forest, train
from fitmill.runtime import materialize

MAX_TRAINING_PAGES = 500
MAX_TRAINING_PAGE_BYTES = 2**18


def extract_main_text(pages: DataFrame, model: ContentModel) -> DataFrame:
    """Add a ``text`` column with the main content of each page, one block per line.

    The full ``html`` is parsed, and text nodes with a content probability above 0.5 are kept. Character
    references are decoded, and whitespace within a block is collapsed to a single space. Null, empty and
    boilerplate-only pages yield an empty string. Rows are processed independently, without a shuffle.
    """

    def extract_batch(html: pa.Array) -> Columns:
        parsed_pages = [parse_page(page) for page in html.to_pylist()]
        forest = Forest((page, PageFeatures(page)) for page in parsed_pages)
        is_content = forest.is_text & (model.content_marginals(forest) > 0.5)
        page_masks = np.split(
            is_content, np.cumsum([len(page.nodes) for page in parsed_pages])
        )
        return {
            "text": [
                join_blocks(compress(page.nodes, mask))
                for page, mask in zip(parsed_pages, page_masks)
            ]
        }

    return add_columns(pages, extract_batch, "text string", "html")


def sample_training_pages(
    pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> DataFrame:
    """Sample up to ``max_pages`` distinct pages by HTML hash, skipping those over ``MAX_TRAINING_PAGE_BYTES``."""
    eligible_pages = pages.filter(F.octet_length("html") <= MAX_TRAINING_PAGE_BYTES)
    sample_key = hash_uniform("training-pages", "html")
    sampled_pages = eligible_pages.filter(
        sample_key < 2 * max_pages / max(pages.count(), 1)
    )
    return sampled_pages.dropDuplicates(["html"]).orderBy(sample_key).limit(max_pages)


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Return the pages whose HTML5 or ARIA markup identifies an article, with its text as ``main_text``.

    The result can be used in place of manually labelled pages.
    """

    def extract_declared_text(html: pa.Array) -> Columns:
        return {
            "main_text": [
                join_blocks(PageFeatures(parse_page(page)).declared_content())
                for page in html.to_pylist()
            ]
        }

    return add_columns(pages, extract_declared_text, "main_text string", "html").filter(
        F.col("main_text") != ""
    )


def fit_content_model(
    labelled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> ContentModel:
    """Train the content model on pages with ``html`` and ``main_text``, sampled by ``sample_training_pages``.

    Each page is used twice, once with its semantic tag and name features masked, so that the model generalizes
    to pages without semantic markup. Pages with a null ``main_text`` are ignored. If there are no training
    pages, the prior is returned.
    """
    examples, is_content = [], []
    for html, main_text in sample_training_pages(
        labelled_pages.select("html", "main_text").dropna(), max_pages
    ).collect():
        page = parse_page(html)
        examples += [(page, PageFeatures(page)), (page, PageFeatures(page, blind=True))]
        is_content += 2 * _label_content_nodes(page.nodes, main_text)
    return train(Forest(examples), np.array(is_content, bool))


def fit_from_markup(
    pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> ContentModel:
    """Train the content model on a sample of pages, using their article markup instead of manual labels."""
    labelled_pages = label_by_markup(
        sample_training_pages(pages.select("html"), max_pages)
    )
    return fit_content_model(materialize(labelled_pages, "labelled-pages"), max_pages)


def _label_content_nodes(nodes: list[Node], main_text: str) -> list[bool]:
    """Return a mask of the text nodes whose block matches a line of ``main_text``."""
    nodes_by_block: dict[int, list[Node]] = {}
    for node in nodes:
        if node.text:
            nodes_by_block.setdefault(node.block, []).append(node)
    lines = {" ".join(line.split()) for line in main_text.split("\n")}
    matched_blocks = {
        block
        for block, text_nodes in nodes_by_block.items()
        if join_blocks(text_nodes) in lines
    }
    return [bool(node.text) and node.block in matched_blocks for node in nodes]
