"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A classifier scores each block's log odds of being content from its features and the page markup.
The score sets the capacity of the block's arc from the content terminal or to the boilerplate
terminal. Smoothness edges penalise different labels for adjacent blocks and DOM siblings, so a
short line inside an article is kept and a long line inside a menu is dropped. A maximum flow gives
the minimum-cost labelling of the whole page.

The feature weights need no manual labels. They are trained on pages whose markup identifies the
article and the surrounding boilerplate, and carry over to pages without such markup.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, xxhash64

from shelfledger.llm.batches import text_or_empty, with_arrow_columns
from shelfledger.llm.flows import FlowNetwork
from shelfledger.llm.page_blocks import Block, Page
from shelfledger.llm.page_layout import HEADINGS, Layout

SENTENCE_ENDS = '.!?…。"”»'

# The feature score is clipped to this limit before the markup log odds below are added.
FEATURE_SCORE_LIMIT = 5.0
IN_FRAME = -15.0
IN_ARTICLE = 7.0
IN_MAIN = 3.0
OUTSIDE = -7.0

# Penalties for assigning different labels to adjacent blocks (decreasing with DOM distance)
# and to consecutive siblings of the same kind.
NEIGHBOUR_TIE, SIBLING_TIE = 3.0, 0.5
CAPACITY_SCALE = 100


class BlockFeatures(NamedTuple):
    """A block's discretised classifier features, or the weight of each feature."""

    constant: float
    doublings_of_length: float
    quarters_in_links: float
    ends_sentence: float
    is_paragraph: float
    is_heading: float
    in_densest_container: float


# Default weights. Training regularises towards them with this strength per example.
PRIOR_WEIGHTS = BlockFeatures(-5.0, 0.3, -1.25, 0.5, 0.5, 1.0, 5.0)
PRIOR_STRENGTH = 0.05


def _extract_block_features(block: Block, is_central: bool) -> tuple[int, ...]:
    """Return the block's feature values in `BlockFeatures` field order."""
    return (
        1,
        min(len(block.text).bit_length(), 10),
        round(4 * block.link_share),
        int(block.text[-1] in SENTENCE_ENDS),
        int(block.element.tag == "p"),
        int(block.element.tag in HEADINGS),
        int(is_central),
    )


def _markup_log_odds(block: Block, layout: Layout, is_headline: bool) -> float:
    if block.element in layout.in_frame:
        return IN_FRAME
    if block.element in layout.in_article:
        log_odds = IN_ARTICLE if layout.article.tag == "article" else IN_MAIN
        return log_odds * (1 - block.link_share)
    return OUTSIDE if layout.article and not is_headline else 0.0


def evidence(page: Page) -> list[tuple[tuple[int, ...], float]]:
    """Return each block's features and markup log odds (0 if the markup gives no signal)."""
    layout = Layout(page)
    return [
        (
            _extract_block_features(block, i in layout.densest or i == layout.headline),
            _markup_log_odds(block, layout, i == layout.headline),
        )
        for i, block in enumerate(page.blocks)
    ]


def build_smoothness_edges(blocks: Sequence[Block]) -> list[tuple[int, int, float]]:
    """Return edges as (block index, later block index, penalty for different labels)."""
    penalties = [NEIGHBOUR_TIE / (1 + block.distance) for block in blocks[1:]]
    edges = [(i, i + 1, penalty) for i, penalty in enumerate(penalties)]
    siblings: dict[tuple, list[int]] = {}
    for i, block in enumerate(blocks):
        siblings.setdefault(block.element.kind, []).append(i)
    return edges + [
        (*pair, SIBLING_TIE) for group in siblings.values() for pair in pairwise(group)
    ]


def select_blocks_by_min_cut(
    log_odds: Sequence[float], edges: Sequence[tuple[int, int, float]]
) -> list[int]:
    """Return block indices on the content side of the minimum cut. Ties count as boilerplate."""
    content = len(log_odds)
    boilerplate = len(log_odds) + 1
    network = FlowNetwork(len(log_odds) + 2)
    for block, score in enumerate(log_odds):
        endpoints = (content, block) if score > 0 else (block, boilerplate)
        network.add_arc(*endpoints, round(abs(score) * CAPACITY_SCALE))
    for tail, head, penalty in edges:
        capacity = round(penalty * CAPACITY_SCALE)
        network.add_arc(tail, head, capacity, back=capacity)
    return sorted(network.minimum_cut(content, boilerplate) - {content})


def extract_page_text(html: str, weights: BlockFeatures = PRIOR_WEIGHTS) -> str:
    """Return the text of a page's content blocks in document order, one block per line."""
    page = Page(html)
    if not page.blocks:
        return ""
    features, markup_log_odds = zip(*evidence(page))
    log_odds = (
        np.dot(features, weights).clip(-FEATURE_SCORE_LIMIT, FEATURE_SCORE_LIMIT)
        + markup_log_odds
    )
    content_indices = select_blocks_by_min_cut(
        log_odds.tolist(), build_smoothness_edges(page.blocks)
    )
    return "\n".join(page.blocks[i].text for i in content_indices)


def _extract_labelled_features(html: str) -> list[tuple[int, ...]]:
    """Return (*features, label) for each block with a markup signal. Label 1 means content."""
    return [
        (*features, int(log_odds > 0))
        for features, log_odds in evidence(Page(html))
        if log_odds
    ]


def fit_feature_weights(
    pages: DataFrame, max_pages: int = 2_000, html: str = "html"
) -> BlockFeatures:
    """Fit the classifier on markup-labelled blocks from up to `max_pages` pages, sampled by hash.

    Only one count for each of the few thousand possible feature vectors is collected to the driver.
    Returns the prior weights if there are no labelled blocks.
    """
    hashed_df = pages.select(text_or_empty(html).alias("html")).withColumn(
        "lot", xxhash64("html")
    )
    sample_hashes_df = (
        hashed_df.select("lot").distinct().orderBy("lot").limit(max_pages)
    )
    sample_df = hashed_df.filter(
        col("lot") <= lit(sample_hashes_df.agg(F.max("lot")).first()[0])
    ).distinct()
    examples_df = with_arrow_columns(
        sample_df,
        lambda batch: {
            "shapes": [
                _extract_labelled_features(page_html) for page_html in batch.to_pylist()
            ]
        },
        "shapes array<array<int>>",
        col("html"),
    ).select(explode("shapes").alias("shape"))
    example_counts = sorted(examples_df.groupBy("shape").count().collect())
    if not example_counts:
        return PRIOR_WEIGHTS
    examples, counts = (np.array(column, float) for column in zip(*example_counts))
    features = examples[:, :-1]
    labels = examples[:, -1]
    sample_weights = counts / counts.sum()
    # A fixed Hessian bound (Böhning, 1992) ensures each logistic regression step reduces the loss.
    hessian_bound = (
        features.T * sample_weights @ features / 4
        + PRIOR_STRENGTH * np.eye(len(PRIOR_WEIGHTS))
    )
    weights = np.array(PRIOR_WEIGHTS)
    for _ in range(200):
        errors = 1 / (1 + np.exp(-features @ weights)) - labels
        gradient = features.T @ (sample_weights * errors) + PRIOR_STRENGTH * (
            weights - PRIOR_WEIGHTS
        )
        weights -= np.linalg.solve(hessian_bound, gradient)
    return BlockFeatures(*weights.tolist())


def extract_main_text(
    pages: DataFrame, weights: BlockFeatures = PRIOR_WEIGHTS, html: str = "html"
) -> DataFrame:
    """Add each page's main content as `text` and its length as `n_chars`.

    Character references are decoded, whitespace within a block is collapsed to a single space, and
    blocks are joined with line feeds. Null, empty and boilerplate-only pages yield an empty string.
    Truncated pages yield the available content.
    """

    def extract_batch(batch: pa.Array) -> dict:
        texts = [
            extract_page_text(page_html, weights) for page_html in batch.to_pylist()
        ]
        return {"text": texts, "n_chars": [len(text) for text in texts]}

    return with_arrow_columns(
        pages, extract_batch, "text string, n_chars long", text_or_empty(html)
    )
