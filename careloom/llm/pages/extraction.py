"""Extract the main content of web pages using boosted trees over DOM nodes.

The model scores each node on whether it contains article text. Decoding then selects the most
likely set of nodes that includes every selected node's parent, so a paragraph cannot be kept inside
a rejected sidebar, and high-confidence paragraphs can outweigh a low score on their container. The
model is fitted on a bounded sample and broadcast, so the pages are not shuffled.
"""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careloom.llm.frames import sample_by_hash, text_or_empty, with_struct_fields
from careloom.llm.pages.boosting import BoostedTrees
from careloom.llm.pages.dom import parse_html
from careloom.llm.pages.features import DomForest, extract_features
from careloom.llm.pages.layouts import PageGenerator
from careloom.llm.workers import make_arrow_udf

SAMPLE_PAGES, SAMPLE_PAGE_BYTES = 200, 500_000
NUM_SYNTHETIC_PAGES = 600
BLOCK_SEPARATOR = "\n\n"


def fit_extractor(
    pages_df: DataFrame,
    *,
    html_col: str = "html",
    truth_col: str | None = None,
    sample_pages: int = SAMPLE_PAGES,
    sample_page_bytes: int = SAMPLE_PAGE_BYTES,
) -> BoostedTrees:
    """Fit the model on up to ``sample_pages`` pages of at most ``sample_page_bytes`` bytes each.

    Labels come from the ground-truth text in ``truth_col`` where available. Otherwise they are
    derived from the markup if the page has exactly one article; all other pages are skipped. The
    training set is augmented with synthetic pages in varied layouts, generated from the sample's
    vocabulary, so even an empty sample produces a model.
    """
    truth = F.col(truth_col) if truth_col else F.lit(None).cast("string")
    input_df = pages_df.select(
        F.make_valid_utf8(text_or_empty(html_col)).alias("html"), truth.alias("truth")
    )
    sample = sample_by_hash(input_df, sample_pages, "html")
    sample = sample.where(F.octet_length("html") <= sample_page_bytes).collect()
    examples = [(parse_html(html), truth) for html, truth in dict.fromkeys(sample)]

    words = [
        word for nodes, _ in examples for node in nodes for word in node.text.split()
    ]
    for seed in range(NUM_SYNTHETIC_PAGES):
        page = PageGenerator(
            [*words, *map(str, range(1000))] if len(words) < 1000 else words, seed
        )
        examples.append(
            (parse_html(page.html), BLOCK_SEPARATOR.join(page.article_blocks))
        )

    forest = DomForest([nodes for nodes, _ in examples])
    features = extract_features(forest)
    labels, is_labeled = _build_labels(
        forest, features, [truth for _, truth in examples]
    )
    return BoostedTrees.fit(
        _to_feature_matrix(features)[:, is_labeled], labels[is_labeled]
    )


def extract_main_text(
    pages_df: DataFrame, model: BoostedTrees | None = None, *, html_col: str = "html"
) -> DataFrame:
    """Add ``text`` (the page's main content) and ``n_chars`` (its length in code points).

    The text excludes menus, headers, footers, sidebars, notices, ads, forms, scripts, styles,
    hidden elements and user comments. Character references are decoded, whitespace within a block
    is collapsed, and blocks are joined with a blank line in document order. Null pages and pages
    without main content produce an empty string.

    Args:
        model: A model from :func:`fit_extractor`. Defaults to fitting one on ``pages_df``.
    """
    spark = pages_df.sparkSession
    broadcast_model = spark.sparkContext.broadcast(
        model or fit_extractor(pages_df, html_col=html_col)
    )

    def extract_batch(html_batch: pa.Array) -> dict:
        texts = pa.array(
            extract_main_text_batch(html_batch.to_pylist(), broadcast_model.value),
            pa.string(),
        )
        return {"text": texts, "n_chars": pc.utf8_length(texts).cast(pa.int64())}

    extract_udf = make_arrow_udf(spark, extract_batch, "text string, n_chars long")
    return with_struct_fields(
        pages_df, extract_udf(F.make_valid_utf8(text_or_empty(html_col)))
    )


def extract_main_text_batch(
    html_batch: Iterable[str], model: BoostedTrees
) -> list[str]:
    """Return the main text of each page in a batch."""
    forest = DomForest([parse_html(html) for html in html_batch])
    is_selected = decode(
        forest, model.log_odds(_to_feature_matrix(extract_features(forest)))
    )
    block_indices = np.flatnonzero(is_selected & forest.is_text)
    blocks_by_page = np.split(
        block_indices, np.searchsorted(block_indices, forest.page_starts[1:-1])
    )
    return [
        BLOCK_SEPARATOR.join(forest.nodes[idx].text for idx in page)
        for page in blocks_by_page
    ]


def decode(forest: DomForest, log_odds: np.ndarray) -> np.ndarray:
    """Return the node mask that maximizes total log-odds and includes each selected node's parent."""
    subtree_scores = log_odds.copy()
    for level in reversed(forest.generations):
        np.add.at(
            subtree_scores, forest.parent[level], subtree_scores[level].clip(min=0)
        )
    return forest.above(subtree_scores <= 0) == 0


def _build_labels(
    forest: DomForest,
    features: dict[str, np.ndarray],
    ground_truths: Sequence[str | None],
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-node labels (whether the node contains main text) and a mask of labeled nodes."""
    is_main_text = (
        forest.is_text & (features["in_article"] > 0) & ~features["in_furniture"]
    )
    is_labeled = features["page_articles"] == 1
    for start, end, truth in zip(
        forest.page_starts, forest.page_starts[1:], ground_truths
    ):
        if truth is not None:
            truth_blocks = set(truth.split(BLOCK_SEPARATOR)) - {""}
            is_main_text[start:end] = [
                node.text in truth_blocks for node in forest.nodes[start:end]
            ]
            is_labeled[start:end] = True
    return forest.below(is_main_text) > 0, is_labeled


def _to_feature_matrix(features: dict[str, np.ndarray]) -> np.ndarray:
    return np.array(list(features.values()), np.float32)
