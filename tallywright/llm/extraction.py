"""Main text extraction from web pages, using gradient-boosted trees over block-level DOM nodes.

1. Learned token weights map a node's classes, ids and leading words to scores for roles such as advert or thread.
2. A first-stage model combines those scores with the node's density, tags, siblings and context to predict whether it
   contains main text *given that its parent does*. No class or id determines the outcome on its own.
3. A second-stage (stacked) model aggregates those predictions along the node's ancestor path and across its page, and
   outputs the node's log odds.
4. Decoding finds the most probable labelling in which no node is kept without its parent, so a long paragraph inside a
   comment thread is dropped with the thread.

No manual labelling is required. All three models are trained on synthetic layouts, and the tree models also use crawled
pages that can be labelled unambiguously from their tags alone.
"""

from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
from pyspark.sql import DataFrame

from tallywright.llm import dom
from tallywright.llm.arrays import list_parent_indices, reduce_lists, sum_lists
from tallywright.llm.batches import Columns, add_text_features
from tallywright.llm.boosting import BoostedTrees, fit_trees
from tallywright.llm.layouts import (
    MAIN_LETTER,
    generate_labelled_layouts,
    generate_labelled_names,
)
from tallywright.llm.page_features import NodeFeatures
from tallywright.llm.page_names import NameModel, fit_name_model
from tallywright.llm.training import take_bounded_sample

NUM_TRAINING_NAMES = 6000
# Every Nth training page is held out from the first stage, so the second stage trains on out-of-sample predictions.
HOLDOUT_INTERVAL = 5
# Fraction of nodes sampled to grow each tree, weighted towards those that are still misclassified.
TREE_SUBSAMPLE_RATE = 0.08


@dataclass(frozen=True)
class Extractor:
    names: NameModel
    given_parent: BoostedTrees
    overall: BoostedTrees


def fit_extractor(
    pages: DataFrame,
    sample_pages: int = 150,
    sample_page_bytes: int = 100_000,
    generated_pages: int = 5000,
) -> Extractor:
    """Fit on synthetic layouts plus up to ``sample_pages`` ``html`` pages of at most ``sample_page_bytes`` each."""
    candidates = pages.selectExpr("string(html) AS html").filter(
        f"octet_length(html) <= {sample_page_bytes}"
    )
    return _train(
        sorted(
            row.html for row in take_bounded_sample(candidates, sample_pages).collect()
        ),
        generated_pages,
    )


def extract_main_text(pages: DataFrame, model: Extractor) -> DataFrame:
    """Add ``text``, the main text extracted from the full ``html``, and ``n_chars``, its length in code points.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with a
    space in document order. Null or empty pages, and pages without main text, produce an empty string. Rows are
    processed independently, so duplicates are preserved and empty input produces an empty result. Existing ``text`` and
    ``n_chars`` columns are replaced; other columns pass through. Time and memory are linear in page length: 10 MB of
    paragraphs takes a few seconds and about 60 MB in a task.
    """

    def extract_batch(documents: list[str]) -> Columns:
        texts = extract_page_texts(documents, model)
        return texts, list(map(len, texts))

    return add_text_features(pages, "html", "text string, n_chars long", extract_batch)


def extract_page_texts(pages: list[str], model: Extractor) -> list[str]:
    nodes = NodeFeatures(forest := dom.DomForest(pages), model.names)
    log_odds = np.zeros(len(forest.parents))
    log_odds[nodes.undecided] = model.overall.log_odds(
        _build_stacking_features(nodes, nodes.features(), model.given_parent)
    )
    log_odds = log_odds[forest.nearest(nodes.undecided)] * (nodes.chars > 0)
    selected = (decode(forest.parents, log_odds) & (forest.chars > 0)).tolist()
    return [
        " ".join(compress(forest.texts[start:end], selected[start:end]))
        for start, end in pairwise(forest.bounds)
    ]


def decode(parents: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    """Return the node mask that maximizes total log odds, subject to every selected node's parent being selected.

    Parents must precede their children, and a root is its own parent. Ties are broken by excluding the subtree.
    """
    parents = parents.tolist()
    gains = log_odds.tolist()
    for node in reversed(range(len(gains))):
        if gains[node] > 0 and parents[node] != node:
            gains[parents[node]] += gains[node]
    selected = [gain > 0 for gain in gains]
    for node, parent in enumerate(parents):
        selected[node] &= selected[parent]
    return np.array(selected)


def _train(crawled_pages: list[str], generated_pages: int) -> Extractor:
    name_model = fit_name_model(generate_labelled_names(NUM_TRAINING_NAMES))
    nodes = NodeFeatures(
        forest := dom.DomForest(
            [*generate_labelled_layouts(generated_pages), *crawled_pages]
        ),
        name_model,
    )
    page_ids = list_parent_indices(forest.bounds)
    is_article_text, is_plain_article = _find_plain_articles(forest)
    is_main = np.where(
        page_ids < generated_pages,
        [MAIN_LETTER in text for text in forest.texts],
        is_article_text,
    )
    contains_main = forest.subtree_sums(is_main) > 0
    is_labelled = (page_ids < generated_pages) | is_plain_article[page_ids]

    features = nodes.features()
    labels = contains_main[nodes.undecided]
    train_mask = (
        is_labelled
        & (page_ids % HOLDOUT_INTERVAL > 0)
        & (contains_main[forest.parents] | forest.is_root)
    )[nodes.undecided]
    first_stage = fit_trees(
        features[train_mask],
        labels[train_mask],
        trees=150,
        depth=6,
        rate=0.2,
        row_share=TREE_SUBSAMPLE_RATE,
    )
    holdout_mask = (is_labelled & (page_ids % HOLDOUT_INTERVAL == 0))[nodes.undecided]
    stacking_features = _build_stacking_features(nodes, features, first_stage)
    return Extractor(
        name_model,
        first_stage,
        fit_trees(
            stacking_features[holdout_mask],
            labels[holdout_mask],
            trees=25,
            depth=3,
            rate=0.3,
        ),
    )


def _find_plain_articles(forest: dom.DomForest) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of text nodes inside an ``<article>`` and a mask of pages that are plain articles.

    Such a page has exactly one ``<article>``, which has a headline and contains only prose without classes or ids.
    """
    in_article = forest.inherited & dom.ARTICLE_TAG > 0
    is_prose = forest.having(
        dom.TEXT | dom.PROSE_TAG | dom.HEADLINE_TAG | dom.HEADING_TAG
    )
    is_ambiguous = in_article & (~is_prose | np.fromiter(map(bool, forest.names), bool))
    has_headline = (
        sum_lists(in_article & forest.having(dom.HEADLINE_TAG), forest.bounds) > 0
    )
    has_one_article = sum_lists(forest.having(dom.ARTICLE_TAG), forest.bounds) == 1
    return in_article & (forest.chars > 0), has_one_article & has_headline & (
        sum_lists(is_ambiguous, forest.bounds) == 0
    )


def _build_stacking_features(
    nodes: NodeFeatures, features: np.ndarray, first_stage: BoostedTrees
) -> np.ndarray:
    """Build second-stage features for each undecided node.

    These are its first-stage log odds, the negative log-likelihood (NLL) of its path from the root, that NLL relative
    to the page minimum, and the expected amount of main text in its subtree relative to its size and to the page total.
    """
    forest = nodes.forest
    log_odds = np.full(len(nodes.chars), np.inf)
    log_odds[nodes.undecided] = first_stage.log_odds(features)
    path_nll = (
        forest.path_sums((1000 * np.logaddexp(0, -log_odds)).astype(np.int64)) / 1000
    )
    min_nll = reduce_lists(
        np.minimum, np.where(forest.chars > 0, path_nll, np.inf), forest.bounds
    )[list_parent_indices(forest.bounds)]
    expected_chars = forest.subtree_sums(
        (forest.chars * np.exp(-path_nll)).round().astype(np.int64)
    )
    columns = [
        log_odds,
        path_nll,
        path_nll - min_nll,
        expected_chars / nodes.size,
        expected_chars / np.maximum(expected_chars[nodes.roots], 1),
    ]
    return np.column_stack([column[nodes.undecided] for column in columns])
