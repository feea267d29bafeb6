"""Tests for main-text extraction from HTML. All pages defined here are synthetic test data."""

import html
import re
import time
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest

from tallywright.llm import extraction, layouts, queries
from tallywright.llm.boosting import BoostedTrees
from tallywright.llm.dom import DomForest
from tallywright.llm.page_names import THREAD
from tests.builders import make_df, column_values_sorted_by, values
from tests.llm.corpora import with_conflicting_columns
from tests.llm.site_layouts import SITE_TEMPLATES, render_page

STORY = "The river rose in the night, and by morning the lower road was gone. Crews worked until dark to shore it up."
MENU = "".join(
    f'<li><a href="/{name}">{name}</a></li>'
    for name in ("Home", "World news", "Sport", "About us")
)
COMMENT = (
    "I have lived by that river for forty years, and I never saw anything like it. " * 4
)


@pytest.fixture(scope="module")
def model(spark):
    return extraction.fit_extractor(make_df(spark, "html string", [(None,), ("",)]))


def extract_text_blocks(page):
    return [text for text in DomForest([page]).texts if text]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a<b>b</b>c<br>d\n\t e<p>f", ["abc d e", "f"]),
        (
            "<p>&lt;b&gt; &amp;amp; &#x1F600;&#65;&nbsp;&copy x &bogus;",
            ["<b> &amp; 😀A © x &bogus;"],
        ),
        (
            '<script>var t="</p>";</script>a<style>p{}</style><!-- <p>no --><title>t</title>b',
            ["ab"],
        ),
        ('<P title="a > b">x</P></div></b>y < z', ["x", "y < z"]),
        ("<b><p>a</b>b</p>c", ["ab", "c"]),
        ("a<script src='x'/>b<!-->c<SCRIPT>never closed", ["abc"]),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><p>cut <a href=",
            ["a", "b", "c", "cut"],
        ),
        ("&#" + "9" * 5000 + "; &#" + "0" * 5000 + "65;", ["\ufffd A"]),
    ],
    ids=range(8),
)
def test_parses_malformed_html_into_text_blocks(page, expected):
    assert extract_text_blocks(page) == expected


@pytest.mark.parametrize(
    "piece",
    ["<div>", "</div>", "<b>x", '<a b="', "<!--", "<script ", "<", "<p id=a ", "&#1"],
)
def test_pathological_html_is_processed_in_linear_time(model, piece):
    start_time = time.process_time()
    extraction.extract_page_texts([piece * 50_000], model)
    assert time.process_time() - start_time < 15


def test_decode_finds_optimal_labels_without_orphan_nodes():
    rng = np.random.default_rng(0)
    for _ in range(40):
        parents, log_odds = np.array(
            [0, *(rng.integers(node) for node in range(1, 8))]
        ), rng.normal(size=8)
        valid_masks = [
            mask
            for mask in map(np.array, product([False, True], repeat=8))
            if mask[parents[mask]].all()
        ]
        assert (
            extraction.decode(parents, log_odds)
            == max(valid_masks, key=lambda mask: log_odds[mask].sum())
        ).all()


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1><nav><ul>{MENU}</ul></nav></header><main><article>@</article>"
        f"<section id=comments><article><p>{COMMENT}</p></article></section></main><footer>&copy; Site</footer>",
        f'<div class="cookie-notice"><p>{COMMENT}</p><button>OK</button></div><div id="topNav"><ul>{MENU}</ul></div>'
        f'<div class="wrap has-sidebar"><div class="post-body">@</div><div class="sidebar"><p>{COMMENT}</div></div>',
        f'<article>@<div class="ad-slot">Buy boots now.</div><aside><p>{COMMENT}</p></aside><p hidden>Old text.</p>'
        f"<form><label>Mail</label><p>Join our list.</p></form><div class='comment'>{COMMENT}</div></article>",
        f"<form><div class=menu><ul>{MENU}</ul></div><div id=content>@</div><div class=footer>Imprint</div></form>",
        f"<div><ul>{MENU}</ul></div><div>@</div><div><a>Terms</a> | <a>Privacy</a> | <a>Imprint</a></div>",
        "<div>We use cookies to count visitors.</div><article>@</article><div>All rights reserved.</div>",
        "@",
        f"<div class=topnav><ul>{MENU}</ul></div><div class=articlebody>@<div class=adbox>Buy boots now.</div></div>"
        f"<div class=commentlist><p>{COMMENT}</div><div id=sitefooter>{COMMENT}</div>",
        f"<article>@<div aria-label=Advertisement>{COMMENT}</div><div data-ad-slot=7>{COMMENT}</div></article>",
        f"<nav><ul>{MENU}</ul></nav><main>@<section><h2>2 Comments</h2><p>{COMMENT}<p>{COMMENT}</section></main>",
        f"<article>@</article><section>{f'<article><h3><a>Dry again</a></h3><p>{STORY}</article>' * 3}</section>",
        f"<div class=content-sidebar-wrap><article>@</article><aside>{MENU}</aside></div><footer>{MENU}</footer>",
    ],
    ids="elements names intruders framed unmarked notices bare compounds labels captions teasers wrapper".split(),
)
def test_extracts_only_article_across_markup_styles(model, page):
    article = f"<h1>Flood</h1><p>{STORY * 3}</p><p>No.</p><ul><li>Sand<li>Rope</ul><p>See <a>the map</a>. {STORY}</p>"
    expected = f"Flood {STORY * 3} No. Sand Rope See the map. {STORY}"
    assert extraction.extract_page_texts([page.replace("@", article)], model) == [
        expected
    ]


@pytest.mark.parametrize(
    "article",
    [
        "<article><header><h1>Flood</h1><p>Monday</p></header>@</article>",
        "<div class=post><div class=entry-header><h1>Flood</h1></div><div class=entry-content>@</div></div>",
    ],
)
def test_keeps_article_headline_and_drops_site_header(model, article):
    page = f"<header><h1>Site</h1><ul>{MENU}</ul></header>" + article.replace(
        "@", f"<p>{STORY}</p>" * 3
    )
    assert extraction.extract_page_texts([page], model) == [
        f"Flood {STORY} {STORY} {STORY}"
    ]


@pytest.mark.parametrize(
    "caption", ["Advertisement", "3 comments", "<a>3 comments</a>"]
)
def test_keeps_body_text_after_boilerplate_caption(model, caption):
    page = f"<nav>{MENU}</nav><article><h1>Flood</h1><div><p>{caption}<p>{STORY}<p>{STORY}</div></article>"
    assert extraction.extract_page_texts([page], model)[0].endswith(f"{STORY} {STORY}")


FIRST_PARAGRAPH = "The council met on Tuesday to settle the budget, and the vote was closer than anyone had thought it would be."
SECOND_PARAGRAPH = "Most of the money goes to roads and schools, while the library will have to wait another year for its roof."
THIRD_PARAGRAPH = "The mayor said afterwards that nobody had got all they wanted, which was surely a sign of a fair result."
P1, P2, P3 = (
    f"<p>{text}</p>" for text in (FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH)
)
FULL_ARTICLE = f"<article><h1>Budget</h1>{P1}{P2}{P3}"
MISLEADING_PAGES = {
    "nested comments": f"{FULL_ARTICLE}<section>{f'<article><p>{COMMENT}</article>' * 2}</section>",
    "comments in sections": f"{FULL_ARTICLE}{f'<section><article>{STORY}</article></section>' * 2}",
    "state": f'<aside><p>{COMMENT}</aside><article class="post comments-open"><h2>Budget</h2>{P1}{P2}{P3}',
    "topic": f'<article><h1>Budget</h1>{P1}<section id="binary-search">{P2}{P3}</section>',
    "paywall": f'<article><h1>Budget</h1>{P1}<p class="paywall">{SECOND_PARAGRAPH}</p><p class="paywall">{THIRD_PARAGRAPH}</p>',
    "inline": f"<article><h1>Budget</h1>{P1}{P2.replace('the money', '<span class=share-price>the money</span>')}{P3}",
    "advert label": f"<article><h1>Budget</h1>{P1}<div>Advertisement</div>{P2}{P3}",
}


@pytest.mark.parametrize("article", MISLEADING_PAGES.values(), ids=MISLEADING_PAGES)
def test_misleading_attributes_and_unmarked_boilerplate_do_not_affect_extraction(
    model, article
):
    page = f"<nav><ul>{MENU}</ul></nav>{article}</article><footer>Town Crier, since 1911</footer>"
    assert extraction.extract_page_texts([page], model) == [
        f"Budget {FIRST_PARAGRAPH} {SECOND_PARAGRAPH} {THIRD_PARAGRAPH}"
    ]


def test_token_weight_depends_on_position_in_class_name(model):
    thread_scores = model.names.roles(
        ["commentList", "user_comments", "comments-open", "has-comments", "zebra"]
    )[THREAD]
    assert (thread_scores > 0.5).tolist() == [True, True, False, False, False]


def test_batched_extraction_matches_per_page_tree_traversal(spark, model, monkeypatch):
    def reference_log_odds(trees, examples):
        def get_leaf_value(example, features, thresholds, leaves):
            node = 1
            while node < len(leaves):
                node = 2 * node + (float(example[features[node]]) > thresholds[node])
            return leaves[node - len(leaves)]

        tree_params = list(
            zip(trees.features, trees.thresholds, trees.leaves, strict=True)
        )
        return np.array(
            [
                trees.base + sum(get_leaf_value(example, *tree) for tree in tree_params)
                for example in examples
            ]
        )

    pages = layouts.generate_labelled_layouts(40, seed=7)
    extracted_df = extraction.extract_main_text(
        make_df(spark, "page long, html string", enumerate(pages)), model
    )
    batched_texts = column_values_sorted_by(extracted_df, "page", "text")
    monkeypatch.setattr(BoostedTrees, "log_odds", reference_log_odds)
    assert batched_texts == [
        extraction.extract_page_texts([page], model)[0] for page in pages
    ]


def test_dom_forest_aggregations_match_naive_traversal():
    forest = DomForest(layouts.generate_labelled_layouts(5, seed=3))
    nodes = range(len(forest.parents))
    weights = np.random.default_rng(0).integers(0, 9, len(forest.parents))

    def path_to_root(node):
        return (
            [node]
            if forest.is_root[node]
            else [node, *path_to_root(forest.parents[node])]
        )

    def get_siblings(node):
        return [
            other
            for other in nodes
            if path_to_root(other)[1:2] == path_to_root(node)[1:2]
            and not forest.is_root[node]
        ]

    assert forest.path_sums(weights).tolist() == [
        weights[path_to_root(node)].sum() for node in nodes
    ]
    assert forest.subtree_sums(weights).tolist() == [
        sum(weights[n] for n in nodes if subtree_root in path_to_root(n))
        for subtree_root in nodes
    ]
    expected_nearest = [
        next(
            (ancestor for ancestor in path_to_root(node) if weights[ancestor] > 6),
            path_to_root(node)[-1],
        )
        for node in nodes
    ]
    assert forest.nearest(weights > 6).tolist() == expected_nearest
    for node, preceding_sum, following_sum in zip(
        nodes, *forest.sibling_sums(weights), strict=True
    ):
        assert preceding_sum == sum(
            weights[sibling] for sibling in get_siblings(node) if sibling < node
        )
        assert following_sum == sum(
            weights[sibling] for sibling in get_siblings(node) if sibling > node
        )


def test_10mb_page_is_not_truncated(model):
    n_paragraphs = 10_000_000 // len(P1)
    (text,) = extraction.extract_page_texts(
        [f"<nav>{MENU}</nav><article>{P1 * n_paragraphs}</article><footer>Imprint"],
        model,
    )
    assert text == " ".join([FIRST_PARAGRAPH] * n_paragraphs)


def test_accuracy_on_unseen_layouts(model):
    pages = layouts.generate_labelled_layouts(300, seed=99)
    extracted_text = "".join(extraction.extract_page_texts(pages, model))
    expected_count = re.sub("<.*?>", "", "".join(pages)).count(layouts.MAIN_LETTER)
    actual_count = extracted_text.count(layouts.MAIN_LETTER)
    assert (
        actual_count > 0.99 * expected_count
        and extracted_text.count(layouts.OTHER_LETTER) < 0.01 * actual_count
    )


def test_accuracy_on_handwritten_site_templates(model):
    rng = Random(0)
    pages, expected_texts = zip(
        *(render_page(site, rng) for site in SITE_TEMPLATES for _ in range(50)),
        strict=True,
    )
    pairs = list(
        zip(extraction.extract_page_texts(pages, model), expected_texts, strict=True)
    )
    n_missing_words = sum(
        (Counter(expected.split()) - Counter(actual.split())).total()
        for actual, expected in pairs
    )
    assert np.mean([actual == expected for actual, expected in pairs]) > 0.95
    assert n_missing_words < 0.005 * len(" ".join(expected_texts).split())


def test_handles_edge_case_rows_and_preserves_other_columns(spark, model):
    long_page = "<article>" + f"<p>{STORY}" * 5000
    pages = [
        None,
        "",
        "<nav><a>Home</a></nav>",
        "<article>é😀</article>",
        "<article>é😀</article>",
        long_page,
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, "html string", [(page,) for page in pages]), "text", "n_chars"
    )
    extracted_df = extraction.extract_main_text(pages_df, model)
    assert values(extracted_df, "n_chars") == values(extracted_df, "length(text)")
    assert values(extracted_df, "n_chars") == [
        0,
        0,
        0,
        2,
        2,
        5000 * (len(STORY) + 1) - 1,
    ]
    assert (
        "a.b c" in extracted_df.columns
        and extraction.extract_main_text(pages_df.limit(0), model).collect() == []
    )


def test_extracts_complete_articles_from_sample_data(spark, sample_dir):
    pages_df = queries.read_table(spark, sample_dir, "pages")
    rows = queries.page_main_text(spark, sample_dir).join(pages_df, "page_id").collect()
    assert len(rows) == pages_df.count()
    for row in rows:
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        assert row.text.split() == html.unescape(re.sub("<.*?>", " ", article)).split()
