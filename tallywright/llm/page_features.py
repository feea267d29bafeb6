"""Per-node features for the extractor's tree model. Sums use integers, so a page's features are batch-independent."""

from collections.abc import Callable, Iterable, Sequence

import numpy as np

from tallywright.llm import dom, page_names
from tallywright.llm.arrays import lengths_to_offsets, list_parent_indices, reduce_lists
from tallywright.llm.page_names import NameModel, get_text_prefix_name

# Probabilities are stored as integer percentages.
CERTAIN_SCORE = 100
LIKELY_SCORE = 70
SENTENCE_CHARS = 60


class NodeFeatures:
    """DOM forest features. A node is ``suspect`` if its tag or a name suggests boilerplate; the model may disagree."""

    def __init__(self, forest: dom.DomForest, name_model: NameModel):
        self.forest = forest
        self.roots = forest.bounds[list_parent_indices(forest.bounds)]
        self.chars = forest.subtree_sums(forest.chars)
        self.size = np.maximum(self.chars, 1)
        self.unlinked = forest.chars - forest.link_chars
        self.named = _predict_role_probabilities(name_model, forest.names, str.split)
        self.captioned = _predict_role_probabilities(
            name_model,
            [text and get_text_prefix_name(text) for text in forest.texts],
            str.splitlines,
        )
        self.suspect = forest.having(dom.HEADER_TAG | dom.FURNITURE_TAG | dom.FORM_TAG)
        self.suspect |= self.named[page_names.ARTICLE + 1 :].sum(axis=0) >= LIKELY_SCORE
        # A node that contains all of its parent's text inherits its parent's classification.
        self.undecided = (self.chars > 0) & (
            forest.is_root | (self.chars < self.chars[forest.parents])
        )
        self._screens, self._leaders = forest.nearest(self.suspect), forest.nearest(
            self.undecided | (self.chars == 0)
        )

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per ``undecided`` node."""
        columns = (
            *self._densities(),
            *self._names(),
            *self._tags(),
            *self._siblings(),
            *self._surroundings(),
        )
        return np.column_stack(columns)

    def _column(self, values: np.ndarray) -> np.ndarray:
        return values[self.undecided].astype(np.float32)

    def _over_chain(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum over each undecided node and the descendants that contain all of its text."""
        max_values = np.zeros(len(values), np.int64)
        np.maximum.at(max_values, self._leaders, values.astype(np.int64))
        return max_values

    def _in_sight(self, values: np.ndarray) -> np.ndarray:
        """Return subtree sums that exclude the subtrees of ``suspect`` descendants."""
        suspect_sums = (
            np.bincount(self._screens, values, len(values)).astype(np.int64)
            * self.suspect
        )
        return self.forest.subtree_sums(values - suspect_sums) + suspect_sums

    def _densities(self) -> Iterable[np.ndarray]:
        forest, parents = self.forest, self.forest.parents
        n_runs = forest.subtree_sums(forest.chars > 0)
        link_density = forest.subtree_sums(forest.link_chars) / self.size
        n_punctuation = forest.subtree_sums(
            [text.count(".") + text.count(",") for text in forest.texts]
        )
        link_run_ratio = forest.subtree_sums(
            2 * forest.link_chars > forest.chars
        ) / np.maximum(n_runs, 1)
        short_run_ratio = forest.subtree_sums(
            (forest.chars > 0) & (2 * forest.chars < SENTENCE_CHARS)
        ) / np.maximum(n_runs, 1)
        page_share = self.chars / self.size[self.roots]
        char_offsets = np.cumsum(forest.chars) - forest.chars
        text_features = [
            self.chars,
            n_runs,
            self.chars / np.maximum(n_runs, 1),
            link_density,
            n_punctuation / self.size,
            link_run_ratio,
            short_run_ratio,
        ]
        position_features = [
            forest.path_sums(self.undecided.astype(int)),
            (char_offsets - char_offsets[self.roots]) / self.size[self.roots],
        ]
        return map(
            self._column,
            [
                *text_features,
                *position_features,
                page_share,
                page_share[parents],
                link_density[parents],
                self.chars / self.size[parents],
            ],
        )

    def _names(self) -> Iterable[np.ndarray]:
        forest = self.forest
        nodes = np.arange(len(self.chars))
        first_runs = np.minimum.accumulate(
            np.where(forest.chars > 0, nodes, nodes[-1])[::-1]
        )[::-1]
        role_scores = [self._over_chain(scores) for scores in self.named]
        boilerplate_score = self._over_chain(
            self.named[page_names.ARTICLE + 1 :].sum(axis=0)
        )
        parents = self._leaders[forest.parents]
        parent_scores = [
            role_scores[role][parents]
            for role in (page_names.ARTICLE, page_names.HEADER)
        ]
        thread_density = (
            forest.subtree_sums(self.named[page_names.THREAD] * self.chars) / self.size
        )
        caption_score = (
            self.captioned[page_names.THREAD] + self.captioned[page_names.SIDEBAR]
        )
        caption_features = [
            caption_score[first_runs],
            self.captioned.max(axis=0)[first_runs],
            forest.chars[first_runs],
        ]
        caption_features.append(
            forest.subtree_sums(self.captioned.max(axis=0) * forest.chars) / self.size
        )
        caption_features.append(
            forest.link_chars[first_runs] / np.maximum(forest.chars[first_runs], 1)
        )
        caption_features.append(
            forest.inherited[first_runs] & (dom.HEADLINE_TAG | dom.HEADING_TAG)
        )
        preceding_caption_score, _ = forest.sibling_sums(
            caption_score[first_runs] * forest.having(dom.HEADING_TAG)
        )
        return map(
            self._column,
            [
                *role_scores,
                boilerplate_score,
                *parent_scores,
                thread_density,
                *caption_features,
                preceding_caption_score,
            ],
        )

    def _tags(self) -> Iterable[np.ndarray]:
        forest = self.forest
        tag_flags = {
            cue: self._over_chain(forest.having(cue)) for cue in dom.CUES[1:-1]
        }
        parents = self._leaders[forest.parents]
        parent_flags = [
            tag_flags[cue][parents]
            for cue in (dom.ARTICLE_TAG, dom.HEADER_TAG, dom.LIST_TAG, dom.TABLE_TAG)
        ]
        article_depth = forest.path_sums(
            (self.named[page_names.ARTICLE] >= LIKELY_SCORE).astype(int)
        )[forest.parents]
        inherited_flags = [
            forest.inherited & cues
            for cues in (dom.ARTICLE_TAG, dom.MAIN_TAG, dom.PROSE_TAG)
        ]
        counted_cues = dom.UNREAD | dom.FORM_TAG, dom.HEADLINE_TAG, dom.ARTICLE_TAG
        subtree_counts = [
            forest.subtree_sums(forest.having(cues)) for cues in counted_cues
        ]
        return map(
            self._column,
            [
                *tag_flags.values(),
                forest.having(dom.TEXT),
                *parent_flags,
                article_depth,
                *inherited_flags,
                *subtree_counts,
            ],
        )

    def _siblings(self) -> Iterable[np.ndarray]:
        forest = self.forest
        signatures = (
            np.fromiter(
                map(_build_vocabulary(forest.names).get, forest.names), np.int64
            )
            << len(dom.CUES)
            | forest.cues
        )
        _, signatures = np.unique(signatures, return_inverse=True)
        _, group_ids = np.unique(
            signatures * len(signatures) + forest.parents, return_inverse=True
        )
        group_sizes, group_chars = (
            np.bincount(group_ids, values)[group_ids]
            for values in (self.undecided, self.chars)
        )
        paragraph_chars = forest.subtree_sums(self.unlinked) * (
            forest.having(dom.PROSE_TAG | dom.TEXT) & ~self.suspect
        )
        is_heading = forest.having(dom.HEADLINE_TAG | dom.HEADING_TAG) & self.undecided
        counts = (
            count
            for values in (self.undecided, paragraph_chars, is_heading)
            for count in forest.sibling_sums(values)
        )
        return map(
            self._column,
            [group_sizes, group_chars / self.size[forest.parents], *counts],
        )

    def _surroundings(self) -> Iterable[np.ndarray]:
        """Count text, headlines and articles in a node, its siblings and elsewhere, excluding ``suspect`` subtrees."""
        forest, has_text = self.forest, self.chars > 0
        columns = [self._in_sight(forest.chars) * ~self.suspect / self.size]
        for values in (
            self.unlinked * (self.unlinked >= SENTENCE_CHARS),
            has_text & forest.having(dom.HEADLINE_TAG),
            has_text & forest.having(dom.ARTICLE_TAG),
            has_text
            & (
                forest.having(dom.ARTICLE_TAG | dom.MAIN_TAG)
                | (self.named[page_names.ARTICLE] >= LIKELY_SCORE)
            ),
        ):
            inside = self._in_sight(values.astype(np.int64))
            preceding, following = forest.sibling_sums(inside * ~self.suspect)
            inside = self._over_chain(inside)
            outside = forest.path_sums(preceding + following)
            columns += [
                inside,
                preceding,
                following,
                outside,
                inside / np.maximum(inside + outside, 1),
            ]
        return map(self._column, columns)


def _build_vocabulary(values: Sequence[str]) -> dict[str, int]:
    return {value: index for index, value in enumerate(dict.fromkeys(values))}


def _predict_role_probabilities(
    model: NameModel, labels: Sequence[str], tokenize: Callable[[str], list[str]]
) -> np.ndarray:
    """For each role and node, return the maximum predicted probability over the names in the node's label."""
    vocabulary = _build_vocabulary(labels)
    names_per_label = list(map(tokenize, vocabulary))
    scores = (
        (
            CERTAIN_SCORE
            * model.roles(name for names in names_per_label for name in names)
        )
        .round()
        .astype(np.int16)
    )
    max_scores = reduce_lists(
        np.maximum, scores, lengths_to_offsets(list(map(len, names_per_label)))
    )
    return max_scores.take(np.fromiter(map(vocabulary.get, labels), np.int64), axis=1)
