"""Parse the block structure of HTML pages into flat arrays in document order.

A node is a page, a block element, or a text run between block boundaries. Inline markup is flattened into its run, so
sentences are never split. A run takes its names from inline markup only if all of its text is inside named elements.
Scripts, styles, comments, form controls and hidden elements produce no text. Malformed markup is handled roughly as in
a browser: unclosed elements end with their parent and unmatched end tags are ignored. Parsing time is linear in the
page length.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from html import unescape

import numpy as np

# Bit flags derived from a node's tag.
CUES = (
    TEXT,
    PROSE_TAG,
    HEADLINE_TAG,
    HEADING_TAG,
    LIST_TAG,
    TABLE_TAG,
    SECTION_TAG,
    ARTICLE_TAG,
    MAIN_TAG,
    HEADER_TAG,
    FURNITURE_TAG,
    FORM_TAG,
    UNREAD,
) = tuple(1 << bit for bit in range(13))

_TAG_GROUPS = {
    PROSE_TAG: "p pre blockquote figure figcaption caption",
    HEADLINE_TAG: "h1",
    HEADING_TAG: "h2 h3 h4 h5 h6",
    LIST_TAG: "ul ol li dl dt dd",
    TABLE_TAG: "table thead tbody tfoot tr td th",
    SECTION_TAG: "section",
    ARTICLE_TAG: "article",
    MAIN_TAG: "main",
    HEADER_TAG: "header",
    FURNITURE_TAG: "nav menu footer aside dialog",
    FORM_TAG: "form",
    UNREAD: "button select datalist label legend template svg canvas audio video object",
    0: "div center details summary address fieldset hgroup",
}
BLOCK_TAGS = {tag: cue for cue, tags in _TAG_GROUPS.items() for tag in tags.split()}
# Void elements, and wrappers whose content belongs directly to the page.
IGNORED_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr html head body".split()
)
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        !--.*?(?:(?<=--)>|\Z)
      | (script|style|title|textarea|noscript|iframe|noembed|noframes)(?=[\s/>]){_ATTRIBUTES_PATTERN}
        (?:(?<=/)>|.*?(?:</\1(?![^\s/>])[^>]*+>?|\Z))
      | (/?[a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_CUE_ATTRIBUTE_PATTERN = re.compile(
    "class|id|role|itemprop|style|aria-label|data-ad", re.IGNORECASE
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Eight digits already exceed the Unicode range, and Python refuses to parse integers with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")


class DomForest:
    """The nodes of a batch of pages in preorder, so ``range(node, ends[node])`` is the subtree of ``node``.

    ``names`` holds each node's classes, id, role and label, separated by spaces.
    """

    def __init__(self, pages: Sequence[str]):
        nodes: list[tuple] = []
        self.bounds = np.zeros(len(pages) + 1, np.int64)
        for page_number, html in enumerate(pages, start=1):
            _PageParser(nodes).read(html)
            self.bounds[page_number] = len(nodes)
        self.texts, self.names, *columns = zip(*nodes, strict=True)
        self.parents, self.cues, self.inherited, self.link_chars = map(
            np.array, columns
        )
        self.chars = np.fromiter(map(len, self.texts), np.int64)
        self.link_chars = np.minimum(self.link_chars, self.chars)
        self.is_root = self.parents == np.arange(len(nodes))

        ends = list(range(1, len(nodes) + 1))
        parents = columns[0]
        for node in reversed(range(len(nodes))):
            if ends[parents[node]] < ends[node]:
                ends[parents[node]] = ends[node]
        self.ends = np.array(ends)
        self._by_parent = np.argsort(self.parents, kind="stable")

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def path_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum integer ``values`` over each node and its ancestors."""
        deltas = np.append(values, 0)
        np.subtract.at(deltas, self.ends, deltas[:-1].copy())
        return np.cumsum(deltas[:-1])

    def sibling_sums(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum integer ``values`` over each node's preceding siblings and, separately, its following siblings."""
        values = values * ~self.is_root
        child_sums = np.bincount(self.parents, values, len(values)).astype(np.int64)
        prefix_sums = np.empty(len(values), np.int64)
        prefix_sums[self._by_parent] = np.cumsum(values[self._by_parent])
        following_sums = (
            np.cumsum(child_sums)[self.parents] - prefix_sums
        ) * ~self.is_root
        return (
            child_sums[self.parents] - values - following_sums
        ) * ~self.is_root, following_sums

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self selected by ``mask``, or its root if there is none."""
        ancestors = np.where(mask, np.arange(len(mask)), self.parents)
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors

    def having(self, cues: int) -> np.ndarray:
        return self.cues & cues > 0


class _PageParser:
    """Parses one page, appending its nodes as (text, names, parent, cues, inherited cues, link character count)."""

    def __init__(self, nodes: list[tuple]):
        self.nodes = nodes
        # Open elements as (tag, stack index of the innermost block, that block's node, combined cues, inline names).
        self.stack = [("", 0, len(nodes), 0, "")]
        self.places: dict[str, list[int]] = defaultdict(list)
        self.run: list[str] = []
        self.run_names: dict[str, None] = {}
        self.link_chars = 0
        nodes.append(("", "", len(nodes), 0, 0, 0))

    def read(self, html: str) -> None:
        tokens = _MARKUP_PATTERN.split(html)
        open_links = self.places["a"]
        for text, tag, attributes in zip(
            tokens[::4], [*tokens[2::4], ""], [*tokens[3::4], ""], strict=True
        ):
            if text and not self.stack[-1][3] & UNREAD:
                self.run.append(
                    unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
                    if "&" in text
                    else text
                )
                if not text.isspace():
                    self.run_names[self.stack[-1][4]] = None
                if open_links:
                    self.link_chars += len(text)
            if tag and tag[0] == "/":
                self._end_tag(tag[1:].lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
        self._end_run()

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag == "br" or tag == "hr":
            self.run.append(" ")
        elif tag not in IGNORED_TAGS and not (
            tag == "svg" and attributes.endswith("/")
        ):
            cues, names = (
                _parse_attributes(attributes)
                if attributes and _CUE_ATTRIBUTE_PATTERN.search(attributes)
                else (0, "")
            )
            if tag in BLOCK_TAGS:
                self._end_implied(tag)
                self._start_block(tag, cues | BLOCK_TAGS[tag], names)
            else:
                _, block_idx, block_node, inherited, outer_names = self.stack[-1]
                # In code, classes such as "comment" are only syntax highlighting. Custom element tags count as names.
                names = (
                    ""
                    if self.places["pre"] or self.places["code"]
                    else f"{tag} {names}" if "-" in tag else names
                )
                self.stack.append(
                    (tag, block_idx, block_node, inherited | cues, names or outer_names)
                )
            self.places[tag].append(len(self.stack) - 1)

    def _end_implied(self, tag: str) -> None:
        tags_to_close = (
            ()
            if BLOCK_TAGS[tag] == UNREAD
            else ("p", *IMPLIED_END_TAGS.get(tag, "").split())
        )
        while self.stack[block_idx := self.stack[-1][1]][0] in tags_to_close:
            self._close_from(block_idx)

    def _start_block(self, tag: str, cues: int, names: str) -> None:
        self._end_run()
        _, _, parent, inherited, outer_names = self.stack[-1]
        self.stack.append((tag, len(self.stack), len(self.nodes), inherited | cues, ""))
        self.nodes.append(("", names or outer_names, parent, cues, inherited, 0))

    def _end_tag(self, tag: str) -> None:
        open_indices = self.places[tag]
        if open_indices and (
            tag in BLOCK_TAGS or open_indices[-1] >= self.stack[-1][1]
        ):
            self._close_from(open_indices[-1])
        elif tag == "p" or tag == "br":
            self.run.append(" ")

    def _close_from(self, stack_idx: int) -> None:
        if stack_idx <= self.stack[-1][1]:
            self._end_run()
        while len(self.stack) > stack_idx:
            self.places[self.stack.pop()[0]].pop()

    def _end_run(self) -> None:
        if self.run:
            _, _, parent, inherited, _ = self.stack[-1]
            if text := " ".join("".join(self.run).split()):
                names = "" if "" in self.run_names else next(iter(self.run_names))
                self.nodes.append(
                    (text, names, parent, TEXT, inherited, self.link_chars)
                )
            self.run, self.run_names, self.link_chars = [], {}, 0


def _parse_attributes(attributes: str) -> tuple[int, str]:
    """Return an element's cues (``UNREAD`` if it is hidden, otherwise 0) and the names found in its attributes."""
    cues, names = 0, []
    for name, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), "".join(value_groups)
        if (
            name == "hidden"
            or (name, value) == ("aria-hidden", "true")
            or name == "style"
            and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            cues = UNREAD
        elif name in ("class", "id", "role", "itemprop"):
            names += value.split()
        elif name == "aria-label" or name.startswith("data-ad"):
            names.append(
                "-".join(value.split())
                if name == "aria-label"
                else name.removeprefix("data-")
            )
    return cues, " ".join(names)
