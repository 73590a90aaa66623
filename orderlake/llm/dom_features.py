"""Vectorized DOM node features, weak labels derived from markup, and tree-constrained decoding for a batch of pages."""

from collections.abc import Collection, Sequence
from functools import cached_property
from itertools import groupby

import numpy as np

from orderlake.llm.batches import lengths_to_offsets
from orderlake.llm.dom import TEXT, parse
from orderlake.llm.markup import BLOCK_TAGS, CHROME, CONTENT, PROSE_TAGS, TOKEN_BUCKETS

_SENTENCE_ENDS = tuple('.!?…。"”')
_TAG_GROUPS = ("p", "h1", "h2 h3 h4 h5 h6", "ul ol li", "table tr td th")


class Forest:
    """The DOM trees of a batch of pages, flattened into arrays.

    Nodes are indexed in document order, so a subtree spans from its node's index to its ``end`` (exclusive). A root is
    its own parent.
    """

    def __init__(self, pages: Sequence[str]):
        trees = [parse(html.removeprefix("\ufeff")) for html in pages]
        self.nodes = [node for tree in trees for node in tree]
        self.bounds = lengths_to_offsets([len(tree) for tree in trees])
        self.number = np.arange(len(self.nodes))
        self.root = np.repeat(self.bounds[:-1], np.diff(self.bounds))
        self.parent = self.root + np.array([max(node.parent, 0) for node in self.nodes])
        self.is_root = self.number == self.root
        self.texts = ["".join(node.pieces) for node in self.nodes]
        self.role, self.is_header, self.tokens = np.array(
            [node.mark for node in self.nodes]
        ).T
        self.own_chars = np.array([len(text.strip()) for text in self.texts])
        self.own_links = np.array([node.link_chars for node in self.nodes]).clip(
            max=self.own_chars
        )
        ends = (self.number + 1).tolist()
        parents = self.parent.tolist()
        for node in reversed(range(len(ends))):
            ends[parents[node]] = max(ends[parents[node]], ends[node])
        self.end = np.array(ends)

    def features(self, with_markup: bool = True) -> np.ndarray:
        """Return the feature matrix, one row per node. If ``with_markup`` is false, semantic markup is masked out."""
        chars = self._below(self.own_chars)
        links = self._below(self.own_links)
        size = self.end - self.number
        blocks = self._below(self.own_chars > 0)
        sentences = self._below(
            np.array([text.rstrip().endswith(_SENTENCE_ENDS) for text in self.texts])
        )
        link_density = _safe_ratio(links, chars)
        page_share = _safe_ratio(chars - links, (chars - links)[self.root])
        density = [
            chars,
            blocks,
            _safe_ratio(chars, size),
            link_density,
            _safe_ratio(sentences, blocks),
            page_share,
        ]

        # A text node that is an only child uses the structural features of its parent element.
        element = np.where(
            self._is(TEXT) & (size[self.parent] == 2), self.parent, self.number
        )
        parent = self.parent[element]
        siblings = np.bincount(self.parent, ~self.is_root, len(size))[parent]
        next_chars = np.where(
            self.end[element] < self.end[parent],
            chars[self.end[element] % len(size)],
            -1,
        )
        position = _safe_ratio(element - parent, size[parent])
        sibling_stats = [
            siblings,
            position,
            next_chars,
            _safe_ratio(chars, chars[parent]),
            _safe_ratio(chars[parent], siblings),
        ]
        ancestor_stats = [
            self._above(np.ones(len(size))),
            link_density[parent],
            page_share[parent],
            self._in_link_list,
        ]

        tag_flags = [self._is(*tags.split())[element] for tags in _TAG_GROUPS]
        in_boilerplate = self._furniture & with_markup
        is_content = (self.role == CONTENT) & with_markup
        content_root = self._core(in_boilerplate, is_content)
        near_main = self._above(self.number == self.parent[content_root]) > 0
        in_main = (self._above(self.number == content_root) > 0) & ~in_boilerplate
        location = [
            _safe_ratio(self._below(self.own_chars * in_main), chars),
            near_main,
            np.sign(self.number - content_root),
        ]
        location += [
            self._above(~self._is(TEXT, *PROSE_TAGS) & in_main),
            self._is(TEXT),
            self._below(self._is("h1")),
        ]

        tokens = [
            (self.tokens[element] >> bucket & 1) * with_markup
            for bucket in range(TOKEN_BUCKETS)
        ]
        markup = [
            in_boilerplate,
            self._above(is_content),
            self._below(is_content),
            self._below(in_boilerplate)[self.root] > 0,
        ]
        return np.array(
            [
                *density,
                *sibling_stats,
                *ancestor_stats,
                *tag_flags,
                *location,
                *markup,
                *tokens,
            ],
            np.float32,
        ).T

    def suggested_labels(self) -> tuple[np.ndarray, np.ndarray]:
        """Return weak main-text labels per node, and whether each comes from markup rather than a density heuristic."""
        is_content = self.role == CONTENT
        content_root = self._core(self._furniture, is_content)
        in_main = (
            (self._above(self.number == content_root) > 0)
            & ~self._furniture
            & ~self._in_link_list
        )
        return (
            self._below(in_main * self.own_chars) > 0,
            self._above(is_content)[content_root] > 0,
        )

    def known_labels(self, main_blocks: Sequence[Collection[str]]) -> np.ndarray:
        """Return whether each node contains text from one of its page's ground-truth main-text blocks."""
        in_main = np.zeros(len(self.nodes), bool)
        for page_blocks, start, end in zip(main_blocks, self.bounds, self.bounds[1:]):
            for text, nodes in self._blocks(range(start, end)):
                in_main[nodes] = text in page_blocks
        return self._below(in_main) > 0

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return the most likely keep mask in which a node is kept only if its parent is.

        A bottom-up pass scores each node as its own log-odds plus its children's positive scores. A top-down pass keeps
        a node if its score is positive and its parent was kept.
        """
        scores = np.where(self.has_text, margins, 0).tolist()
        parents = self.parent.tolist()
        for node in reversed(range(len(scores))):
            if scores[node] > 0 and parents[node] != node:
                scores[parents[node]] += scores[node]
        return self._above((np.array(scores) <= 0) & self.has_text) == 0

    def main_texts(self, keep_mask: np.ndarray) -> list[str]:
        """Return the text of each page's kept nodes, with blocks separated by a blank line."""
        text_nodes = np.flatnonzero(keep_mask & self._is(TEXT))
        pages = np.split(text_nodes, np.searchsorted(text_nodes, self.bounds[1:-1]))
        return [
            "\n\n".join(text for text, _ in self._blocks(page.tolist()))
            for page in pages
        ]

    @cached_property
    def has_text(self) -> np.ndarray:
        """Mask of nodes whose subtree contains non-whitespace text."""
        return self._below(self.own_chars) > 0

    def _blocks(self, node_indices: Sequence[int]) -> list[tuple[str, list[int]]]:
        leaves = (node for node in node_indices if self.texts[node])
        groups = [
            list(nodes)
            for _, nodes in groupby(leaves, lambda node: self.nodes[node].block)
        ]
        blocks = [
            (" ".join("".join(self.texts[node] for node in nodes).split()), nodes)
            for nodes in groups
        ]
        return [block for block in blocks if block[0]]

    @cached_property
    def _tags(self) -> tuple[list[str], np.ndarray]:
        code_by_tag: dict[str, int] = {}
        tag_codes = np.array(
            [code_by_tag.setdefault(node.tag, len(code_by_tag)) for node in self.nodes]
        )
        return list(code_by_tag), tag_codes

    def _is(self, *tags: str) -> np.ndarray:
        tag_names, tag_codes = self._tags
        return np.array([name in tags for name in tag_names])[tag_codes]

    def _below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def _above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(values) + 1)[:-1])

    def _best_of_page(self, scores: np.ndarray) -> np.ndarray:
        """For each node, return the index of its page's highest-scoring node, breaking ties by document order."""
        return np.lexsort((-scores, self.root))[self.root]

    @cached_property
    def _furniture(self) -> np.ndarray:
        """Mask of nodes inside boilerplate elements, ignoring wrappers of an ``h1`` or ``main`` and most of the text."""
        is_site_header = (self.is_header == 1) & (
            self._above(self.role == CONTENT) == 0
        )
        prose_chars = self._below(self.own_chars - self.own_links)
        is_wrapper = (self._below(self._is("h1", "main")) > 0) & (
            2 * prose_chars > prose_chars[self.root]
        )
        is_wrapper &= ~self._is("nav", "aside", "footer") & ~is_site_header
        return (
            self._above(
                ((self.role == CHROME) | is_site_header)
                & ~is_wrapper
                & (self._above(self._is("pre")) == 0)
            )
            > 0
        )

    @cached_property
    def _in_link_list(self) -> np.ndarray:
        """Mask of nodes inside a container or list of mostly links. A single paragraph or heading does not count."""
        mostly_links = self._below(self.own_links) > 0.8 * self._below(self.own_chars)
        is_container = self._is(*BLOCK_TAGS) & ~self._is("td", *PROSE_TAGS)
        has_prose = self._below(self.own_chars - self.own_links > 40) > 0
        return (
            self._above(
                mostly_links
                & ~has_prose
                & ~self.is_root
                & (is_container | self._is("ul", "ol"))
            )
            > 0
        )

    @cached_property
    def _serves_as_paragraph(self) -> np.ndarray:
        """Mask of single-text-node ``div`` elements that have another such sibling with the same attribute tokens."""
        is_text_div = self._is("div") & (self._below(self.own_chars > 0) == 1)
        _, sibling_group = np.unique(
            self.parent << TOKEN_BUCKETS | self.tokens, return_inverse=True
        )
        return is_text_div & (
            np.bincount(sibling_group, is_text_div)[sibling_group] > 1
        )

    def _core(self, in_boilerplate: np.ndarray, is_content: np.ndarray) -> np.ndarray:
        """For each node, return the index of the most likely root of its page's main content.

        Starts from the container with the most prose of its own, weighted by markup and title proximity. Expands to the
        enclosing element marked as content, or else to a nearby ancestor container that includes the title.
        """
        prose_chars = (self.own_chars - self.own_links) * ~in_boilerplate
        is_container = (
            self._is(*BLOCK_TAGS) & ~self._is(*PROSE_TAGS) & ~self._serves_as_paragraph
        )
        container = np.where(is_container, self.number, self.parent)
        while not is_container[container].all():
            container = container[container]
        container_chars = np.bincount(container, prose_chars, len(prose_chars))
        has_title = self._below(self._is("h1") & ~in_boilerplate) > 0
        near_title = (has_title & ~self.is_root) | (has_title & ~self.is_root)[
            self.parent
        ]
        is_article = is_content & self._is("article")
        in_content = self._above(is_content) > 0
        in_article = self._above(is_article) > 0
        weights = (
            1 + 2 * near_title + 4 * in_content + 20 * in_article * (1 + near_title)
        )
        densest = self._best_of_page(container_chars * weights)

        contains_densest = (
            (self.number <= densest) & (densest < self.end) & ~self.is_root
        )
        near_densest = (self.number == densest) | (
            self.number == container[self.parent[densest]]
        )
        ranked_conditions = [
            is_article,
            has_title & (is_content | near_densest),
            is_content,
            self.number == densest,
        ]
        priority = contains_densest * np.select(ranked_conditions, [4, 3, 2, 1])
        return self._best_of_page(
            (priority > 0) * (priority * len(prose_chars) + self.number)
        )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
