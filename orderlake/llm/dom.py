"""A lenient, linear-time HTML parser that builds the tree of block and text nodes used for content extraction."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

from orderlake.llm.markup import (
    BLOCK_TAGS,
    CHROME,
    NEUTRAL_CLASSIFICATION,
    TagClassification,
    classify_tag,
)

TEXT = "#text"

_TOKEN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset(["html", "head", "body"])
# Elements whose content is not markup and never part of an article.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "script style title textarea noscript iframe".split()
}
# Each start tag implicitly closes an open element in the first list, unless one in the second was opened inside it.
_IMPLIED_END_TAG_RULES = {
    "li": (["li"], ["ul", "ol", "menu"]),
    "dt": (["dt", "dd"], ["dl"]),
    "dd": (["dt", "dd"], ["dl"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
    "tr": (["tr"], ["table"]),
    "a": (["a"], []),
}
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True)
class Node:
    """An element, or a run of text within a ``block`` up to the next element. Nodes are listed in document order."""

    tag: str
    parent: int
    mark: TagClassification = NEUTRAL_CLASSIFICATION
    block: int = 0
    pieces: list[str] = field(default_factory=list)
    link_chars: int = 0


def parse(html: str) -> list[Node]:
    """Parse HTML into root, block, inline boilerplate and text nodes, decoding character references."""
    builder, pos = _DomBuilder(), 0
    while token := _TOKEN.search(html, pos):
        if token.start() > pos:
            builder.text(html[pos : token.start()])
        pos, (closing, tag, attributes) = token.end(), token.groups()
        if tag is None or (tag := tag.lower()) in _IMPLIED_TAGS:
            continue
        if tag == "br":
            builder.line_break()
        elif closing:
            builder.end(tag)
        elif tag not in _RAW_TEXT_END_PATTERNS:
            builder.start(tag, attributes)
        elif not attributes.endswith("/"):
            pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
    builder.text(html[pos:])
    return builder.nodes


class _DomBuilder:
    def __init__(self):
        self.nodes = [Node("body", -1)]
        # Stack of open elements: (tag, index of the node that owns its content, stack index of the innermost block).
        self._open = [("body", 0, 0)]
        self._where: dict[str, list[int]] = defaultdict(list)
        self._block = 0
        self._after_break = False

    def start(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self.end("p")
        if tag in _IMPLIED_END_TAG_RULES:
            siblings, scopes = _IMPLIED_END_TAG_RULES[tag]
            if self._innermost(siblings) > self._innermost(scopes):
                self.end(self._open[self._innermost(siblings)][0])
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and not is_block and tag != "a"
        ):
            return
        _, node_index, block_depth = self._open[-1]
        classification = classify_tag(tag, attributes)
        if is_block or classification.role == CHROME:
            self.nodes.append(Node(tag, node_index, classification))
            node_index = len(self.nodes) - 1
        self._where[tag].append(len(self._open))
        self._open.append(
            (tag, node_index, len(self._open) if is_block else block_depth)
        )

    def end(self, tag: str) -> None:
        is_block = tag in BLOCK_TAGS
        open_depths = self._where[tag]
        self._block += is_block
        if open_depths and (is_block or open_depths[-1] > self._open[-1][2]):
            for _ in range(len(self._open) - open_depths[-1]):
                self._where[self._open.pop()[0]].pop()

    def line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two consecutive ones as the end of the block."""
        self._block += self._after_break
        self.text(" ")
        self._after_break = True

    def text(self, raw: str) -> None:
        text = unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", raw)) if "&" in raw else raw
        last_node = self.nodes[-1]
        parent = self._open[-1][1]
        is_blank = not text or text.isspace()
        in_same_block = last_node.tag == TEXT and last_node.block == self._block
        if not (in_same_block and last_node.parent == parent):
            if (
                is_blank
                and not in_same_block
                and (last_node.tag == TEXT or last_node.tag in BLOCK_TAGS)
            ):
                return
            self.nodes.append(last_node := Node(TEXT, parent, block=self._block))
        last_node.pieces.append(text)
        self._after_break &= is_blank
        if self._where["a"]:
            last_node.link_chars += len(text.strip())

    def _innermost(self, tags: list[str]) -> int:
        return max(
            (self._where[tag][-1] for tag in tags if self._where[tag]), default=0
        )
