"""Classify HTML elements as content, boilerplate or neutral based on their tag and attributes."""

import re
import zlib
from functools import lru_cache
from typing import NamedTuple

CHROME, NEUTRAL, CONTENT = -1, 0, 1
TOKEN_BUCKETS = 12

# Paragraph-level elements, and the lists and tables that group them.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 pre blockquote address figure figcaption ul ol li dl dt dd table caption thead tbody tfoot tr "
    "th".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    "body main article section div center td header hgroup footer nav aside menu form fieldset legend dialog details "
    "summary hr".split()
)
# Tags, and keywords in id, class and role attributes, that indicate boilerplate or main content.
BOILERPLATE_TAGS = frozenset(
    "nav aside footer menu form dialog button select label template svg object audio video".split()
)
BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toolbar topbar skip masthead "
    "banner footer foot contentinfo copyright legal sidebar side aside rail complementary widget related recommended "
    "trending popular tags share sharing social byline cookie cookies consent gdpr notice alert dialog modal popup "
    "overlay newsletter subscribe signup login search ad ads advert adverts advertisement advertising adsbygoogle "
    "sponsor sponsored promo comment comments commentlist reply replies respond responses discussion disqus".split()
)
HEADER_WORDS = frozenset(["header", "head", "hdr"])
CONTENT_TAGS = frozenset(["article", "main"])
CONTENT_WORDS = frozenset("article main content post story entry".split())

_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes such as has-sidebar or tag-social describe an element's context or topic, not the element itself.
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class TagClassification(NamedTuple):
    """The result of classifying a start tag.

    ``tokens`` is a bitmask of hashed attribute words. A header counts as boilerplate unless it is inside a content
    element.
    """

    role: int
    is_header: bool
    tokens: int


NEUTRAL_CLASSIFICATION = TagClassification(NEUTRAL, False, 0)


def classify_tag(tag: str, attributes: str) -> TagClassification:
    """Classify an element by its start tag. Short tags recur across pages, so their results are cached."""
    return (_remembered if len(attributes) < 200 else _classify_tag_uncached)(
        tag, attributes
    )


def _classify_tag_uncached(tag: str, attributes: str) -> TagClassification:
    attrs = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(attributes)
    }
    # Ignore ids on headings and paragraphs: they are anchors generated from the element's own text.
    semantic_attrs = ("class", "role", "itemprop") + (
        () if re.fullmatch("p|h[1-6]", tag) else ("id",)
    )
    attr_text = _MODIFIER_CLASS.sub(
        "", " ".join(attrs.get(name, "") for name in semantic_attrs)
    )
    words = {word.lower() for word in _WORD.findall(attr_text)}
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    )
    if is_hidden or tag in BOILERPLATE_TAGS or words & BOILERPLATE_WORDS:
        role = CHROME
    else:
        role = CONTENT if tag in CONTENT_TAGS or words & CONTENT_WORDS else NEUTRAL
    tokens = sum({1 << zlib.crc32(word.encode()) % TOKEN_BUCKETS for word in words})
    return TagClassification(
        role,
        role == NEUTRAL and (tag == "header" or bool(words & HEADER_WORDS)),
        tokens,
    )


_remembered = lru_cache(maxsize=1 << 14)(_classify_tag_uncached)
