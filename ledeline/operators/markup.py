"""Extract anchors and layout landmarks from a single page of malformed HTML.

Matching an end tag to its element depends on all preceding tags, so this step runs in Python. It only extracts
the markup structure; ``layout`` interprets the result in Spark.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html import unescape
from html.entities import html5

# The HTML elements that never have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])[^\s>]*+))*+"""
_MARKUP = re.compile(
    rf"""<(?:
        (script|style)(?=[\s/>]){_TAG_REST}>.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
      | (/?[a-z][^\s/>]*+)({_TAG_REST})>
      | !--.*?(?:--!?>|\Z)
      | [!?][^>]*+>?
      | /?[a-z].*
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(
    r"&(?:#[0-9]{1,20}|#[xX][0-9a-fA-F]{1,20}|([A-Za-z][A-Za-z0-9]*));"
)

# A single tag may contain an entire inline image, so the cache is bounded by total characters as well as entry count.
_MAX_CACHED_TAGS = 20_000
_MAX_CACHED_CHARACTERS = 2_000_000


def _decode_entity(entity: re.Match) -> str:
    return html5.get(entity[0][1:], entity[0]) if entity[1] else unescape(entity[0])


def _decode_entities(text: str) -> str:
    """Decode only entities that end in a semicolon, so query strings such as ``?a=1&copy=2`` are preserved."""
    return _ENTITY.sub(_decode_entity, text) if "&" in text else text


class _AttributeCache(dict):
    """Cache of parsed attributes, keyed by a start tag's raw attribute string. Most tags recur on every page."""

    _characters = 0

    def __missing__(self, source: str) -> dict[str, str]:
        if len(self) > _MAX_CACHED_TAGS or self._characters > _MAX_CACHED_CHARACTERS:
            self.clear()
            self._characters = 0
        self._characters += len(source)
        matches = reversed(
            _ATTRIBUTE.findall(source)
        )  # Reversed to keep the first occurrence of a duplicate attribute.
        self[source] = {
            name.lower(): _decode_entities(double_quoted or single_quoted or unquoted)
            for name, double_quoted, single_quoted, unquoted in matches
        }
        return self[source]


_ATTRIBUTE_CACHE = _AttributeCache()


class Page:
    """A parsed HTML page, stored as a flat sequence of nodes in document order.

    Node ``n`` is an element with tag ``tags[n]`` and raw attribute string ``values[n]``, or, if the tag is None,
    a text node with content ``values[n]``. Non-void elements are indexed by tag in ``elements``, and their descendants
    are the nodes in ``range(n + 1, ends[n])``. Scripts, styles, comments and an unterminated final tag are skipped.
    """

    def __init__(self, html: str):
        tags: list[str | None] = []
        values: list[str] = []
        ends: dict[int, int] = {}
        elements: dict[str, list[int]] = defaultdict(list)
        open_nodes: list[int] = []
        open_counts: dict[str, int] = defaultdict(int)
        in_text = False
        tokens = _MARKUP.split(html)
        for tag, raw_attributes, text in zip(tokens[2::4], tokens[3::4], tokens[4::4]):
            if tag:
                is_end_tag = tag[0] == "/"
                tag = tag[is_end_tag:].lower()
                if (is_end_tag or tag == "a") and open_counts[tag]:
                    in_text, closed_tag = False, None
                    while closed_tag != tag:
                        node = open_nodes.pop()
                        ends[node], closed_tag = len(tags), tags[node]
                        open_counts[closed_tag] -= 1
                if not is_end_tag:
                    in_text = False
                    if tag not in VOID_TAGS:
                        open_counts[tag] += 1
                        open_nodes.append(len(tags))
                        elements[tag].append(len(tags))
                    tags.append(tag)
                    values.append(raw_attributes)
            if in_text:
                values[-1] += _decode_entities(text)
            elif text:
                in_text = True
                tags.append(None)
                values.append(_decode_entities(text))
        self.tags = tags
        self.values = values
        self.elements = elements
        self.ends = ends | dict.fromkeys(open_nodes, len(tags))

    def _inside(self, node: int) -> range:
        return range(node + 1, self.ends.get(node, node + 1))

    def _text(self, nodes: range) -> str:
        return "".join([self.values[node] for node in nodes if self.tags[node] is None])

    def _markup(self, node: int) -> tuple:
        """Return a canonical form of an element's subtree that ignores tag and attribute formatting."""
        return tuple(
            (
                (
                    self.tags[index],
                    frozenset(_ATTRIBUTE_CACHE[self.values[index]].items()),
                    len(self._inside(index)),
                )
                if self.tags[index]
                else self.values[index]
            )
            for index in range(node, self.ends[node])
        )

    def find(
        self, tag: str, attribute: str, value: str, within: int | None = None
    ) -> int | None:
        """Return the first ``tag`` element whose ``attribute`` equals ``value``, optionally ``within`` a given node."""
        scope = range(len(self.tags)) if within is None else self._inside(within)
        for node in self.elements[tag]:
            if (
                node in scope
                and _ATTRIBUTE_CACHE[self.values[node]].get(attribute) == value
            ):
                return node
        return None

    def anchors(self) -> list[tuple]:
        """Return every ``a`` element as a tuple matching ``anchors.ANCHOR_SCHEMA``."""
        hrefs = [
            _ATTRIBUTE_CACHE[self.values[node]].get("href")
            for node in self.elements["a"]
        ]
        href_counts = Counter(hrefs)
        markup_ids: dict[tuple, int] = {}
        records = []
        for pos, (node, href) in enumerate(zip(self.elements["a"], hrefs)):
            child, end = node + 1, self.ends[node]
            markup_id = (
                pos
                if href_counts[href] == 1
                else markup_ids.setdefault(self._markup(node), pos)
            )
            has_single_child_element = (
                child < end and self.tags[child] and self._inside(child).stop == end
            )
            child_src = (
                _ATTRIBUTE_CACHE[self.values[child]].get("src")
                if has_single_child_element
                else None
            )
            records.append(
                (pos, href, self._text(range(child, end)), markup_id, child_src)
            )
        return records

    def landmark(self, node: int | None) -> tuple | None:
        """Return an element as a tuple matching ``anchors.LANDMARK_SCHEMA``."""
        if node is None:
            return None
        descendants = self._inside(node)
        inner_tags, next_inner_tags = (
            [self.tags[index] for index in nodes]
            for nodes in (descendants, self._inside(descendants.stop))
        )
        first_pos = self.tags[:node].count("a")
        return (
            first_pos,
            inner_tags.count("a"),
            self._text(descendants),
            "img" in inner_tags,
            not inner_tags,
            "a" in next_inner_tags,
        )


def scan_page(
    body: bytes | None,
    container_id: str,
    splash_font_size: str,
    encoding: str = "utf-8",
) -> tuple | None:
    """Return a page's anchors and landmarks as a tuple matching ``anchors.MARKUP_SCHEMA``, or None without a body."""
    if body is None:
        return None
    page = Page(body.decode(encoding, "replace"))
    container = page.find("div", "id", container_id)
    page_font = page.find("font", "size", splash_font_size)
    container_font = (
        None
        if container is None
        else page.find("font", "size", splash_font_size, within=container)
    )
    return (
        page.anchors(),
        page.landmark(container),
        page.landmark(page_font),
        page.landmark(container_font),
    )
