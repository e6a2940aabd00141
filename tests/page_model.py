"""Naive single-machine reference implementation of the harvest, using a DOM tree built with ``html.parser``."""

from __future__ import annotations

import functools
import html
import re
from collections import Counter
from dataclasses import dataclass, field
from datetime import date, datetime
from html.parser import HTMLParser

from tests.support import read_table_rows

CUTOVER = datetime(2009, 10, 6, 5, 57, 42)

# Placeholder for ampersands, so that the parser does not decode entities with no trailing semicolon.
_AMPERSAND = "\ue000"


def _decode_entities(text: str) -> str:
    def decode_entity(entity: re.Match) -> str:
        return (
            html.unescape(entity[0])
            if "#" in entity[0] or entity[0][1:] in html.entities.html5
            else entity[0]
        )

    return re.sub(r"&#?\w+;", decode_entity, text.replace(_AMPERSAND, "&"))


@dataclass
class Element:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)
    pos: int | None = field(default=None, compare=False)

    def descendants(self) -> list:
        return [
            node
            for child in self.children
            for node in [
                child,
                *([] if isinstance(child, str) else child.descendants()),
            ]
        ]

    def all(self, tag: str, **attributes: str) -> list[Element]:
        elements = [node for node in self.descendants() if isinstance(node, Element)]
        return [
            node
            for node in elements
            if node.tag == tag and attributes.items() <= node.attributes.items()
        ]

    @property
    def text(self) -> str:
        return "".join(node for node in self.descendants() if isinstance(node, str))

    @property
    def href(self) -> str | None:
        return self.attributes.get("href")

    def row(self) -> dict:
        return {"pos": self.pos, "href": self.href, "text": self.text}


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.path = [Element("", {})]

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.handle_endtag("a")
        element = Element(
            tag,
            {name: _decode_entities(value or "") for name, value in reversed(attrs)},
        )
        self.path[-1].children.append(element)
        if tag not in ("img", "br", "hr", "meta", "link", "input"):
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        siblings = self.path[-1].children
        if self.path[-1].tag not in ("script", "style"):
            siblings.append(
                (siblings.pop() if siblings and isinstance(siblings[-1], str) else "")
                + _decode_entities(data)
            )


def _without_scripts(element: Element) -> Element:
    content_nodes = [
        child
        for child in element.children
        if isinstance(child, str) or child.tag not in ("script", "style")
    ]
    element.children = [
        child if isinstance(child, str) else _without_scripts(child)
        for child in content_nodes
    ]
    return element


def parse(source: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(source.replace("&", _AMPERSAND).replace("--!>", "-->"))
    root = _without_scripts(builder.path[0])
    for pos, anchor in enumerate(root.all("a")):
        anchor.pos = pos
    return root


def parse_capture_time(url: str) -> datetime | None:
    filename = url.split("/")[-1]
    try:
        timestamp = datetime.strptime(filename, "%Y%m%d_%H%M%S.htm")
    except ValueError:
        return None
    return (
        timestamp
        if f"{timestamp.year:04d}{timestamp:%m%d_%H%M%S}.htm" == filename
        else None
    )


def half_of(day: date) -> str:
    return f"H{(day.month + 5) // 6}Y{day.year}"


class Fetch:
    """A ``snapshot_pages`` row with the fields derived from it by the extraction rules."""

    def __init__(
        self, fetch_id: int, url: str, fetched_at: datetime, html: bytes | None
    ):
        self.fetch_id = fetch_id
        self.url = url
        self.fetched_at = fetched_at
        self.body = html
        self.page_dt = parse_capture_time(url)
        self.layout = self.page_dt and (
            "recent" if self.page_dt >= CUTOVER else "early"
        )
        self.has_content = b"logo.gif" in (html or b"")
        self.root = parse((html or b"").decode(errors="replace"))
        self.anchors = self.root.all("a")
        self.container = next(iter(self.root.all("div", id="topHeadlines")), None)
        scope = self.container if self.layout == "recent" else self.root
        self.font = scope and next(iter(scope.all("font", size="+7")), None)
        self.splash = self._splash()
        self.logo_pos = next(
            (anchor.pos for anchor in self.anchors if self._is_logo(anchor)), None
        )
        stop_positions = [
            anchor.pos
            for anchor in self.anchors[1 : self.logo_pos or 0]
            if self._is_stop(anchor)
        ]
        self.stop_pos = max(stop_positions, default=None)
        self.top = [anchor for anchor in self._top_block() if anchor not in self.splash]
        self.status = self._status()

    @staticmethod
    def _is_logo(anchor: Element) -> bool:
        match anchor.children:
            case [Element(attributes={"src": source})]:
                return source.split("/")[-1] == "logo.gif"
        return False

    @staticmethod
    def _is_stop(anchor: Element) -> bool:
        return bool(
            re.match(
                r"([a-z]+:)?//(ads|archive)\.example\.com([/?#]|\Z)",
                (anchor.href or "").lower(),
            )
        )

    def _splash(self) -> list[Element]:
        if self.font is None or self.font.children:
            return self.font.all("a") if self.font else []
        nodes = self.root.descendants()
        next_elements = [
            next_node
            for node, next_node in zip(nodes, nodes[1:])
            if node is self.font and isinstance(next_node, Element)
        ]
        return next_elements[0].all("a")[:1] if next_elements else []

    def _top_block(self) -> list[Element]:
        if self.layout == "recent":
            return self.container.all("a") if self.container else []
        return [
            a
            for a in self.anchors
            if self.stop_pos and self.stop_pos < a.pos < self.logo_pos and a.text
        ]

    def _status(self) -> str:
        failures = {
            "bad_name": self.page_dt is None,
            "missing": self.body is None,
            "no_content": not self.has_content,
            "too_few_anchors": len(self.anchors) <= 16,
            "no_container": self.layout == "recent" and self.container is None,
            "no_logo": self.layout == "early" and self.logo_pos is None,
            "no_stop_host": self.layout == "early" and self.stop_pos is None,
        }
        return next((status for status, failed in failures.items() if failed), "ok")

    def links(self) -> list[dict]:
        return [
            dict(
                page_dt=self.page_dt,
                pos=a.pos,
                url=a.href,
                hed=a.text,
                is_top=a in self.top,
                is_splash=a in self.splash,
            )
            for a in self.anchors
            if a.href and self.status == "ok"
        ]


@functools.cache
def _load_fetches(folder: str) -> list[Fetch]:
    return sorted(
        (Fetch(**row) for row in read_table_rows(folder, "snapshot_pages")),
        key=lambda f: (f.fetched_at, f.fetch_id),
    )


class Crawl:
    """The ``snapshot_pages`` and ``index_pages`` rows in ``folder`` that were fetched before ``until``."""

    def __init__(self, folder: str, until: datetime = datetime.max):
        self.fetches = [
            fetch for fetch in _load_fetches(folder) if fetch.fetched_at < until
        ]
        self.bodies = {
            fetch.url: fetch for fetch in self.fetches if fetch.body is not None
        }
        self.sheets = [
            index_page
            for index_page in read_table_rows(folder, "index_pages")
            if index_page["fetched_at"] < until
        ]
        self.manifest = []
        entries_per_day = Counter()
        for index_page in sorted(
            self.sheets, key=lambda index_page: index_page["fetch_id"]
        ):
            for anchor in parse(index_page["html"] or "").all("a"):
                url = anchor.href or ""
                day = index_page["index_day"]
                if (
                    url.lower().startswith("http://archive.example.com/data/")
                    and anchor.text != "^"
                    and parse_capture_time(url)
                ):
                    entries_per_day[day] += 1
                    self.manifest.append(
                        dict(
                            index_day=day,
                            seq=entries_per_day[day],
                            fetch_id=index_page["fetch_id"],
                            snapshot_url=url,
                            page_dt=parse_capture_time(url),
                        )
                    )

    def taken(
        self, start: date, end: date, page_limit: int | None = None
    ) -> list[dict]:
        """Return the deduplicated manifest entries selected for a harvest, each with its ``status`` and ``links``."""
        unique_entries = {}
        for entry in self.manifest:
            if (
                start <= entry["index_day"] < end
                and not 0 < (page_limit or 0) < entry["seq"]
            ):
                fetch = self.bodies.get(entry["snapshot_url"])
                result = (
                    {"status": fetch.status, "links": fetch.links()}
                    if fetch
                    else {"status": "missing", "links": []}
                )
                unique_entries.setdefault(
                    (entry["index_day"], entry["page_dt"]), entry | result
                )
        return list(unique_entries.values())

    def archive(
        self,
        start: date = date(2001, 11, 18),
        end: date = date(2018, 1, 1),
        page_limit: int | None = None,
    ) -> list[dict]:
        return [
            {
                "year_half": half_of(entry["index_day"]),
                "index_day": entry["index_day"],
                **link,
            }
            for entry in self.taken(start, end, page_limit)
            for link in entry["links"]
        ]
