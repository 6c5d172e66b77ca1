"""Naive reference parsers for the page archives, built on the standard library's HTML parser."""

import re
import unicodedata
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit

from pisolake.sources import tables
from tests.samples import read_rows


@dataclass
class Node:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    def descendants(self) -> Iterator["Node"]:
        for child in self.children:
            if isinstance(child, Node):
                yield child
                yield from child.descendants()

    def select(self, selector: str) -> list["Node"]:
        return [node for node in self.descendants() if node.matches(selector)]

    def matches(self, selector: str) -> bool:
        tag, *classes = selector.split(".")
        return self.tag == tag and set(classes) <= set(
            self.attributes.get("class", "").split()
        )

    def texts(self, selector: str | None = None) -> Iterator[str]:
        """Yield all descendant text nodes, or only those whose parent matches `selector`."""
        for child in self.children:
            if isinstance(child, Node):
                yield from child.texts(selector)
            elif selector is None or self.matches(selector):
                yield child


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Node("", {})]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {name: value or "" for name, value in reversed(attrs)})
        self.path[-1].children.append(node)
        if tag not in ("br", "img", "link", "meta", "hr", "input"):
            self.path.append(node)

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.path) if node.tag == tag]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        children = self.path[-1].children
        if self.path[-1].tag in ("script", "style"):
            return
        if children and isinstance(children[-1], str):
            children[-1] += data
        else:
            children.append(data)

    def handle_comment(self, data):
        self.path[-1].children.append(Node("comment", {}))


def parse_html(html: str | None) -> Node:
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.path[0]


def find_first_link(node: Node, selector: str, base_url: str) -> str | None:
    hrefs = [
        link.attributes["href"]
        for link in node.select(selector)
        if "href" in link.attributes
    ]
    try:
        return urljoin(base_url, hrefs[0]) if hrefs and hrefs[0] else None
    except ValueError:
        return None


def cards_of(page: dict) -> list[dict]:
    return [
        {
            "page_url": page["url"],
            "fetched_at": page["fetched_at"],
            "card_pos": position,
            "href": find_first_link(node, "a.item-link", page["url"]),
            "title": next(node.texts("a.item-link"), None),
            "price_text": next(node.texts("span.item-price"), None),
            "details": list(node.texts("span.item-detail")),
            "description": next(node.texts("p.ellipsis"), ""),
            "crawl_id": page["crawl_id"],
        }
        for position, node in enumerate(
            parse_html(page["html"]).select("div.item-info-container")
        )
    ]


def allowed_next_url(page: dict) -> str | None:
    url = find_first_link(
        parse_html(page["html"]), "a.icon-arrow-right-after", page["url"]
    )
    parts = urlsplit(url or "")
    is_allowed_host = f".{parts.hostname}".endswith(".listings.example")
    return url if parts.scheme in ("http", "https") and is_allowed_host else None


def page_depths(lake: str) -> dict[tuple[str, str], int]:
    active_ids = {row["municipio_id"] for row in read_rows(lake, tables.ACTIVATIONS)}
    seed_urls = {
        town["url"]
        for town in read_rows(lake, tables.TOWNS)
        if town["id"] in active_ids
    }
    links = {}
    for page in read_rows(lake, tables.RESULT_PAGES):
        crawl_id = page["crawl_id"]
        links.setdefault((crawl_id, page["url"]), set()).add(
            (crawl_id, allowed_next_url(page))
        )
    depths = {page: 0 for page in links if page[1] in seed_urls}
    queue = deque(depths)
    while queue:
        page = queue.popleft()
        for next_page in links[page]:
            if next_page in links and next_page not in depths:
                depths[next_page] = depths[page] + 1
                queue.append(next_page)
    return depths


def parse_bigint(text: str | None) -> int | None:
    if text is None or not re.fullmatch("[+-]?[0-9]+", text.strip()):
        return None
    return int(text) if -(2**63) <= int(text) < 2**63 else None


def town_key(town: str | None) -> str | None:
    if town is None:
        return None
    compact = re.sub("[ ']", "", town.lower().rpartition(", ")[2])
    base_chars = (
        char
        for char in unicodedata.normalize("NFD", compact)
        if not unicodedata.combining(char)
    )
    return "".join({"’": "'", "\xa0": " "}.get(char, char) for char in base_chars)


def parse_listing_id(url: str | None) -> int | None:
    match = re.fullmatch(
        r"https://listings\.example/inmueble/([0-9]{9})/(.*)", url or "", re.DOTALL
    )
    return (
        int(match[1]) if match and not set(match[2]) & set("\n\r\u2028\u2029") else None
    )


def details_of(page: dict) -> dict:
    def get_first_text(nodes: list[Node]) -> str | None:
        return "".join(nodes[0].texts()) if nodes else None

    root = parse_html(page["html"])
    features = root.select("div.info-features")
    area = get_first_text(features[0].select("span")) if features else None
    price = get_first_text(root.select("span.info-data-price"))
    note = get_first_text(root.select("p.update-note"))
    return {
        "url": page["url"],
        "fetched_at": page["fetched_at"],
        "nombre": get_first_text(root.select("span.main-info__title-main")),
        "precio": parse_bigint(price and re.sub(r"^[ €.]+|[ €.]+\Z|\.", "", price)),
        "metros": parse_bigint(area and area.replace(" m²", "")),
        "town_key": town_key(
            get_first_text(root.select("span.main-info__title-minor"))
        ),
        "note": note and note.strip(),
    }
