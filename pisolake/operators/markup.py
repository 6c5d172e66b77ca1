"""Parse the portal's HTML inside Spark tasks.

Spark's XPath functions need well-formed XML, which fetched pages are not. This module only extracts
raw text and links from a page; all cleaning happens downstream in column expressions.
"""

import re
from bisect import bisect_left
from html import unescape
from html.entities import html5
from operator import attrgetter

# Maps a tag and CSS class in the portal's markup to the element's role.
ROLES = {
    ("div", "item-info-container"): "card",
    ("a", "item-link"): "link",
    ("span", "item-price"): "price",
    ("span", "item-detail"): "detail",
    ("p", "ellipsis"): "description",
    ("a", "icon-arrow-right-after"): "next",
    ("span", "main-info__title-main"): "heading",
    ("span", "main-info__title-minor"): "place",
    ("span", "info-data-price"): "asking",
    ("div", "info-features"): "features",
    ("p", "update-note"): "note",
}

_ROLE_TAGS = {tag for tag, _ in ROLES}
# Void elements, and those that `MARKUP_PATTERN` matches with their content as a single token.
_EMPTY_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr script style".split()
)
_TAG_REST_PATTERN = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?+[^>=]*+)*+>?"""
MARKUP_PATTERN = re.compile(
    rf"""(<(?:
        /[^>]*+>?
      | (?i:script)(?=[\s/>]){_TAG_REST_PATTERN}.*?(?:</(?i:script)(?=[\s/>])[^>]*+>?|\Z)
      | (?i:style)(?=[\s/>]){_TAG_REST_PATTERN}.*?(?:</(?i:style)(?=[\s/>])[^>]*+>?|\Z)
      | [a-zA-Z]{_TAG_REST_PATTERN}
      | !--.*?(?:-->|\Z)
      | [!?][^>]*+>?
    ))""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
TAG_NAME_PATTERN = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)", re.ASCII)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", re.ASCII
)
_UNQUOTED_END_PATTERN = re.compile(r"""=\s*+[^\s"'=]*+\Z""", re.ASCII)
_NAMED_REFERENCE = re.compile(r"&(?=([a-zA-Z0-9]+[;=]?))")
_CLASS_NAME_PATTERN = re.compile(r"\S+", re.ASCII)
# Scheme, authority, path, query and fragment with their delimiters, per RFC 3986, appendix B.
_URL = re.compile(
    r"([a-zA-Z][a-zA-Z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", re.DOTALL
)
_AUTHORITY_PATTERN = re.compile(
    r"[^\[\]]*|//(?:[^\[\]]*@)?\[[0-9a-fA-F:.]+\](?::[0-9]*)?"
)
# The scheme and full authority of an HTTP(S) URL, unless the authority contains a bracket.
_PLAIN_ORIGIN_PATTERN = re.compile(r"https?://[^/?#\[\]]*+(?![\[\]])")

# A parsed tag: (name, is_end_tag, is_empty, roles, href).
Tag = tuple[str, bool, bool, set[str], str | None]

# Most tags recur on every page, so each worker caches the parsed result.
_TAG_CACHE_SIZE = 4096
_MAX_CACHED_TAG_LENGTH = 500
_tag_cache: dict[str, Tag] = {}


class Element:
    """An HTML element spanning the tokens from `start` to `end`.

    `texts` holds its direct text nodes as (position, text) pairs.
    """

    __slots__ = ("tag", "roles", "href", "start", "end", "texts")

    def __init__(
        self, tag: str, roles: set[str], href: str | None, start: int, end: int
    ):
        self.tag, self.roles, self.href = tag, roles, href
        self.start, self.end = start, end
        self.texts: list[tuple[int, str]] = []


def read_result_page(url: str, html: str) -> tuple[list[tuple], str | None]:
    """Extract the page's cards and the URL of the next page."""
    elements = _find_elements(MARKUP_PATTERN.split(html))
    cards = [
        _read_card(url, _get_descendants(elements, index))
        for index, element in enumerate(elements)
        if "card" in element.roles
    ]
    return cards, _resolve_first_link(
        url, [link.href for link in elements if "next" in link.roles]
    )


def read_next_link(url: str, html: str) -> tuple[str | None]:
    """Extract only the URL of the next page, which doesn't require tracking element nesting."""
    anchors = (markup for markup in MARKUP_PATTERN.findall(html) if markup[1] in "aA")
    tags = (_tag_cache.get(markup) or _cache_tag(markup) for markup in anchors)
    return (
        _resolve_first_link(url, [href for *_, roles, href in tags if "next" in roles]),
    )


def read_detail_page(_url: str, html: str) -> tuple[str | None, ...]:
    """Extract the full text of the title, location, price, area and update note."""
    tokens = MARKUP_PATTERN.split(html)
    elements = _find_elements(tokens)
    first_by_role = {
        role: element for element in reversed(elements) for role in element.roles
    }
    if "features" in first_by_role:
        features = _get_descendants(elements, elements.index(first_by_role["features"]))
        first_by_role["area"] = next(
            (element for element in features if element.tag == "span"), None
        )
    field_elements = (
        first_by_role.get(role)
        for role in ("heading", "place", "asking", "area", "note")
    )
    return tuple(
        element and "".join(map(decode, tokens[element.start + 1 : element.end : 2]))
        for element in field_elements
    )


def resolve_link(base_url: str, href: str | None) -> str | None:
    """Resolve a link to an absolute URL per RFC 3986, or None if missing, empty or unresolvable.

    `urljoin` deviates from the RFC in ways that change a URL's last segment, and thus the listing id.
    """
    if not href:
        return None
    # Fast path: most links are simple root-relative paths that need no parsing.
    is_simple_path = href[0] == "/" and not href.startswith("//") and "/." not in href
    if is_simple_path and (origin := _PLAIN_ORIGIN_PATTERN.match(base_url)):
        return origin[0] + href
    scheme, authority, path, query, fragment = _URL.match(href).groups("")
    if not scheme:
        scheme, base_authority, base_path, base_query, _ = _URL.match(base_url).groups(
            ""
        )
        if not authority:
            authority = base_authority
            if not path:
                path, query = base_path, query or base_query
            elif not path.startswith("/"):
                base_dir = base_path[: base_path.rfind("/") + 1]
                path = (base_dir or ("/" if authority else "")) + path
    if not scheme or not _AUTHORITY_PATTERN.fullmatch(authority):
        return None
    return scheme + authority + _remove_dot_segments(path) + query + fragment


def _remove_dot_segments(path: str) -> str:
    if "/." not in path:
        return path
    root, *segments = path.split("/")
    normalized = []
    for segment in segments:
        if segment == "..":
            del normalized[-1:]
        elif segment != ".":
            normalized.append(segment)
    if segments[-1] in (".", ".."):
        normalized.append("")
    return "/".join([root, *normalized])


def _resolve_first_link(base_url: str, hrefs: list[str | None]) -> str | None:
    for href in hrefs:
        if href is not None:
            return resolve_link(base_url, href)
    return None


def _read_card(page_url: str, elements: list[Element]) -> tuple:
    hrefs, titles, prices, details, descriptions = [], [], [], [], []
    for element in elements:
        roles = element.roles
        if "link" in roles:
            hrefs.append(element.href)
            titles += element.texts
        if "price" in roles:
            prices += element.texts
        if "detail" in roles:
            details += element.texts
        if "description" in roles:
            descriptions += element.texts
    return (
        _resolve_first_link(page_url, hrefs),
        decode(min(titles)[1]) if titles else None,
        decode(min(prices)[1]) if prices else None,
        [decode(text) for _, text in sorted(details)],
        decode(min(descriptions)[1]) if descriptions else "",
    )


def decode(text: str) -> str:
    try:
        return unescape(text) if "&" in text else text
    except ValueError:
        # A numeric entity with thousands of digits exceeds Python's integer conversion limit.
        return text


def read_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes and decode the character references in their values.

    As in HTML, `&region=5` and `&copy=1` are preserved: a named reference must be a complete entity
    name that is not followed by `=`.
    """
    attributes = {}
    for name, double_quoted, single_quoted, unquoted in reversed(
        _ATTRIBUTE_PATTERN.findall(source)
    ):
        value = double_quoted or single_quoted or unquoted
        if "&" in value:
            value = decode(
                _NAMED_REFERENCE.sub(lambda m: "&" if m[1] in html5 else "&amp;", value)
            )
        attributes[name.lower()] = value
    return attributes


def _get_descendants(elements: list[Element], index: int) -> list[Element]:
    end = bisect_left(elements, elements[index].end, key=attrgetter("start"))
    return elements[index + 1 : end]


def _find_elements(tokens: list[str]) -> list[Element]:
    """Collect `<span>` elements and elements with a role from alternating text and markup tokens.

    Unclosed elements end with their parent or the page. Unmatched end tags don't split text nodes.
    """
    elements = []
    parent_stack = []
    open_tag_counts = {}
    current_tag, current, end = "", None, len(tokens)
    for index in range(1, end, 2):
        markup, text = tokens[index], tokens[index + 1]
        tag, is_end_tag, is_empty, roles, href = _tag_cache.get(markup) or _cache_tag(
            markup
        )
        if not is_end_tag:
            element = None
            if roles or tag == "span":
                element = Element(tag, roles, href, index, index if is_empty else end)
                elements.append(element)
            if not is_empty:
                open_tag_counts[tag] = open_tag_counts.get(tag, 0) + 1
                parent_stack.append((current_tag, current))
                current_tag, current = tag, element
        elif open_tag_counts.get(tag):
            closed_tag = None
            while closed_tag != tag:
                closed_tag = current_tag
                open_tag_counts[closed_tag] -= 1
                if current is not None:
                    current.end = index
                current_tag, current = parent_stack.pop()
        elif current and current.texts and current.texts[-1][0] == index - 2:
            text = current.texts.pop()[1] + text
        if text and current is not None:
            current.texts.append((index, text))
    return elements


def _cache_tag(markup: str) -> Tag:
    if len(_tag_cache) >= _TAG_CACHE_SIZE:
        _tag_cache.clear()
    tag = _read_tag(markup)
    if len(markup) <= _MAX_CACHED_TAG_LENGTH:
        _tag_cache[markup] = tag
    return tag


def _read_tag(markup: str) -> Tag:
    name_match = TAG_NAME_PATTERN.match(markup)
    if not name_match or markup[-1] != ">":
        return "", False, True, set(), None
    tag = name_match[2].lower()
    roles = set()
    href = None
    if tag in _ROLE_TAGS:
        attributes = read_attributes(markup[name_match.end() :])
        classes = _CLASS_NAME_PATTERN.findall(attributes.get("class", ""))
        roles = {ROLES[tag, name] for name in classes if (tag, name) in ROLES}
        href = attributes.get("href")
    is_empty = tag in _EMPTY_TAGS or (
        markup[-2] == "/" and not _UNQUOTED_END_PATTERN.search(markup)
    )
    return tag, bool(name_match[1]), is_empty, roles, href
