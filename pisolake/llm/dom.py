"""Parse HTML into a tree of block elements with text leaves. Nesting depth is unlimited."""

import re
from collections import Counter
from collections.abc import Callable, Iterator

from pyspark import cloudpickle

from pisolake.operators import markup

cloudpickle.register_pickle_by_value(markup)

TEXT_TAG = "#text"
# Confidence, based on markup, that an element is boilerplate rather than article content.
# Layout keywords only reach NAMED. Boilerplate tags, comment sections and ads are CERTAIN.
UNMARKED, DOUBTFUL, NAMED, CERTAIN = range(4)
# A headline may have a byline and a lead paragraph without being the article body.
LEAD_PARAGRAPHS = 2

# HTML tags grouped by their role in text extraction. All other tags are treated as inline.
_BLOCK_TAGS = set(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object select svg template textarea title video".split()
)
# Open elements that each start tag implicitly closes. Any block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = dict.fromkeys(["aside", "dialog", "footer", "menu", "nav"], CERTAIN)
_BOILERPLATE_TAGS |= dict.fromkeys(["form", "header"], DOUBTFUL)
_ADVERT_KEYWORDS = set("ad ads advert advertisement adverts sponsored".split())
_COMMENT_KEYWORDS = {"comment", "comments", "replies"}
_BOILERPLATE_KEYWORDS = _ADVERT_KEYWORDS | _COMMENT_KEYWORDS
_BOILERPLATE_KEYWORDS |= set(
    """banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies footer header
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related share
    sidebar social sponsor subscribe widget""".split()
)
# Classes with these prefixes describe the content, e.g. "has-sidebar" or "tag-cookies".
_MODIFIER_CLASS_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_DIGITS_PATTERN = re.compile(r"\d+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none", re.IGNORECASE)


class Node:
    """An element, or a leaf with the `texts` of one or more consecutive blocks of the same kind."""

    def __init__(self, tag: str, kind: str = "", mark: int = UNMARKED):
        self.tag = tag
        self.label = (tag, kind, mark)
        self.mark = mark
        self.children: list[Node] = []
        self.texts: list[str] = []
        self.only_links = True
        # Structural hash, equal for subtrees with the same structure and labels.
        self.shape = 0

    def walk(
        self, predicate: Callable[["Node"], bool] = lambda _: True
    ) -> Iterator["Node"]:
        """Yield this subtree in document order, pruning at nodes that fail `predicate`."""
        stack = [self]
        while stack:
            node = stack.pop()
            if predicate(node):
                yield node
                stack += reversed(node.children)


def parse_html(html: str) -> Node:
    """Build the tree. Unclosed elements close with their parents; unmatched end tags are ignored."""
    tokens = markup.MARKUP_PATTERN.split(html)
    builder = _TreeBuilder()
    builder.add_text(tokens[0])
    for raw_markup, text in zip(tokens[1::2], tokens[2::2], strict=True):
        if tag_match := markup.TAG_NAME_PATTERN.match(raw_markup):
            if tag_match[1]:
                builder.end(tag_match[2].lower())
            else:
                builder.start(tag_match[2].lower(), raw_markup[tag_match.end() :])
        builder.add_text(text)
    _normalize_tree(builder.open[0])
    _downgrade_article_container_marks(builder.open[0])
    return builder.open[0]


class _TreeBuilder:
    def __init__(self):
        self.open = [Node("")]
        self.open_tags = Counter()
        self.in_link = False
        # Maps each open element to the leaf that receives its subsequent text.
        self.leaves: dict[Node, Node] = {}

    def add_text(self, text: str) -> None:
        parent = self.open[-1]
        is_blank = not text or text.isspace()
        if parent not in self.leaves:
            if is_blank:
                return
            parent.children.append(self.leaves.setdefault(parent, Node(TEXT_TAG)))
        leaf = self.leaves[parent]
        leaf.texts.append(markup.decode(text))
        leaf.only_links &= self.in_link or not any(map(str.isalnum, text))

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag in ("script", "style", "html", "head", "body"):
            return
        if tag == "br":
            self.add_text(" ")
        self.in_link |= tag == "a"
        if tag in _BLOCK_TAGS:
            while self.open[-1].tag == "p" or self.open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            self.leaves.pop(self.open[-1], None)
        if tag in _VOID_TAGS or (tag == "svg" and raw_attributes.endswith("/>")):
            return
        kind, mark, is_excluded = _classify_element(
            tag, raw_attributes, self.open_tags["article"] > 0
        )
        # Excluded elements go on the stack but aren't attached to the tree, which drops their text.
        if tag in _BLOCK_TAGS or is_excluded:
            self.open.append(Node(tag, kind, mark))
            self.open_tags[tag] += 1
            if not is_excluded:
                self.open[-2].children.append(self.open[-1])

    def end(self, tag: str) -> None:
        self.in_link &= tag != "a"
        while self.open_tags[tag] and self._close() != tag:
            continue
        if tag == "p":
            self.leaves.pop(self.open[-1], None)

    def _close(self) -> str:
        tag = self.open.pop().tag
        self.open_tags[tag] -= 1
        return tag


def _classify_element(
    tag: str, raw_attributes: str, in_article: bool
) -> tuple[str, int, bool]:
    """Return an element's kind, its boilerplate mark, and whether to exclude it.

    Hidden elements, non-text elements and inline ads are excluded.
    """
    attributes = (
        markup.read_attributes(raw_attributes) if len(raw_attributes) > 1 else {}
    )
    # Ignore ids on headings and spans: a heading's anchor id is usually a slug of its text.
    is_heading_or_span = tag[1:].isdigit() or tag == "span"
    attribute_keys = (
        ("class", "role") if is_heading_or_span else ("class", "id", "role")
    )
    names = [name for key in attribute_keys for name in attributes.get(key, "").split()]
    exempt_names = {"header"} if in_article else set()
    mark = UNMARKED if tag in exempt_names else _BOILERPLATE_TAGS.get(tag, UNMARKED)
    is_excluded = tag in _NON_TEXT_TAGS or "hidden" in attributes
    is_excluded |= bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    for name in names:
        words = {word.lower() for word in _WORD_PATTERN.findall(name)} - exempt_names
        if words & _BOILERPLATE_KEYWORDS and not name.startswith(
            _MODIFIER_CLASS_PREFIXES
        ):
            has_only_keywords = words <= _BOILERPLATE_KEYWORDS
            is_comment_or_ad = words & _COMMENT_KEYWORDS or (
                has_only_keywords and words & _ADVERT_KEYWORDS
            )
            mark = max(
                mark,
                (
                    CERTAIN
                    if is_comment_or_ad
                    else NAMED if has_only_keywords else DOUBTFUL
                ),
            )
            is_excluded |= tag not in _BLOCK_TAGS and words <= _ADVERT_KEYWORDS
    return _DIGITS_PATTERN.sub("", names[0]) if names else "", mark, is_excluded


def _normalize_tree(root: Node) -> None:
    """Collapse whitespace, prune empty nodes and merge consecutive paragraphs of the same shape."""
    content_containers = set()
    for node in reversed(list(root.walk())):
        if node.tag == TEXT_TAG:
            text = " ".join("".join(node.texts).split())
            node.texts = [text] if text else []
        children = []
        for child in node.children:
            is_paragraph = [leaf.tag for leaf in child.children] == [
                TEXT_TAG
            ] and child.tag != "div"
            if is_paragraph and children and children[-1].shape == child.shape:
                prev_leaf, leaf = children[-1].children[0], child.children[0]
                prev_leaf.texts += leaf.texts
                prev_leaf.only_links &= leaf.only_links
            elif child.children or child.texts:
                children.append(child)
        node.children = children
        node.shape = hash((node.label, *(child.shape for child in children)))
        # <h1>, <main> and their ancestors may hold the article, so cap their mark at DOUBTFUL.
        if node.tag in ("h1", "main") or not content_containers.isdisjoint(children):
            content_containers.add(node)
            node.mark = min(node.mark, DOUBTFUL)


def _downgrade_article_container_marks(root: Node) -> None:
    """If no article is detected, downgrade NAMED containers with a heading and a body to DOUBTFUL."""
    if any(node.tag == "article" for node in root.walk(lambda node: node.mark < NAMED)):
        return
    heading_counts, paragraph_counts = _count_headings_and_texts(root, NAMED)
    if paragraph_counts[root] > (0 if heading_counts[root] else LEAD_PARAGRAPHS):
        return
    heading_counts, paragraph_counts = _count_headings_and_texts(root, CERTAIN)
    for node in heading_counts:
        if heading_counts[node] and paragraph_counts[node] > LEAD_PARAGRAPHS:
            node.mark = min(node.mark, DOUBTFUL)


def _count_headings_and_texts(
    root: Node, mark_threshold: int
) -> tuple[Counter, Counter]:
    """Count headings and other non-link texts per subtree, pruning at `mark_threshold` or above."""
    heading_counts = Counter()
    paragraph_counts = Counter()
    for node in reversed(list(root.walk(lambda node: node.mark < mark_threshold))):
        if node.tag in _HEADING_TAGS:
            heading_counts[node] = 1
        else:
            text_count = 0 if node.only_links else len(node.texts)
            heading_counts[node] = sum(heading_counts[child] for child in node.children)
            paragraph_counts[node] = text_count + sum(
                paragraph_counts[child] for child in node.children
            )
    return heading_counts, paragraph_counts
