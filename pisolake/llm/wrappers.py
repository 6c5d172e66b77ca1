"""Wrapper induction: learn the template shared by a host's pages and locate their articles.

Each page is aligned with and merged into a tree of slots. Text that is constant in a slot belongs
to the template, and the article is where the headline and body vary. Menus, adverts and comments
also vary, so links and explicitly marked boilerplate are ignored. Ambiguous markup, such as a form
or a "sidebar-left" class, is classified by the slot's actual content.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from copy import copy
from itertools import pairwise

from pisolake.llm.dom import DOUBTFUL, LEAD_PARAGRAPHS, NAMED, TEXT_TAG, Node
from pisolake.llm.tree_matching import TreeMatcher

# A text is constant if it appears in a slot on at least this fraction of the pages with that slot.
CONSTANT_SHARE = 0.8
# Within an article, constant text counts as template only if it is on at least this many pages.
MIN_TEMPLATE_PAGES = 4

# An ambiguous slot with more than this fraction of all varying prose is considered content.
_DOMINANT_SHARE = 2 / 3
_PROSE_TAGS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre"}


class Slot:
    """A wrapper node with content statistics across pages. Texts are identified by hash."""

    def __init__(self, label: tuple):
        self.label = label
        self.tag = label[0]
        self.mark = label[2]
        self.children: list[Slot] = []
        self.shape = 0
        self.pages = 0
        self.texts = Counter()
        self.unlinked_chars = Counter()
        self.is_furniture = False
        # Per-page averages of the varying content in this slot and its descendants.
        self.chars = self.headline_chars = self.paragraphs = 0.0
        self.varies = self.has_headline = self.is_declared = False

    def is_constant(self, digest: int, min_pages: int = 2) -> bool:
        return self.texts[digest] >= max(min_pages, CONSTANT_SHARE * self.pages)

    def measure(self) -> None:
        """Aggregate statistics over this slot's texts and children. Measure the children first."""
        varying = [digest for digest in self.texts if not self.is_constant(digest)]
        children = [child for child in self.children if not child.is_furniture]

        def average(own_total: float, values: Iterable[float]) -> float:
            child_total = sum(
                c.pages * value for c, value in zip(children, values, strict=True)
            )
            return (own_total + child_total) / max(self.pages, 1)

        prose = [digest for digest in varying if digest in self.unlinked_chars]
        self.chars = average(
            sum(map(self.unlinked_chars.get, prose)), (c.chars for c in children)
        )
        paragraph_counts = (
            c.paragraphs * (c.tag != TEXT_TAG or self.tag == "p") for c in children
        )
        self.paragraphs = average(sum(map(self.texts.get, prose)), paragraph_counts)
        self.varies = bool(varying) or any(child.varies for child in children)
        self.headline_chars = average(0, (child.headline_chars for child in children))
        self.has_headline = any(child.has_headline for child in children)
        if self.tag == "h1":
            self.headline_chars, self.has_headline = self.chars, self.varies
        self.is_declared = self.tag in ("article", "main") or any(
            c.is_declared for c in children
        )

    @property
    def prose(self) -> int:
        """The total number of varying characters across all pages, excluding headlines."""
        return round(self.pages * (self.chars - self.headline_chars))

    @property
    def has_body(self) -> bool:
        return self.paragraphs > LEAD_PARAGRAPHS

    @property
    def is_story(self) -> bool:
        """Whether the slot has prose and at least two of: headline, body, article or main tag."""
        return (
            self.prose > 0 and self.has_headline + self.has_body + self.is_declared >= 2
        )


class Wrapper:
    """A learned template that stores no pages or texts. Add all pages before extracting text."""

    def __init__(self):
        self._root = Slot(Node("").label)
        self._contents = set()
        self._is_settled = False

    def add(self, page: Node) -> list[Slot]:
        """Align a page, and return the slot of each of its nodes in document order."""
        content_nodes = page.walk(lambda node: node.mark < NAMED)
        content_hash = hash(tuple((node.label, *node.texts) for node in content_nodes))
        is_new_content = content_hash not in self._contents
        self._contents.add(content_hash)

        matches = TreeMatcher().match(page, self._root)
        slots = {page: self._root}
        nodes = [*page.walk()]
        for node in nodes:
            slot, merged, next_index = slots[node], [], 0
            if is_new_content:
                text_lengths = {hash(text): len(text) for text in node.texts}
                slot.pages += 1
                slot.texts.update(text_lengths.keys())
                slot.unlinked_chars.update({} if node.only_links else text_lengths)
            for child in node.children:
                if child in matches:
                    merged += slot.children[next_index : matches[child] + 1]
                    next_index = matches[child] + 1
                else:
                    merged.append(Slot(child.label))
                slots[child] = merged[-1]
            slot.children, slot.mark = merged + slot.children[next_index:], min(
                slot.mark, node.mark
            )
        for slot in map(slots.get, reversed(nodes)):
            slot.shape = hash((slot.label, *(child.shape for child in slot.children)))
        return list(map(slots.get, nodes))

    def main_text(self, page: Node, slots: Sequence[Slot]) -> str:
        """Extract a page's article text, given the slots that `add` returned for it."""
        if not self._is_settled:
            self._settle()
        node_slots = dict(zip(page.walk(), slots, strict=True))
        *_, article = roots = _find_article(page, node_slots)
        nodes = [
            n
            for root in roots
            for n in root.walk(lambda n: not node_slots[n].is_furniture)
        ]
        # Keep headings and paragraphs within the prose even if they contain only links.
        prose_nodes = {
            c
            for n in nodes
            if node_slots[n].chars
            for c in n.children
            if c.tag in _PROSE_TAGS
        }
        blocks = [
            (text, node_slots[leaf].is_constant(hash(text), MIN_TEMPLATE_PAGES))
            for previous, leaf in pairwise(nodes)
            if not leaf.only_links
            or article.tag == "article"
            or previous.tag == "h1"
            or previous in prose_nodes
            for text in leaf.texts
        ]
        # If the article barely varies, the pages are near-duplicates, so keep the constant text.
        constant_chars = sum(len(text) for text, is_constant in blocks if is_constant)
        is_near_duplicate = (
            article.tag == "article" and constant_chars > 2 * node_slots[article].chars
        )
        return "\n".join(
            text for text, is_constant in blocks if is_near_duplicate or not is_constant
        )

    def _settle(self) -> None:
        """Flag boilerplate slots and compute statistics for the rest."""
        slots = [self._root]
        for slot in slots:
            slot.is_furniture = slot.mark >= NAMED
            slots += [] if slot.is_furniture else slot.children
        ambiguous = [slot for slot in slots if slot.mark == DOUBTFUL]

        def compute_stats(exclude_ambiguous: bool) -> None:
            for slot in ambiguous:
                slot.is_furniture = exclude_ambiguous
            for slot in reversed(slots):
                slot.measure()

        if ambiguous:
            compute_stats(exclude_ambiguous=True)
            unmarked = copy(self._root)
            compute_stats(exclude_ambiguous=False)
            ambiguous = [
                slot for slot in ambiguous if not self._is_content(slot, unmarked)
            ]
        compute_stats(exclude_ambiguous=True)
        self._is_settled = True

    def _is_content(self, slot: Slot, unmarked: Slot) -> bool:
        """Return whether an ambiguous slot holds an article, or a part that unmarked slots lack."""
        root, (_, _, label_mark) = self._root, slot.label
        if (
            slot.has_headline
            and not unmarked.has_headline
            and (root.pages > 1 or slot.prose)
        ):
            return True
        is_redundant = unmarked.has_body or (
            unmarked.has_headline and unmarked.prose > 0
        )
        is_dominant = slot.prose > _DOMINANT_SHARE * root.prose
        if label_mark >= NAMED:
            return is_dominant and not is_redundant
        if slot.tag == "section":
            # Assume a name unique to one page was generated from the section's own heading.
            is_page_specific = slot.pages == 1 and root.pages >= MIN_TEMPLATE_PAGES
            return slot.is_story or slot.has_body or is_dominant or is_page_specific
        is_main_body = slot.has_body and (is_dominant or not unmarked.has_body)
        return slot.is_story or is_main_body or (is_dominant and not is_redundant)


def _find_article(page: Node, node_slots: dict[Node, Slot]) -> list[Node]:
    """Return the article element, preceded by its headline element if the two are separate.

    The search descends into an article-like child, or else the one with the most varying text, and
    stops when going deeper would exclude varying prose.
    """

    def is_content(node: Node) -> bool:
        return not node_slots[node].is_furniture

    def rank_key(node: Node) -> tuple:
        slot = node_slots[node]
        return slot.has_headline and slot.has_body, slot.is_story, slot.chars

    # Pages with the same article have no variation to locate it by, so fall back to the markup.
    if not node_slots[page].has_headline and not node_slots[page].has_body:
        article = next(
            (node for node in page.walk(is_content) if node.tag == "article"), page
        )
        if article is not page and any(
            node.tag == "h1" for node in article.walk(is_content)
        ):
            return [article]

    headlines, node = [], page
    while node.tag != "article":
        children = list(filter(is_content, node.children))
        varying = [child for child in children if node_slots[child].chars]
        if not varying:
            break
        best = max(varying, key=rank_key)
        slot, total = node_slots[best], sum(
            node_slots[child].chars for child in varying
        )
        # A teaser can have a headline and an article tag too, so prefer a body over twice its size.
        bodies = [
            c
            for c in varying
            if node_slots[c].has_body and node_slots[c].chars > 2 * slot.chars
        ]
        if bodies and not slot.has_body:
            best = max(bodies, key=rank_key)
            slot = node_slots[best]
        has_prose = any(child.tag in _PROSE_TAGS for child in varying)
        is_complete = slot.is_story and (slot.is_declared or not has_prose)
        is_subsection = sum(child.tag == best.tag == "section" for child in varying) > 1
        is_fragment = (
            has_prose
            or is_subsection
            or best.tag == TEXT_TAG
            or 2 * slot.chars <= total
        )
        if is_fragment and not is_complete:
            break
        preceding = [
            c for c in children[: children.index(best)] if not node_slots[c].is_story
        ]
        headline_nodes = [
            child for child in preceding if node_slots[child].has_headline
        ]
        if headline_nodes and not slot.has_headline:
            headlines = [
                max(headline_nodes, key=lambda child: node_slots[child].headline_chars)
            ]
        node = best
    return [*headlines, node]
