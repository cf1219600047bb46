"""Aggregate a page's text length and punctuation counts by tag path from the root.

A *flow* groups the paths of the paragraphs, headings and lists within one layout element.
"""

import math
import re
from collections import Counter
from collections.abc import Collection, Iterable
from dataclasses import dataclass, field
from itertools import takewhile
from typing import NamedTuple

from colophon.llm.html_nodes import (
    HEADING_TAGS,
    PROSE_TAGS,
    Block,
    Element,
    Node,
    Page,
    parse_page,
)

# A text node is classified as a link if its link density exceeds this threshold.
_LINK_DENSITY_THRESHOLD = 0.6
# Minimum link count and maximum unlinked characters per link to classify it as a menu instead.
_MENU_LINKS, _SEPARATOR_CHARACTERS = 3, 3
# Minimum sentence length. A sentence must also contain punctuation.
_SENTENCE_CHARACTERS = 40

# HTML elements whose text is often nested in a wrapper element for styling.
_CELL_TAGS = frozenset("dd dt figcaption li td th".split())

_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？،؟।]")


class Ratios(NamedTuple):
    """Unlinked characters and punctuation marks per text node."""

    text: float = 0
    punctuation: float = 0

    def towards(self, other: "Ratios", weight: float) -> "Ratios":
        return Ratios(
            *((1 - weight) * start + weight * end for start, end in zip(self, other))
        )

    def fused(self) -> float:
        return math.sqrt(self.text * (1 + self.punctuation))


@dataclass(eq=False)
class TagPath(Node):
    """A tag path from the root, with its element count and text node totals.

    ``places`` holds each text node's block index, and ``sentences`` holds the flow of each text
    node that qualifies as a sentence.
    """

    children: dict[tuple, "TagPath"] = field(default_factory=dict)
    elements: int = 0
    places: list[int] = field(default_factory=list)
    characters: int = 0
    punctuation: int = 0
    sentences: list[Element] = field(default_factory=list)

    def ratios(self) -> Ratios:
        return Ratios(
            self.characters / len(self.places), self.punctuation / len(self.places)
        )


class TagPaths:
    """A page's ``paths`` (parents first), ``flows`` and ``blocks`` of (path, text) runs."""

    def __init__(self, html: str) -> None:
        page = parse_page(html)
        headline, self.headline_place = _find_headline(page)
        self.paths = [TagPath("")]
        self._of = {page.elements[0]: self.paths[0]}
        ancestors = set(headline.upwards()) if headline else set()
        child_counts = Counter(element.parent for element in page.elements)
        for element in page.elements[1:]:
            if _is_wrapper(element, child_counts):
                self._of[element] = self._of[element.parent]
                continue
            # Layout elements without a class differ only in whether they contain the headline.
            is_distinct = (
                element in ancestors
                and not element.classes
                and element.tag not in PROSE_TAGS
            )
            path_key = (
                element.tag,
                element.weight,
                element.role,
                element.classes,
                is_distinct,
            )
            self._of[element] = self._child(self._of[element.parent], path_key)
            self._of[element].elements += 1
        self.headline = self._of.get(headline)
        self.blocks = [
            self._count(block, index) for index, block in enumerate(page.blocks)
        ]
        self.flows: dict[TagPath, list[TagPath]] = {}
        for path in self.paths:
            if path.places:
                self.flows.setdefault(path.flow, []).append(path)

    def weights(self, forgiven: Collection[TagPath]) -> dict[TagPath, float]:
        """Return the product of the weights along each path, treating ``forgiven`` paths as 1."""
        products = {}
        for path in self.paths:
            products[path] = products.get(path.parent, 1) * (
                1 if path in forgiven else path.weight
            )
        return products

    def above(self, paths: Iterable[TagPath]) -> set[TagPath]:
        """Return the given paths and all their ancestors."""
        ancestors = set()
        for path in paths:
            ancestors |= {
                *takewhile(lambda node: node not in ancestors, path.upwards())
            }
        return ancestors

    def below(self, root: TagPath | None) -> set[TagPath]:
        """Return ``root`` and all its descendants."""
        subtree = {root} - {None}
        for path in self.paths:
            if path.parent in subtree:
                subtree.add(path)
        return subtree

    def has_body(self, flow: TagPath) -> bool:
        """Return whether a flow has sentences, averaging at least two per element that has any."""
        containers = [
            element for path in self.flows[flow] for element in path.sentences
        ]
        return len(containers) >= 2 * len(set(containers)) > 0

    def _child(self, parent: TagPath, path_key: tuple) -> TagPath:
        if path_key not in parent.children:
            parent.children[path_key] = TagPath(path_key[0], parent, *path_key[1:3])
            self.paths.append(parent.children[path_key])
        return parent.children[path_key]

    def _count(self, block: Block, block_index: int) -> list[tuple[TagPath, str]]:
        texts_by_element: dict[Element, list[str]] = {}
        for element, text in block.runs:
            texts_by_element.setdefault(element, []).append(text)
        paths = {element: self._of[element] for element in texts_by_element}
        for element, texts in texts_by_element.items():
            if text := normalize_whitespace(texts):
                if block.linked > _LINK_DENSITY_THRESHOLD * len(text):
                    is_menu = element.scope.tag not in HEADING_TAGS and _is_menu(
                        block, text
                    )
                    paths[element] = self._child(
                        paths[element], ("menu" if is_menu else "a",)
                    )
                path = paths[element]
                n_punct = len(_PUNCTUATION.findall(text))
                n_unlinked = max(len(text) - block.linked, 0)
                path.places.append(block_index)
                path.characters += n_unlinked
                path.punctuation += n_punct
                if (
                    n_punct
                    and n_unlinked >= _SENTENCE_CHARACTERS
                    and path.tag not in HEADING_TAGS
                ):
                    path.sentences.append(element.flow)
        return [(paths[element], text) for element, text in block.runs]


def normalize_whitespace(texts: Iterable[str]) -> str:
    """Concatenate the texts, trim the result and collapse whitespace runs to a single space."""
    return " ".join("".join(texts).split())


def _is_wrapper(element: Element, child_counts: Counter[Element]) -> bool:
    """Return whether the element only wraps a code line, quote attribution or cell's full text."""
    parent = element.parent
    if (
        element.tag not in ("div", "footer")
        or element.weight < 1
        or child_counts[element]
    ):
        return False
    fills_cell = (
        parent.tag in _CELL_TAGS and child_counts[parent] == 1 and not element.classes
    )
    return fills_cell or parent.tag in ("blockquote", "pre")


def _is_menu(block: Block, text: str) -> bool:
    n_unlinked = len(text) - block.linked
    return (
        block.links >= _MENU_LINKS and n_unlinked <= _SEPARATOR_CHARACTERS * block.links
    )


def _find_headline(page: Page) -> tuple[Element | None, int]:
    """Return the highest-scoring heading and its block index, taking the first on a tie.

    Headings that appear in the page title score higher, and those in boilerplate score lower.
    """
    weights = {}
    for element in page.elements:
        weights[element] = weights.get(element.parent, 1) * math.sqrt(element.weight)
    scores = {}
    for block_index, block in enumerate(page.blocks):
        if block.runs and (element := block.runs[0][0]).tag in ("h1", "h2"):
            if text := normalize_whitespace(
                text for node, text in block.runs if node.scope is element
            ):
                base_score = (3 if element.tag == "h1" else 1) * (
                    4 if text in page.title else 1
                )
                scores[element, block_index] = base_score * weights[element]
    return max(scores, key=scores.get, default=(None, 0))
