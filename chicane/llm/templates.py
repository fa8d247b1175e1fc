"""Infer a site's page template from the equivalence classes of its pages' tokens.

A token's occurrence vector holds its count on each page. Tokens generated by the same part of a
template have the same vector and form an equivalence class. A class is valid if its tokens always
appear in the same order and it nests with the other classes. The remaining gaps are the template's
slots.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from chicane.llm.markup import OPEN, TEXT, Token

Page = Sequence[Token]


class TemplatePosition(NamedTuple):
    """A token's equivalence class ID (``group``), its ``index`` in the class and the class ``size``."""

    group: int
    index: int
    size: int


Template = dict[Token, TemplatePosition]


def _find_equivalence_classes(
    pages: Sequence[Page], min_support: float
) -> list[list[Token]]:
    """Group frequent tokens by occurrence vector.

    Classes are sorted by descending support, and their tokens by first appearance.
    """
    vectors: dict[Token, list[tuple[int, int]]] = defaultdict(list)
    for page_index, page in enumerate(pages):
        for token, count in Counter(page).items():
            vectors[token].append((page_index, count))
    classes = defaultdict(list)
    for token, vector in vectors.items():
        if len(vector) >= min_support:
            classes[tuple(vector)].append(token)
    return [classes[vector] for vector in sorted(classes, key=len, reverse=True)]


def _build_template(classes: Sequence[Sequence[Token]]) -> Template:
    """Map tokens to template positions, skipping classes that have no opening tag.

    Text-only classes, such as a passage quoted by many articles, are not part of the layout.
    """
    return {
        token: TemplatePosition(class_id, index, len(tokens))
        for class_id, tokens in enumerate(classes)
        if any(token.kind == OPEN for token in tokens)
        for index, token in enumerate(tokens)
    }


def _find_unordered_classes(page: Page, template: Template) -> Iterator[int]:
    expected_index: dict[int, int] = {}
    for class_id, index, size in filter(None, map(template.get, page)):
        if index != expected_index.get(class_id, 0):
            yield class_id
        expected_index[class_id] = (index + 1) % size


def _find_overlapping_classes(page: Page, template: Template) -> Iterator[int]:
    """Yield the lower-support class of the first two ordered classes that overlap without nesting."""
    open_classes: list[int] = []
    for class_id, index, size in filter(None, map(template.get, page)):
        if index == 0:
            open_classes.append(class_id)
        if open_classes[-1] != class_id:
            yield max(class_id, open_classes[-1])
            return
        if index == size - 1:
            open_classes.pop()


def _split_by_element(tokens: Sequence[Token]) -> list[list[Token]]:
    """Split an invalid class into one class per element, or drop it if it has only one element."""
    tokens_by_role = defaultdict(list)
    for token in tokens:
        tokens_by_role[token.role].append(token)
    return list(tokens_by_role.values()) if len(tokens_by_role) > 1 else []


def infer_template(pages: Sequence[Page], min_pages: int, min_share: float) -> Template:
    """Build a template from the valid equivalence classes of frequent tokens.

    A token is frequent if it occurs on at least ``min_pages`` pages and ``min_share`` of all pages.
    """
    classes = _find_equivalence_classes(pages, max(min_pages, min_share * len(pages)))
    while True:
        template = _build_template(classes)
        invalid_ids = {
            class_id
            for page in pages
            for class_id in _find_unordered_classes(page, template)
        }
        invalid_ids = invalid_ids or {
            class_id
            for page in pages
            for class_id in _find_overlapping_classes(page, template)
        }
        if not invalid_ids:
            return template
        classes = [
            part
            for class_id, tokens in enumerate(classes)
            for part in (
                _split_by_element(tokens) if class_id in invalid_ids else [tokens]
            )
        ]


def fill_slots(
    page: Page, template: Template
) -> Iterator[tuple[int, TemplatePosition | None]]:
    """Yield the index and slot of each text token that is not part of the template.

    A slot is identified by the preceding token of the innermost enclosing class.
    """
    open_slots: list[TemplatePosition | None] = [None]
    for token_index, token in enumerate(page):
        if position := template.get(token):
            if position.index > 0:
                open_slots.pop()
            if position.index < position.size - 1:
                open_slots.append(position)
        elif token.kind == TEXT:
            yield token_index, open_slots[-1]
