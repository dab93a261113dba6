"""Infer a site's page template from token equivalence classes (Arasu and Garcia-Molina, 2003).

Tokens that occur equally often on each page were most likely generated by the same part of the template. Such a
class is valid if its tokens always appear in the same order, and if it lies entirely between two tokens of any class
that it overlaps. The valid classes nest to form the template, and the gaps between their tokens are its slots.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

from postlytics.llm.html_tokens import Token

# A slot is identified by the preceding template token. Content outside all classes belongs to slot None.
Slot = Token | None


def equivalence_classes(
    pages: Sequence[list[Token]], min_pages: int
) -> list[list[Token]]:
    """Group tokens by occurrence vector, in order of appearance. Skip text on fewer than ``min_pages`` pages."""
    vectors = defaultdict(list)
    for page_idx, tokens in enumerate(pages):
        for token, count in Counter(tokens).items():
            vectors[token].append((page_idx, count))
    classes = defaultdict(list)
    for token, vector in vectors.items():
        if not _is_text(token) or len(vector) >= min_pages:
            classes[tuple(vector)].append(token)
    return list(classes.values())


def _is_text(token: Token) -> bool:
    return isinstance(token[1], str)


def _split_invalid_class(tokens: list[Token]) -> list[list[Token]]:
    """Split an invalid class by element, or reduce a single-element class to its two tags, which are always valid."""
    by_role = defaultdict(list)
    for token in tokens:
        by_role[token[0]].append(token)
    return (
        list(by_role.values())
        if len(by_role) > 1
        else [[token for token in tokens if not _is_text(token)]]
    )


def _places(classes: list[list[Token]]) -> dict[Token, tuple[int, int, int]]:
    """Map each token to its class index, its position in the class, and the next expected position."""
    return {
        token: (class_idx, pos, (pos + 1) % len(tokens))
        for class_idx, tokens in enumerate(classes)
        for pos, token in enumerate(tokens)
    }


class Template:
    """Ordered equivalence classes of tokens. Tags determine their nesting, since text is always inside an element."""

    def __init__(self, classes: list[list[Token]]):
        # Text that recurs without its own markup is quoted or duplicated content, not part of the template.
        self.classes = [tokens for tokens in classes if not all(map(_is_text, tokens))]
        self._places = _places(self.classes)
        self._tag_places = _places(
            [
                [token for token in tokens if not _is_text(token)]
                for tokens in self.classes
            ]
        )

    @classmethod
    def deduce(cls, pages: Sequence[list[Token]], min_pages: int) -> "Template":
        """Compute the pages' equivalence classes and refine the invalid ones until all are valid.

        Ordering is resolved on all pages before nesting, so the result does not depend on page order.
        """
        template = cls(equivalence_classes(pages, min_pages))
        for find_violations in (cls.out_of_order, cls.crossing):
            while invalid := {
                idx for page in pages for idx in find_violations(template, page)
            }:
                template = template.weakened(invalid)
        return template

    def weakened(self, invalid: set[int]) -> "Template":
        """Return a new template with the classes at the given indices split or reduced."""
        splits = (
            _split_invalid_class(tokens) if idx in invalid else [tokens]
            for idx, tokens in enumerate(self.classes)
        )
        return Template([tokens for split in splits for tokens in split])

    def out_of_order(self, page: list[Token]) -> set[int]:
        """Return the indices of classes whose tokens appear out of order on this page."""
        expected_pos, invalid = defaultdict(int), set()
        for class_idx, pos, next_pos in filter(None, map(self._places.get, page)):
            if pos != expected_pos[class_idx]:
                invalid.add(class_idx)
            expected_pos[class_idx] = next_pos
        return invalid

    def crossing(self, page: list[Token]) -> set[int]:
        """Return one class index per improperly nested pair: the later class, unless it is already just two tags."""
        stack, invalid = [], set()
        for class_idx, pos, next_pos in filter(None, map(self._tag_places.get, page)):
            if pos == 0 and class_idx not in invalid:
                stack.append(class_idx)
            while class_idx not in invalid and stack[-1] != class_idx:
                invalid_idx = (
                    stack[-1] if len(self.classes[stack[-1]]) > 2 else class_idx
                )
                invalid.add(invalid_idx)
                stack.remove(invalid_idx)
            if next_pos == 0 and class_idx not in invalid:
                stack.pop()
        return invalid

    def texts(self, page: list[Token]) -> Iterator[tuple[int, Slot, bool]]:
        """For each text token of a source page, yield its index, its slot, and whether it is part of the template."""
        slot_stack: list[Slot] = [None]
        for token_idx, token in enumerate(page):
            if _is_text(token):
                yield token_idx, slot_stack[-1], token in self._places
                continue
            _, pos, next_pos = self._tag_places[token]
            if pos:
                slot_stack.pop()
            if next_pos:
                slot_stack.append(token)
