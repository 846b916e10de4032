"""Infer a site's page template from equivalence classes (Arasu and Garcia-Molina, 2003).

A *token* is an element or text block qualified by its *role*, its DOM path. Tokens with identical
per-page occurrence counts form an equivalence class. A class is *valid* if it is frequent, contains
markup, is consistently ordered, and nests within the previously accepted classes. The valid classes
make up the template, and the gaps between their tokens are its *slots*. The article is extracted
from the slots of the element that contains most of the slot text.
"""

from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass

from cartilha.llm.markup import HEADING_TAGS, PROSE_TAGS, Block, Element

Page = list[Element | Block]

# Minimum support for a class, as a page count and a fraction of all pages, to rule out coincidences.
MIN_PAGES = 4
MIN_PAGE_SHARE = 0.3

# Pages that differ in less than this fraction of their text are near-duplicates, not a template.
MIN_SLOT_SHARE = 0.1

_WRAPPER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)


@dataclass(frozen=True)
class TokenClass:
    """An equivalence class: its ordered tokens and their positions on each page where they occur."""

    tokens: tuple[Hashable, ...]
    positions: dict[int, list[int]]

    @property
    def repeats(self) -> bool:
        return any(
            len(page_positions) > len(self.tokens)
            for page_positions in self.positions.values()
        )

    def nests_in(self, outer: "TokenClass") -> bool:
        """Return whether each occurrence lies between two adjacent tokens of `outer`, or outside it."""
        size = len(self.tokens)
        return size == 1 or all(
            bisect(outer_positions, first) == bisect(outer_positions, last)
            for page_id, page_positions in self.positions.items()
            if (outer_positions := outer.positions.get(page_id))
            for first, last in zip(
                page_positions[::size], page_positions[size - 1 :: size], strict=True
            )
        )


class Template:
    """The shared template inferred from distinct pages of one site."""

    def __init__(self, pages: Sequence[Page]):
        _assign_roles(pages)
        classes = find_valid_classes([list(map(_to_token, page)) for page in pages])
        # A repeating class with fixed text, such as "Reply", is a list of comments or teasers.
        text_classes = (
            eq_class
            for eq_class in classes
            if any(isinstance(token, tuple) for token in eq_class.tokens)
        )
        self.listed_roles = {
            eq_class.tokens[0] for eq_class in text_classes if eq_class.repeats
        }
        self.pages = pages
        self.declared = list(map(_find_article_elements, pages))

        self.slots = _remove_template_blocks(
            list(map(self._readable, pages, self.declared)), classes
        )
        self.chars = list(map(_count_chars_by_element, pages, self.slots))
        self.slot_chars = Counter()
        for char_counts in self.chars:
            for element, count in char_counts.items():
                self.slot_chars[element.role] += count

    def main_texts(self) -> Iterator[str]:
        """Yield each page's main text by joining the slots within its article element."""
        for page, article_path, slots, char_counts in zip(
            self.pages, self.declared, self.slots, self.chars, strict=True
        ):
            article_subtree = _collect_subtrees(
                page, {self._article(page[0], article_path, char_counts)}
            )
            yield "\n".join(
                block.text for block in slots if block.element in article_subtree
            )

    def _readable(self, page: Page, article_path: set[Element]) -> list[Block]:
        """Return the non-boilerplate blocks. Within headers, keep only article headings."""
        elements = {item for item in page if isinstance(item, Element)}
        boilerplate = {
            e for e in elements if e.furniture or e.role in self.listed_roles
        }
        headers = {e for e in elements if "header" in (e.tag, e.label)}
        articles = {e for e in elements if e.tag in ("article", "main")}
        titles = {e for e in _collect_subtrees(page, articles) if e.tag in HEADING_TAGS}
        excluded = _collect_subtrees(page, boilerplate - article_path) | (
            _collect_subtrees(page, headers - article_path) - titles
        )
        return [
            item
            for item in page
            if isinstance(item, Block) and item.element not in excluded
        ]

    def _article(
        self,
        element: Element,
        article_path: set[Element],
        char_counts: dict[Element, int],
    ) -> Element:
        """Descend into the child with the most site-wide slot text, as long as no prose is excluded."""
        while element.tag != "article":
            candidates = [child for child in element.children if child in char_counts]
            best = max(
                candidates,
                key=lambda child: (self.slot_chars[child.role], char_counts[child]),
                default=None,
            )
            if children_on_path := article_path.intersection(element.children):
                (element,) = children_on_path
            elif best and (
                best.tag == "article"
                or self._holds_all_prose(best, candidates, char_counts)
            ):
                element = best
            else:
                break
        return element

    def _holds_all_prose(
        self, child: Element, candidates: list[Element], char_counts: dict[Element, int]
    ) -> bool:
        parent = child.parent
        if (
            child.tag not in _WRAPPER_TAGS
            or 2 * self.slot_chars[child.role] < self.slot_chars[parent.role]
        ):
            return False
        if char_counts[parent] > sum(
            char_counts[candidate] for candidate in candidates
        ):
            return False
        selector = (
            (child.tag, child.label) if child.label or child.tag == "section" else None
        )
        siblings = (
            candidate
            for candidate in candidates
            if candidate is not child and char_counts[candidate]
        )
        return not any(
            s.tag in PROSE_TAGS or s.role == child.role or (s.tag, s.label) == selector
            for s in siblings
        )


def find_valid_classes(pages: Sequence[Sequence[Hashable]]) -> list[TokenClass]:
    """Return the valid equivalence classes, outermost first. Tuple tokens are text; all others are markup."""
    inverted_index: dict[Hashable, list[tuple[int, int]]] = defaultdict(list)
    for page_id, page in enumerate(pages):
        for position, token in enumerate(page):
            inverted_index[token].append((page_id, position))

    # The ordered page ids of a token's occurrences are a sparse encoding of its occurrence vector.
    min_support = max(MIN_PAGES, MIN_PAGE_SHARE * len(pages))
    tokens_by_vector = defaultdict(list)
    for token, postings in inverted_index.items():
        if len(postings) >= min_support:
            tokens_by_vector[tuple(page_id for page_id, _ in postings)].append(token)

    valid_classes: list[TokenClass] = []
    for vector, tokens in sorted(
        tokens_by_vector.items(), key=lambda item: (-len(set(item[0])), len(item[0]))
    ):
        if len(set(vector)) < min_support or all(
            isinstance(token, tuple) for token in tokens
        ):
            continue
        occurrences = sorted(
            posting for token in tokens for posting in inverted_index[token]
        )
        if [
            pages[page_id][position] for page_id, position in occurrences
        ] != tokens * len(vector):
            continue
        positions = defaultdict(list)
        for page_id, position in occurrences:
            positions[page_id].append(position)
        candidate = TokenClass(tuple(tokens), dict(positions))
        if all(map(candidate.nests_in, valid_classes)):
            valid_classes.append(candidate)
    return valid_classes


def _to_token(item: Element | Block) -> Hashable:
    return item.role if isinstance(item, Element) else (item.element.role, item.text)


def _assign_roles(pages: Sequence[Page]) -> None:
    """Assign a role id to each DOM path, traversing the pages top-down.

    Sibling wrappers with the same tag and label, such as layout columns, get separate roles when
    every parent has the same number of them.
    """
    next_role = 0
    stack = [[page[0] for page in pages]]
    while stack:
        child_groups = defaultdict(lambda: defaultdict(list))
        for parent in stack.pop():
            parent.role = next_role
            for child in parent.children:
                child_groups[child.tag, child.label][parent].append(child)
        next_role += 1
        for (tag, _), by_parent in child_groups.items():
            sibling_groups = list(by_parent.values())
            if tag in _WRAPPER_TAGS and len(set(map(len, sibling_groups))) == 1:
                stack += zip(*sibling_groups, strict=True)
            else:
                stack.append(
                    [child for siblings in sibling_groups for child in siblings]
                )


def _collect_subtrees(page: Page, roots: set[Element]) -> set[Element]:
    elements = set(roots)
    for item in page if roots else ():
        if isinstance(item, Element) and item.parent in elements:
            elements.add(item)
    return elements


def _find_article_elements(page: Page) -> set[Element]:
    """Return the `article` around the first in-article `h1` (falling back to `main`) and its ancestors.

    These are never treated as boilerplate, even when a site wraps entire pages in a form.
    """
    elements = [item for item in page if isinstance(item, Element)]
    article_subtrees = _collect_subtrees(
        page, {e for e in elements if e.tag == "article"}
    )
    element = next(
        (e for e in elements if e.tag == "h1" and e in article_subtrees), None
    )
    while element and element.tag != "article":
        element = element.parent
    element = element or next((e for e in elements if e.tag == "main"), None)
    article_path = set()
    while element:
        article_path.add(element)
        element = element.parent
    return article_path


def _remove_template_blocks(
    pages: list[list[Block]], classes: list[TokenClass]
) -> list[list[Block]]:
    """Remove template blocks from each page, unless the shared text is really a duplicated article."""
    template_tokens = {token for eq_class in classes for token in eq_class.tokens}
    sitewide_tokens = {
        token
        for eq_class in classes
        if len(eq_class.positions) == len(pages)
        for token in eq_class.tokens
    }
    slots = []
    for blocks in pages:
        varying = [block for block in blocks if _to_token(block) not in sitewide_tokens]
        content = [
            block for block in varying if _to_token(block) not in template_tokens
        ]
        slots.append(
            content
            if _count_non_link_chars(content)
            >= MIN_SLOT_SHARE * _count_non_link_chars(varying)
            else varying
        )
    return (
        slots
        if sum(map(_count_non_link_chars, slots))
        >= MIN_SLOT_SHARE * sum(map(_count_non_link_chars, pages))
        else pages
    )


def _count_non_link_chars(blocks: list[Block]) -> int:
    return sum(len(block.text) - block.link_chars for block in blocks)


def _count_chars_by_element(page: Page, blocks: list[Block]) -> dict[Element, int]:
    """Count non-link characters for each element whose subtree contains any of `blocks`."""
    char_counts = defaultdict(int)
    for block in blocks:
        char_counts[block.element] += len(block.text) - block.link_chars
    for item in reversed(page):
        if item in char_counts and item.parent:
            char_counts[item.parent] += char_counts[item]
    return dict(char_counts)
