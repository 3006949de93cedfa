"""Select the article content from a page's variable (non-template) slots."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Mapping, Set
from itertools import pairwise
from typing import NamedTuple

from starsift.llm.kernels.markup import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    TextBlock,
    Element,
    Page,
)

# Score multiplier for a container that is marked as main content or follows the headline.
_HINT_FACTOR = 4
# An element with multiple links and at least this link density is treated as a menu.
_MENU_LINK_DENSITY = 0.6
# Template text in these elements is kept when it directly precedes article text.
_LABEL_TAGS = HEADING_TAGS - {"h1"} | {"caption", "dt", "th"}


class Template(NamedTuple):
    """The structure shared by a host's pages, keyed by token.

    `fixed` holds the template's static text. `prose` is the mean length of the variable text in
    each element. `records` are repeated elements with several fields, such as comments.
    """

    fixed: Set[int]
    prose: Mapping[int, float]
    records: Set[int]


EMPTY_TEMPLATE = Template(frozenset(), {}, frozenset())


def extract_article_blocks(page: Page, template: Template) -> list[TextBlock]:
    """Return the article's text blocks, including the headline, in document order."""
    variable_blocks = [
        block for block in page.blocks if block.token not in template.fixed
    ]
    boilerplate_roots = _find_marked_boilerplate(page, variable_blocks)
    containers = get_text_containers(page)
    boilerplate = _get_subtree_elements(page, boilerplate_roots)
    blocks = [block for block in variable_blocks if block.element not in boilerplate]
    main_container = (
        _find_main_container(page, blocks, containers, template) if blocks else None
    )
    if main_container is None:
        return []
    article_root = _expand_to_article(main_container)
    article_elements = _get_subtree_elements(page, {article_root})
    excluded = _get_subtree_elements(
        page,
        _find_menus_and_trailing_records(
            page,
            blocks,
            article_elements - {article_root},
            template,
            main_container,
            containers,
        ),
    )
    article_elements -= excluded | boilerplate - _find_article_headings(
        page, boilerplate_roots, article_elements
    )
    body = [block for block in variable_blocks if block.element in article_elements]
    selected_ids = set(
        map(
            id,
            body
            + _find_headline_and_lead(
                page, variable_blocks, body, article_root, boilerplate
            ),
        )
    )
    for next_block, block in pairwise(reversed(page.blocks)):
        if (
            id(next_block) in selected_ids
            and block.element.tag in _LABEL_TAGS
            and block.element in article_elements
        ):
            selected_ids.add(id(block))
    return [block for block in page.blocks if id(block) in selected_ids]


def get_text_containers(page: Page) -> dict[Element, Element]:
    """Map each element to its text's container. A `div` used as a paragraph is not a container."""
    n_blocks = Counter(block.element for block in page.blocks)
    containers = {}
    for element in page.elements:
        name = element.traits.name
        is_paragraph = (
            element.tag == "div"
            and not element.children
            and n_blocks[element] == 1
            and (not name or element.parent.children["div", name] > 1)
        )
        is_container = element.tag in CONTAINER_TAGS and not is_paragraph
        containers[element] = (
            element
            if is_container or _is_landmark(element, "article")
            else containers[element.parent]
        )
    return containers


def prose_length(block: TextBlock) -> int:
    return len(block.text) - block.n_linked


def _is_landmark(element: Element, landmark: str) -> bool:
    return landmark in (element.tag, element.traits.landmark)


def _get_subtree_elements(page: Page, roots: Set[Element]) -> set[Element]:
    """Return `roots` and all their descendants."""
    subtree = set(roots)
    if subtree:
        for element in page.elements:
            if element.parent in subtree:
                subtree.add(element)
    return subtree


def _get_ancestor_path(element: Element | None) -> list[Element]:
    path = []
    while element:
        path.append(element)
        element = element.parent
    return path


def _sum_by_element(
    page: Page, blocks: list[TextBlock], metric: Callable[[TextBlock], int]
) -> Counter:
    """Sum `metric` over the blocks in each element's subtree."""
    totals = Counter()
    for block in blocks:
        totals[block.element] += metric(block)
    for element in reversed(page.elements):
        if element in totals:
            totals[element.parent] += totals[element]
    return totals


def _find_marked_boilerplate(
    page: Page, variable_blocks: list[TextBlock]
) -> set[Element]:
    """Return the elements that the markup itself identifies as boilerplate.

    Name hints can give false positives: a heading may be named after its subject, a wrapper after
    the sidebar inside it, and a form may wrap the whole page. They are therefore ignored for
    headings, and for elements that contain the main landmark, an article's headline, or a headline
    and most of the prose.
    """
    explicit = {el for el in page.elements if el.is_around_article or el.traits.hidden}
    hinted = {el for el in page.elements if el.traits.purposes or el.tag == "form"}
    main = next((el for el in page.elements if _is_landmark(el, "main")), None)
    prose_lengths = _sum_by_element(page, variable_blocks, prose_length)
    article_elements = _get_subtree_elements(
        page, {el for el in page.elements if _is_landmark(el, "article")}
    )
    headlines = [block for block in variable_blocks if block.element.tag == "h1"]
    n_article_headlines = _sum_by_element(
        page, headlines, lambda block: block.element in article_elements
    )
    wrappers = {
        el
        for el in hinted.intersection(n_article_headlines)
        if 2 * prose_lengths[el] > prose_lengths[None]
        or (n_article_headlines[el] and el.parent not in article_elements)
    }
    false_positives = wrappers.union(
        _get_ancestor_path(main), (el for el in hinted if el.tag in HEADING_TAGS)
    )
    return explicit | hinted - false_positives


def _find_article_headings(
    page: Page, boilerplate_roots: set[Element], article_elements: set[Element]
) -> set[Element]:
    """Return the headings to keep, since an article or section header is not a site header."""
    headers = {el for el in boilerplate_roots & article_elements if el.is_just_header}
    if not headers:
        return set()
    section_elements = _get_subtree_elements(
        page,
        {
            el
            for el in article_elements
            if _is_landmark(el, "article") or el.tag == "section"
        },
    )
    retained = section_elements - _get_subtree_elements(
        page, boilerplate_roots - (headers & section_elements)
    )
    return {el for el in retained if el.tag in HEADING_TAGS or el.tag == "th"}


def _find_main_container(
    page: Page,
    blocks: list[TextBlock],
    containers: dict[Element, Element],
    template: Template,
) -> Element | None:
    """Return the container with the most prose, scored on both this page and the host average.

    If exactly one article element has any prose, the search is restricted to it. Returns None if
    the page has only links, or leaves its main slot empty and fills only minor ones.
    """
    prose_lengths = Counter()
    for block in blocks:
        prose_lengths[containers[block.element]] += prose_length(block)
    outer_article = {None: None}
    for element in page.elements:
        outer_article[element] = outer_article[element.parent] or (
            element if _is_landmark(element, "article") else None
        )
    articles_with_prose = {
        outer_article[el] for el, length in prose_lengths.items() if length
    } - {None}
    main_elements = _get_subtree_elements(
        page,
        articles_with_prose | {el for el in page.elements if _is_landmark(el, "main")},
    )
    headline_tag = "h1" if any(block.element.tag == "h1" for block in blocks) else "h2"
    block_pairs = zip(blocks, [*blocks[1:], blocks[-1]])
    after_headline = {
        containers[next_block.element]
        for block, next_block in block_pairs
        if block.element.tag == headline_tag
    }
    records = _get_subtree_elements(
        page, {el for el in page.elements if _is_record(el, template, outer_article)}
    )

    def score_container(element: Element) -> tuple[bool, float]:
        mean_length = template.prose.get(element.token, prose_lengths[element])
        n_hints = (
            (element in main_elements)
            + (element in after_headline)
            - (element in records)
        )
        score = math.sqrt(prose_lengths[element] * mean_length) * _HINT_FACTOR**n_hints
        return articles_with_prose == {outer_article[element]}, score

    best = max(prose_lengths, key=score_container)
    main_slot_length = max(
        template.prose.get(element.token, 0) for element in page.elements
    )
    is_minor = (
        _HINT_FACTOR
        * max(prose_lengths[best], template.prose.get(best.token, math.inf))
        < main_slot_length
    )
    return (
        best
        if prose_lengths[best]
        and (best in main_elements | after_headline or not is_minor)
        else None
    )


def _is_record(element: Element, template: Template, outer_article: dict) -> bool:
    """Check for a template record or a nested article (a comment, per the HTML standard)."""
    is_nested = element.tag == "article" and outer_article[element] is not element
    return is_nested or element.token in template.records


def _expand_to_article(container: Element) -> Element:
    """Expand `container` to its enclosing article, or else to the parent of repeated sections."""
    for element in _get_ancestor_path(container):
        if element.tag == "article" or element.traits.landmark == "article":
            return element
    while (container.traits.name or container.tag == "section") and (
        container.parent.children[container.tag, container.traits.name] > 1
    ):
        container = container.parent
    return container


def _find_menus_and_trailing_records(
    page: Page,
    blocks: list[TextBlock],
    article_elements: set[Element],
    template: Template,
    main_container: Element,
    containers: dict[Element, Element],
) -> set[Element]:
    """Return the menus inside the article and the records that follow its last paragraph."""
    article_blocks = [block for block in blocks if block.element in article_elements]
    text_lengths = _sum_by_element(page, article_blocks, lambda block: len(block.text))
    link_lengths = _sum_by_element(page, article_blocks, lambda block: block.n_linked)
    n_links = _sum_by_element(page, article_blocks, lambda block: block.n_links)
    last_index = max(
        i
        for i, block in enumerate(blocks)
        if containers[block.element] is main_container
    )
    n_leading_blocks = _sum_by_element(page, blocks[: last_index + 1], lambda _: 1)
    return {
        element
        for element in article_elements.difference(_get_ancestor_path(main_container))
        if (
            n_links[element] > 1
            and link_lengths[element] >= _MENU_LINK_DENSITY * text_lengths[element]
        )
        or (
            not n_leading_blocks[element]
            and (element.tag == "article" or element.token in template.records)
        )
    }


def _find_headline_and_lead(
    page: Page,
    variable_blocks: list[TextBlock],
    body: list[TextBlock],
    article_root: Element,
    boilerplate: set[Element],
) -> list[TextBlock]:
    """Return the article's headline when it is in a separate header or just before the body.

    If one element encloses both, the blocks between them are included as the article's lead.
    """
    if not body or any(block.element.tag == "h1" for block in body):
        return []
    body_start = next(i for i, block in enumerate(variable_blocks) if block is body[0])
    ancestors = _get_ancestor_path(article_root)[:-1]
    landmarks = [
        el
        for el in ancestors
        if _is_landmark(el, "article") or _is_landmark(el, "main")
    ]
    headline_scope = _get_subtree_elements(page, {*landmarks, *ancestors[:1]})
    lead_scope = _get_subtree_elements(page, {*landmarks, *ancestors[:2]})
    preceding = [
        block
        for block in variable_blocks[:body_start]
        if block.element not in boilerplate
        or (block.element in headline_scope and block.element.tag == "h1")
    ]
    headline_indices = [
        i for i, block in enumerate(preceding) if block.element.tag == "h1"
    ]
    if not headline_indices:
        return [block for block in preceding[-1:] if block.element.tag in HEADING_TAGS]
    headline, *lead_candidates = preceding[headline_indices[-1] :]
    lead = [
        block
        for block in lead_candidates
        if block.n_linked < _MENU_LINK_DENSITY * len(block.text)
    ]
    return [headline, *lead] if headline.element in lead_scope else [headline]
