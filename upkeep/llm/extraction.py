"""Main text extraction from web pages by scoring DOM elements.

Scripts, menus, forms and elements with boilerplate-like names are pruned first. Each remaining
paragraph is scored by its length and comma count, and the score propagates to its ancestors with
decreasing weight. An ancestor's score is discounted by its link density. The best container is
selected as the article, along with any siblings that also score well or look like prose.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame

from upkeep.llm.page_tree import HEADINGS, Element, Run, parse_page
from upkeep.llm.scanning import apply_text_udf

# Tags, ARIA roles, and class or id words that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer iframe label menu nav noscript object script select
    style svg template textarea title video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs consent cookie cookies
    copyright disclaimer footer gdpr header masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo recommended related share sharing side sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)
_COMMENT_WORDS = frozenset("comment comments discussion replies reply respond".split())

# Tags and class or id words that suggest article content.
_ARTICLE_TAGS = frozenset(["article", "main"])
_ARTICLE_WORDS = frozenset("article body content entry main post story text".split())

# These tags only structure the surrounding text, so scores propagate through them without decay.
_TEXT_STRUCTURE_TAGS = HEADINGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre tbody thead tr ul".split()
)

# Modifier classes such as has-sidebar or tag-social don't identify the element's own role.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_MIN_PARAGRAPH_LENGTH = 25
_PROSE_LENGTH = 80
_SENTENCE_TERMINATORS = (".", "!", "?")
_ARTICLE_BONUS = 25
_BONUS_PER_POINT = 4
_SIBLING_SCORE_RATIO = 0.2
_LINK_DENSITY_THRESHOLD = 0.5


@dataclass(frozen=True)
class _Block:
    owner: Element
    text: str
    linked: int


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace the ``html`` column with its `main_text`, overwriting any existing ``text`` column.

    Other columns and duplicate rows are preserved. Null, empty and boilerplate-only pages produce
    empty text. There is no limit on page size or nesting depth, and ties go to the container that
    was scored first. Empty input returns an empty result.
    """
    text = apply_text_udf(
        lambda sources: list(map(main_text, sources.to_pylist())), "string", html
    )
    return pages.withColumn("text", text).drop(*{html} - {"text"})


def main_text(html: str) -> str:
    """Extract the article, one block per line, decoding entities and collapsing whitespace."""
    elements, runs = parse_page(html)
    blocks = _blocks(runs, _find_boilerplate(elements, runs))
    text_lengths = _compute_subtree_sums(
        elements, ((block.owner, len(block.text)) for block in blocks)
    )
    link_lengths = _compute_subtree_sums(
        elements, ((block.owner, block.linked) for block in blocks)
    )
    link_density = {
        element: min(link_lengths[element] / length, 1)
        for element, length in text_lengths.items()
    }
    scores = {
        element: score * (1 - link_density[element])
        for element, score in _points(blocks).items()
    }
    if not any(scores.values()):
        return ""

    best = _find_best_container(blocks, scores, link_density)
    selected = _expand_to_siblings(best, blocks, scores, text_lengths, link_density)
    for element in elements:
        is_link_list = link_density.get(element, 0) > _LINK_DENSITY_THRESHOLD
        if element.parent in selected and (
            element.tag in {"p", *HEADINGS} or not is_link_list
        ):
            selected.add(element)
    return "\n".join(block.text for block in blocks if block.owner in selected)


def _find_boilerplate(elements: list[Element], runs: list[Run]) -> set[Element]:
    """Return the elements to prune. Suspected boilerplate is kept if it wraps the main content."""
    definite = set()
    suspected = set()
    in_article = set()
    for element in elements[1:]:
        words = _extract_name_words(element)
        attributes = element.attributes
        if element.tag in _ARTICLE_TAGS or element.parent in in_article:
            in_article.add(element)
        if (
            element.parent in definite
            or element.tag in _BOILERPLATE_TAGS
            or attributes.get("role") in _BOILERPLATE_ROLES
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or _HIDDEN_STYLE.search(attributes.get("style") or "")
            or words & _COMMENT_WORDS
        ):
            definite.add(element)
        elif element.tag in ("form", "header") or words & _BOILERPLATE_WORDS:
            suspected.add(element)

    prose_runs = (
        run for run in runs if run.element not in definite and not run.element.in_link
    )
    prose_lengths = _compute_subtree_sums(
        elements, ((run.element, len(run.text.strip())) for run in prose_runs)
    )
    article_hints = (
        element
        for element in elements
        if element.tag == "h1" or _has_article_hint(element)
    )
    hint_counts = _compute_subtree_sums(
        elements, ((element.parent, 1) for element in article_hints)
    )
    pruned = set()
    for element in elements:
        has_article = hint_counts[element] or element.tag in _ARTICLE_TAGS
        is_wrapper = (
            has_article and 2 * prose_lengths[element] > prose_lengths[elements[0]]
        )
        is_boilerplate = element in suspected and (
            element.tag == "header" or not is_wrapper
        )
        is_headline = element.tag == "h1" and element in in_article
        if element in definite or (
            (is_boilerplate or element.parent in pruned) and not is_headline
        ):
            pruned.add(element)
    return pruned


def _blocks(runs: list[Run], pruned: set[Element]) -> list[_Block]:
    blocks = []
    for _, line in groupby(
        (run for run in runs if run.element not in pruned), attrgetter("line")
    ):
        line = list(line)
        if text := " ".join("".join(run.text for run in line).split()):
            link_length = sum(
                len(run.text.strip()) for run in line if run.element.in_link
            )
            blocks.append(_Block(line[0].element.block, text, link_length))
    return blocks


def _points(blocks: list[_Block]) -> Counter:
    """Score each container as a weighted sum of its descendant paragraphs' scores."""
    scores = Counter()
    block_counts = Counter(block.owner for block in blocks)
    for block in blocks:
        length = len(block.text)
        num_commas = sum(map(block.text.count, ",，、،"))
        block_score = (
            min(length / _MIN_PARAGRAPH_LENGTH, 1) + num_commas + min(length / 100, 3)
        )
        # Treat an element with a single text block as a paragraph, regardless of its tag.
        container = block.owner
        if (
            block_counts[container] == 1
            and container.parent
            and not _has_article_hint(container)
        ):
            container = container.parent
        for weight in _ANCESTOR_WEIGHTS:
            for _ in _ANCESTOR_WEIGHTS:
                if (
                    container.tag in _TEXT_STRUCTURE_TAGS
                    or container.block is not container
                ):
                    container = container.parent
            scores[container] += weight * block_score
            if not (container := container.parent):
                break
    return scores


def _find_best_container(
    blocks: list[_Block],
    scores: dict[Element, float],
    link_density: dict[Element, float],
) -> Element:
    """Return the highest-scoring container, or its enclosing article.

    Containers with an article hint get a bonus. An article with a headline gets the full bonus
    regardless of its length, and is preferred over an enclosing container.
    """
    headlines = (block.owner for block in blocks if block.owner.tag == "h1")
    headlined_articles = set(map(_find_enclosing_article, headlines)) - {None}

    def score_with_bonus(element: Element) -> float:
        bonus = (
            _ARTICLE_BONUS * _has_article_hint(element) * (1 - link_density[element])
        )
        score = scores[element]
        return score + (
            bonus
            if element in headlined_articles
            else min(bonus, _BONUS_PER_POINT * score)
        )

    best = max(scores, key=score_with_bonus)
    nested_articles = [
        article
        for article in headlined_articles
        if best in _iter_self_and_ancestors(article)
    ]
    return (
        nested_articles[0]
        if len(nested_articles) == 1
        else _find_enclosing_article(best) or best
    )


def _expand_to_siblings(
    best: Element,
    blocks: list[_Block],
    scores: dict[Element, float],
    text_lengths: Counter,
    link_density: dict[Element, float],
) -> set[Element]:
    """Return the best container (or a wrapper with the same text) and its content siblings."""
    min_score, has_article_tag = (
        _SIBLING_SCORE_RATIO * max(scores.values()),
        best.tag in _ARTICLE_TAGS,
    )
    while (
        best.parent
        and text_lengths[best.parent] == text_lengths[best]
        and not has_article_tag
    ):
        best, has_article_tag = best.parent, best.parent.tag in _ARTICLE_TAGS
    text_by_element = {block.owner: block.text for block in blocks}

    def should_include(sibling: Element) -> bool:
        css_class = sibling.attributes.get("class")
        text = text_by_element.get(sibling, "")
        has_same_markup = sibling.tag == best.tag and css_class == best.attributes.get(
            "class"
        )
        meets_min_score = scores.get(sibling, 0) >= min_score
        # Trust an explicit article tag: only siblings with the same tag and class can extend it.
        if has_article_tag:
            return has_same_markup and meets_min_score
        is_prose = sibling.tag == "p" and (
            len(text) >= _PROSE_LENGTH or text.endswith(_SENTENCE_TERMINATORS)
        )
        return (
            meets_min_score
            or is_prose
            or sibling.tag in HEADINGS
            or (has_same_markup and bool(css_class))
        )

    candidates = (
        element
        for element, density in link_density.items()
        if density <= _LINK_DENSITY_THRESHOLD / 2
    )
    return {
        best,
        *(
            element
            for element in candidates
            if element.parent is best.parent and should_include(element)
        ),
    }


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _find_enclosing_article(element: Element) -> Element | None:
    return next(
        (
            ancestor
            for ancestor in _iter_self_and_ancestors(element)
            if ancestor.tag == "article"
        ),
        None,
    )


def _has_article_hint(element: Element) -> bool:
    if element.tag in _ARTICLE_TAGS or element.attributes.get("role") in _ARTICLE_TAGS:
        return True
    words = _extract_name_words(element)
    return bool(words & _ARTICLE_WORDS) and not words & _BOILERPLATE_WORDS


def _extract_name_words(element: Element) -> set[str]:
    if not element.attributes:
        return set()
    names = " ".join(
        element.attributes.get(key) or "" for key in ("class", "id")
    ).split()
    non_modifiers = (name for name in names if not name.startswith(_MODIFIER_PREFIXES))
    return {word.lower() for name in non_modifiers for word in _NAME_WORD.findall(name)}


def _compute_subtree_sums(
    elements: list[Element], values: Iterable[tuple[Element, int]]
) -> Counter:
    """Sum the values over each element and its descendants."""
    sums = Counter()
    for element, value in values:
        sums[element] += value
    for element in reversed(elements[1:]):
        if element in sums:
            sums[element.parent] += sums[element]
    return sums
