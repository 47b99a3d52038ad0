"""Classify a page's DOM subtrees as article content or boilerplate based on its markup."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from enum import Enum
from functools import lru_cache

from minutebook.llm.html_tree import PROSE_TAGS, Page

# Tags, roles and class name tokens that commonly identify article content and the surrounding boilerplate.
ARTICLE_MARKERS = frozenset("article main articlebody".split())
BOILERPLATE_MARKERS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead banner footer contentinfo aside "
    "sidebar complementary widget related share social newsletter subscribe form search button select svg dialog "
    "modal popup cookie cookies consent notice ad ads advert advertisement promo sponsor sponsored comment comments "
    "replies hidden".split()
)

_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))"""
)
_HIDDEN_PATTERN = re.compile(
    r"""\shidden(?:=|\s*$|\s+[\w-]+=)|aria-hidden=["']?true|display\s*:\s*none"""
)


class Role(Enum):
    ARTICLE = "in the article"
    BESIDE = "outside the article"
    CLUTTER = "marked as clutter"
    UNKNOWN = "on a page that shows no article"


@lru_cache(maxsize=4096)
def marks(tag: str, attributes: str) -> tuple[str, ...]:
    """Return an element's tag and attribute tokens. Digits are dropped because they are page or post numbers."""
    lowered = attributes.lower()
    words = re.findall(
        r"[^\W\d_]+", " ".join(map("".join, _NAME_ATTRIBUTE_PATTERN.findall(lowered)))
    )
    return tag, *sorted(
        {*words, *(["hidden"] if _HIDDEN_PATTERN.search(lowered) else [])}
    )


def classify_elements(page: Page, content_scores: Mapping[int, float]) -> list[Role]:
    """Return each element's role. Boilerplate markers are ignored on article ancestors and page wrappers.

    If the markup declares no article, use the subtree containing the headline and most of the `content_scores` total.
    """
    markers = [marks(element.tag, element.attributes) for element in page.elements]
    h1_branches = _with_ancestors(
        page, {index for index, tokens in enumerate(markers) if tokens[0] == "h1"}
    )
    scores = [content_scores.get(index, 0.0) for index in range(len(markers))]
    for wrapper in _find_majority_branches(page, h1_branches, scores):
        markers[wrapper] = tuple(
            "frame" if marker in BOILERPLATE_MARKERS else marker
            for marker in markers[wrapper]
        )
    articles = _find_articles(page, markers, h1_branches, scores)
    article_branches = _with_ancestors(page, articles)
    roles = [Role.BESIDE if articles else Role.UNKNOWN]
    for index, element in enumerate(page.elements[1:], 1):
        parent_role = roles[element.parent]
        boilerplate = BOILERPLATE_MARKERS.intersection(markers[index])
        if parent_role is Role.ARTICLE and (
            boilerplate == {"header"} or element.tag in PROSE_TAGS - {"p", "li"}
        ):
            boilerplate &= {"hidden"}
        is_boilerplate = boilerplate and index not in article_branches
        roles.append(
            Role.ARTICLE
            if index in articles
            else Role.CLUTTER if is_boilerplate else parent_role
        )
    return roles


def _find_articles(
    page: Page,
    markers: list[tuple[str, ...]],
    h1_branches: set[int],
    scores: Sequence[float],
) -> set[int]:
    """Return the innermost declared articles with a headline, falling back to those without, then to the h1 branch."""
    in_boilerplate = [False]
    for element, tokens in zip(page.elements[1:], markers[1:]):
        in_boilerplate.append(
            in_boilerplate[element.parent] or not BOILERPLATE_MARKERS.isdisjoint(tokens)
        )
    declared = {
        index
        for index, tokens in enumerate(markers)
        if {tokens[0], " ".join(tokens[1:])} & ARTICLE_MARKERS
    }
    if titled := declared & h1_branches:
        innermost = titled - _with_ancestors(
            page, {page.elements[index].parent for index in titled}
        )
        return {index for index in innermost if not in_boilerplate[index]} or {
            min(innermost)
        }
    if untitled := {index for index in declared if not in_boilerplate[index]}:
        return untitled | {
            index
            for index in h1_branches
            if markers[index][0] == "h1" and not in_boilerplate[index]
        }
    shares = _find_majority_branches(
        page,
        h1_branches,
        [score * (not excluded) for score, excluded in zip(scores, in_boilerplate)],
    )
    branches = [
        index
        for index, share in shares.items()
        if share < 1 and markers[index][0] != "h1"
    ]
    return {max(branches)} if branches else set()


def _find_majority_branches(
    page: Page, candidates: set[int], scores: Sequence[float]
) -> dict[int, float]:
    """Map each candidate whose subtree holds more than half of the total score to its share of that total."""
    totals = list(scores)
    for index in range(len(totals) - 1, 0, -1):
        totals[page.elements[index].parent] += totals[index]
    return {
        index: totals[index] / totals[0]
        for index in candidates
        if totals[index] > totals[0] / 2
    }


def _with_ancestors(page: Page, indexes: set[int]) -> set[int]:
    visited: set[int] = set()
    for index in indexes:
        while index >= 0 and index not in visited:
            visited.add(index)
            index = page.elements[index].parent
    return visited
