"""Locate a page's main content from its HTML markup.

Counting subtrees across a site detects boilerplate that repeats between pages. Ads, reader comments and related links
differ on every page, and a site may be crawled only once, so they have to be identified from their markup instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cached_property
from itertools import accumulate

from tablewright.llm.html_tree import Page, Subtree
from tablewright.llm.markup_names import (
    ARTICLE_WORDS,
    BOILERPLATE_WORDS,
    has_matching_class_or_id,
    get_class_and_id_words,
)

# HTML tags and ARIA roles that mark the boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)


class Layout:
    """Per-block masks for a page: ``article`` flags blocks marked up as an article, and ``main`` flags main content."""

    def __init__(self, page: Page) -> None:
        self._page = page
        self._chars = [len(block.text) for block in page.blocks]
        self._headline = self._covered(lambda subtree: subtree.tag == "h1")
        self.article = self._covered(_is_article)

        content_mask = [not flag for flag in self._furniture()]
        # If every block looks like boilerplate, assume a misleadingly named wrapper and ignore the classification.
        article_mask = (
            _elementwise_and(content_mask, self.article)
            if any(content_mask)
            else self.article
        )
        self.main = (
            self._leading_article(article_mask, content_mask)
            if any(article_mask)
            else self._undeclared_article(content_mask)
        )

    def _furniture(self) -> list[bool]:
        candidates = list(filter(self._is_marked, self._page.subtrees))
        boilerplate_mask = covered_block_mask(self._page, candidates)
        if any(
            in_article and not is_boilerplate
            for in_article, is_boilerplate in zip(self.article, boilerplate_mask)
        ):
            return boilerplate_mask
        # With no article outside the candidates, a form or "with-sidebar" element around the main content is a page wrapper.
        contains_main_content = self._story_test([True] * len(boilerplate_mask))
        return covered_block_mask(
            self._page,
            (subtree for subtree in candidates if not contains_main_content(subtree)),
        )

    def _is_marked(self, subtree: Subtree) -> bool:
        words = get_class_and_id_words(subtree.attributes)
        matched_words = BOILERPLATE_WORDS & words
        # Class names and ids within the content often reflect its topic, so a partial match is not enough there.
        if (
            matched_words
            and id(subtree) in self._content
            and not has_matching_class_or_id(subtree.attributes, BOILERPLATE_WORDS)
        ):
            matched_words = set()
        markers = (
            BOILERPLATE_TAGS & {subtree.tag}
            | BOILERPLATE_ROLES & {_get_role(subtree)}
            | matched_words
        )
        if markers == {"header"}:
            return not self.article[subtree.blocks.start] and ARTICLE_WORDS.isdisjoint(
                words
            )
        return bool(markers) and subtree.tag not in ("html", "body", "main")

    @cached_property
    def _content(self) -> set[int]:
        """The object ids of article and main elements and their descendants."""
        subtree_ids = set()
        content_start = len(self._page.blocks)
        for subtree in reversed(self._page.subtrees):
            if _is_article(subtree) or _is_main(subtree):
                content_start = min(content_start, subtree.blocks.start)
            if subtree.blocks.start >= content_start:
                subtree_ids.add(id(subtree))
        return subtree_ids

    def _leading_article(
        self, article_mask: list[bool], content_mask: list[bool]
    ) -> list[bool]:
        """Drop articles without a headline as teasers or comments. If none has one, keep all and any headline just before."""
        count_headlines = _make_subtree_sum(
            _elementwise_and(article_mask, self._headline)
        )
        secondary_mask = self._covered(
            lambda subtree: subtree.tag == "article" and not count_headlines(subtree)
        )
        if any(
            primary_mask := _elementwise_and(
                article_mask, (not flag for flag in secondary_mask)
            )
        ):
            return primary_mask
        preceding_index = article_mask.index(True) - 1
        return [
            flag or (i == preceding_index and content_mask[i] and self._headline[i])
            for i, flag in enumerate(article_mask)
        ]

    def _undeclared_article(self, content_mask: list[bool]) -> list[bool]:
        """Infer the main content by narrowing the remaining prose with each markup hint. Headlines are always kept."""
        region = _elementwise_and(
            content_mask,
            (2 * block.link_chars <= len(block.text) for block in self._page.blocks),
        )
        if any(in_main := _elementwise_and(region, self._covered(_is_main))):
            region = in_main
        if innermost := next(
            filter(self._story_test(region), self._page.subtrees), None
        ):
            region = _elementwise_and(
                region, covered_block_mask(self._page, [innermost])
            )
        hint_mask = _elementwise_and(region, self._covered(_has_article_hint))
        return (
            hint_mask
            if 2 * sum(self._body_chars(hint_mask)) > sum(self._body_chars(region))
            else region
        )

    def _story_test(self, region: list[bool]) -> Callable[[Subtree], bool]:
        """Return a predicate that checks whether a subtree contains a headline and most of the body text of the region."""
        char_counts = self._body_chars(region)
        count_headlines = _make_subtree_sum(_elementwise_and(region, self._headline))
        count_chars = _make_subtree_sum(char_counts)
        total = sum(char_counts)
        return (
            lambda subtree: count_headlines(subtree) > 0
            and 2 * count_chars(subtree) > total
        )

    def _body_chars(self, region: list[bool]) -> list[int]:
        return [
            n if in_region and not is_headline else 0
            for n, in_region, is_headline in zip(self._chars, region, self._headline)
        ]

    def _covered(self, predicate: Callable[[Subtree], object]) -> list[bool]:
        return covered_block_mask(self._page, filter(predicate, self._page.subtrees))


def covered_block_mask(page: Page, subtrees: Iterable[Subtree]) -> list[bool]:
    """Return a mask of the page's blocks that fall within any of the given subtrees."""
    depth_deltas = [0] * (len(page.blocks) + 1)
    for subtree in subtrees:
        depth_deltas[subtree.blocks.start] += 1
        depth_deltas[subtree.blocks.stop] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas[:-1])]


def _make_subtree_sum(block_values: Iterable[int]) -> Callable[[Subtree], int]:
    """Return a function that sums per-block values over any subtree in constant time."""
    prefix_sums = [0, *accumulate(block_values)]
    return (
        lambda subtree: prefix_sums[subtree.blocks.stop]
        - prefix_sums[subtree.blocks.start]
    )


def _is_article(subtree: Subtree) -> bool:
    return (
        "article" in (subtree.tag, _get_role(subtree))
        or subtree.attributes.get("itemprop") == "articleBody"
    )


def _is_main(subtree: Subtree) -> bool:
    return "main" in (subtree.tag, _get_role(subtree))


def _has_article_hint(subtree: Subtree) -> bool:
    return subtree.tag == "h1" or not ARTICLE_WORDS.isdisjoint(
        get_class_and_id_words(subtree.attributes)
    )


def _get_role(subtree: Subtree) -> str:
    return subtree.attributes.get("role", "").lower()


def _elementwise_and(left: Iterable[bool], right: Iterable[bool]) -> list[bool]:
    return [a and b for a, b in zip(left, right)]
