"""Classify HTML elements by the keywords in their class and id attributes."""

from __future__ import annotations

import re
from collections.abc import Mapping, Set

# Keywords that identify ads, and the wider set that identifies any boilerplate around an article.
AD_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = AD_WORDS | frozenset(
    """banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus foot footer gdpr header
    masthead menu modal nav navbar navigation newsletter notice pagination popup recommended related replies reply share
    sharing side sidebar signup social subscribe toolbar topbar widget""".split()
)
# Boilerplate keywords that are also plausible headings, and so may be the id of a section of the article.
AMBIGUOUS_WORDS = frozenset(
    "advertising consent cookie cookies copyright foot gdpr menu navigation sharing side".split()
)
# Keywords that only describe an element's layout or position.
LAYOUT_WORDS = frozenset(
    """area articles bar block bottom box button buttons container form inline inner item left link links list module
    outer page panel posts reader right section site slot top unit user wrap wrapper""".split()
)
# Keywords that identify the main content on pages without semantic elements.
ARTICLE_WORDS = frozenset("article content entry main post story".split())

_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def get_class_and_id_words(attributes: Mapping[str, str]) -> set[str]:
    """Return the lowercased words in the class and id attributes."""
    return _words(f"{attributes.get('class', '')} {attributes.get('id', '')}")


def has_matching_class_or_id(attributes: Mapping[str, str], keywords: Set[str]) -> bool:
    """Check whether a class or the id contains one of ``keywords`` and otherwise only layout or article words.

    For example, ``ad-slot`` matches ``ad``, but ``side-effects`` does not match ``side``.
    """
    word_sets = [_words(name) for name in attributes.get("class", "").split()]
    id_words = _words(attributes.get("id", ""))
    if len(id_words) > 1 or AMBIGUOUS_WORDS.isdisjoint(id_words):
        word_sets.append(id_words)
    return any(
        words & keywords and not words - keywords - LAYOUT_WORDS - ARTICLE_WORDS
        for words in word_sets
    )


def _words(name: str) -> set[str]:
    return {word.lower() for word in _WORD_PATTERN.findall(name)}
