"""Keyword matching for policy and regulation news."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regulation and policy keywords of the news filter.  They match as plain,
# case-insensitive substrings with no word boundary, so "second" and "FedEx"
# count as matches.
POLICY_KEYWORDS = ("fdic", "sec", "fed", "regulation", "bank run", "regional bank", "stress test")


def keyword_pattern(keywords: Sequence[str]) -> str:
    """A Java regex matching any keyword literally, ignoring case (Unicode aware)."""
    return "(?iu)" + "|".join(re.sub(r"([^\w ])", r"\\\1", k) for k in keywords)


# Characters whose case mapping reaches an ASCII letter in a way lower() does
# not reproduce (long s, dotless i, dotted capital I, Kelvin sign).
_FOLD_SPECIALS = ("\u017f", "\u0131", "\u0130", "\u212a")


def contains_any(col: Column | str, keywords: Sequence[str] = POLICY_KEYWORDS) -> Column:
    """True when ``col`` contains any keyword, ignoring case; an empty keyword list matches every row.

    The common path is a byte search of each keyword in the lower-cased text.
    Titles holding one of the few characters whose case mapping lower() does
    not capture are decided by the case-insensitive regex instead, so the
    result equals ``rlike(keyword_pattern(keywords))`` on every text.  A NULL
    text gives false.
    """
    c = F.col(col) if isinstance(col, str) else col
    if not keywords:
        return F.lit(True)
    lowered = F.lower(c)
    fast = F.lit(False)
    for k in keywords:
        fast = fast | lowered.contains(k.lower())
    special = F.lit(False)
    for ch in _FOLD_SPECIALS:
        special = special | c.contains(ch)
    slow = special & c.rlike(keyword_pattern(keywords))
    return F.coalesce(fast | slow, F.lit(False))


def contains_any_regex(col: Column | str, keywords: Sequence[str] = POLICY_KEYWORDS) -> Column:
    """The plain regex form of ``contains_any`` (slower; kept as its definition)."""
    c = F.col(col) if isinstance(col, str) else col
    if not keywords:
        return F.lit(True)
    return F.coalesce(c.rlike(keyword_pattern(keywords)), F.lit(False))
