"""Text terms: tokens, stop words, unigrams and bigrams as array columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


@lru_cache(maxsize=1)
def english_stop_words() -> tuple[str, ...]:
    """The common 318-word English stop list, alphabetical."""
    path = Path(__file__).with_name("stop_words_en.txt")
    return tuple(path.read_text(encoding="utf-8").split())


def tokens(col: Column | str) -> Column:
    """Lower-cased tokens of ``col`` in text order (an empty array for NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.regexp_extract_all(F.lower(c), F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def drop_stop_words(toks: Column, stop_words: Sequence[str]) -> Column:
    """Remove stop words; a long literal list is planned as a hash-set lookup."""
    if not stop_words:
        return toks
    stop = list(stop_words)
    return F.filter(toks, lambda t: ~t.isin(stop))


def terms(col: Column | str, stop_words: Sequence[str] | None = None) -> Column:
    """Unigrams and bigrams of adjacent remaining tokens, after stop-word removal.

    ``stop_words`` defaults to ``english_stop_words()``; pass ``()`` to keep every token.
    """
    stop = english_stop_words() if stop_words is None else stop_words
    kept = drop_stop_words(tokens(col), stop)
    return _with_bigrams(kept)


def _with_bigrams(kept: Column) -> Column:
    pairs = F.transform(kept, lambda t, i: F.concat(t, F.lit(" "), F.try_element_at(kept, i + 2)))
    return F.concat(kept, F.filter(pairs, lambda b: b.isNotNull()))


def with_terms(df, text_col: str, out: str = "terms", stop_words: Sequence[str] | None = None):
    """Add column ``out`` with the terms of ``text_col``.

    Kept tokens are computed once in their own projection, so the bigram step
    reuses them instead of re-tokenising the text.
    """
    stop = english_stop_words() if stop_words is None else stop_words
    staged = df.withColumn("_kept", drop_stop_words(tokens(text_col), stop))
    return staged.withColumn(out, _with_bigrams(F.col("_kept"))).drop("_kept")
