"""Cleaning expressions: white space, numbers read from text, non-finite values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the four ASCII separators that Python's str.strip
# also removes.
_EDGE_SPACE = r"^[\p{IsWhite_Space}\x1c-\x1f]+|[\p{IsWhite_Space}\x1c-\x1f]+$"

_INF = float("inf")


def strip_edges(col: Column | str) -> Column:
    """Remove leading and trailing white space (tabs and Unicode spaces too)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def strip_to_null(col: Column | str) -> Column:
    """``strip_edges``, with an empty result read as missing."""
    return F.nullif(strip_edges(col), F.lit(""))


def finite_or_null(col: Column | str) -> Column:
    """The value when it is a finite number, else NULL (NaN and +-infinity become NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(_INF)), c)


def whole_number(col: Column | str) -> Column:
    """Read text as a number and keep it as an int when it is whole: '2014.0' is 2014.

    Junk, fractions, non-finite values and numbers outside the int range give NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    d = c.cast("string").try_cast("double")
    ok = d.isNotNull() & ~F.isnan(d) & (F.abs(d) < F.lit(2.0 ** 31)) & (d == F.floor(d))
    return F.when(ok, d.cast("int"))


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a finite double; NULL when ``den`` is 0 or either side is missing."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return finite_or_null(F.try_divide(n, d))


def fold_case(col: Column) -> Column:
    """``col`` in a form that texts share if they differ in case only.

    Dotless i has no other case in common with i, so it is set aside; capital sharp s
    counts as ss, and the final form of sigma as any other.
    """
    plain = F.replace(F.translate(col, "\u0131", "\ue000"), F.lit("\u1e9e"), F.lit("ss"))
    # Dotless i comes back between the two, or the optimiser would drop the first.
    return F.translate(F.lower(F.translate(F.upper(plain), "\ue000", "\u0131")), "\u03c2", "\u03c3")
