"""Tolerant numeric parsing of text columns.

Delimited sources carry no types, so numbers arrive as text such as ``'12'``, ``'12.0'``,
``''``, ``'N/D'`` or ``'NaN'``. ``try_cast`` gives the same answer with ANSI mode on or off:
junk becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# Decimal number text: optional sign, digits with an optional point (or a leading point),
# optional exponent, optional surrounding spaces. 'NaN', 'Infinity', '2,5' and '' do not match.
NUMERIC_SHAPE = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def to_double(col: Column | str) -> Column:
    """Numeric text to DOUBLE; empty text, junk, NaN and values beyond DOUBLE give NULL."""
    c = _col(col)
    d = c.try_cast("double")
    return F.when(c.rlike(NUMERIC_SHAPE) & (F.abs(d) != F.lit(float("inf"))), d)


def is_numeric_text(col: Column | str) -> Column:
    """True when the text is a finite number; NULL input gives NULL."""
    c = _col(col)
    return F.when(c.isNotNull(), to_double(c).isNotNull())


def trunc_int(col: Column | str) -> Column:
    """Numeric text truncated toward zero to INT (``'12.7'`` -> 12, ``'-3.7'`` -> -3); else NULL."""
    return to_double(col).try_cast("int")


def round_half_up_int(col: Column | str) -> Column:
    """Numeric text rounded half away from zero to INT (``'3.5'`` -> 4, ``'2.49'`` -> 2); else NULL."""
    return F.round(to_double(col), 0).try_cast("int")


def to_float(col: Column | str) -> Column:
    """Decimal text with a point to FLOAT (``'2,5'``, ``'NaN'`` and junk give NULL)."""
    c = _col(col)
    f = c.try_cast("float")
    return F.when(c.rlike(NUMERIC_SHAPE) & (F.abs(f) != F.lit(float("inf"))), f)


def is_integer_text(col: Column | str) -> Column:
    """True when the text is an optionally signed run of digits; NULL input gives NULL."""
    return _col(col).rlike(r"^[+-]?[0-9]+\z")
