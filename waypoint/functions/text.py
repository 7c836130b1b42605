"""Text column functions: case, accents and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin-1 letters carrying a diacritic, and the base letter each one folds to.
ACCENTED = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝàáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
UNACCENTED = "AAAAAACEEEEIIIINOOOOOUUUUYaaaaaaceeeeiiiinooooouuuuyy"

# Unicode combining marks, which is how a decomposed accent is stored.
_COMBINING_MARKS = r"\p{M}"


def strip_accents(col: Column | str) -> Column:
    """Remove accents whether stored composed (``é``) or decomposed (``e`` + U+0301)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(F.regexp_replace(c, _COMBINING_MARKS, ""), ACCENTED, UNACCENTED)


def fold_key(col: Column | str) -> Column:
    """Matching key that ignores surrounding spaces, case and accents: ``' DOMÉSTICO '`` -> ``'domestico'``."""
    c = F.col(col) if isinstance(col, str) else col
    return strip_accents(F.lower(F.trim(c)))


def fold_name(col: Column | str) -> Column:
    """Display form for reconciling names: trimmed, upper case, no accents, single inner spaces."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.regexp_replace(strip_accents(F.upper(c)), " +", " "))


def fold_accents_lower(col: Column | str) -> Column:
    """Lower case without accents, keeping white space (the accent-insensitive ``fold`` option)."""
    c = F.col(col) if isinstance(col, str) else col
    return strip_accents(F.lower(c))


def lower_text(col: Column | str) -> Column:
    """Lower-case text; NULL stays NULL and white space is kept."""
    return F.lower(F.col(col) if isinstance(col, str) else col)


def upper_text(col: Column | str) -> Column:
    """Upper-case text; NULL stays NULL."""
    return F.upper(F.col(col) if isinstance(col, str) else col)


def clean_code(col: Column | str) -> Column:
    """Airport code as compared across the route network: trimmed and upper-cased."""
    return F.upper(F.trim(F.col(col) if isinstance(col, str) else col))


def concat_label(*cols: Column | str) -> Column:
    """Join parts with one space, leaving out NULL parts and their space (a chart label)."""
    return F.concat_ws(" ", *[F.col(c) if isinstance(c, str) else c for c in cols])
