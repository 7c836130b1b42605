"""Column functions built from Spark SQL built-ins (JVM side, whole-stage codegen)."""

from waypoint.functions.dates import as_date, between_dates, extract_year, month_start, parse_dmy, utc_date, year_to_date
from waypoint.functions.numbers import (
    is_integer_text,
    is_numeric_text,
    round_half_up_int,
    to_double,
    to_float,
    trunc_int,
)
from waypoint.functions.text import (
    clean_code,
    concat_label,
    fold_accents_lower,
    fold_key,
    fold_name,
    lower_text,
    strip_accents,
    upper_text,
)

__all__ = [
    "as_date",
    "between_dates",
    "clean_code",
    "extract_year",
    "concat_label",
    "fold_accents_lower",
    "fold_key",
    "fold_name",
    "is_integer_text",
    "is_numeric_text",
    "lower_text",
    "month_start",
    "parse_dmy",
    "round_half_up_int",
    "strip_accents",
    "to_double",
    "to_float",
    "trunc_int",
    "upper_text",
    "utc_date",
    "year_to_date",
]
