"""Date handling for report dates written day/month/year."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# One- or two-digit day and month, four-digit year, slash separated.
DMY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_dmy(col: Column | str) -> Column:
    """Day/month/year text to DATE; ISO text, impossible dates (31/02), junk and NULL give NULL.

    The pattern uses ``M`` (month), not ``m`` (minutes), and ``try_to_date`` applies a strict
    calendar check, so the answer is the same with ANSI mode on or off.
    """
    c = _col(col)
    return F.when(c.rlike(DMY_SHAPE), F.try_to_date(c, "d/M/yyyy"))


def year_to_date(col: Column | str) -> Column:
    """Integer year to 1 January of that year; years outside 1..9999 and NULL give NULL."""
    year = _col(col).try_cast("int")
    return F.when(year.between(1, 9999), F.make_date(year, F.lit(1), F.lit(1)))


def extract_year(col: Column | str) -> Column:
    """Year of a DATE."""
    return F.year(_col(col))


def month_start(col: Column | str) -> Column:
    """First day of the month of a DATE."""
    return F.trunc(_col(col), "month")


def utc_date(col: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(col), F.current_timezone()))


def as_date(value: str | dt.date) -> Column:
    """A DATE literal, so range filters compare dates rather than text."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def _as_pydate(value: str | dt.date) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def between_dates(col: Column | str, start: str | dt.date, end: str | dt.date) -> Column:
    """Inclusive date range test on a stored DATE column; both bounds reach the table scan."""
    return _col(col).between(F.lit(_as_pydate(start)), F.lit(_as_pydate(end)))


def parsed_between_dates(col: Column | str, start: str | dt.date, end: str | dt.date) -> Column:
    """Inclusive date range test that evaluates ``col`` once, for dates parsed from text.

    ``a BETWEEN s AND e`` expands to two comparisons, and when ``col`` is a parsed text
    date pushed into a scan filter, each comparison would parse the text again. With
    ``k = datediff(col, s)`` and ``L = e - s`` days, ``0 <= k <= L`` is ``|2k - L| <= L``.
    NULL dates give NULL (the row is filtered out).
    """
    first, last = _as_pydate(start), _as_pydate(end)
    span = (last - first).days
    if span < 0:
        return F.lit(False) & _col(col).isNotNull()
    offset = F.datediff(_col(col), F.lit(first))
    return F.abs(offset * 2 - F.lit(span)) <= F.lit(span)
