"""Column profiles on small made-up tables: empty ones, odd names, ties and numbers that text would order otherwise."""

from __future__ import annotations

import datetime as dt

from waypoint.operators.profile import profile_columns


def test_profile_columns(spark):
    at = dt.datetime(2022, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)
    rows = [
        (9, "b", " ", at),
        (10, "b", "-1.5", at),
        (None, "a", "1.", None),
        (10, "a", None, at + dt.timedelta(days=1)),
        # Made-up accents, composed and decomposed: two different values.
        (9, "é", "7\n", None),
        (100, "é", "", None),
    ]
    tables = {
        "t": spark.createDataFrame(rows, "id long, name string, `odd.column` string, seen timestamp"),
        "empty": spark.createDataFrame([], "name string, id long"),
    }
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in profile_columns(tables).collect()}
    assert found == {
        ("t", "id"): (6, 1, None, None, 3, "9", "100", "9", 2),
        ("t", "name"): (6, 0, 0, 0, 4, "a", "é", "a", 2),
        ("t", "odd.column"): (6, 1, 2, 1, 5, "", "7\n", "", 1),
        ("t", "seen"): (6, 3, None, None, 2, "2022-01-02 03:04:05", "2022-01-03 03:04:05", "2022-01-02 03:04:05", 2),
        ("empty", "name"): (0, 0, 0, 0, 0, None, None, None, 0),
        ("empty", "id"): (0, 0, None, None, 0, None, None, None, 0),
    }
