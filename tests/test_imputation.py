"""Missing rental values filled in on small made-up rows: ties, empty text, and vehicles without a make."""

from __future__ import annotations

from waypoint.plans.imputation import impute_rentals

ROWS = "fueltype string, reviewcount int, make string, model string, year int"


def test_fills_from_the_most_alike(spark):
    rows = [
        # Two fuel types as frequent as each other: the first by name. Of two middle values the smaller.
        ("petrol", 10, "a", "x", 2001),
        ("diesel", 20, "a", "x", 2009),
        (None, None, "a", "x", None),
        # No like model has a value, the make has.
        ("", None, "a", "y", 2020),
        ("", 1, "a", "y", None),
        # A missing make or model is like no other.
        (None, None, None, "x", None),
        (None, 7, "a", None, None),
        ("electric", 30, "b", "z", None),
        ("electric", 30, "b", "z", None),
        ("electric", 30, "b", "z", None),
    ]
    out = impute_rentals(spark.createDataFrame(rows, ROWS).repartition(3))
    assert out.columns == ["fueltype", "reviewcount", "make", "model", "year", "fueltype_from", "reviewcount_from", "year_from"]
    expected = [
        ("petrol", 10, "a", "x", 2001, "given", "given", "given"),
        ("diesel", 20, "a", "x", 2009, "given", "given", "given"),
        ("diesel", 10, "a", "x", 2001, "model", "model", "model"),
        ("diesel", 1, "a", "y", 2020, "make", "model", "given"),
        ("diesel", 1, "a", "y", 2020, "make", "given", "model"),
        ("electric", 20, None, "x", 2009, "all", "all", "all"),
        ("diesel", 7, "a", None, 2009, "make", "given", "make"),
    ] + 3 * [("electric", 30, "b", "z", 2009, "given", "given", "all")]
    assert sorted(map(tuple, out.collect()), key=str) == sorted(expected, key=str)


def test_nothing_to_fill_from(spark):
    out = impute_rentals(spark.createDataFrame([("", None, "a", "x", None)], ROWS)).collect()
    assert [tuple(r) for r in out] == [(None, None, "a", "x", None, None, None, None)]
    assert impute_rentals(spark.createDataFrame([], ROWS)).collect() == []
