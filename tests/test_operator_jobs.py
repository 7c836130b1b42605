"""Each building-block job must return exactly the rows its reference SQL computes."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir, duck_for
from waypoint import operator_jobs as J
from waypoint import operator_jobs_sql as S

CASES = {
    "table_scan": (J.table_scan, S.UNION_ALL_SQL),
    "insert_append": (J.insert_append, S.UNION_ALL_SQL),
    "select_alias": (J.select_alias, S.SELECT_ALIAS_SQL),
    "rename_columns": (J.rename_columns, S.RENAME_COLUMNS_SQL),
    "drop_columns": (J.drop_columns, S.DROP_COLUMNS_SQL),
    "derive_columns": (J.derive_columns, S.DERIVE_COLUMNS_SQL),
    "conform_schema": (J.conform_schema, S.CONFORM_SCHEMA_SQL),
    "filter_date_range": (J.filter_date_range, S.FILTER_DATE_RANGE_SQL),
    "filter_equals": (J.filter_equals, S.FILTER_EQUALS_SQL),
    "filter_not_equals": (J.filter_not_equals, S.FILTER_NOT_EQUALS_SQL),
    "filter_not_null": (J.filter_not_null, S.FILTER_NOT_NULL_SQL),
    "filter_in": (J.filter_in, S.FILTER_IN_SQL),
    "filter_numeric_range": (J.filter_numeric_range, S.FILTER_NUMERIC_RANGE_SQL),
    "filter_contains": (J.filter_contains, S.FILTER_CONTAINS_SQL),
    "filter_compound": (J.filter_compound, S.FILTER_COMPOUND_SQL),
    "join_lookup": (J.join_lookup, S.JOIN_LOOKUP_SQL),
    "sum_by": (J.sum_by, S.SUM_BY_SQL),
    "count_by": (J.count_by, S.COUNT_BY_SQL),
    "count_by_keys": (J.count_by_keys, S.COUNT_BY_KEYS_SQL),
    "count_by_expr": (J.count_by_expr, S.COUNT_BY_EXPR_SQL),
    "sort_rows": (J.sort_rows, S.SORT_ROWS_SQL),
    "union_by_name": (J.union_by_name, S.UNION_BY_NAME_SQL),
    "union_all": (J.union_all, S.UNION_ALL_SQL),
    "parse_date": (J.parse_date, S.PARSE_DATE_SQL),
    "year_to_date": (J.year_to_date_job, S.YEAR_TO_DATE_SQL),
    "extract_year": (J.extract_year_job, S.EXTRACT_YEAR_SQL),
    "lower_text": (J.lower_text_job, S.LOWER_TEXT_SQL),
    "upper_text": (J.upper_text_job, S.UPPER_TEXT_SQL),
    "round_to_int": (J.round_to_int, S.ROUND_TO_INT_SQL),
    "cast_int": (J.cast_int, S.CAST_INT_SQL),
    "null_to_zero": (J.null_to_zero, S.NULL_TO_ZERO_SQL),
    "concat_label": (J.concat_label_job, S.CONCAT_LABEL_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    where = data_dir(folder)
    result = job(spark, where)
    expected = duck_for(where).execute(sql)
    assert [c.lower() for c in result.columns] == [d[0].lower() for d in expected.description]
    assert_same_rows(result.collect(), expected.fetchall(), f"{name} on {folder}")


def test_sorted_newest_first(spark):
    dates = [r.fecha for r in J.sort_rows(spark, data_dir("sf0.01")).select("fecha").collect()]
    assert dates == sorted(dates, reverse=True)
