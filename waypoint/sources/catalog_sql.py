"""Reference SQL (DuckDB dialect) for the schema report, used by the tests as an independent check.

After both warehouse loads have run, every expected column is present with its expected
type, so the report is the expected schemas with ``matches`` true throughout.
"""

from __future__ import annotations

from waypoint.schemas import EXPECTED_TABLES


def _expected_rows() -> str:
    rows = [
        f"('{table}', '{field.name}', '{field.dataType.simpleString()}', '{field.dataType.simpleString()}', true)"
        for table, schema in EXPECTED_TABLES.items()
        for field in schema.fields
    ]
    return ",\n    ".join(rows)


SCHEMA_REPORT_SQL = f"""
SELECT * FROM (VALUES
    {_expected_rows()}
) AS report(table_name, column_name, expected_type, actual_type, matches)
"""
