"""Helpers for collecting and comparing query results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from keyferry.queries.statements import build_statement, with_ctes
from tests.support.tables import SCHEMAS


def records(df):
    """Collect a DataFrame as a list of dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def rows(result, *columns):
    """Collect a DataFrame or Arrow table as a sorted list of tuples."""
    result = result.select(list(columns)) if columns else result
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_row_sort_key
    )


def run_sql(folder, sql):
    with duckdb.connect(config={"threads": 1}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(sql))


def run_reference_query(folder, query_name):
    """Run a query's reference SQL against an input folder to get the expected result."""
    return run_sql(folder, build_statement(query_name))


def select(folder, sql):
    """Run SQL against an input folder with the shared CTEs available, and return the sorted rows."""
    return rows(run_sql(folder, with_ctes(sql)))


def assert_results_equal(actual, expected):
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = (
        result if isinstance(result, pa.Table) else result.toArrow()
        for result in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    for actual_row, expected_row in zip(rows(actual), rows(expected)):
        cells = zip(actual.column_names, actual_row, expected_row)
        mismatches = {
            name: (value, expected_value)
            for name, value, expected_value in cells
            if not _is_close(value, expected_value)
        }
        assert (
            not mismatches
        ), f"{mismatches} in the row that starts with {expected_row[:3]}"
    assert actual.num_rows == expected.num_rows


def _row_sort_key(row):
    return [(value is not None, value) for value in row]


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
