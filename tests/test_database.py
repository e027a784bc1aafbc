"""Test that JDBC key ranges are balanced and cover every row. The database is simulated with Spark views."""

from functools import reduce

import pytest
from pyspark.sql import DataFrame, DataFrameReader

from keyferry.catalog import ORDERS
from keyferry.sources.database import DatabaseSource, build_range_predicates
from tests.support.results import rows
from tests.support.tables import frame, order


@pytest.fixture
def store_orders(spark, monkeypatch):
    def fake_jdbc(_, url, table, predicates=("true",), properties=None):
        return reduce(
            DataFrame.union,
            (
                spark.sql(f"SELECT * FROM {table} WHERE {predicate}")
                for predicate in predicates
            ),
        )

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    yield lambda ids: frame(
        spark, ORDERS.schema, [order(row_id) for row_id in ids]
    ).createOrReplaceTempView("orders")
    spark.catalog.dropTempView("orders")


def test_ranges_are_balanced_and_include_rows_written_after_planning(
    spark, store_orders
):
    ids = [-(2**50), *range(0, 290_000, 10_000), *range(2**40, 2**41, 2**40 // 10 + 1)]
    store_orders(ids)
    source = DatabaseSource(spark, "jdbc:example", range_rows=10)
    assert source.key_ranges(ORDERS) == [(last_id, 10) for last_id in ids[9::10]]
    assert source.sizes([ORDERS]) == {"orders": 40}

    ids = sorted([*ids, -(2**60), 90_001, 2**60])
    store_orders(ids)
    assert rows(source.rows([ORDERS]), "id") == [(row_id,) for row_id in ids]


def test_empty_table_is_read_as_single_range(spark, store_orders):
    store_orders([])
    assert DatabaseSource(spark, "jdbc:example").read(ORDERS).isEmpty()
    assert build_range_predicates([]) == ["1 = 1"]
    assert build_range_predicates([-1, 5]) == [
        "id <= -1",
        "id > -1 AND id <= 5",
        "id > 5",
    ]
