"""Test that queries expressible in SQL match their reference SQL run in DuckDB."""

import duckdb
import pyarrow as pa
import pytest

from keyferry.llm import queries
from tests.support.results import assert_results_equal


@pytest.mark.parametrize("query", [queries.similar_documents, queries.similar_vectors])
def test_query_matches_reference_sql(spark, sample_folder, query):
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings"):
            connection.read_parquet(
                f"{sample_folder}/{table_name}.parquet"
            ).create_view(table_name)
        expected = pa.table(connection.sql(queries.get_reference_sql(query.__name__)))
    assert_results_equal(query(spark, sample_folder), expected)
