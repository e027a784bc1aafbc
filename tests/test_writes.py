"""Test that write requests are applied exactly once and the working copy matches the returned results."""

import pytest

from keyferry.catalog import KEY, ROW_COLUMNS
from keyferry.operators.layout import unpack_rows
from keyferry.plans.writes import insert_rows
from keyferry.queries.registry import QUERIES
from keyferry.sources.inputs import Inputs
from keyferry.sources.logs import WRITE_REQUESTS_SCHEMA
from keyferry.storage.working_copy import WorkingCopy
from tests.support.results import assert_results_equal, rows
from tests.support.tables import START, frame, order, write_inputs


def without_deleted(before, result):
    return before.join(
        result.filter("outcome = 'deleted'").withColumnRenamed("row_id", "id"),
        KEY,
        "anti",
    )


def with_orders(before, result):
    orders_df = result.selectExpr("'orders' AS table_name", "*")
    return before.filter("table_name != 'orders'").unionByName(
        orders_df, allowMissingColumns=True
    )


EXPECTED_TABLE_BUILDERS = {
    "insert_with_defaults": lambda before, result: before.unionByName(
        result, allowMissingColumns=True
    ),
    "upsert_on_conflict": with_orders,
    "keyed_patch": lambda before, result: result,
    "keyed_delete": without_deleted,
    "cascade_delete": without_deleted,
}


@pytest.mark.parametrize("query", EXPECTED_TABLE_BUILDERS)
def test_writes_are_idempotent_and_match_first_run_result(
    spark, awkward_folder, tmp_path, query
):
    first_run_df, _ = (
        QUERIES[query](spark, awkward_folder, str(tmp_path)) for _ in range(2)
    )
    source = Inputs(spark, awkward_folder).source
    stored_df = unpack_rows(WorkingCopy(source, str(tmp_path)).rows())
    assert_results_equal(
        stored_df.select(ROW_COLUMNS),
        EXPECTED_TABLE_BUILDERS[query](unpack_rows(source.rows()), first_run_df).select(
            ROW_COLUMNS
        ),
    )


@pytest.mark.parametrize("query", ["insert_constraint_check"])
def test_rerun_does_not_duplicate_quarantined_rows(
    spark, awkward_folder, tmp_path, query
):
    assert_results_equal(
        *(QUERIES[query](spark, awkward_folder, str(tmp_path)) for _ in range(2))
    )


def test_subsequent_inserts_continue_id_sequence(spark, tmp_path):
    source = Inputs(spark, write_inputs(tmp_path / "in", src_orders=[order(-5)])).source
    working_copy = WorkingCopy(source, f"{tmp_path}/copy")
    requests = [
        (7, "orders", "insert", None, "{}", START),
        (9, "orders", "insert", 1, '{"status":null}', START),
    ]
    insert_rows(working_copy, frame(spark, WRITE_REQUESTS_SCHEMA, requests[:1]))
    assert rows(
        insert_rows(working_copy, frame(spark, WRITE_REQUESTS_SCHEMA, requests)),
        "request_id",
        "id",
    ) == [(9, -3)]
    assert rows(unpack_rows(working_copy.rows()), "id", "status") == [
        (-5, "COPIED"),
        (-4, "PENDING"),
        (-3, None),
    ]
