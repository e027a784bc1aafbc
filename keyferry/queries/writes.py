"""Queries that apply pending write requests to a working copy of the source tables."""

from pyspark.sql import DataFrame, SparkSession

from keyferry.catalog import KEY, ORDER_ITEMS, ORDERS, PAYMENTS, VALUE_COLUMNS
from keyferry.operators.constraints import find_insert_violations
from keyferry.operators.writes import filter_requests
from keyferry.plans import writes
from keyferry.sources.inputs import Inputs
from keyferry.storage.quarantine import REJECTED_INSERTS, quarantine
from keyferry.storage.scratch import scratch_folder
from keyferry.storage.working_copy import WorkingCopy


def insert_with_defaults(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Insert the requested rows with auto-increment ids and column defaults, and return the new rows."""
    return writes.insert_rows(*_open(spark, folder, output))


def insert_constraint_check(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine inserts that violate source database constraints and return the violated constraint per column."""
    working_copy, requests = _open(spark, folder, output)
    violations = find_insert_violations(
        filter_requests(requests, "insert"), working_copy
    )
    return quarantine(
        working_copy.store, REJECTED_INSERTS, violations, ["request_id", "column_name"]
    )


def upsert_on_conflict(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert orders by id, updating only the status on conflict, and return all orders."""
    return writes.upsert_rows(
        *_open(spark, folder, output), ORDERS, on_conflict=["status"]
    )


def keyed_patch(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update rows by id, changing only the specified columns and ``updated_at``, and return all tables."""
    return writes.patch_rows(*_open(spark, folder, output))


def keyed_delete(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Delete order items and payments by id and return each request's outcome."""
    return writes.delete_rows(*_open(spark, folder, output), [ORDER_ITEMS, PAYMENTS])


def cascade_delete(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Delete rows and cascade to their child rows without creating orphans. Return the deleted or blocked rows."""
    return writes.delete_cascading(*_open(spark, folder, output))


def write_capture(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Apply all requests in order, publish the resulting changes to a change log and return them."""
    changes = writes.capture_writes(*_open(spark, folder, output))
    return changes.select(
        "request_id", *KEY, "op", "change_no", *VALUE_COLUMNS, "ts_ms"
    )


def _open(
    spark: SparkSession, folder: str, output: str | None
) -> tuple[WorkingCopy, DataFrame]:
    inputs = Inputs(spark, folder)
    return (
        WorkingCopy(inputs.source, output or scratch_folder(spark)),
        inputs.write_requests(),
    )
