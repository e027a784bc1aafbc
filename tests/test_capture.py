"""Test change capture and migration under load against a sequential reference implementation."""

import json
import random
from collections import Counter
from decimal import Decimal

import pytest

from keyferry.catalog import ORDERS, ROW_COLUMNS
from keyferry.functions.expressions import epoch_micros
from keyferry.operators.decode import decode_typed_changes
from keyferry.queries import migration, writes
from tests.support.faults import crash_after
from tests.support.results import rows
from tests.support.tables import timestamp_at, order, write_inputs

ORDER_ROWS = [order(row_id, 50) for row_id in range(1, 21)]


@pytest.fixture(scope="module")
def requests():
    rng = random.Random(1)
    payloads = [
        '{"status":"PAID"}',
        '{"customer_id":7,"total_amount":"1.50"}',
        '{"status":null}',
        "{}",
        "{",
        None,
    ]
    operations = ["insert", "upsert", "update", "update", "delete", "merge"]
    return [
        (
            i * 1000,
            "orders",
            rng.choice(operations),
            row_id,
            rng.choice(payloads),
            timestamp_at(rng.uniform(0, 100)),
        )
        for i in range(-200, 400)
        for row_id in [rng.choice([1, None, rng.randrange(130), rng.randrange(130)])]
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory, requests):
    return write_inputs(
        tmp_path_factory.mktemp("load"),
        src_orders=ORDER_ROWS,
        write_requests=requests[::-1] * 2,
    )


def apply_requests_sequentially(requests):
    """Return the final orders and a list of changes as (request ID, row ID, op, after image, timestamp)."""
    table = {row[0]: dict(zip(ORDERS.column_names, row[1:])) for row in ORDER_ROWS}
    sequence_value, changes = max(table), []
    for request_id, _, operation, row_id, payload, timestamp in requests:
        fields = json.loads(payload) if payload not in (None, "{") else None
        typed_fields = {
            name: Decimal(value) if name == "total_amount" else value
            for name, value in (fields or {}).items()
        }
        new_row = {
            "customer_id": None,
            "status": "PENDING",
            "total_amount": 0,
        } | typed_fields
        if operation == "insert":
            row_id = sequence_value = sequence_value + 1
        if operation in ("insert", "upsert") and row_id not in [None, *table]:
            op, table[row_id] = "c", new_row | {
                "created_at": timestamp,
                "updated_at": timestamp,
            }
        elif row_id in table and (
            operation == "upsert" or operation == "update" and fields is not None
        ):
            patch = (
                typed_fields if operation == "update" else {"status": new_row["status"]}
            )
            op, table[row_id] = "u", table[row_id] | patch | {"updated_at": timestamp}
        elif operation == "delete" and table.pop(row_id, None):
            op = "d"
        else:
            continue
        changes.append(
            (
                request_id,
                row_id,
                op,
                table.get(row_id, dict.fromkeys(ORDERS.column_names)),
                timestamp,
            )
        )
    return table, changes


def test_captured_changes_match_sequential_reference_and_are_published_exactly_once(
    spark, folder, requests, tmp_path
):
    expected, change_counts = [], Counter()
    for request_id, row_id, op, row, timestamp in apply_requests_sequentially(requests)[
        1
    ]:
        change_counts[row_id] += 1
        expected.append(
            (
                request_id,
                row_id,
                op,
                change_counts[row_id],
                *row.values(),
                epoch_micros(timestamp) // 1000,
            )
        )
    with crash_after(commits=1):
        writes.write_capture(spark, folder, str(tmp_path))
    captured_df = writes.write_capture(spark, folder, str(tmp_path))
    assert (
        rows(
            captured_df,
            "request_id",
            "id",
            "op",
            "change_no",
            *ORDERS.column_names,
            "ts_ms",
        )
        == expected
    )

    published_df = decode_typed_changes(
        spark.read.parquet(f"{tmp_path}/change_log.parquet")
    )
    rows_in_log_order = rows(
        published_df, "id", "partition_no", "offset_no", "op", "updated_at"
    )
    assert [(row[0], *row[3:]) for row in rows_in_log_order] == [
        (row[0], *row[2:])
        for row in rows(captured_df, "id", "request_id", "op", "updated_at")
    ]


def test_messages_decode_to_captured_rows_for_all_tables(
    spark, awkward_folder, tmp_path
):
    captured_df = writes.write_capture(spark, awkward_folder, str(tmp_path))
    published_df = decode_typed_changes(
        spark.read.parquet(f"{tmp_path}/change_log.parquet")
    )
    assert rows(published_df, "op", *ROW_COLUMNS) == rows(
        captured_df, "op", *ROW_COLUMNS
    )
    [report] = (
        json.loads(path.read_text()) for path in tmp_path.glob("reports/capture-*")
    )
    assert (
        report["inserts"] + report["updates"] + report["deletes"]
        == captured_df.count()
        > 0
        < report["without_effect"]
    )


def test_migration_under_load_recovers_from_crash(spark, folder, requests, tmp_path):
    expected_target, _ = apply_requests_sequentially([])
    final_source, changes = apply_requests_sequentially(requests)
    for _, row_id, op, row, timestamp in changes:
        if op == "d":
            del expected_target[row_id]
        elif (
            row_id not in expected_target
            or expected_target[row_id]["updated_at"] <= timestamp
        ):
            expected_target[row_id] = row
    change_counts = Counter(change[1] for change in changes)
    with crash_after(commits=3):
        migration.migration_under_load(spark, folder, str(tmp_path))
    migrated_df = migration.migration_under_load(
        spark, folder, str(tmp_path), workers=2, batch_size=150
    )
    assert rows(
        migrated_df, "id", *ORDERS.column_names, "changes", "matches"
    ) == sorted(
        (row_id, *row.values(), change_counts[row_id], row == final_source[row_id])
        for row_id, row in expected_target.items()
    )
