"""Test the capture, chunk and key audits against hand-computed results."""

import json

from keyferry.functions.expressions import epoch_micros
from keyferry.queries import copying, reconcile
from tests.support.results import rows
from tests.support.tables import timestamp_at, order, write_inputs


def make_delivery_without_source_ts(offset, row_id, seconds):
    envelope = {
        "op": "u",
        "after": {"id": row_id},
        "source": {"ts_ms": epoch_micros(timestamp_at(seconds)) // 1000},
    }
    return (
        "postgres.public.orders",
        0,
        offset,
        None,
        json.dumps(envelope),
        timestamp_at(seconds),
    )


def test_reports_completed_chunk_with_missing_rows(spark, tmp_path):
    folder = write_inputs(
        tmp_path,
        src_orders=[order(row_id) for row_id in (-1, 1, 2, 10_000, 20_000)],
        target_docs=[
            ("orders", 1, "{}"),
            ("orders", 10_000, "{}"),
            ("payments", 2, "{}"),
        ],
        chunk_log=[
            (
                "orders",
                chunk,
                "failed" if chunk == 2 else "done",
                1,
                timestamp_at(0),
                timestamp_at(1),
            )
            for chunk in (0, 0, 1, 2)
        ],
    )
    assert rows(
        copying.finished_chunk_audit(spark, folder), "table_name", "chunk_id"
    ) == [("orders", 0)]


def test_reports_duplicate_keys_separately_for_source_and_target(spark, tmp_path):
    documents = [("orders", 1, "{}"), ("payments", 1, "{}"), *[("orders", 2, "{}")] * 3]
    folder = write_inputs(
        tmp_path, src_orders=[order(1), order(1, 5), order(2)], target_docs=documents
    )
    assert [
        row for row in rows(reconcile.duplicate_keys(spark, folder)) if row[-1]
    ] == [
        ("source", "orders", "id", 2, 1, 1),
        ("target", "orders", "id", 2, 1, 2),
    ]
