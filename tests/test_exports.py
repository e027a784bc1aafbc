"""Tests for document exports, change log compaction and synthetic table generation."""

import json
import re
import uuid
from collections import Counter
from datetime import UTC, datetime
from decimal import Decimal

import pytest

from keyferry.catalog import FOREIGN_KEYS, ORDERS, TABLE_NAMES, TABLES
from keyferry.operators import synthetic
from keyferry.operators.replay import compact_log
from keyferry.plans.export import export_compacted_log, generate_tables
from keyferry.queries import copying, migration, replay
from keyferry.sources.inputs import Inputs
from tests.support.awkward import generate_edge_case_tables
from tests.support.results import (
    assert_results_equal,
    records,
    rows,
    select,
    run_reference_query,
)
from tests.support.tables import timestamp_at, delete, order, make_upsert, write_inputs
from tests.support.work import executed_plans


def as_document(row):
    def to_json_value(value):
        if isinstance(value, datetime):
            return value.isoformat()
        return float(value) if isinstance(value, Decimal) else value

    table = TABLES[TABLE_NAMES.index(row["table_name"])]
    fields = {"_id": "id", "_source_ts": "source_ts"} | {
        name: name for name in table.column_names
    }
    return {field: to_json_value(row[column]) for field, column in fields.items()}


@pytest.mark.parametrize("inputs", ["sample_folder", "awkward_folder", "empty_folder"])
def test_export_writes_one_document_per_row(request, spark, tmp_path, inputs):
    folder = request.getfixturevalue(inputs)
    expected = {
        (row["table_name"], row["id"]): as_document(row)
        for row in run_reference_query(folder, "bulk_copy").to_pylist()
    }
    copying.document_export(spark, folder, str(tmp_path))
    exported = rows(copying.document_export(spark, folder, str(tmp_path)))
    assert [row[:2] for row in exported] == sorted(expected)
    for table_name, doc_id, doc, amount, *timestamps in exported:
        fields = json.loads(doc)
        assert fields == expected[table_name, doc_id]
        assert amount == next(
            (value for value in fields.values() if isinstance(value, float)), None
        )
        assert timestamps == [
            fields.get(name) for name in ("created_at", "updated_at", "_source_ts")
        ]
    assert {path.name for path in (tmp_path / "v000002").iterdir()} == set(TABLE_NAMES)


def test_second_export_reflects_changed_input(spark, tmp_path):
    for size in (1, 2):
        tables = {
            "src_orders": map(order, range(size)),
            "change_log": (make_upsert(n, n, 0) for n in range(size)),
        }
        folder = write_inputs(
            tmp_path / str(size),
            **{name: list(table_rows) for name, table_rows in tables.items()},
        )
        assert (
            copying.document_export(spark, folder, f"{tmp_path}/documents").count()
            == size
        )
        assert (
            replay.change_log_compaction(spark, folder, f"{tmp_path}/compacted").count()
            == size
        )


def test_generate_tables_rejects_existing_output_with_different_sizes(spark, tmp_path):
    for _ in range(2):
        generate_tables(spark, str(tmp_path), {"customers": 3})
    with pytest.raises(FileExistsError):
        generate_tables(spark, str(tmp_path), {"customers": 4})


def test_delta_exports_decode_change_log_once(spark, tmp_path):
    folder = write_inputs(
        tmp_path, src_orders=[order(1)], change_log=[make_upsert(0, 1, 5)]
    )
    with executed_plans(spark) as plans:
        replay.document_delta_export(spark, folder)
    assert sum("msg_value:string" in plan for plan in plans) == 1


def test_delta_export_handles_out_of_order_duplicate_and_malformed_messages(
    spark, tmp_path
):
    def with_msg_ts(message, msg_ts):
        return (*message[:-1], msg_ts)

    log = [
        *(
            make_upsert(0, 1, 9, "newer"),
            with_msg_ts(delete(1, 1), timestamp_at(100)),
            make_upsert(2, 1, 5, "promoted"),
        ),
        *(
            delete(3, 2),
            delete(3, 2),
            with_msg_ts(make_upsert(4, 3, 5, None), None),
            make_upsert(5, None, 5),
        ),
        # Synthetic malformed message.
        ("postgres.public.orders", 0, 6, None, '{"op":', timestamp_at(0)),
    ]
    folder = write_inputs(
        tmp_path, src_orders=[order(1), order(2), order(2), order(3)], change_log=log
    )
    assert rows(
        replay.document_delta_export(spark, folder, moment=timestamp_at(100)),
        "export_no",
        "id",
        "action",
        "status",
    ) == [
        (1, 1, "upsert", "newer"),
        *2 * [(1, 2, "delete", None)],
        (2, 1, "upsert", "promoted"),
        (2, 3, "upsert", None),
    ]


def test_delta_export_writes_nothing_for_empty_tables(spark, empty_folder, tmp_path):
    assert replay.document_delta_export(spark, empty_folder, str(tmp_path)).isEmpty()
    assert not (tmp_path / "exports").exists()


def test_export_preserves_timestamps_at_calendar_and_dst_boundaries(spark, tmp_path):
    transition_times = [
        datetime(1582, 10, 10),
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 11, 2, 4, 45),
    ]
    timestamps = [
        ts.replace(tzinfo=UTC) for ts in (datetime.min, *transition_times, datetime.max)
    ]
    folder = write_inputs(
        tmp_path,
        src_orders=[(n, 1, None, None, ts, None) for n, ts in enumerate(timestamps)],
    )
    assert rows(copying.document_export(spark, folder), "created_text") == [
        (ts.isoformat(),) for ts in timestamps
    ]
    assert rows(copying.bulk_copy(spark, folder), "created_at") == [
        (ts,) for ts in timestamps
    ]


def test_log_compaction_is_idempotent_and_preserves_replay_result(
    spark, awkward_folder, tmp_path
):
    compacted_df = export_compacted_log(
        Inputs(spark, awkward_folder).change_log(), f"{tmp_path}/log"
    )
    assert_results_equal(compact_log(compacted_df), compacted_df)
    compacted_folder = write_inputs(
        tmp_path / "in",
        **generate_edge_case_tables(seed=1) | {"change_log": rows(compacted_df)},
    )
    assert_results_equal(
        run_reference_query(compacted_folder, "migration_run"),
        run_reference_query(awkward_folder, "migration_run"),
    )


@pytest.fixture(scope="module")
def invented(spark, sample_folder):
    generated = sorted(
        records(migration.synthetic_tables(spark, sample_folder)),
        key=lambda row: row["id"],
    )
    return {
        name: [row for row in generated if row["table_name"] == name]
        for name in TABLE_NAMES
    }


def get_column_values(tables, table_name, column_name):
    return [row[column_name] for row in tables[table_name]]


def test_synthetic_tables_match_source_row_counts_and_are_complete(
    invented, sample_folder
):
    sizes = dict(
        select(sample_folder, "SELECT table_name, source_rows FROM table_sizes")
    )
    for table in TABLES:
        assert get_column_values(invented, table.name, "id") == list(
            range(1, sizes[table.name] + 1)
        )
        for row in invented[table.name]:
            assert {name for name in row if row[name] is not None} == {
                "table_name",
                "id",
                *table.column_names,
            }
            assert row[table.clock] == row["created_at"]
    for table, foreign_key in FOREIGN_KEYS:
        assert set(get_column_values(invented, table.name, foreign_key.name)) <= set(
            get_column_values(invented, foreign_key.parent, "id")
        )
    assert get_column_values(invented, "payments", "order_id") == get_column_values(
        invented, "payments", "id"
    )


def test_synthetic_values_have_valid_formats(invented):
    emails = get_column_values(invented, "customers", "email")
    transaction_refs = get_column_values(invented, "payments", "transaction_ref")
    assert len({email for email in emails if email.endswith("@example.com")}) == len(
        emails
    )
    assert len(
        {ref for ref in transaction_refs if str(uuid.UUID(ref, version=4)) == ref}
    ) == len(transaction_refs)
    assert all(
        re.fullmatch(r"\d{3}-\d{3}-\d{4}", phone)
        for phone in get_column_values(invented, "customers", "phone")
    )


def test_synthetic_values_are_uniformly_distributed(invented):
    status_counts = Counter(get_column_values(invented, "orders", "status"))
    assert set(status_counts) == set(synthetic.ORDER_STATUSES) and max(
        status_counts.values()
    ) < 1.3 * min(status_counts.values())
    assert set(get_column_values(invented, "order_items", "quantity")) == set(
        range(1, 11)
    )
    prices = get_column_values(invented, "order_items", "unit_price")
    amounts = get_column_values(invented, "orders", "total_amount")
    assert 1 <= min(prices) < 10 and 990 < max(prices) < 1000
    assert 10 <= min(amounts) < 60 and 4950 < max(amounts) <= 5000


def test_synthetic_rows_depend_on_seed_not_table_size(spark):
    def generate_orders(seed, size):
        sizes = synthetic.resolve_table_sizes({"customers": 50, "orders": size})
        return rows(
            synthetic.generate_table(spark, ORDERS, sizes, seed).filter(
                "id BETWEEN 30000 AND 30100"
            )
        )

    assert (
        generate_orders(1, 35_000)
        == generate_orders(1, 160_000)
        != generate_orders(2, 35_000)
    )


def test_payment_order_ids_wrap_around_and_empty_parent_tables_yield_no_child_rows(
    spark, empty_folder
):
    sizes = synthetic.resolve_table_sizes(
        {"customers": 1, "products": 0, "orders": 2, "order_items": 9, "payments": 3}
    )
    assert sizes["order_items"] == 0
    assert rows(
        synthetic.generate_table(spark, TABLES[-1], sizes, 0), "id", "order_id"
    ) == [(1, 1), (2, 2), (3, 1)]
    assert migration.synthetic_tables(spark, empty_folder).isEmpty()
