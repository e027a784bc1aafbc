"""Test that bulk copy recovers from crashes, leaves no gaps and never overwrites a newer row."""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from keyferry.catalog import ORDERS, ROW_COLUMNS, TABLE_NAMES, TABLES
from keyferry.operators.chunks import get_pending_chunks
from keyferry.operators.layout import unpack_rows
from keyferry.operators.progress import parse_checkpoint_states, summarize_copy
from keyferry.plans.copy import CHUNKS, BulkCopy, checkpoint_files
from keyferry.queries import copying
from keyferry.sources.inputs import Inputs
from keyferry.sources.logs import read_checkpoint_folders
from keyferry.storage.target import CHANGES, Target
from tests.support.faults import crash_after
from tests.support.results import assert_results_equal, rows, run_reference_query
from tests.support.tables import order, write_inputs


def test_crashed_copy_resumes_after_last_committed_batch(
    spark, awkward_folder, tmp_path
):
    source = Inputs(spark, awkward_folder).source
    crashed_copy = BulkCopy(source, Target(spark, str(tmp_path)), wave_rows=40)
    with crash_after(commits=3):
        crashed_copy.run()
    states = dict(
        rows(
            parse_checkpoint_states(checkpoint_files(crashed_copy.target)),
            "table_name",
            "state",
        )
    )
    assert [states[name] for name in TABLE_NAMES] == [
        "COMPLETE",
        "IN_PROGRESS",
        "PENDING",
        "PENDING",
        "PENDING",
    ]

    target = Target(spark, str(tmp_path))
    summary = BulkCopy(source, target).run()
    expected = run_reference_query(awkward_folder, "bulk_copy")
    assert_results_equal(
        unpack_rows(target.rows()).select(*ROW_COLUMNS, "source_ts"), expected
    )
    assert not target.folders(CHANGES)
    assert get_pending_chunks(source.keys(), target.read(CHUNKS)).isEmpty()
    assert ("TOTAL", expected.num_rows) in rows(
        summarize_copy(target.read(CHUNKS)), "table_name", "records"
    )
    assert summary[-1]["records"] == expected.num_rows
    assert [
        json.loads(path.read_text())["tables"]
        for path in Path(target.reports).glob("copy-*")
    ] == [summary]

    version = target.version
    BulkCopy(source, target, chunk_width=7).run()
    assert target.version == version


def test_unsorted_table_is_scanned_once_across_batches_and_written_in_id_order(
    spark, tmp_path, monkeypatch
):
    ids = random.Random(1).sample(range(400), 400)
    folder = write_inputs(tmp_path / "in", src_orders=[order(row_id) for row_id in ids])
    original_write = BulkCopy._write
    batch_input_files = []

    def record_inputs_and_write(bulk_copy, batch):
        batch_input_files.extend(batch.rows.inputFiles())
        return original_write(bulk_copy, batch)

    monkeypatch.setattr(BulkCopy, "_write", record_inputs_and_write)
    BulkCopy(
        Inputs(spark, folder).source,
        Target(spark, f"{tmp_path}/target"),
        chunk_width=10,
        wave_rows=100,
    ).run()
    assert not any("src_orders" in path for path in batch_input_files)
    ids_per_file = [
        pq.read_table(path)["id"].to_pylist()
        for path in tmp_path.glob("target/base/*/*=orders/*.parquet")
    ]
    assert len(ids_per_file) >= 4 and sum(sorted(ids_per_file), []) == sorted(ids)


def test_unreadable_table_fails_run_and_leaves_child_tables_uncommitted(
    spark, tmp_path
):
    folder = write_inputs(tmp_path / "in")
    bulk_copy = BulkCopy(
        Inputs(spark, folder).source, Target(spark, f"{tmp_path}/target")
    )
    bulk_copy.source.sizes = lambda tables: dict.fromkeys(TABLE_NAMES, 1)
    Path(folder, "src_orders.parquet").write_text("damaged on purpose for the test")
    with pytest.raises(Exception, match="src_orders"):
        bulk_copy.run()
    assert [bool(bulk_copy.checkpoint(table)) for table in TABLES] == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_new_run_recopies_without_overwriting_newer_rows(spark, tmp_path):
    snapshots = [
        [order(1, 5, "first"), order(2, 5, "first"), order(3, 5, "first")],
        [
            order(1, 4, "older"),
            order(2, 5, "second"),
            order(3, 6, "newer"),
            order(-4, 0, "new"),
        ],
        [order(2, 5, "third")],
    ]
    target = Target(spark, f"{tmp_path}/target")
    processed_counts = []
    for run_no, orders in enumerate(snapshots):
        bulk_copy = BulkCopy(
            Inputs(
                spark, write_inputs(tmp_path / str(run_no), src_orders=orders)
            ).source,
            target,
            run_no,
        )
        bulk_copy.run()
        processed_counts.append(bulk_copy.checkpoint(ORDERS)["records_processed"])
    assert rows(unpack_rows(target.rows()), "id", "status") == [
        (-4, "new"),
        (1, "first"),
        (2, "third"),
        (3, "newer"),
    ]
    assert processed_counts == [3, 3, 1]


def test_resumed_copy_recovers_from_crash(spark, awkward_folder, tmp_path):
    with crash_after(commits=3):
        copying.bulk_copy_resume(spark, awkward_folder, str(tmp_path))
    resumed_df = copying.bulk_copy_resume(spark, awkward_folder, str(tmp_path))
    assert_results_equal(
        resumed_df, run_reference_query(awkward_folder, "bulk_copy_resume")
    )


def test_snapshot_merge_is_idempotent(spark, awkward_folder, tmp_path):
    first_df, second_df = (
        copying.bulk_copy_guarded(spark, awkward_folder, str(tmp_path))
        for _ in range(2)
    )
    assert_results_equal(second_df.drop("action"), first_df.drop("action"))
    reports = [
        json.loads(path.read_text())["rows_written"]
        for path in sorted(tmp_path.glob("reports/merge-*"))
    ]
    assert [sum(report.values()) for report in reports] == [
        first_df.filter("action IN ('inserted', 'updated')").count(),
        0,
    ]


def test_checkpoint_reader_tolerates_malformed_files(spark, tmp_path):
    run_dir = tmp_path / "run_no=2"
    run_dir.mkdir()
    (run_dir / "orders.json").write_text(
        '{"status": "in_progress", "last_processed_id": 20000}'
    )
    (run_dir / "customers.json").write_text('{"status": ":complete"}')
    (run_dir / "payments.json").write_text('{"status": "comp')
    states_df = parse_checkpoint_states(
        read_checkpoint_folders(spark, str(tmp_path))
    ).filter("state != 'PENDING'")
    actual = rows(states_df, "run_no", "table_name", "state", "resume_id")
    assert actual == [(2, "orders", "IN_PROGRESS", 20000), (2, "payments", "ERROR", 0)]
