"""Test that the target stays correct when bulk copy, CDC consumption, compaction and repair interleave."""

import json
import random
from pathlib import Path

import pytest

from keyferry.catalog import ORDERS, ROW_COLUMNS
from keyferry.operators.layout import unpack_rows
from keyferry.operators.offsets import get_committed_offsets
from keyferry.plans.copy import BulkCopy
from keyferry.plans.migration import UnreachableError
from keyferry.plans.validate import repair, validate
from keyferry.queries import migration, replay
from keyferry.sources.inputs import Inputs
from keyferry.sources.logs import CHANGE_LOG_SCHEMA
from keyferry.storage.target import CHANGES, Target
from keyferry.streaming.consumer import catch_up
from tests.support.faults import crash_after
from tests.support.models import random_history, replay_sequentially
from tests.support.results import assert_results_equal, rows, run_reference_query
from tests.support.tables import (
    timestamp_at,
    delete,
    frame,
    order,
    make_upsert,
    write_inputs,
)


@pytest.fixture
def source(spark, tmp_path):
    return Inputs(
        spark,
        write_inputs(
            tmp_path / "in", src_orders=[order(1, 5), order(2, 5), order(3, 5)]
        ),
    ).source


@pytest.fixture
def target(spark, tmp_path):
    return Target(spark, f"{tmp_path}/target")


def apply(target, *events, before=None):
    catch_up(frame(target.spark, CHANGE_LOG_SCHEMA, events), target, before)


def collect_statuses(target):
    return dict(rows(unpack_rows(target.rows()), "id", "status"))


def test_late_bulk_copy_does_not_overwrite_updates_or_restore_deleted_rows(
    source, target
):
    apply(
        target,
        delete(0, 1),
        make_upsert(1, 2, 5, "tied"),
        make_upsert(2, 3, 4, "stale"),
    )
    with pytest.raises(RuntimeError, match="until the copy has finished"):
        target.compact()
    BulkCopy(source, target).run()
    assert collect_statuses(target) == {2: "tied", 3: "COPIED"}
    assert rows(target.table(ORDERS, ids="id <= 2"), "id", "status") == [(2, "tied")]


def test_snapshot_after_changes_matches_snapshot_before_changes(
    spark, awkward_folder, target
):
    replay.snapshot_after_changes(spark, awkward_folder, target.path)
    target.refresh()
    assert_results_equal(
        unpack_rows(target.rows()).select(*ROW_COLUMNS, "source_ts"),
        run_reference_query(awkward_folder, "migration_run"),
    )


def test_compaction_preserves_reads_and_redelivery_idempotency(source, target):
    BulkCopy(source, target).run()
    apply(target, make_upsert(0, 1, 9), delete(1, 1), make_upsert(2, 2, 9))
    pre_compaction_df = target.table(ORDERS)
    expected = {2: "NEW", 3: "COPIED"}
    with crash_after(commits=0):
        target.compact()
    assert collect_statuses(Target(target.spark, target.path)) == expected

    target.compact()
    version = target.version
    target.compact()
    assert (target.version, target.folders(CHANGES)) == (version, [])
    assert (
        collect_statuses(target)
        == dict(rows(pre_compaction_df, "id", "status"))
        == expected
    )

    apply(target, make_upsert(0, 1, 9), make_upsert(3, 3, 9))
    assert collect_statuses(target) == {2: "NEW", 3: "NEW"}


def test_unseen_events_below_committed_offset_are_applied_after_compaction(
    source, target
):
    BulkCopy(source, target).run()
    apply(target, make_upsert(5, 2, 9), make_upsert(6, 3, 1, "was stale"))
    target.compact()
    apply(target, delete(1, 3), delete(2, 2), delete(3, 1), make_upsert(4, 7, 0))
    assert collect_statuses(target) == {2: "NEW", 3: "was stale", 7: "NEW"}


def test_shuffled_log_with_interleaved_compactions_matches_sequential_replay(
    spark, tmp_path, target
):
    expected_state = {
        row_id: (timestamp_at(row_id % 6), None) for row_id in range(0, 300, 2)
    }
    folder = write_inputs(
        tmp_path / "in",
        src_orders=[order(row_id, row_id % 6, "None") for row_id in expected_state],
    )
    BulkCopy(Inputs(spark, folder).source, target).run()
    history = random_history(seed=4)
    events = [
        (
            delete(offset, row_id, partition)
            if is_delete
            else make_upsert(
                offset,
                row_id,
                (event_time - timestamp_at(0)).seconds,
                str(offset),
                partition,
            )
        )
        for _, row_id, offset, partition, is_delete, event_time in history
        + history[::9]
    ]
    random.Random(4).shuffle(events)
    for batch_index in range(3):
        apply(target, *events[batch_index::3])
        target.compact()
    replay_sequentially(history, expected_state)
    assert collect_statuses(target) == {
        row_id: str(offset) for row_id, (_, offset) in expected_state.items()
    }


def test_unseen_events_after_repair_are_applied_without_reverting_repair(
    source, target
):
    BulkCopy(source, target).run()
    apply(target, make_upsert(5, 2, 9, "wrong"))
    repair(source, target)
    apply(target, make_upsert(2, 2, 1, "stale"), delete(3, 1), make_upsert(4, 7, 0))
    assert collect_statuses(target) == {2: "COPIED", 3: "COPIED", 7: "NEW"}


def test_lost_change_recovery_is_idempotent_and_preserves_committed_offsets(
    spark, awkward_folder, target
):
    assert not migration.lost_change_recovery(
        spark, awkward_folder, target.path
    ).isEmpty()
    assert migration.lost_change_recovery(spark, awkward_folder, target.path).isEmpty()
    expected_offsets_df = get_committed_offsets(
        Inputs(spark, awkward_folder).offset_commits()
    )
    assert rows(Target(spark, target.path).positions()) == rows(expected_offsets_df)


def test_committed_offset_does_not_advance_past_deferred_event(target):
    late_event = (*make_upsert(1, 2, 0)[:-1], timestamp_at(100))
    apply(
        target,
        make_upsert(0, 1, 0),
        late_event,
        make_upsert(2, 3, 0),
        before=timestamp_at(100),
    )
    assert collect_statuses(target) == {1: "NEW", 3: "NEW"}
    assert rows(target.positions(), "committed_offset") == [(1,)]


def test_repair_bypasses_staleness_check_and_consumer_can_resume(source, target):
    BulkCopy(source, target).run()
    apply(
        target,
        delete(0, 1),
        make_upsert(1, 2, 9, "wrong"),
        make_upsert(2, 4, 9, "stray"),
    )
    pre_repair_result = validate(source, target.rows(), target.reports)
    report = json.loads(Path(pre_repair_result.report).read_text())
    assert (pre_repair_result.passed, report["status"]) == (False, "FAIL")
    details = report["checks"]["row_comparison"]["orders"]
    assert details == {"status": "FAIL", "failures": 1, "compared": 2, "changed": 1}

    actions_df, post_repair_result = repair(source, target)
    assert rows(actions_df, "id", "action") == [
        (1, "insert"),
        (2, "replace"),
        (4, "delete"),
    ]
    assert post_repair_result.passed
    assert rows(post_repair_result.checks.filter("status = 'FAIL'"), "check_name") == [
        ("marker",)
    ]

    apply(target, make_upsert(1, 2, 9, "wrong"), make_upsert(3, 1, 6))
    assert collect_statuses(target) == {1: "NEW", 2: "COPIED", 3: "COPIED"}


def test_repair_rerun_returns_only_skip_actions(spark, awkward_folder, target):
    first_run_df, second_run_df = (
        migration.target_repair(spark, awkward_folder, target.path) for _ in range(2)
    )
    assert_results_equal(second_run_df, first_run_df.filter("action = 'skip'"))


def test_migration_resumes_after_crashes_during_copy_and_replay(
    spark, awkward_folder, target
):
    for num_commits in (2, 3):
        with crash_after(num_commits):
            migration.migration_run(spark, awkward_folder, target.path)
    assert_results_equal(
        migration.migration_run(spark, awkward_folder, target.path),
        run_reference_query(awkward_folder, "migration_run"),
    )
    assert len(list(Path(target.reports).glob("validation-*"))) == 1


def test_crash_recovery_resumes_after_another_crash(spark, awkward_folder, target):
    with crash_after(commits=6):
        migration.crash_recovery(spark, awkward_folder, target.path)
    assert_results_equal(
        migration.crash_recovery(spark, awkward_folder, target.path),
        run_reference_query(awkward_folder, "crash_recovery"),
    )


def test_migration_reports_all_missing_inputs_before_starting(spark, tmp_path, target):
    folder = write_inputs(tmp_path / "in", src_payments=None, change_log=None)
    with pytest.raises(UnreachableError, match=r"(?s)table payments.*change feed"):
        migration.migration_run(spark, folder, target.path)
    assert Target(spark, target.path).version == 0


def test_catch_up_retains_batches_committed_before_crash(target):
    change_log_df = frame(
        target.spark,
        CHANGE_LOG_SCHEMA,
        [make_upsert(offset, offset, 0) for offset in reversed(range(30))],
    )
    with crash_after(commits=1):
        catch_up(change_log_df, target, batch_size=10)
    assert (sorted(collect_statuses(target)), rows(target.positions())) == (
        list(range(10)),
        [],
    )
    catch_up(change_log_df, target, batch_size=10)
    assert sorted(collect_statuses(target)) == list(range(30))
    assert (
        target.read(CHANGES).count(),
        rows(target.positions(), "committed_offset"),
    ) == (30, [(30,)])
