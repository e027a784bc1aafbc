"""Batch replay of the change log: final states, change outcomes, row history and compaction."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from keyferry.catalog import KEY, ROW_COLUMNS, SLOTS, VALUE_COLUMNS
from keyferry.functions.expressions import timestamp_literal
from keyferry.operators import history, replay
from keyferry.operators.decode import (
    MESSAGE_COLUMNS,
    MESSAGE_ID_COLUMNS,
    changes,
    classify_messages,
    decode_change_deliveries,
)
from keyferry.operators.layout import named_value_exprs, unpack_rows
from keyferry.operators.replay import REPLAY_COLUMNS
from keyferry.operators.snapshot import with_live_flag
from keyferry.plans.copy import merge_late_snapshot
from keyferry.plans.export import DeltaExport, export_compacted_log
from keyferry.session import run_concurrently
from keyferry.sources.inputs import Inputs
from keyferry.storage.scratch import computed_once, scratch_folder
from keyferry.storage.target import BASE, CHANGES, Target

DEFAULT_RESTORE_POINT = datetime(2025, 3, 3, 10, 30, tzinfo=UTC)


def change_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each change's outcome on an initially empty target and the stored timestamp it is compared against."""
    outcomes = history.compute_log_outcomes(Inputs(spark, folder).change_log(), ["op"])
    return outcomes.select(
        "table_name",
        "partition_no",
        "offset_no",
        "id",
        "op",
        "source_ts",
        "stored_ts",
        "outcome",
    )


def catchup_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count buffered changes by outcome after a full copy: insert, update, delete or already superseded."""
    inputs = Inputs(spark, folder)
    return history.summarize_catchup(inputs.source.rows(), inputs.change_log())


def deleted_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return keys whose final state in the log is deleted, flagging those that still exist in the target."""
    inputs = Inputs(spark, folder)
    return replay.find_deleted_keys(inputs.change_log(), inputs.document_keys())


def ordering_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows that may remain stale because the timestamp guard does not select the last committed version."""
    return replay.ordering_conflicts(Inputs(spark, folder).change_log())


def row_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return an audit history of all row versions, with each version's end time and end reason."""
    return history.build_row_versions(Inputs(spark, folder).change_log())


def target_as_of(
    spark: SparkSession, folder: str, moment: datetime = DEFAULT_RESTORE_POINT
) -> DataFrame:
    """Return a point-in-time view of the tables by applying changes published before ``moment`` to the snapshot."""
    inputs = Inputs(spark, folder)
    return _replay_snapshot(inputs, inputs.change_log(), before=moment).selectExpr(
        *KEY, *named_value_exprs(), "source_ts"
    )


def document_delta_export(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    moment: datetime = DEFAULT_RESTORE_POINT,
) -> DataFrame:
    """Incrementally export the changes before ``moment`` and then the rest, using the snapshot as the baseline.

    Each subsequent run adds one export. Return the upserts and deletes from all exports.
    """
    inputs = Inputs(spark, folder)
    exporter = DeltaExport(spark, output or scratch_folder(spark))
    exporter.adopt(inputs.source.rows())
    decoded_log = replay.materialize_decoded_log(
        inputs.change_log(), [*SLOTS, "msg_ts"]
    )
    if not exporter.last_export:
        exporter.export(_replay_snapshot(inputs, decoded_log, before=moment))
    exporter.export(_replay_snapshot(inputs, decoded_log))
    return exporter.deltas().select(
        "export_no", *KEY, "action", *VALUE_COLUMNS, "source_ts", "doc"
    )


def replay_in_log_order(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build a target using only commit order, for sources with unreliable row timestamps. Return its rows."""
    inputs = Inputs(spark, folder)
    rows = replay.replay_by_position(
        inputs.source.rows(),
        decode_change_deliveries(inputs.change_log(), REPLAY_COLUMNS),
    )
    return _write_as_target(rows.drop("partition_no"), output).selectExpr(
        *ROW_COLUMNS, "offset_no"
    )


def replay_field_merge(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build a target by updating only the fields present in each row image, so partial images cause no data loss."""
    inputs = Inputs(spark, folder)
    return _write_as_target(
        history.replay_by_field(inputs.source.rows(), inputs.change_log()), output
    )


def snapshot_after_changes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Apply the change log, then merge the late-arriving snapshot. Return each source row's outcome and final state."""
    inputs = Inputs(spark, folder)
    target = Target(spark, output or scratch_folder(spark))
    with target.begin() as transaction:
        target.apply(
            transaction,
            computed_once(
                decode_change_deliveries(inputs.change_log(), REPLAY_COLUMNS)
            ),
        )
    outcomes = merge_late_snapshot(inputs.source, target)
    return with_live_flag(outcomes, target.rows())


def change_log_compaction(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a compacted log of the messages that determine each row's final state. Return them with id and kind."""
    compacted_log = export_compacted_log(
        Inputs(spark, folder).change_log(), f"{output or scratch_folder(spark)}/log"
    )
    return classify_messages(compacted_log).selectExpr(
        *MESSAGE_ID_COLUMNS,
        *MESSAGE_COLUMNS,
        "id",
        "IF(deleted, 'delete', 'upsert') AS kind",
    )


def target_compaction(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store the source snapshot and all changes, compact the target and return a before-and-after summary."""
    inputs = Inputs(spark, folder)
    target = Target(spark, output or scratch_folder(spark))
    if not target.has_snapshot():
        with target.begin() as transaction:
            write_base = partial(target.rebase, transaction, inputs.source.rows())
            write_changes = partial(
                transaction.append,
                CHANGES,
                unpack_rows(changes(inputs.change_log(), REPLAY_COLUMNS)),
            )
            run_concurrently(spark, [write_base, write_changes])
    base_rows = target.read(BASE)
    applied_changes = target.read(CHANGES)
    target.compact()
    return replay.summarize_compaction(base_rows, applied_changes, target.rows())


def _replay_snapshot(
    inputs: Inputs, log: DataFrame, before: datetime | None = None
) -> DataFrame:
    """Apply a raw or decoded ``log`` to the snapshot, optionally limited to changes published ``before`` a cutoff."""
    filtered_log = log.filter(
        f"msg_ts < {timestamp_literal(before)}" if before else "true"
    )
    return replay.apply_resolved_changes(
        inputs.source.rows(), replay.resolve_log(filtered_log, SLOTS)
    )


def _write_as_target(rows: DataFrame, output: str | None) -> DataFrame:
    """Write ``rows`` as a target's base dataset and read them back."""
    target = Target(rows.sparkSession, output or scratch_folder(rows.sparkSession))
    with target.begin() as transaction:
        return target.rebase(transaction, rows)
