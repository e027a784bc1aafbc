"""Reconcile snapshots with stored rows and change events, without ever overwriting a newer version."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyferry.catalog import KEY_ID_FIRST, KEY, VERSION_COLUMNS
from keyferry.functions.expressions import (
    first_matching_label,
    timestamp_literal,
    alias_exprs,
    seconds_between,
)
from keyferry.operators.decode import IS_SUBSCRIBED_TOPIC, decode_change_deliveries
from keyferry.operators.layout import FIELD_ERROR_MASKS, prefix_columns
from keyferry.operators.replay import GUARD_COLUMNS
from keyferry.operators.skew import salted_join
from keyferry.storage.scratch import computed_once


def with_merge_actions(snapshot: DataFrame, stored: DataFrame) -> DataFrame:
    """Add the merge ``action`` for each snapshot row: inserted, replaced, or kept if the stored row is newer."""
    stored_timestamps = stored.selectExpr(
        *KEY, "source_ts AS stored_ts", "true AS is_stored"
    )
    action = first_matching_label(
        inserted="is_stored IS NULL", kept="stored_ts > source_ts", replaced="true"
    )
    return snapshot.join(stored_timestamps, KEY_ID_FIRST, "left").selectExpr(
        *snapshot.columns, f"{action} AS action"
    )


def merge_guarded(snapshot: DataFrame, stored: DataFrame) -> DataFrame:
    """Upsert a full snapshot into the stored rows and label each resulting row with the ``action`` taken.

    The actions are inserted, updated, unchanged (identical values), kept (the stored row is newer)
    and untouched (not in the snapshot).
    """
    joined = snapshot.selectExpr("*", "true AS is_offered").join(
        prefix_columns(stored, "old_", "true AS is_stored"), KEY_ID_FIRST, "full"
    )
    is_unchanged = " AND ".join(f"{name} <=> old_{name}" for name in VERSION_COLUMNS)
    action = first_matching_label(
        untouched="is_offered IS NULL",
        inserted="is_stored IS NULL",
        kept="old_source_ts > source_ts",
        unchanged=is_unchanged,
        updated="true",
    )
    classified = joined.select(
        "*",
        *alias_exprs(
            action=action, stays="is_offered IS NULL OR old_source_ts > source_ts"
        ),
    )
    return classified.selectExpr(
        *KEY,
        *(f"IF(stays, old_{name}, {name}) AS {name}" for name in VERSION_COLUMNS),
        *(f"IF(stays, old_{mask}, NULL) AS {mask}" for mask in FIELD_ERROR_MASKS),
        "action",
    )


def with_late_snapshot_outcomes(snapshot: DataFrame, applied: DataFrame) -> DataFrame:
    """Add the outcome (``fate``) for each row of a snapshot that arrives after the ``applied`` changes.

    The outcome is inserted if the key has no changes, blocked if the key was ever deleted, stored if the row is
    newer than every upsert, and superseded otherwise.
    """
    key_summaries = applied.groupBy(*KEY_ID_FIRST).agg(
        *alias_exprs(was_deleted="bool_or(deleted)", newest_ts="max(source_ts)")
    )
    outcome = first_matching_label(
        inserted="was_deleted IS NULL",
        blocked="was_deleted",
        stored="source_ts > newest_ts",
        superseded="true",
    )
    return snapshot.join(key_summaries, KEY_ID_FIRST, "left").selectExpr(
        *snapshot.columns, f"{outcome} AS fate"
    )


def with_live_flag(df: DataFrame, stored: DataFrame) -> DataFrame:
    """Add ``live`` (whether the key is in ``stored``) and the stored ``source_ts``. Keys in ``df`` must be unique."""
    joined = df.join(
        stored.selectExpr(*KEY, "true AS is_stored", "source_ts"), KEY_ID_FIRST, "left"
    )
    return joined.selectExpr(*df.columns, "is_stored IS NOT NULL AS live", "source_ts")


def diff_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows that differ between snapshots, with ``after`` values and ``added`` and ``deleted`` flags."""
    old_rows = prefix_columns(
        before.select(*KEY, *VERSION_COLUMNS), "old_", "true AS was_there"
    )
    joined = after.selectExpr(*KEY, *VERSION_COLUMNS, "true AS is_there").join(
        old_rows, KEY_ID_FIRST, "full"
    )
    is_unchanged = " AND ".join(
        [
            "is_there <=> was_there",
            *(f"{name} <=> old_{name}" for name in VERSION_COLUMNS),
        ]
    )
    flags = alias_exprs(added="was_there IS NULL", deleted="is_there IS NULL")
    return joined.filter(f"NOT ({is_unchanged})").select(*KEY, *VERSION_COLUMNS, *flags)


def find_uncaptured_writes(
    snapshot: DataFrame,
    log: DataFrame,
    since: datetime | None = None,
    tolerance_seconds: float = 1,
) -> DataFrame:
    """Find snapshot rows written at or after ``since`` that have no upsert with a matching timestamp in the log.

    ``since`` is the start of change capture and defaults to the time of the first message on a subscribed topic.
    An upsert whose row image has no timestamp matches if it was committed within ``tolerance_seconds`` of the
    snapshot row's timestamp. ``superseded`` indicates whether a later change replaces the missed write.
    """
    capture_start = (
        F.expr(timestamp_literal(since))
        if since
        else log.filter(IS_SUBSCRIBED_TOPIC).selectExpr("min(msg_ts)").scalar()
    )
    recent_writes = snapshot.filter(
        F.coalesce("updated_at", "created_at") >= capture_start
    ).selectExpr(*KEY, "source_ts AS row_clock")
    decoded = computed_once(
        decode_change_deliveries(log, [*GUARD_COLUMNS, "time_origin"])
    )
    within_tolerance = f"abs({seconds_between('row_clock', 'source_ts')}) <= IF(time_origin = 'row', 0, {tolerance_seconds})"
    flags = alias_exprs(
        captured=f"bool_or(NOT deleted AND {within_tolerance})",
        later="bool_or(source_ts > row_clock)",
    )
    capture_status = (
        salted_join(decoded, recent_writes, KEY_ID_FIRST, "offset_no")
        .groupBy(*KEY_ID_FIRST)
        .agg(*flags)
    )
    uncaptured = recent_writes.join(capture_status, KEY_ID_FIRST, "left").filter(
        "captured IS NOT TRUE"
    )
    return uncaptured.selectExpr(*KEY, "row_clock", "later IS TRUE AS superseded")
