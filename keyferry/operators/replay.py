"""Timestamp-guarded replay of change events, implemented as set operations.

Changes apply per key in log order: a delete removes the row regardless of its timestamp, and an upsert writes
its full row image unless the stored row has a later source timestamp. The final row is therefore the upsert with
the latest source timestamp after the key's last delete, with ties going to the later log position.

Every function takes changes with the key, the log position, ``deleted`` and ``source_ts``. The changes are read
more than once, so they should be materialized. A hot key's changes are either reduced before the shuffle or
salted according to their count, so they never end up in a single task, however their offsets are distributed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from keyferry.catalog import KEY_ID_FIRST, DATA_SLOTS, KEY, SLOTS, VERSION_COLUMNS
from keyferry.functions.expressions import (
    PRECEDING_ROWS_FRAME,
    alias_exprs,
    explode_structs,
    over,
    struct_expr,
)
from keyferry.operators.decode import (
    MESSAGE_COLUMNS,
    LOG_ORDER,
    MESSAGE_ID_COLUMNS,
    changes,
    decode_change_deliveries,
)
from keyferry.operators.layout import (
    FIELD_ERROR_MASKS,
    aggregate_per_table,
    prefix_columns,
    union_all,
)
from keyferry.operators.ordered import first_per_group
from keyferry.operators.skew import salted_join, with_salt
from keyferry.storage.scratch import computed_once

POSITION = struct_expr(*LOG_ORDER)
GUARD_COLUMNS = ["deleted", "source_ts"]
GUARD_SCHEMA = "table_name string, id bigint, offset_no bigint, partition_no bigint, deleted boolean, source_ts timestamp"
REPLAY_COLUMNS = [*SLOTS, *GUARD_COLUMNS]

_LATEST_FIRST = [f"{column} DESC" for column in LOG_ORDER]
_PRECEDENCE_ORDER = ["deleted", "source_ts DESC", *_LATEST_FIRST]


def resolve(applied: DataFrame, **maxima: str) -> DataFrame:
    """Return one change per key: the winning upsert, or the last delete if no upsert follows it.

    Adds ``last_delete``, the log position of the key's last delete, and for each entry in ``maxima`` the maximum
    of that expression over all the key's changes. Redeliveries do not affect the result.
    """
    maxima = {"last_delete": f"IF(deleted, {POSITION}, NULL)", **maxima}
    relevant_changes = applied if len(maxima) > 1 else applied.filter("deleted")
    key_maxima = relevant_changes.groupBy(*KEY_ID_FIRST).agg(
        *alias_exprs(**{name: f"max({value})" for name, value in maxima.items()})
    )
    joined = salted_join(applied, key_maxima, KEY_ID_FIRST, "offset_no", "left")
    return first_per_group(
        joined.filter(f"last_delete IS NULL OR {POSITION} >= last_delete"),
        KEY_ID_FIRST,
        _PRECEDENCE_ORDER,
    )


def materialize_decoded_log(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Decode a raw log into changes with ``columns`` and materialize them for reuse across replays."""
    return computed_once(decode_change_deliveries(log, [*columns, *GUARD_COLUMNS]))


def resolve_log(log: DataFrame, columns: Sequence[str], **maxima: str) -> DataFrame:
    """Apply ``resolve`` to a log's changes, keeping ``columns``.

    A raw log is decoded once; the output of ``materialize_decoded_log`` is not decoded again.
    """
    decoded = (
        materialize_decoded_log(log, columns) if "msg_value" in log.columns else log
    )
    return resolve(decoded.select(*KEY, *LOG_ORDER, *columns, *GUARD_COLUMNS), **maxima)


def contenders(applied: DataFrame, *within: str) -> DataFrame:
    """Keep the changes that could still determine a key's final state as more changes arrive in any order.

    Keeping only the current winner is not enough: a late-arriving delete can invalidate it and promote an upsert
    that it had outranked. A change is superseded only when followed by a delete, or by an upsert at least as new.
    This holds for any subset of a key's changes, so hot keys are pruned per salt bucket. Redeliveries are also
    dropped. Changes that differ in the ``within`` expressions do not supersede each other.
    """
    later_window = over(
        [*KEY_ID_FIRST, "_salt", *within], _LATEST_FIRST, PRECEDING_ROWS_FRAME
    )
    is_superseded = f"bool_or(deleted) {later_window} OR (NOT deleted AND source_ts <= max(source_ts) {later_window})"
    flagged = with_salt(applied, KEY_ID_FIRST, "offset_no").selectExpr(
        "*", f"{is_superseded} AS _spent"
    )
    return flagged.filter("_spent IS NOT TRUE").drop("_salt", "_spent")


def apply_resolved_changes(base: DataFrame, resolved: DataFrame) -> DataFrame:
    """Apply the output of ``resolve`` to ``base``, which has one row per key, and return the live rows.

    The result has the packed layout, ``source_ts`` and the winning change's log position, which is null where
    the base row is kept.
    """
    guard = "last_delete IS NOT NULL OR (base_source_ts > source_ts) IS NOT TRUE"
    return _apply_winning_changes(base, resolved, guard)


def replay_by_position(base: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the live rows after applying each key's last change in log order, ignoring source timestamps."""
    return _apply_winning_changes(
        base, first_per_group(applied, KEY_ID_FIRST, _LATEST_FIRST), "true"
    )


def compute_key_states(applied: DataFrame) -> DataFrame:
    """Compute each changed key's live flag and guard timestamp, with the offsets that determine them."""
    return resolve(applied, last_offset="offset_no").select(
        *KEY,
        *alias_exprs(
            live="NOT deleted",
            source_ts="IF(deleted, NULL, source_ts)",
            winner_offset="IF(deleted, NULL, offset_no)",
            last_delete_offset="last_delete.offset_no",
        ),
        "last_offset",
    )


def find_deleted_keys(log: DataFrame, target_keys: DataFrame) -> DataFrame:
    """Find keys whose last change is a delete, returning that delete and whether the key is still in the target."""
    last_change = f"max({struct_expr(*LOG_ORDER, *GUARD_COLUMNS)})"
    key_summaries = (
        changes(log, GUARD_COLUMNS)
        .groupBy(*KEY_ID_FIRST)
        .agg(*alias_exprs(last=last_change, deletes="count_if(deleted)"))
    )
    target_presence = target_keys.selectExpr(*KEY, "true AS held")
    return (
        key_summaries.filter("last.deleted")
        .join(target_presence, KEY_ID_FIRST, "left")
        .selectExpr(
            *KEY,
            "last.partition_no",
            "last.offset_no",
            "last.source_ts AS deleted_at",
            "deletes",
            "held IS NOT NULL AS in_target",
        )
    )


def ordering_conflicts(log: DataFrame) -> DataFrame:
    """Find keys where the timestamp guard selects a different upsert from the one committed last."""
    content = struct_expr(*DATA_SLOTS)
    resolved = resolve_log(
        log,
        ["op", *DATA_SLOTS],
        last=struct_expr(*LOG_ORDER, "source_ts", "op", content=content),
    )
    return resolved.filter(
        "offset_no != last.offset_no OR partition_no != last.partition_no"
    ).select(
        *KEY,
        *alias_exprs(
            guard_offset="offset_no",
            guard_ts="source_ts",
            log_offset="last.offset_no",
            log_ts="last.source_ts",
            log_op="last.op",
            values_differ=f"NOT {content} <=> last.content",
        ),
    )


def compact_log(log: DataFrame) -> DataFrame:
    """Compact the log to each key's last delete and the winning upsert after it, preserving the replay result.

    Messages are selected by log position alone, and their payloads are then fetched in a single join.
    """
    positions = explode_structs(["last_delete", f"IF(deleted, NULL, {POSITION})"])
    retained_ids = resolve_log(log, ["topic"]).selectExpr("topic", positions)
    return first_per_group(
        log.select(*MESSAGE_ID_COLUMNS, *MESSAGE_COLUMNS),
        MESSAGE_ID_COLUMNS,
        ["msg_ts"],
    ).join(retained_ids, MESSAGE_ID_COLUMNS, "left_semi")


def summarize_compaction(
    base: DataFrame, applied: DataFrame, new_base: DataFrame
) -> DataFrame:
    """Summarize a compaction's inputs, dropped tombstones and remaining live rows per table."""
    tombstones = first_per_group(applied, KEY_ID_FIRST, _LATEST_FIRST).filter("deleted")
    inputs_by_role = {
        "base_rows": base,
        "changes": applied,
        "tombstones_dropped": tombstones,
    }
    tagged_inputs = [
        df.selectExpr("table_name", f"'{role}' AS role")
        for role, df in inputs_by_role.items()
    ]
    return aggregate_per_table(
        union_all([*tagged_inputs, new_base.select(*KEY, "source_ts")]),
        **{role: f"count_if(role = '{role}')" for role in inputs_by_role},
        live_rows="count(id)",
        id_sum="coalesce(sum(CAST(id AS decimal(38,0))), 0)",
        newest_ts="max(source_ts)",
    )


def _apply_winning_changes(
    base: DataFrame, winning_changes: DataFrame, guard: str
) -> DataFrame:
    """Merge one change per key into ``base``. Deletes always apply; upserts apply only if ``guard`` holds."""
    joined = prefix_columns(base, "base_").join(winning_changes, KEY_ID_FIRST, "full")
    live_rows = joined.filter("deleted IS NOT TRUE").selectExpr(
        "*", f"deleted IS NOT NULL AND ({guard}) AS _wins"
    )
    return live_rows.selectExpr(
        *KEY,
        *(f"IF(_wins, {name}, base_{name}) AS {name}" for name in VERSION_COLUMNS),
        *(f"IF(_wins, {name}, NULL) AS {name}" for name in LOG_ORDER),
        *(
            f"IF(_wins, NULL, base_{mask}) AS {mask}"
            for mask in FIELD_ERROR_MASKS
            if mask in base.columns
        ),
    )
