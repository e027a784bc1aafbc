"""Compute each change's outcome in a timestamp-guarded replay, and derive reports, row history and merged rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyferry.catalog import KEY_ID_FIRST, KEY, SLOTS
from keyferry.functions.expressions import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_ROWS_FRAME,
    first_matching_label,
    alias_exprs,
    over,
    struct_expr,
    seconds_between,
)
from keyferry.operators.decode import LOG_ORDER, changes
from keyferry.operators.fields import get_latest_fields, patched_value_exprs
from keyferry.operators.layout import (
    in_mask,
    named_value_exprs,
    aggregate_per_table,
    slot_mask,
    union_all,
    with_total_row,
)
from keyferry.operators.ordered import (
    following,
    partition_into_blocks,
    with_block_windows,
    one_task_per_block,
    sum_before,
)
from keyferry.operators.replay import GUARD_COLUMNS, POSITION, REPLAY_COLUMNS

OUTCOMES = ["inserted", "updated", "rejected", "deleted", "delete_noop"]

_MAX_ROW_NUMBER = 2**31 - 1


def with_outcomes(applied: DataFrame, base: DataFrame | None = None) -> DataFrame:
    """Add ``outcome`` and ``stored_ts`` (the row's source timestamp before the change) to deduplicated changes.

    ``base`` holds the keys and source timestamps of the initial rows. Each block of a key's changes is
    replayed independently; replaying the blocks' net effects then gives each block its initial state.
    Also adds ``step_no``, a sequence number that increases per key but may have gaps.
    """
    block_key = [*KEY_ID_FIRST, "_block"]
    partitioned = partition_into_blocks(applied, KEY_ID_FIRST, LOG_ORDER)
    steps = one_task_per_block(partitioned).select(
        "*", *alias_exprs(_resets="deleted", _offers="IF(deleted, NULL, source_ts)")
    )
    steps = _with_guard_state(steps, block_key, LOG_ORDER).selectExpr(
        "*", f"row_number() {over(block_key, LOG_ORDER)} _place"
    )
    if base is None:
        effects = _get_block_boundary_effects(partitioned)
        distribute = F.broadcast
    else:
        effects = steps.groupBy(*block_key).agg(
            *alias_exprs(_resets="bool_or(_resets)", _offers="max(_own).ts")
        )
        effects = union_all([effects, base.selectExpr(*KEY, "source_ts AS _offers")])
        distribute = one_task_per_block
    initial_states = _with_guard_state(effects, KEY_ID_FIRST, ["_block"]).selectExpr(
        *block_key, "_guard.ts AS _start_ts"
    )
    changes_with_state = steps.join(
        distribute(initial_states.filter("_start_ts IS NOT NULL")), block_key, "left"
    ).selectExpr(
        *applied.columns,
        f"_block * {_MAX_ROW_NUMBER}L + _place AS step_no",
        "IF(_guard.life > 0, _guard.ts, greatest(_guard.ts, _start_ts)) AS stored_ts",
    )
    outcome = first_matching_label(
        delete_noop="deleted AND stored_ts IS NULL",
        deleted="deleted",
        inserted="stored_ts IS NULL",
        updated="source_ts >= stored_ts",
        rejected="true",
    )
    return changes_with_state.selectExpr("*", f"{outcome} AS outcome")


def compute_log_outcomes(
    log: DataFrame, columns: Sequence[str] = (), base: DataFrame | None = None
) -> DataFrame:
    """Decode a raw log and return its changes with ``columns`` and their replay outcomes."""
    return with_outcomes(changes(log, [*columns, *GUARD_COLUMNS]), base)


def summarize_catchup(base: DataFrame, log: DataFrame) -> DataFrame:
    """Count the outcomes of replaying ``log`` on ``base`` and the rows before and after, per table and in total."""
    outcomes = compute_log_outcomes(log, base=base).select("table_name", "outcome")
    counts = aggregate_per_table(
        union_all([outcomes, base.selectExpr("table_name", "true AS in_base")]),
        rows_before="count(in_base)",
        **{outcome: f"count_if(outcome = '{outcome}')" for outcome in OUTCOMES},
    )
    return with_total_row(counts).selectExpr(
        "*", "rows_before + inserted - deleted AS rows_after"
    )


def find_late_changes(applied: DataFrame, base: DataFrame | None = None) -> DataFrame:
    """Return upserts rejected by the timestamp guard, with their lateness in seconds. Changes must include ``op``."""
    late_seconds = f"{seconds_between('source_ts', 'stored_ts')} AS late_seconds"
    rejected = with_outcomes(applied, base).filter("outcome = 'rejected'")
    return rejected.selectExpr(
        "table_name",
        "partition_no",
        "offset_no",
        "id",
        "op",
        "source_ts",
        "stored_ts",
        late_seconds,
    )


def build_row_versions(log: DataFrame) -> DataFrame:
    """Build SCD Type 2 history for an initially empty target, with version number, validity range and end reason."""
    accepted = (
        compute_log_outcomes(log, SLOTS).filter("outcome != 'rejected'").drop("step_no")
    )
    windowed = with_block_windows(
        accepted,
        KEY_ID_FIRST,
        LOG_ORDER,
        earlier_versions=sum_before("IF(deleted, 0, 1)"),
        successor=following(struct_expr(*GUARD_COLUMNS)),
    )
    return windowed.filter("NOT deleted").selectExpr(
        *KEY,
        "earlier_versions + 1 AS version_no",
        *named_value_exprs(),
        "source_ts AS valid_from",
        "successor.source_ts AS valid_to",
        "CASE successor.deleted WHEN true THEN 'delete' WHEN false THEN 'update' END AS ended_by",
    )


def replay_by_field(base: DataFrame, log: DataFrame) -> DataFrame:
    """Return the live rows after a replay in which each accepted upsert sets only the fields in its after image."""
    return merge_fields(base, compute_log_outcomes(log, [*SLOTS, "absent"]))


def merge_fields(base: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Apply the accepted changes in ``outcomes`` to ``base`` as partial updates, including ``extras`` if present.

    Outcomes may be computed against an empty target. A row's accepted upserts have non-decreasing timestamps until
    it is deleted, so if the last write to a field predates the base row, they all do, and the base value is kept.
    """
    # A delete sets every column to null.
    writes = outcomes.filter("outcome != 'rejected'").selectExpr(
        *KEY,
        *REPLAY_COLUMNS,
        "IF(deleted, 0L, absent) AS absent",
        f"{POSITION} AS position",
        "step_no",
    )
    last_change = f"max_by({struct_expr(*GUARD_COLUMNS)}, step_no)"
    slot_timestamps = {
        f"{slot}_ts": f"max(IF({in_mask('absent', slot)}, NULL, source_ts))"
        for slot in SLOTS
    }
    merged = get_latest_fields(
        writes,
        "step_no",
        SLOTS,
        last=last_change,
        last_delete="max(IF(deleted, position, NULL))",
        **slot_timestamps,
    )
    extras_exprs = []
    if "extras" in outcomes.columns:
        merged = with_extra_fields(merged, outcomes)
        extras_exprs = _current_extras_exprs()
    # If the base has duplicate keys, use the latest timestamp per key as the guard for all its rows.
    base_with_ts = base.selectExpr(
        "*", f"max(source_ts) {over(KEY_ID_FIRST)} AS base_ts"
    )
    live_rows = base_with_ts.join(merged, KEY_ID_FIRST, "full").filter(
        "last.deleted IS NOT TRUE"
    )
    stale_mask = slot_mask(lambda slot: _rejected_by_base_expr(f"{slot}_ts"))
    masked = live_rows.withColumn("unwritten", F.expr(f"unwritten | {stale_mask}"))
    source_ts = f"IF({_rejected_by_base_expr('last.source_ts')}, source_ts, coalesce(last.source_ts, source_ts)) AS source_ts"
    return masked.selectExpr(
        *KEY, *patched_value_exprs(SLOTS), source_ts, *extras_exprs
    )


def with_extra_fields(merged: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add ``sets``: the latest accepted value of each ``extras`` field per key, with its log position and timestamp."""
    accepted = outcomes.filter("outcome != 'rejected'")
    fields = accepted.selectExpr(
        *KEY, f"{POSITION} AS position", "source_ts", "explode(extras) field"
    )
    by_name = fields.groupBy(
        *KEY_ID_FIRST, *alias_exprs(name="json_object_keys(field)[0]")
    )
    latest = by_name.agg(*alias_exprs(set="max(struct(position, field, source_ts))"))
    extras_by_key = latest.groupBy(*KEY_ID_FIRST).agg(
        *alias_exprs(sets="sort_array(collect_list(set))")
    )
    return merged.join(extras_by_key, KEY_ID_FIRST, "left")


def _current_extras_exprs() -> list[str]:
    """Build the ``extras`` JSON object and ``extra_count`` from ``sets`` not superseded by the base row or a delete."""
    is_current = f"NOT {_rejected_by_base_expr('set.source_ts')} AND (last_delete IS NULL OR set.position > last_delete)"
    current_fields = f"filter(coalesce(sets, array()), set -> {is_current})"
    json_members = f"transform({current_fields}, set -> substr(set.field, 2, length(set.field) - 2))"
    return [
        f"concat('{{', array_join({json_members}, ','), '}}') AS extras",
        f"size({current_fields}) AS extra_count",
    ]


def _rejected_by_base_expr(ts_expr: str) -> str:
    """Build a predicate: the base row was never deleted and an upsert at ``ts_expr`` is stale against ``base_ts``."""
    return f"(last_delete IS NULL AND base_ts IS NOT NULL AND ({ts_expr} >= base_ts) IS NOT TRUE)"


def _get_block_boundary_effects(partitioned: DataFrame) -> DataFrame:
    """Compute each block's net effect on its last key, the only key that can continue into the next block.

    Changes are not shuffled. Other keys with a block's first or last id are included only to get their initial state.
    """
    last_row = struct_expr(*KEY_ID_FIRST, reset=f"IF(deleted, {POSITION}, NULL)")
    boundaries = partitioned.groupBy("_block").agg(
        *alias_exprs(_first_id="min(id)", _last=f"max({last_row})")
    )
    boundary_rows = partitioned.join(F.broadcast(boundaries), "_block").filter(
        "id IN (_first_id, _last.id)"
    )
    candidate_ts = f"IF(deleted OR {POSITION} < _last.reset, NULL, source_ts)"
    return boundary_rows.groupBy(*KEY_ID_FIRST, "_block").agg(
        *alias_exprs(_resets="bool_or(deleted)", _offers=f"max({candidate_ts})")
    )


def _with_guard_state(
    steps: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``_guard``, the state before each step. A step applies ``_resets``, then the timestamp in ``_offers``.

    Each reset starts a new generation (``life``), so the state is the maximum (life, ts) over the preceding steps.
    """
    generation = (
        f"count_if(_resets) {over(partition_by, order_by, CUMULATIVE_ROWS_FRAME)}"
    )
    versioned = steps.selectExpr(
        "*", f"{struct_expr(life=generation, ts='_offers')} AS _own"
    )
    return versioned.selectExpr(
        "*", f"max(_own) {over(partition_by, order_by, PRECEDING_ROWS_FRAME)} AS _guard"
    )
