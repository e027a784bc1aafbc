"""Compare source and target row by row. Keys are unique on both sides, so the single join is never skewed.

A column *differs* if the target's field is absent, invalid (``unfit``) or unequal. Amounts have a one-cent
tolerance, since a document store keeps them as floating point. Comparisons are null-safe.
"""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame

from keyferry.catalog import (
    KEY_ID_FIRST,
    IS_MARKER,
    KEY,
    MARKER_ID,
    MARKER_STATUS,
    SLOTS,
    SLOT_BY_COLUMN,
    SLOT_TYPES,
    TABLES,
    Table,
)
from keyferry.functions.expressions import (
    case_when,
    first_matching_label,
    timestamp_literal,
    alias_exprs,
    pass_if,
    struct_expr,
    seconds_between,
)
from keyferry.operators.layout import (
    FIELD_ERROR_MASKS,
    union_source_and_target,
    column_names,
    in_mask,
    pad_tables,
    aggregate_per_table,
    prefix_columns,
    slot_mask,
)

MONEY_TOLERANCE = Decimal("0.01")
DIFF_KINDS = ["same", "changed", "missing", "extra"]


def compare_rows(
    source: DataFrame, target: DataFrame, tolerance: Decimal = MONEY_TOLERANCE
) -> DataFrame:
    """Full outer join source and target by key, prefixing the target's columns with ``target_``.

    Adds ``kind`` (same, changed, missing or extra), ``compared`` (the key is on both sides) and the slot
    bitmask ``differs``. Uses the target's ``absent`` and ``unfit`` masks if present.
    """

    def differs_expr(slot: str) -> str:
        if SLOT_TYPES[slot].startswith("decimal"):
            return f"NOT {slot} <=> target_{slot} AND (abs({slot} - target_{slot}) <= {tolerance}) IS NOT TRUE"
        return f"NOT {slot} <=> target_{slot}"

    error_masks = [
        f"coalesce(target_{mask}, 0L)"
        for mask in FIELD_ERROR_MASKS
        if mask in target.columns
    ]
    joined = source.selectExpr("*", "true AS in_source").join(
        prefix_columns(target, "target_", "true AS in_target"), KEY_ID_FIRST, "full"
    )
    with_diff_mask = joined.selectExpr(
        "*", f"{' | '.join([slot_mask(differs_expr), *error_masks])} AS differs"
    )
    kind = first_matching_label(
        missing="in_target IS NULL",
        extra="in_source IS NULL",
        changed="differs != 0",
        same="true",
    )
    return with_diff_mask.select(
        "*",
        *alias_exprs(
            compared="in_source IS NOT NULL AND in_target IS NOT NULL", kind=kind
        ),
    )


def table_diff(comparison: DataFrame) -> DataFrame:
    """Return every key with its diff kind and, for changed rows, the differing columns in schema order."""

    def differing_columns_expr(table: Table) -> str:
        names = (
            f"IF({in_mask('differs', SLOT_BY_COLUMN[name])}, '{name}', NULL)"
            for name in table.column_names
        )
        return f"concat_ws(',', {', '.join(names)})"

    differing_columns = case_when(
        "table_name", {table.name: differing_columns_expr(table) for table in TABLES}
    )
    return comparison.selectExpr(
        *KEY,
        "kind",
        f"IF(kind = 'changed', {differing_columns}, NULL) AS differing_columns",
    )


def diff_summary(comparison: DataFrame) -> DataFrame:
    """Return each table's source and target row counts, difference counts by kind, and pass/fail status."""
    counts = aggregate_per_table(
        comparison,
        source_rows="count(in_source)",
        target_rows="count(in_target)",
        **{
            kind: f"count_if(kind = '{kind}')"
            for kind in ("missing", "extra", "changed")
        },
    )
    return counts.selectExpr(
        "*", f"{pass_if('missing + extra + changed = 0')} AS status"
    )


def diff_as_of(comparison: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each table's key counts by diff kind and its pass/fail status.

    Keys written after ``cutoff`` on either side count as ``in_flight`` and do not affect the status.
    """
    in_flight = f"greatest(source_ts, target_source_ts) > {timestamp_literal(cutoff)}"
    kinds = comparison.selectExpr(
        "table_name", f"IF({in_flight}, 'in_flight', kind) AS kind"
    )
    counts = aggregate_per_table(
        kinds,
        **{kind: f"count_if(kind = '{kind}')" for kind in ["in_flight", *DIFF_KINDS]},
    )
    return counts.selectExpr(
        "*", f"{pass_if('missing + extra + changed = 0')} AS status"
    )


def field_mismatches(comparison: DataFrame) -> DataFrame:
    """Return each differing field with the reason (``absent``, ``unfit`` or ``value``) and both values as strings."""

    def mismatch_expr(slot: str) -> str:
        cast_template = (
            "string(unix_micros({}))"
            if SLOT_TYPES[slot] == "timestamp"
            else "string({})"
        )
        values = struct_expr(
            source_value=cast_template.format(slot),
            target_value=cast_template.format(f"target_{slot}"),
        )
        return f"IF({in_mask('differs', slot)}, {values}, NULL)"

    explode_slots = (
        f"posexplode(array({', '.join(map(mismatch_expr, SLOTS))})) AS (slot_no, shown)"
    )
    mismatches = (
        comparison.filter("compared AND differs != 0")
        .selectExpr("*", explode_slots)
        .filter("shown IS NOT NULL")
    )
    return mismatches.selectExpr(
        *KEY,
        f"get({column_names()}, slot_no) AS column_name",
        "CASE WHEN bit_get(target_absent, slot_no) = 1 THEN 'absent'"
        " WHEN bit_get(target_unfit, slot_no) = 1 THEN 'unfit' ELSE 'value' END AS reason",
        "shown.*",
    )


def column_match_rates(comparison: DataFrame) -> DataFrame:
    """Return the match rate of the compared rows per table and column; ``*`` denotes whole rows."""
    mask_counts = pad_tables(
        comparison.filter("compared").groupBy("table_name", "differs").count()
    )
    exploded = mask_counts.selectExpr(
        "*",
        f"posexplode(array_append({column_names()}, '*')) AS (slot_no, column_name)",
    )
    is_match = "IF(column_name = '*', differs, bit_get(differs, slot_no)) = 0"
    counts = alias_exprs(
        compared="coalesce(sum(count), 0)", matched=f"sum(IF({is_match}, count, 0))"
    )
    match_counts = (
        exploded.filter("column_name IS NOT NULL")
        .groupBy("table_name", "column_name")
        .agg(*counts)
    )
    return match_counts.selectExpr("*", "try_divide(matched, compared) AS match_ratio")


def measure_staleness(source: DataFrame, target: DataFrame) -> DataFrame:
    """Count each table's target rows that are behind, in sync with or ahead of the source, and measure the lag."""
    timestamps = source.select(*KEY, "source_ts").join(
        target.selectExpr(*KEY, "source_ts AS stored_ts"), KEY_ID_FIRST
    )
    return aggregate_per_table(
        timestamps.selectExpr(
            *KEY, f"{seconds_between('stored_ts', 'source_ts')} AS seconds"
        ),
        compared="count(id)",
        unstamped="count(id) - count(seconds)",
        behind="count_if(seconds > 0)",
        level="count_if(seconds = 0)",
        ahead="count_if(seconds < 0)",
        max_seconds="max(IF(seconds > 0, seconds, NULL))",
        mean_seconds="avg(IF(seconds > 0, seconds, NULL))",
    )


def get_marker_state(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return one row with the marker order's status and timestamp on each side, even if the marker is missing."""
    status_expr = f"{SLOT_BY_COLUMN['status']} AS status"
    marker_rows = union_source_and_target(
        *(
            side.filter(IS_MARKER).selectExpr(status_expr, "source_ts")
            for side in (source, target)
        )
    )
    marker = marker_rows.agg(
        *alias_exprs(
            order_id=f"{MARKER_ID}L",
            source_status="max(IF(is_source, status, NULL))",
            target_status="max(IF(is_source, NULL, status))",
            source_ts="max(IF(is_source, source_ts, NULL))",
            stored_ts="max(IF(is_source, NULL, source_ts))",
        )
    )
    result_columns = alias_exprs(
        passed=f"target_status <=> '{MARKER_STATUS}'",
        seconds_behind=seconds_between("stored_ts", "source_ts"),
        is_latest="(source_ts <= stored_ts) IS TRUE",
    )
    return marker.select("*", *result_columns)


def plan_repairs(comparison: DataFrame, exported_at: datetime) -> DataFrame:
    """Return each mismatched key with its source row and repair ``action``: insert, replace, delete or skip.

    A target row written after the export is skipped, since the export may be stale for that row.
    """
    repair_action = case_when(
        "kind", {"missing": "'insert'", "extra": "'delete'"}, "'replace'"
    )
    action_expr = f"IF(target_source_ts > {timestamp_literal(exported_at)}, 'skip', {repair_action}) AS action"
    return comparison.filter("kind != 'same'").selectExpr(
        *KEY, *SLOTS, "source_ts", action_expr
    )
