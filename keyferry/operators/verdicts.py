"""Validation checks, mismatch diagnosis and cutover readiness, all derived from the row comparison."""

from datetime import datetime

from pyspark.sql import DataFrame

from keyferry.catalog import (
    AUDITED_TABLES,
    KEY_ID_FIRST,
    IS_MARKER,
    KEY,
    MARKER_STATUS,
    ORDERS,
    SLOT_BY_COLUMN,
    TABLES,
)
from keyferry.functions.expressions import (
    first_matching_label,
    timestamp_literal,
    alias_exprs,
    explode_structs,
    pass_if,
    struct_expr,
)
from keyferry.operators.checksums import TOTAL_TOLERANCE, audited_amount, with_key_range
from keyferry.operators.chunks import (
    CHUNK_KEY,
    get_finished_chunks,
    get_unfinished_chunks,
    with_chunk_id,
)
from keyferry.operators.decode import (
    IS_SUBSCRIBED_TOPIC,
    TABLE_NAME_FROM_TOPIC,
    decode_change_deliveries,
)
from keyferry.operators.layout import (
    in_tables,
    aggregate_per_table,
    union_all,
    with_total_row,
)
from keyferry.operators.offsets import build_offset_bitmaps, with_consumed_flag

OVERALL = "overall"
ALL_TABLES = "ALL"
# This check is reported but does not affect the overall status.
ADVISORY_CHECK = "marker"

# Check name -> (applicable tables, failure count expression, metrics included in the details).
_CHECKS = {
    "row_count": (
        TABLES,
        "abs(source_rows - target_rows)",
        ["source_rows", "target_rows"],
    ),
    "missing": (TABLES, "missing", ["source_rows", "missing"]),
    "extra": (TABLES, "extra", ["target_rows", "extra"]),
    "row_comparison": (TABLES, "changed", ["compared", "changed"]),
    "range_checksum": (TABLES, "unequal_ranges", ["ranges", "unequal_ranges"]),
    "amount_sum": (
        AUDITED_TABLES,
        f"bigint(abs(source_total - target_total) >= {TOTAL_TOLERANCE})",
        ["source_total", "target_total"],
    ),
    "status_counts": ([ORDERS], "unequal_statuses", ["statuses", "unequal_statuses"]),
    ADVISORY_CHECK: ([ORDERS], "1 - paid_markers", ["paid_markers"]),
}

_ROW_METRICS = {
    "source_rows": "count(in_source)",
    "target_rows": "count(in_target)",
    "compared": "count_if(compared)",
    "missing": "count_if(in_target IS NULL)",
    "extra": "count_if(in_source IS NULL)",
    "changed": "count_if(changed)",
    "id_balance": "sum(IF(in_source, range_offset, 0) - IF(in_target, range_offset, 0))",
    "source_total": "sum(source_amount)",
    "target_total": "sum(target_amount)",
    "paid_markers": f"count_if({IS_MARKER} AND target_status = '{MARKER_STATUS}')",
}


def run_validation_checks(comparison: DataFrame, source_keys: DataFrame) -> DataFrame:
    """Return the failure count, status and JSON details for each check and table, plus an overall result.

    All checks are computed in a single pass over ``comparison``.
    """
    check_structs = [
        struct_expr(
            check_name=f"'{name}'",
            applies=in_tables(tables),
            failures=failures_expr,
            details=f"to_json({struct_expr(*detail_columns)})",
        )
        for name, (tables, failures_expr, detail_columns) in _CHECKS.items()
    ]
    table_metrics = _compute_table_metrics(comparison, source_keys).coalesce(1)
    results = table_metrics.selectExpr(
        "table_name", explode_structs(check_structs)
    ).filter("applies")
    overall_struct = struct_expr(
        check_name=f"'{OVERALL}'",
        table_name=f"'{ALL_TABLES}'",
        failures=f"bigint(failures > 0 AND check_name != '{ADVISORY_CHECK}')",
        details="'{}'",
    )
    explode_expr = explode_structs(
        [struct_expr("check_name", "table_name", "failures", "details"), overall_struct]
    )
    agg_exprs = alias_exprs(
        failures="sum(failures)",
        status=pass_if("sum(failures) = 0"),
        details="max(details)",
    )
    return (
        results.selectExpr(explode_expr)
        .groupBy("check_name", "table_name")
        .agg(*agg_exprs)
    )


def mismatch_causes(
    comparison: DataFrame,
    log: DataFrame,
    positions: DataFrame,
    attempts: DataFrame,
    exported_at: datetime,
) -> DataFrame:
    """Label each mismatched key with the first matching cause; ``unexplained`` indicates a real data error."""
    # Only messages consumed past the export time, or unconsumed before it, can explain a mismatch, so decode only those.
    relevant_messages = with_consumed_flag(log, positions).filter(
        f"consumed = (msg_ts >= {timestamp_literal(exported_at)})"
    )
    out_of_sync_keys = (
        decode_change_deliveries(relevant_messages, ["consumed"])
        .groupBy(*KEY_ID_FIRST)
        .agg(*alias_exprs(ahead="bool_and(consumed)"))
    )
    finished_chunks = get_finished_chunks(attempts).selectExpr(
        *CHUNK_KEY, "true AS finished"
    )
    mismatches = with_chunk_id(comparison.filter("kind != 'same'").select(*KEY, "kind"))
    cause_expr = first_matching_label(
        consumer_behind="NOT ahead",
        target_ahead="ahead",
        unfinished_chunk="kind != 'extra' AND finished IS NULL",
        unexplained="true",
    )
    return (
        mismatches.join(out_of_sync_keys, KEY_ID_FIRST, "left")
        .join(finished_chunks, CHUNK_KEY, "left")
        .select(*KEY, "kind", *alias_exprs(cause=cause_expr))
    )


def check_cutover_readiness(
    comparison: DataFrame,
    source_keys: DataFrame,
    log: DataFrame,
    positions: DataFrame,
    attempts: DataFrame,
) -> DataFrame:
    """Per table and in total, whether the copy has finished, the log is drained and the data are equal."""
    pending_chunks = get_unfinished_chunks(source_keys, attempts)
    unconsumed_bitmaps = build_offset_bitmaps(
        with_consumed_flag(log.filter(IS_SUBSCRIBED_TOPIC), positions).filter(
            "NOT consumed"
        )
    )
    blockers = union_all(
        [
            pending_chunks.selectExpr("table_name", "1L AS pending_chunks"),
            unconsumed_bitmaps.selectExpr(
                f"{TABLE_NAME_FROM_TOPIC} AS table_name",
                "bit_count(bits) AS unconsumed",
            ),
            comparison.filter("kind != 'same'").selectExpr(
                "table_name", "1L AS mismatched"
            ),
        ]
    )
    count_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("pending_chunks", "unconsumed", "mismatched")
    }
    readiness_flags = alias_exprs(
        copied="pending_chunks = 0",
        drained="unconsumed = 0",
        validated="mismatched = 0",
        ready="pending_chunks + unconsumed + mismatched = 0",
    )
    return with_total_row(aggregate_per_table(blockers, **count_exprs)).select(
        "*", *readiness_flags
    )


def _compute_table_metrics(comparison: DataFrame, source_keys: DataFrame) -> DataFrame:
    """Compute the per-table metrics used by the validation checks.

    Rows are pre-aggregated by key range, source status and target status. Each group is then rolled up into
    its key range, and its source and target counts into their respective statuses.
    """
    rows = comparison.selectExpr(
        *KEY,
        "in_source",
        "in_target",
        "compared",
        "kind = 'changed' AS changed",
        f"{audited_amount()} AS source_amount",
        f"{audited_amount('target_')} AS target_amount",
        f"IF({in_tables([ORDERS])}, {SLOT_BY_COLUMN['status']}, NULL) AS source_status",
        f"IF({in_tables([ORDERS])}, target_{SLOT_BY_COLUMN['status']}, NULL) AS target_status",
    )
    grouped = with_key_range(rows, source_keys).groupBy(
        "table_name", "range_start", "source_status", "target_status"
    )
    facet_structs = [
        struct_expr(
            is_range="true",
            facet="string(range_start)",
            weight="1L",
            balance="source_rows - target_rows",
        ),
        struct_expr(
            is_range="false",
            facet="source_status",
            weight="source_rows",
            balance="source_rows",
        ),
        struct_expr(
            is_range="false",
            facet="target_status",
            weight="target_rows",
            balance="-target_rows",
        ),
    ]
    facet_rows = (
        grouped.agg(*alias_exprs(**_ROW_METRICS))
        .selectExpr("*", explode_structs(facet_structs))
        .filter("weight > 0")
    )
    facet_metrics = facet_rows.groupBy("table_name", "is_range", "facet").agg(
        *alias_exprs(
            balance="sum(balance)",
            **{name: f"sum(IF(is_range, {name}, 0))" for name in _ROW_METRICS},
        )
    )
    return aggregate_per_table(
        facet_metrics,
        **{name: f"coalesce(sum({name}), 0)" for name in _ROW_METRICS},
        ranges="count_if(is_range)",
        unequal_ranges="count_if(is_range AND (balance != 0 OR id_balance != 0))",
        statuses="count_if(NOT is_range)",
        unequal_statuses="count_if(NOT is_range AND balance != 0)",
    )
