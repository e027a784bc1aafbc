"""Bulk copy progress metrics, derived from the chunk log and checkpoint files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyferry.catalog import CHUNK_WIDTH, TABLE_NAMES
from keyferry.functions.expressions import (
    case_when,
    alias_exprs,
    quote_literals,
    seconds_between,
)
from keyferry.functions.json_fields import parse_as, with_parsed_json
from keyferry.operators.chunks import CHUNK_KEY, DONE, chunk_start
from keyferry.operators.keys import SIDE_COUNTS
from keyferry.operators.layout import (
    union_source_and_target,
    aggregate_per_table,
    union_all,
    with_total_row,
)
from keyferry.operators.ordered import with_block_windows, max_before, sum_before

CHECKPOINT_FIELD_TYPES = {
    "status": "string",
    "last_processed_id": "bigint",
    "records_processed": "bigint",
    "timestamp": "timestamp",
}


def parse_checkpoint_states(checkpoint_files: DataFrame) -> DataFrame:
    """Parse the ``<table>.json`` checkpoint for each copy run and table. A malformed file yields the state ERROR."""
    schema = ",".join(f"{name}:string" for name in CHECKPOINT_FIELD_TYPES)
    checkpoints = with_parsed_json(
        checkpoint_files, "content", "fields", schema
    ).select(
        "run_no",
        "file_name",
        *alias_exprs(damaged="fields IS NULL"),
        *alias_exprs(
            **{
                name: parse_as(f"fields['{name}']", data_type)
                for name, data_type in CHECKPOINT_FIELD_TYPES.items()
            }
        ),
    )
    table_name_expr = f"explode(array({quote_literals(TABLE_NAMES)})) AS table_name"
    expected_files = (
        checkpoint_files.select("run_no")
        .distinct()
        .selectExpr("run_no", table_name_expr)
    )
    expected_files = expected_files.selectExpr(
        "*", "concat(table_name, '.json') AS file_name"
    )
    state = case_when(
        "status",
        {"complete": "'COMPLETE'", "in_progress": "'IN_PROGRESS'"},
        "'PENDING'",
    )
    return expected_files.join(checkpoints, ["run_no", "file_name"], "left").selectExpr(
        "run_no",
        "table_name",
        f"IF(damaged, 'ERROR', {state}) AS state",
        "last_processed_id",
        "records_processed",
        "timestamp AS saved_at",
        "IF(status = 'complete', 0, coalesce(last_processed_id, 0)) AS resume_id",
    )


def compute_migration_status(
    source_keys: DataFrame, target_keys: DataFrame, checkpoint_files: DataFrame
) -> DataFrame:
    """Compute source and target row counts and percent complete, per table and in total.

    Each table also gets its checkpoint state from the latest run.
    """
    counts = with_total_row(
        aggregate_per_table(
            union_source_and_target(source_keys, target_keys), **SIDE_COUNTS
        )
    )
    latest_checkpoints = aggregate_per_table(
        parse_checkpoint_states(checkpoint_files),
        checkpoint="coalesce(max_by(state, run_no), 'PENDING')",
        records_processed="max_by(IF(state = 'IN_PROGRESS', coalesce(records_processed, 0), NULL), run_no)",
    )
    percent = "IF(source_rows > 0, 100D * target_rows / source_rows, 0D) AS percent"
    return counts.selectExpr("*", percent).join(
        F.broadcast(latest_checkpoints), "table_name", "left"
    )


def compute_copy_progress(
    source_keys: DataFrame, attempts: DataFrame, chunk_width: int = CHUNK_WIDTH
) -> DataFrame:
    """Compute cumulative rows, percent complete and throughput per table at each chunk completion time."""
    completed = attempts.filter(f"{DONE} AND finished_at IS NOT NULL").distinct()
    totals_by_time = completed.groupBy("table_name", "finished_at").agg(
        *alias_exprs(
            written="coalesce(sum(rows_written), 0)", top_chunk="max(chunk_id)"
        )
    )
    running_totals = with_block_windows(
        totals_by_time,
        ["table_name"],
        ["finished_at"],
        written_before=sum_before("written"),
        top_before=max_before("top_chunk"),
    ).selectExpr("*", "written_before + written AS records_processed")
    table_stats = aggregate_per_table(
        union_all([source_keys, attempts.select("table_name", "started_at")]),
        source_rows="count(id)",
        began_at="min(started_at)",
    )
    return running_totals.join(F.broadcast(table_stats), "table_name", "left").select(
        "table_name",
        "finished_at",
        "records_processed",
        *alias_exprs(
            highest_end_id=chunk_start(
                "greatest(top_before, top_chunk) + 1", chunk_width
            ),
            percent="IF(source_rows > 0, 100D * records_processed / source_rows, 100D)",
            rows_per_second=_rate_expr(
                "records_processed", seconds_between("began_at", "finished_at")
            ),
        ),
    )


def summarize_copy(attempts: DataFrame) -> DataFrame:
    """Summarize finished chunks, failed attempts, records, duration and throughput, per table and in total."""
    time_bounds = {"started_at": "min(started_at)", "finished_at": "max(finished_at)"}
    chunks = attempts.distinct().groupBy(*CHUNK_KEY)
    chunks = chunks.agg(
        *alias_exprs(
            finished=f"bool_or({DONE})",
            failed="count_if(status = 'failed')",
            written=f"sum(IF({DONE}, rows_written, 0))",
            **time_bounds,
        )
    )
    totals = {
        "finished_chunks": "count_if(finished)",
        "failed_attempts": "coalesce(sum(failed), 0)",
        "records": "coalesce(sum(written), 0)",
    }
    seconds = f"coalesce({seconds_between('started_at', 'finished_at')}, 0D)"
    return with_total_row(
        aggregate_per_table(chunks, **totals, **time_bounds), **time_bounds
    ).select(
        "table_name",
        *totals,
        *alias_exprs(seconds=seconds, rows_per_second=_rate_expr("records", seconds)),
    )


def _rate_expr(row_count: str, seconds: str) -> str:
    return f"IF({seconds} > 0, {row_count} / {seconds}, 0D)"
