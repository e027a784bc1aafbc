"""Plan a copy in key-range chunks and find the work remaining after an interruption.

A row's *chunk* is its id divided by the chunk width, rounded down. A chunk is *finished* once any logged
attempt is ``done``, and *pending* if it contains source rows and is not finished.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyferry.catalog import CHUNK_WIDTH
from keyferry.functions.expressions import floor_div, alias_exprs
from keyferry.operators.keys import find_missing_keys_by_bitmap
from keyferry.operators.layout import aggregate_per_table, union_all
from keyferry.operators.ordered import with_block_windows, previous
from keyferry.operators.sketches import quantiles_per_table

CHUNK_KEY = ["table_name", "chunk_id"]
DONE = "status = 'done'"


def with_chunk_id(df: DataFrame, width: int = CHUNK_WIDTH) -> DataFrame:
    return df.selectExpr("*", f"{floor_div('id', width)} AS chunk_id")


def get_finished_chunks(attempts: DataFrame) -> DataFrame:
    return attempts.filter(DONE).select(*CHUNK_KEY).distinct()


def get_non_empty_chunks(keys: DataFrame, width: int = CHUNK_WIDTH) -> DataFrame:
    """Return the non-empty chunks with their bounds. Gaps in the key space add no cost."""
    stats = alias_exprs(row_count="count(*)", min_id="min(id)", max_id="max(id)")
    bounds = alias_exprs(
        start_id=chunk_start("chunk_id", width),
        end_id=chunk_start("chunk_id + 1", width),
    )
    chunks = with_chunk_id(keys, width).groupBy(*CHUNK_KEY).agg(*stats)
    return chunks.select(*CHUNK_KEY, *bounds, "row_count", "min_id", "max_id")


def get_unfinished_chunks(
    keys: DataFrame, attempts: DataFrame, width: int = CHUNK_WIDTH
) -> DataFrame:
    """Return the pending chunks and their ``row_count``."""
    chunks = union_all(
        [with_chunk_id(keys, width), attempts.filter(DONE).select(*CHUNK_KEY, "status")]
    ).groupBy(*CHUNK_KEY)
    return (
        chunks.agg(*alias_exprs(row_count="count(id)", done="count(status)"))
        .filter("done = 0")
        .drop("done")
    )


def chunk_start(chunk_id: str, width: int = CHUNK_WIDTH) -> str:
    """Return a SQL expression for a chunk's first id, which is null on bigint overflow."""
    return f"try_multiply({chunk_id}, {width})"


def get_key_bounds(keys: DataFrame, width: int = CHUNK_WIDTH) -> DataFrame:
    """Return each table's row count, minimum and maximum id, and the number of chunks that range spans."""
    bounds = aggregate_per_table(
        keys, row_count="count(id)", min_id="min(id)", highest="max(id)"
    )
    chunk_count = f"{floor_div('highest', width)} - {floor_div('min_id', width)} + 1"
    range_columns = alias_exprs(
        max_id="coalesce(highest, 0)", spanned_chunks=f"coalesce({chunk_count}, 0)"
    )
    return bounds.select("table_name", "row_count", "min_id", *range_columns)


def plan_chunks(keys: DataFrame, width: int = CHUNK_WIDTH) -> DataFrame:
    """Return each chunk from ``get_non_empty_chunks`` with the number of empty chunks since the previous one."""
    chunks = get_non_empty_chunks(keys, width)
    with_previous = with_block_windows(
        chunks, ["table_name"], ["chunk_id"], before=previous("chunk_id")
    )
    return with_previous.selectExpr(
        *chunks.columns, "coalesce(chunk_id - before - 1, 0) AS empty_before"
    )


def compute_split_points(keys: DataFrame, num_splits: int) -> DataFrame:
    """Return the ``num_splits - 1`` upper-bound ids that split each table into ranges of roughly equal row count."""
    quantiles = quantiles_per_table(
        keys, "id", [i / num_splits for i in range(1, num_splits)]
    )
    split_points = quantiles.selectExpr(
        "table_name", "posexplode(cuts) AS (index, cut_id)", "size"
    )
    return split_points.selectExpr(
        "table_name", "index + 1 AS cut_no", "cut_id", "size AS row_count"
    )


def get_pending_chunks(
    keys: DataFrame, attempts: DataFrame, width: int = CHUNK_WIDTH
) -> DataFrame:
    """Return the pending chunks with their row count, attempt count and last attempt time."""
    attempt_aggs = alias_exprs(
        tries="count(*)", last_started_at="max(started_at)", finished=f"bool_or({DONE})"
    )
    attempt_stats = attempts.distinct().groupBy(*CHUNK_KEY).agg(*attempt_aggs)
    pending = (
        get_non_empty_chunks(keys, width)
        .join(attempt_stats, CHUNK_KEY, "left")
        .filter("finished IS NOT TRUE")
    )
    return pending.selectExpr(
        *CHUNK_KEY,
        "start_id",
        "end_id",
        "row_count",
        "coalesce(tries, 0) AS attempts",
        "last_started_at",
    )


def find_resume_points(
    keys: DataFrame, attempts: DataFrame, width: int = CHUNK_WIDTH
) -> DataFrame:
    """Return each table's safe resume point, and what resuming after its highest finished chunk would skip."""
    high_watermarks = aggregate_per_table(
        attempts.filter(DONE), highest="max(chunk_id)"
    )
    pending = get_unfinished_chunks(keys, attempts, width)
    return aggregate_per_table(
        union_all(
            [
                pending.join(F.broadcast(high_watermarks), "table_name", "left"),
                high_watermarks,
            ]
        ),
        highest_finished_end=chunk_start("max(highest) + 1", width),
        safe_resume_id=chunk_start("min(chunk_id)", width),
        pending_chunks="count(chunk_id)",
        skipped_chunks="count_if(chunk_id < highest)",
        skipped_rows="sum(IF(chunk_id < highest, row_count, 0))",
        complete="count(chunk_id) = 0",
    )


def find_chunks_with_missing_rows(
    keys: DataFrame,
    target_keys: DataFrame,
    attempts: DataFrame,
    width: int = CHUNK_WIDTH,
) -> DataFrame:
    """Return the finished chunks that have rows missing from the target, with the range of the missing ids."""
    missing = with_chunk_id(
        find_missing_keys_by_bitmap(keys, target_keys), width
    ).groupBy(*CHUNK_KEY)
    gaps = missing.agg(
        *alias_exprs(missing="count(*)", first_id="min(id)", last_id="max(id)")
    )
    return gaps.join(get_finished_chunks(attempts), CHUNK_KEY)
