"""Skew-tolerant window operations over ordered groups of any size.

A plain window sends a whole group to one task, and one table, partition or key may hold a third of the data.
These operators split each group into *blocks*, contiguous ranges of its sort order, and process the blocks in
parallel. Only per-block summaries are combined across the blocks of a group.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyferry.functions.expressions import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_ROWS_FRAME,
    alias_exprs,
    over,
    struct_expr,
)
from keyferry.storage.scratch import computed_once

# Sparse ids can leave small blocks nearly empty, so runs are merged at two block sizes.
RUN_BLOCK_BITS = (14, 32)


def partition_into_blocks(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition and checkpoint ``df``, adding a ``_block`` id that is non-decreasing in ``order`` per group.

    Blocks are Spark range partitions, so they are evenly sized however the sort key is distributed. There are at
    most as many blocks as shuffle partitions, and only a group at a block boundary can continue in the next block.
    """
    return computed_once(
        df.repartitionByRange(*group_cols, *order).withColumn(
            "_block", F.spark_partition_id()
        )
    )


def one_task_per_block(blocked: DataFrame) -> DataFrame:
    """Repartition the output of ``partition_into_blocks`` so that a window over blocks runs one task per block.

    Hash partitioning would assign several blocks to some tasks.
    """
    num_partitions = int(blocked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return blocked.repartitionById(num_partitions, "_block")


@dataclass(frozen=True)
class BlockWindowSpec:
    """A window function over ``value`` that can be evaluated block by block.

    ``summary`` aggregates a block, and ``window`` is the function applied over rows and over block summaries.
    ``merge`` combines the result within the row's own block (``near``) with the result from other blocks (``far``).
    """

    value: str
    summary: str
    window: str
    frame: str
    merge: str


def sum_before(value: str) -> BlockWindowSpec:
    """Return a spec for the sum over all preceding rows, which is 0 for the first row."""
    return BlockWindowSpec(
        value,
        "sum({value})",
        "sum",
        PRECEDING_ROWS_FRAME,
        "coalesce({near}, 0) + coalesce({far}, 0)",
    )


def max_before(value: str) -> BlockWindowSpec:
    """Return a spec for the maximum over all preceding rows, which is null for the first row."""
    return BlockWindowSpec(
        value, "max({value})", "max", PRECEDING_ROWS_FRAME, "greatest({near}, {far})"
    )


def previous(value: str) -> BlockWindowSpec:
    """Return a spec for ``lag(value)``, which is null for the first row. ``value`` must never be null."""
    return BlockWindowSpec(
        value, "max_by({value}, {order})", "lag", "", "coalesce({near}, {far})"
    )


def following(value: str) -> BlockWindowSpec:
    """Return a spec for ``lead(value)``, which is null for the last row. ``value`` must never be null."""
    return BlockWindowSpec(
        value, "min_by({value}, {order})", "lead", "", "coalesce({near}, {far})"
    )


def with_block_windows(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    **specs: BlockWindowSpec,
) -> DataFrame:
    """Add one window column per spec, partitioned by ``group_cols`` and sorted by ``order``. Neither may be null."""
    blocked = partition_into_blocks(df, group_cols, order)
    block_keys = [*group_cols, "_block"]
    sort_key = struct_expr(*order) if len(order) > 1 else order[0]
    summaries = {}
    cross_block = {}
    within_block = {}
    merged = {}
    for name, spec in specs.items():
        summaries[f"_all_{name}"] = spec.summary.format(
            value=spec.value, order=sort_key
        )
        cross_block[f"_far_{name}"] = (
            f"{spec.window}(_all_{name}) {over(group_cols, ['_block'], spec.frame)}"
        )
        within_block[f"_near_{name}"] = (
            f"{spec.window}({spec.value}) {over(block_keys, order, spec.frame)}"
        )
        merged[name] = spec.merge.format(near=f"_near_{name}", far=f"_far_{name}")
    carryover = (
        blocked.groupBy(*block_keys)
        .agg(*alias_exprs(**summaries))
        .select(*block_keys, *alias_exprs(**cross_block))
    )
    non_null_carryover = carryover.filter(
        " OR ".join(f"{name} IS NOT NULL" for name in cross_block)
    )
    windowed = one_task_per_block(blocked).select("*", *alias_exprs(**within_block))
    return windowed.join(F.broadcast(non_null_carryover), block_keys, "left").select(
        *df.columns, *alias_exprs(**merged)
    )


def first_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row of each group. Spark drops each task's other rows before the shuffle."""
    return (
        df.selectExpr("*", f"row_number() {over(group, order)} AS _rank")
        .filter("_rank = 1")
        .drop("_rank")
    )


def find_contiguous_runs(
    df: DataFrame,
    group_cols: Sequence[str],
    position: str,
    predicate: str,
    **aggregations: str,
) -> DataFrame:
    """Find the maximal runs of rows matching ``predicate`` in each group. Any non-matching row ends a run.

    Returns ``group_cols``, the ``first`` and ``last`` integer ``position``, the row count ``members``, and each
    column named in ``aggregations``, aggregated over the run with the given function: sum, min or max.
    """
    base_aggregations = {
        "_start": "min",
        "_after_break": "max",
        "first": "min",
        "last": "max",
        "members": "sum",
    }
    agg_exprs = alias_exprs(
        **{
            name: f"{function}({name})"
            for name, function in (base_aggregations | aggregations).items()
        }
    )
    values = {"first": position, "last": position, "members": "1L"} | {
        name: name for name in aggregations
    }

    def merge_segments(segments: DataFrame, group: Sequence[str]) -> DataFrame:
        break_count = f"count_if(_after_break) {over(group, ['_start'], CUMULATIVE_ROWS_FRAME)} AS _breaks"
        return (
            segments.selectExpr("*", break_count)
            .groupBy(*group, "_breaks")
            .agg(*agg_exprs)
            .drop("_breaks")
        )

    segments = df.select(
        *group_cols,
        *alias_exprs(
            _start=position, _after_break=f"NOT ({predicate})", _settled="bigint(NULL)"
        ),
        *alias_exprs(
            **{
                name: f"IF({predicate}, {value}, NULL)"
                for name, value in values.items()
            }
        ),
    )
    # Only the first and last segment of a block can extend into another block. Interior segments are final
    # (``_settled``), and each forms its own group in later passes.
    group = [*group_cols, "_block", "_settled"]
    is_boundary = f"_start IN (min(_start) {over(group)}, max(_start) {over(group)})"
    for bits in RUN_BLOCK_BITS:
        segments = merge_segments(
            segments.withColumn("_block", F.shiftright("_start", bits)), group
        )
        segments = segments.withColumn(
            "_settled", F.expr(f"IF({is_boundary}, _settled, _start)")
        )
        segments = segments.filter("members > 0 OR _settled IS NULL")
    return (
        merge_segments(segments, [*group_cols, "_settled"])
        .filter("members > 0")
        .select(*group_cols, *values)
    )
