"""Broker-level analysis of the change log: committed offsets, lag, gaps and redeliveries. No JSON is parsed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from keyferry.catalog import CONSUMER_GROUP
from keyferry.functions.bitsets import bit_mask, word_index
from keyferry.functions.expressions import (
    MAX_LONG,
    alias_exprs,
    explode_structs,
    over,
    struct_expr,
)
from keyferry.operators.decode import (
    MESSAGE_ID_COLUMNS,
    PARTITION_COLUMNS,
    IS_SUBSCRIBED_TOPIC,
)
from keyferry.operators.layout import union_all
from keyferry.operators.ordered import (
    with_block_windows,
    max_before,
    previous,
    find_contiguous_runs,
)
from keyferry.operators.skew import broadcast_or_salted_join

# Maximum number of per-partition predicates pushed down to a scan.
MAX_SCAN_BOUNDS = 200


def get_committed_offsets(commits: DataFrame, group: str = CONSUMER_GROUP) -> DataFrame:
    """Return the group's latest committed offset (the next to read) per subscribed partition, unless negative."""
    group_commits = commits.filter(F.col("group_name") == group).filter(
        IS_SUBSCRIBED_TOPIC
    )
    latest_offset = "max(struct(committed_at, committed_offset)).committed_offset"
    return (
        group_commits.groupBy(*PARTITION_COLUMNS)
        .agg(*alias_exprs(committed_offset=latest_offset))
        .filter("committed_offset >= 0")
    )


def with_consumed_flag(log: DataFrame, committed_offsets: DataFrame) -> DataFrame:
    """Add ``consumed``: whether a delivery's offset is below its partition's committed offset."""
    joined = broadcast_or_salted_join(
        log, committed_offsets, PARTITION_COLUMNS, spread_by="offset_no"
    )
    return joined.selectExpr(
        *log.columns, "(offset_no < committed_offset) IS TRUE AS consumed"
    )


def filter_unconsumed(log: DataFrame, committed_offsets: DataFrame) -> DataFrame:
    """Keep deliveries at or after each partition's committed offset, pushing the highest offsets down to the scan."""
    top_offsets = (
        committed_offsets.orderBy(F.desc("committed_offset"))
        .limit(MAX_SCAN_BOUNDS)
        .collect()
    )
    predicates = [
        f"NOT ({_equality_predicate(row, PARTITION_COLUMNS)} AND offset_no < {row.committed_offset}L)"
        for row in top_offsets
    ]
    return (
        with_consumed_flag(
            log.filter(" AND ".join(["true", *predicates])), committed_offsets
        )
        .filter("NOT consumed")
        .drop("consumed")
    )


def build_range_filter(
    df: DataFrame, group_cols: Sequence[str], range_col: str, open_ended: bool = False
) -> str:
    """Build a scan predicate that covers the min-to-max range of ``range_col`` for each group in ``df``.

    With ``open_ended`` the ranges have no upper bound. If there are too many groups, they are merged, which can
    only widen the filter.
    """
    ranges = df.groupBy(*group_cols).agg(
        *alias_exprs(low=f"min({range_col})", high=f"max({range_col})")
    )
    range_rows = ranges.limit(MAX_SCAN_BOUNDS + 1).collect()
    if len(range_rows) > MAX_SCAN_BOUNDS:
        return build_range_filter(df, group_cols[:-1], range_col, open_ended)
    predicates = [
        f"{_equality_predicate(row, group_cols)} AND {range_col} >= {row.low}L AND {range_col} <= {MAX_LONG if open_ended else row.high}L"
        for row in range_rows
    ]
    return " OR ".join(["false", *predicates])


def build_offset_bitmaps(log: DataFrame, **conditions: str) -> DataFrame:
    """Build a bitmap of each partition's delivered offsets, 64 per row, plus a filtered bitmap per condition."""
    mask = bit_mask("offset_no")
    bitmap_exprs = {
        name: f"bit_or(IF({condition}, {mask}, 0L))"
        for name, condition in conditions.items()
    }
    return log.groupBy(
        *PARTITION_COLUMNS, *alias_exprs(word=word_index("offset_no"))
    ).agg(*alias_exprs(bits=f"bit_or({mask})", **bitmap_exprs))


def find_redelivered_ranges(log: DataFrame) -> DataFrame:
    """Find the maximal ranges of consecutive offsets that were each delivered more than once."""
    redelivered = log.groupBy(*MESSAGE_ID_COLUMNS).count().filter("count > 1")
    # Emit a sentinel at the next offset, which ends the range unless that offset was also redelivered.
    offset_and_sentinel = [
        struct_expr("offset_no", "count"),
        struct_expr(offset_no="try_add(offset_no, 1)", count="0L"),
    ]
    exploded = redelivered.selectExpr(
        *PARTITION_COLUMNS, explode_structs(offset_and_sentinel)
    ).filter("offset_no IS NOT NULL")
    offsets = exploded.groupBy(*MESSAGE_ID_COLUMNS).agg(
        *alias_exprs(extra="max(count) - 1", deliveries="max(count)")
    )
    ranges = find_contiguous_runs(
        offsets,
        PARTITION_COLUMNS,
        "offset_no",
        "extra > 0",
        extra="sum",
        deliveries="max",
    )
    return ranges.select(
        *PARTITION_COLUMNS,
        *alias_exprs(
            first_offset="first",
            last_offset="last",
            extra_deliveries="extra",
            max_deliveries="deliveries",
        ),
    )


def find_offset_gaps(log: DataFrame) -> DataFrame:
    """Find the offset gaps in each partition, with the publish timestamps before and after each gap.

    Each message emits a boundary marker before and after its offset. Only the few boundaries marked from just
    one side need to be sorted.
    """
    markers = [
        struct_expr(border="offset_no", ts_before="timestamp(NULL)", ts_after="msg_ts"),
        struct_expr(
            border="try_add(offset_no, 1)",
            ts_before="msg_ts",
            ts_after="timestamp(NULL)",
        ),
    ]
    grouped_markers = (
        log.selectExpr(*PARTITION_COLUMNS, explode_structs(markers))
        .filter("border IS NOT NULL")
        .groupBy(*PARTITION_COLUMNS, "border")
    )
    boundaries = grouped_markers.agg(
        *alias_exprs(ts_before="max(ts_before)", ts_after="max(ts_after)")
    )
    range_edges = boundaries.filter("ts_before IS NULL OR ts_after IS NULL")
    gap_start = previous(struct_expr("border", "ts_before"))
    gaps = with_block_windows(
        range_edges, PARTITION_COLUMNS, ["border"], start=gap_start
    )
    return gaps.filter("ts_after IS NOT NULL AND start IS NOT NULL").selectExpr(
        *PARTITION_COLUMNS,
        "start.border AS first_missing",
        "border - 1 AS last_missing",
        "border - start.border AS missing",
        "start.ts_before",
        "ts_after",
    )


def compute_partition_lag(log: DataFrame, committed_offsets: DataFrame) -> DataFrame:
    """Compute the consumer lag (end offset minus committed offset) per subscribed partition, and the total lag."""
    end_offsets = (
        log.filter(IS_SUBSCRIBED_TOPIC)
        .groupBy(*PARTITION_COLUMNS)
        .agg(*alias_exprs(high_offset="max(offset_no) + 1"))
    )
    lags = end_offsets.join(committed_offsets, PARTITION_COLUMNS, "left").selectExpr(
        "*", "high_offset - committed_offset AS lag"
    )
    return lags.withColumn(
        "total_lag", lags.selectExpr("coalesce(sum(lag), 0)").scalar()
    )


def compute_group_lags(
    offset_ranges: DataFrame, commits: DataFrame, group: str = CONSUMER_GROUP
) -> DataFrame:
    """Compute each consumer group's lag and backlog per partition, including partitions it never committed to.

    ``offset_ranges`` has each partition's ``low_offset`` and ``high_offset``, and ``commits`` has each group's
    ``latest`` commit.
    """
    groups = commits.select(
        F.array_union(F.collect_set("group_name"), F.lit([group]))
    ).scalar()
    committed_offsets = commits.select(
        "group_name", *PARTITION_COLUMNS, "latest.committed_offset"
    ).filter("committed_offset >= 0")
    group_partitions = (
        offset_ranges.withColumn("groups", groups)
        .withColumn("group_name", F.explode("groups"))
        .drop("groups")
    )
    lags = group_partitions.join(
        committed_offsets, ["group_name", *PARTITION_COLUMNS], "left"
    ).selectExpr(
        "*",
        "high_offset - committed_offset AS lag",
        "greatest(high_offset - greatest(low_offset, committed_offset), 0) AS backlog",
    )
    return lags.selectExpr("*", f"sum(backlog) {over(['group_name'])} AS total_backlog")


def lag_history(
    log: DataFrame, commits: DataFrame, group: str = CONSUMER_GROUP
) -> DataFrame:
    """Compute the group's lag at each of its commits, and flag commits that rewound the offset.

    The as-of join is implemented by unioning commits and messages into one timeline per partition. The timeline
    is range-partitioned into evenly sized blocks, so a burst in one partition is spread across many tasks.
    """
    group_commits = commits.filter(F.col("group_name") == group).filter(
        "committed_offset >= 0"
    )
    events = union_all(
        [
            group_commits.selectExpr(
                *PARTITION_COLUMNS, "committed_at AS moment", "committed_offset"
            ),
            log.selectExpr(*PARTITION_COLUMNS, "msg_ts AS moment", "offset_no"),
        ]
    )
    offsets_by_time = events.groupBy(*PARTITION_COLUMNS, "moment").agg(
        *alias_exprs(
            committed_offset="max(committed_offset)", published="max(offset_no)"
        )
    )
    timeline = with_block_windows(
        offsets_by_time,
        PARTITION_COLUMNS,
        ["moment"],
        published_before=max_before("published"),
        last_commit=max_before(
            "IF(committed_offset IS NULL, NULL, struct(moment, committed_offset))"
        ),
    )
    high_offset = "greatest(published_before, published) + 1"
    return timeline.filter("committed_offset IS NOT NULL").select(
        *PARTITION_COLUMNS,
        *alias_exprs(
            committed_at="moment",
            committed_offset="committed_offset",
            high_offset=high_offset,
            lag=f"{high_offset} - committed_offset",
            rewound="(committed_offset < last_commit.committed_offset) IS TRUE",
        ),
    )


def _equality_predicate(row: Row, columns: Sequence[str]) -> str:
    """Build a predicate matching the row's integer or string ``columns``. Strings are hex-encoded to avoid escaping."""
    literals = (
        (
            f"string(X'{row[c].encode().hex()}')"
            if isinstance(row[c], str)
            else f"{row[c]}L"
        )
        for c in columns
    )
    return " AND ".join(["true", *map("{} = {}".format, columns, literals)])
