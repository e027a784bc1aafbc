"""CDC traffic metrics: volume, throughput, latency, key skew and message key consistency."""

from pyspark.sql import DataFrame

from keyferry.catalog import KEY_ID_FIRST, KEY
from keyferry.functions.expressions import (
    CUMULATIVE_ROWS_FRAME,
    floor_div,
    alias_exprs,
    over,
    window_start,
)
from keyferry.functions.json_fields import from_epoch_millis, parse_as, with_parsed_json
from keyferry.operators.decode import (
    LOG_ORDER,
    MESSAGE_ID_COLUMNS,
    OPS,
    IS_SUBSCRIBED_TOPIC,
    changes,
    classify_messages,
    decode_change_deliveries,
)
from keyferry.operators.layout import aggregate_per_table, with_total_row
from keyferry.operators.ordered import with_block_windows, sum_before
from keyferry.operators.sketches import quantiles_per_table

OP_COUNTS = {name: f"count_if(op = '{op}')" for name, op in OPS.items()} | {
    "unusable": "count_if(op IS NULL)"
}

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14


def decode_delivery_ops(log: DataFrame, *columns: str) -> DataFrame:
    """Return each delivery on a subscribed topic with its table, ``columns`` and ``op`` (null unless it is a change)."""
    op_expr = "IF(id IS NULL, NULL, op) AS op"
    return classify_messages(log.filter(IS_SUBSCRIBED_TOPIC)).selectExpr(
        *MESSAGE_ID_COLUMNS, "table_name", op_expr, *columns
    )


def compute_op_counts(log: DataFrame) -> DataFrame:
    """Return message counts by operation and the exact number of changed rows, per table and in total."""
    count_exprs = {"messages": "count(*)", **OP_COUNTS}
    key_counts = (
        decode_delivery_ops(log, "id")
        .drop("topic")
        .distinct()
        .groupBy(*KEY_ID_FIRST)
        .agg(*alias_exprs(**count_exprs))
    )
    sum_exprs = {name: f"coalesce(sum({name}), 0)" for name in count_exprs}
    return with_total_row(
        aggregate_per_table(key_counts, **sum_exprs, changed_ids="count(id)")
    )


def compute_write_activity(log: DataFrame, seconds: int = 5) -> DataFrame:
    """Count source inserts, updates and deletes per commit-time window, with the rate and a running total."""
    window_start_expr = window_start(
        f"coalesce({from_epoch_millis('commit_ms')}, msg_ts)", seconds
    )
    writes = changes(log, ["op", "commit_ms", "msg_ts"]).filter(
        f"op != '{OPS['reads']}'"
    )
    count_exprs = {name: OP_COUNTS[name] for name in ("inserts", "updates", "deletes")}
    window_counts = writes.groupBy(*alias_exprs(window_start=window_start_expr)).agg(
        *alias_exprs(**count_exprs, ops="count(*)")
    )
    running_totals = with_block_windows(
        window_counts, [], ["window_start"], earlier=sum_before("ops")
    )
    return running_totals.select(
        "window_start",
        *count_exprs,
        *alias_exprs(ops_per_second=f"ops / {seconds}", total_ops="earlier + ops"),
    )


def compute_capture_delays(log: DataFrame) -> DataFrame:
    """Return commit-to-publish latency per table in milliseconds: approximate percentiles and the exact maximum."""
    delay_expr = (
        f"try_subtract({floor_div('unix_micros(msg_ts)', 1000)}, commit_ms) AS delay"
    )
    delays = changes(log, ["commit_ms", "msg_ts"]).selectExpr("table_name", delay_expr)
    quantiles = quantiles_per_table(
        delays.filter("delay IS NOT NULL"), "delay", [0.5, 0.95, 0.99]
    )
    return quantiles.select(
        "table_name",
        *alias_exprs(
            changes="size",
            p50_ms="cuts[0]",
            p95_ms="cuts[1]",
            p99_ms="cuts[2]",
            max_ms="highest",
        ),
    )


def estimate_changed_keys_by_hour(log: DataFrame) -> DataFrame:
    """Return the change count per table and hour, with hourly and cumulative estimates of distinct changed keys.

    The cumulative estimate merges one small HyperLogLog sketch per hour, so its cost does not grow with traffic.
    """
    by_hour = changes(log, [f"{window_start('msg_ts', 3600)} AS hour_start"]).groupBy(
        "table_name", "hour_start"
    )
    sketches = by_hour.agg(
        *alias_exprs(changes="count(*)", ids=f"hll_sketch_agg(id, {_HLL_PRECISION})")
    )
    cumulative_sketch = f"hll_union_agg(ids) {over(['table_name'], ['hour_start'], CUMULATIVE_ROWS_FRAME)}"
    estimates = alias_exprs(
        ids_in_hour="hll_sketch_estimate(ids)",
        ids_so_far=f"hll_sketch_estimate({cumulative_sketch})",
    )
    return sketches.select("table_name", "hour_start", "changes", *estimates)


def find_hot_keys(log: DataFrame, one_in: int = 100) -> DataFrame:
    """Return the keys that account for at least ``1 / one_in`` of their table's changes, with exact counts."""
    counts = (
        changes(log)
        .groupingSets([KEY, ["table_name"]], *KEY)
        .agg(*alias_exprs(changes="count(*)"))
    )
    # The table total ranks first, and at most one_in keys can reach the threshold.
    rank_expr = f"row_number() {over(['table_name'], ['changes DESC', 'id'])} AS rank"
    top_counts = counts.selectExpr("*", rank_expr).filter(f"rank <= {one_in + 1}")
    with_totals = top_counts.selectExpr(
        *KEY, "changes", f"max(changes) {over(['table_name'])} AS table_changes"
    )
    return with_totals.filter(f"id IS NOT NULL AND changes * {one_in} >= table_changes")


def find_misrouted_keys(log: DataFrame) -> DataFrame:
    """Return the rows whose changes span multiple partitions or have a missing or mismatched message key."""
    deliveries = with_parsed_json(
        decode_change_deliveries(log, ["msg_key"]),
        "msg_key",
        "key",
        keep_spelling=False,
    )
    key_id_expr = parse_as("key['id']", "bigint")
    messages = deliveries.selectExpr(
        *KEY, *LOG_ORDER, f"{key_id_expr} = id AS right_key"
    ).distinct()
    key_stats = messages.groupBy(*KEY).agg(
        *alias_exprs(
            changes="count(*)",
            partitions="count(DISTINCT partition_no)",
            keyless="count_if(right_key IS NULL)",
            wrong_key="count_if(NOT right_key)",
        )
    )
    return key_stats.filter("partitions > 1 OR keyless > 0 OR wrong_key > 0")
