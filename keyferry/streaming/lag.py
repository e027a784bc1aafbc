"""Live lag monitoring for all consumer groups, based on the message and offset commit streams."""

from pyspark.sql import DataFrame

from keyferry.functions.expressions import alias_exprs
from keyferry.operators.decode import PARTITION_COLUMNS, IS_SUBSCRIBED_TOPIC
from keyferry.operators.layout import union_all
from keyferry.operators.offsets import compute_group_lags
from keyferry.sources.feeds import Feed
from keyferry.storage.store import Dataset, Store, Transaction
from keyferry.streaming.runner import UNTIL_DRAINED, Limits, run_stream

_GROUP_PARTITION_SCHEMA = "group_name string, topic string, partition_no bigint, low_offset bigint, high_offset bigint"
# Per partition: one row with a null group for the offset range, and one row for each group's latest commit.
LAG_OFFSETS = Dataset(
    "lag_marks",
    f"{_GROUP_PARTITION_SCHEMA}, latest struct<committed_at:timestamp,committed_offset:bigint>",
)
LAG_READINGS = Dataset(
    "lag_readings",
    f"{_GROUP_PARTITION_SCHEMA}, committed_offset bigint, lag bigint, backlog bigint, total_backlog bigint,"
    " batch_no bigint, read_at timestamp",
    fold=lambda df: df,
)


class _OffsetFeed(Feed):
    """The union of the message and commit streams, without message payloads."""

    def __init__(self, messages: Feed, commits: Feed):
        self.messages, self.commits = messages, commits

    def stream(self) -> DataFrame:
        offset_ranges = self.messages.stream().select(
            *PARTITION_COLUMNS,
            *alias_exprs(low_offset="offset_no", high_offset="offset_no + 1"),
        )
        commit_exprs = alias_exprs(latest="struct(committed_at, committed_offset)")
        return union_all(
            [
                offset_ranges.filter(IS_SUBSCRIBED_TOPIC),
                self.commits.stream().select(
                    "group_name", *PARTITION_COLUMNS, *commit_exprs
                ),
            ]
        )


def monitor_group_lag(
    messages: Feed, commits: Feed, store: Store, limits: Limits = UNTIL_DRAINED
) -> DataFrame:
    """Record every consumer group's lag after each batch and return the latest lags.

    The state holds only minima and maxima, one row per group and partition, so duplicates and arrival order
    do not affect the result.
    """

    def compute_lags(offsets: DataFrame) -> DataFrame:
        offset_ranges = offsets.filter("group_name IS NULL").select(
            *PARTITION_COLUMNS, "low_offset", "high_offset"
        )
        return compute_group_lags(
            offset_ranges, offsets.filter("group_name IS NOT NULL")
        )

    def write_batch(batch: DataFrame, transaction: Transaction, batch_no: int) -> None:
        agg_exprs = alias_exprs(
            low_offset="min(low_offset)",
            high_offset="max(high_offset)",
            latest="max(latest)",
        )
        offsets = (
            batch.unionByName(store.read(LAG_OFFSETS))
            .groupBy("group_name", *PARTITION_COLUMNS)
            .agg(*agg_exprs)
        )
        lags = compute_lags(transaction.replace(LAG_OFFSETS, offsets))
        transaction.append(
            LAG_READINGS, lags.selectExpr("*", f"{batch_no}L batch_no", "now() read_at")
        )

    run_stream(
        _OffsetFeed(messages, commits), store, LAG_READINGS.name, write_batch, limits
    )
    return compute_lags(store.read(LAG_OFFSETS))
