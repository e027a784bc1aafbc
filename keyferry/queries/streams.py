"""Streaming queries over the change log. Each runs until all available data has been processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyferry.catalog import CONSUMER_GROUP, KEY
from keyferry.operators.layout import named_value_exprs
from keyferry.operators.offsets import get_committed_offsets
from keyferry.operators.readings import QUIET_SECONDS
from keyferry.plans.copy import BulkCopy
from keyferry.sources.feeds import Feed
from keyferry.sources.inputs import Inputs
from keyferry.storage.scratch import scratch_folder
from keyferry.storage.store import Store
from keyferry.storage.target import FieldTarget, Target
from keyferry.streaming import delivery, key_state, lag, monitors
from keyferry.streaming.consumer import consume, get_partition_lags
from keyferry.streaming.runner import Limits, stop_on_signals


def change_replay(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Consume the log into a target and return the live rows with the partition and offset of their current version."""
    target = Target(spark, output or scratch_folder(spark))
    consume(Inputs(spark, folder).change_feed(), target)
    return target.rows().selectExpr(
        *KEY, *named_value_exprs(), "source_ts", "partition_no", "offset_no"
    )


def change_replay_resume(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Initialize the target from a stopped consumer's documents and committed offsets, then resume consuming."""
    inputs = Inputs(spark, folder)
    target = Target(spark, output or scratch_folder(spark))
    target.adopt(inputs.documents(), get_committed_offsets(inputs.offset_commits()))
    consume(inputs.change_feed(), target)
    origin_expr = "IF(offset_no IS NULL, 'target', 'log') AS origin"
    return target.rows().selectExpr(
        *KEY, *named_value_exprs(), "source_ts", origin_expr
    )


def replay_timed_run(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    max_seconds: float = 3600,
    idle_seconds: float = QUIET_SECONDS,
    batch_size: int | None = None,
) -> DataFrame:
    """Tail the change log until ``max_seconds`` elapse, a signal is received or it is idle for ``idle_seconds``.

    The current micro-batch always completes, so every run makes progress. Return each partition's final position and
    lag, including partitions not yet consumed, with the stop reason in ``ended_by``.
    """
    feed = Inputs(spark, folder).change_feed(batch_size)
    target = Target(spark, output or scratch_folder(spark))
    with stop_on_signals() as stop:
        limits = Limits(
            follow=True, max_seconds=max_seconds, idle_seconds=idle_seconds, stop=stop
        )
        stop_reason = consume(feed, target, limits)
    lags = get_partition_lags(feed, target)
    return lags.withColumns(
        {
            "total_lag": lags.selectExpr("sum(lag)").scalar(),
            "ended_by": F.lit(stop_reason),
        }
    )


def stream_field_merge(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    batch_size: int | None = None,
    group: str = CONSUMER_GROUP,
) -> DataFrame:
    """Copy the source, then merge changes field by field so partial row images and new fields cause no data loss."""
    inputs = Inputs(spark, folder)
    target = FieldTarget(spark, output or scratch_folder(spark))
    BulkCopy(inputs.source, target).run()
    consume(inputs.change_feed(batch_size), target, group=group)
    return target.rows().selectExpr(
        *KEY, *named_value_exprs(), "source_ts", "extras", "extra_count"
    )


def stream_group_lag(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Monitor lag and backlog per consumer group and partition, including partitions with no committed offset."""
    feed, store = _open(spark, folder, output)
    return lag.monitor_group_lag(feed, Inputs(spark, folder).commit_feed(), store)


def stream_dedup_delivery(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest each subscribed message exactly once, partitioning the output by table."""
    return delivery.ingest_messages(*_open(spark, folder, output))


def stream_op_counts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count each table's operations in five-second streaming windows."""
    return delivery.count_operations(*_open(spark, folder, output), seconds=5)


def stream_consumer_counters(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Track a consumer's cumulative counters and next offset per partition."""
    return delivery.count_deliveries(*_open(spark, folder, output))


def stream_key_state(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Track replay state per key: live or deleted, guard timestamp and log offsets."""
    return key_state.track_key_states(*_open(spark, folder, output))


def stream_late_changes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build an audit table of upserts rejected by the timestamp guard, with the lateness of each."""
    return monitors.audit_late_changes(*_open(spark, folder, output))


def stream_marker_freshness(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Monitor the marker order's freshness in 30-second windows. A missing window indicates a stall."""
    return monitors.monitor_marker(*_open(spark, folder, output), seconds=30)


def _open(spark: SparkSession, folder: str, output: str | None) -> tuple[Feed, Store]:
    return Inputs(spark, folder).change_feed(), Store(
        spark, output or scratch_folder(spark)
    )
