"""Queries to monitor consumer lag, throughput and CDC traffic patterns."""

from pyspark.sql import DataFrame, SparkSession

from keyferry.operators import offsets, readings, traffic
from keyferry.sources.inputs import Inputs


def partition_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Return the consumer group's lag per partition and in total."""
    inputs = Inputs(spark, folder)
    return offsets.compute_partition_lag(
        inputs.delivery_positions(),
        offsets.get_committed_offsets(inputs.offset_commits()),
    )


def lag_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the consumer group's backlog at each offset commit, flagging offset rewinds."""
    inputs = Inputs(spark, folder)
    return offsets.lag_history(inputs.delivery_positions(), inputs.offset_commits())


def consumer_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Convert cumulative consumer counters to per-interval counts and throughput."""
    return readings.compute_interval_rates(Inputs(spark, folder).consumer_readings())


def drain_detect(spark: SparkSession, folder: str) -> DataFrame:
    """Detect whether and when each consumer run drained the change log."""
    return readings.find_drain_points(Inputs(spark, folder).consumer_readings())


def catchup_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each consumer run's lag trend and when the lag will reach zero, for cutover planning."""
    return readings.forecast_catchup(Inputs(spark, folder).consumer_readings())


def op_counts_5s(spark: SparkSession, folder: str) -> DataFrame:
    """Count source write operations in five-second windows."""
    return traffic.compute_write_activity(Inputs(spark, folder).change_log(), seconds=5)


def capture_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the median and tail latency from source commit to the broker, per table."""
    return traffic.compute_capture_delays(Inputs(spark, folder).change_log())


def changed_keys_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate hourly and cumulative distinct changed keys per table, for sizing merges and state."""
    return traffic.estimate_changed_keys_by_hour(Inputs(spark, folder).change_log())


def hot_change_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find hot keys that account for at least 1% of their table's changes and would overload a single shard."""
    return traffic.find_hot_keys(Inputs(spark, folder).change_log(), one_in=100)
