"""Streams that process each message exactly once, however late it or its redeliveries arrive."""

import time
from functools import partial

from pyspark.sql import DataFrame

from keyferry.functions.expressions import alias_exprs, window_start
from keyferry.operators.decode import (
    MESSAGE_COLUMNS,
    MESSAGE_ID_COLUMNS,
    PARTITION_COLUMNS,
    IS_SUBSCRIBED_TOPIC,
    TABLE_NAME_FROM_TOPIC,
    classify_messages,
)
from keyferry.operators.offsets import build_offset_bitmaps
from keyferry.operators.traffic import OP_COUNTS, decode_delivery_ops
from keyferry.sources.feeds import Feed
from keyferry.sources.logs import CHANGE_LOG_SCHEMA
from keyferry.storage.store import Dataset, Store, Transaction
from keyferry.streaming.runner import UNTIL_DRAINED, Limits, run_stream
from keyferry.streaming.seen import seen_offsets_dataset, with_is_new

_WINDOW_KEY = ["table_name", "window_start"]
_MESSAGE_KINDS = {
    "events": "kind != 'tombstone'",
    "applied": "kind = 'change'",
    "errors": "kind = 'dead_letter'",
    "tombstones": "kind = 'tombstone'",
}


def _merge_window_counts(windows: DataFrame) -> DataFrame:
    return windows.groupBy(*_WINDOW_KEY).agg(
        *alias_exprs(**{name: f"sum({name})" for name in OP_COUNTS})
    )


def _merge_counters(counters: DataFrame) -> DataFrame:
    sum_exprs = {name: f"sum({name})" for name in ["deliveries", *_MESSAGE_KINDS]}
    return counters.groupBy(*PARTITION_COLUMNS).agg(
        *alias_exprs(
            **sum_exprs, next_offset="max(next_offset)", last_msg_ts="max(last_msg_ts)"
        )
    )


LANDING = Dataset("landing", f"{CHANGE_LOG_SCHEMA}, table_name string", by_table=True)
WINDOW_COUNTS = Dataset(
    "op_counts",
    "table_name string, window_start timestamp, "
    + ", ".join(f"{name} bigint" for name in OP_COUNTS),
    fold=_merge_window_counts,
)
COUNTERS = Dataset(
    "counters",
    "topic string, partition_no bigint, deliveries bigint, events bigint, applied bigint, errors bigint,"
    " tombstones bigint, next_offset bigint, last_msg_ts timestamp",
    fold=_merge_counters,
)
BATCHES = Dataset(
    "batches",
    "batch_no bigint, read_at timestamp, events bigint, applied bigint, errors bigint, rate double",
    fold=lambda df: df,
)


def ingest_messages(
    feed: Feed, store: Store, limits: Limits = UNTIL_DRAINED
) -> DataFrame:
    """Ingest deduplicated messages from subscribed topics and return all messages ingested so far.

    Output is written to ``<store>/messages``, with one plain Parquet directory per table.
    """
    output_dir = f"{store.path}/messages"

    def write_batch(batch: DataFrame, transaction: Transaction, _: int) -> None:
        messages = (
            _with_is_new(batch.filter(IS_SUBSCRIBED_TOPIC), batch, transaction, LANDING)
            .filter("is_new")
            .distinct()
        )
        transaction.append(
            LANDING,
            messages.selectExpr(
                *MESSAGE_ID_COLUMNS,
                *MESSAGE_COLUMNS,
                f"{TABLE_NAME_FROM_TOPIC} AS table_name",
            ),
        )

    store.release(LANDING, output_dir)
    run_stream(
        feed,
        store,
        LANDING.name,
        write_batch,
        limits,
        after_commit=partial(store.release, LANDING, output_dir),
    )
    return (
        store.spark.read.schema(LANDING.schema)
        .parquet(output_dir)
        .select(*MESSAGE_ID_COLUMNS, "table_name", *MESSAGE_COLUMNS)
    )


def count_operations(
    feed: Feed, store: Store, seconds: int = 5, limits: Limits = UNTIL_DRAINED
) -> DataFrame:
    """Count operations per table and publish-time window, and return the cumulative counts."""

    def write_batch(batch: DataFrame, transaction: Transaction, _: int) -> None:
        operations = decode_delivery_ops(
            batch, f"{window_start('msg_ts', seconds)} AS window_start"
        )
        new_operations = _with_is_new(
            operations.distinct(), batch, transaction, WINDOW_COUNTS
        ).filter("is_new")
        transaction.append(
            WINDOW_COUNTS,
            new_operations.groupBy(*_WINDOW_KEY).agg(*alias_exprs(**OP_COUNTS)),
        )

    run_stream(feed, store, WINDOW_COUNTS.name, write_batch, limits)
    return store.folded(WINDOW_COUNTS)


def count_deliveries(
    feed: Feed, store: Store, limits: Limits = UNTIL_DRAINED
) -> DataFrame:
    """Update and return per-partition consumer counters, writing a progress record for each batch."""

    def write_batch(batch: DataFrame, transaction: Transaction, batch_no: int) -> None:
        start_time = time.monotonic()
        messages = (
            classify_messages(batch.filter(IS_SUBSCRIBED_TOPIC))
            .groupBy(*MESSAGE_ID_COLUMNS, "kind", "msg_ts")
            .count()
        )
        kind_exprs = {
            name: f"count_if(is_new AND {condition})"
            for name, condition in _MESSAGE_KINDS.items()
        }
        counter_exprs = alias_exprs(
            deliveries="sum(count)",
            **kind_exprs,
            next_offset="max(offset_no) + 1",
            last_msg_ts="max(msg_ts)",
        )
        by_partition = _with_is_new(messages, batch, transaction, COUNTERS).groupBy(
            *PARTITION_COLUMNS
        )
        stored_counters = transaction.append(COUNTERS, by_partition.agg(*counter_exprs))
        total_exprs = {
            name: f"coalesce(sum({name}), 0)"
            for name in ("events", "applied", "errors")
        }
        rate_expr = f"{total_exprs['applied']} / {time.monotonic() - start_time}D"
        progress_exprs = alias_exprs(
            batch_no=f"{batch_no}L",
            read_at="current_timestamp()",
            **total_exprs,
            rate=rate_expr,
        )
        transaction.append(BATCHES, stored_counters.agg(*progress_exprs))

    run_stream(feed, store, COUNTERS.name, write_batch, limits)
    return store.folded(COUNTERS)


def _with_is_new(
    messages: DataFrame, batch: DataFrame, transaction: Transaction, output: Dataset
) -> DataFrame:
    """Add an ``is_new`` flag for messages not seen in earlier batches of ``output``, and record the batch's offsets."""
    seen_offsets = seen_offsets_dataset(output.name)
    offset_bitmaps = transaction.append(
        seen_offsets, build_offset_bitmaps(batch.filter(IS_SUBSCRIBED_TOPIC))
    )
    return with_is_new(messages, offset_bitmaps, transaction.store, seen_offsets)
