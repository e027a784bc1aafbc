"""The consumer that keeps a target in sync with the change log."""

import logging
import time
from contextlib import ExitStack
from datetime import UTC, datetime
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from keyferry.catalog import CONSUMER_GROUP, KEY, SLOTS
from keyferry.functions.bitsets import max_member
from keyferry.functions.expressions import timestamp_literal, alias_exprs
from keyferry.operators.decode import (
    MESSAGE_COLUMNS,
    MESSAGE_ID_COLUMNS,
    PARTITION_COLUMNS,
    IS_SUBSCRIBED_TOPIC,
    get_dead_letters,
    decode,
)
from keyferry.operators.layout import union_all
from keyferry.operators.offsets import build_offset_bitmaps, filter_unconsumed
from keyferry.session import run_concurrently
from keyferry.sources.feeds import ChangeFeed, OffsetRanges, split_into_batches
from keyferry.storage.quarantine import DEAD_LETTERS
from keyferry.storage.store import Transaction
from keyferry.storage.target import OFFSET_FLOOR, POSITIONS, Target
from keyferry.streaming.runner import UNTIL_DRAINED, Limits, run_stream
from keyferry.streaming.seen import seen_offsets_dataset, with_is_new

logger = logging.getLogger(__name__)

_PROGRESS_METADATA_KEY = "consumer"
_SEEN_OFFSETS = seen_offsets_dataset("consumer")
_COUNTERS = {
    "events": "kind != 'tombstone'",
    "applied": "kind = 'change'",
    "errors": "kind = 'dead_letter'",
}
_OFFSET_RANGE_SCHEMA = pa.schema(
    {
        "topic": pa.string(),
        **dict.fromkeys(["partition_no", "low_offset", "high_offset"], pa.int64()),
    }
)


def consume(
    feed: ChangeFeed,
    target: Target,
    limits: Limits = UNTIL_DRAINED,
    group: str = CONSUMER_GROUP,
) -> str:
    """Apply the feed to the target, resuming from ``group``'s last run, and return the termination reason.

    Each batch atomically commits its changes, dead letters, new offsets with their lag, and cumulative counters.
    Each message is applied to the target exactly once, regardless of which consumer group reads it.
    """

    def write_batch(batch: DataFrame, transaction: Transaction, batch_no: int) -> None:
        start_time = time.monotonic()
        unread = _filter_unread(batch, target)
        apply_batch = partial(_apply_deliveries, unread, target, transaction)
        (counts, offset_bitmaps), extents = run_concurrently(
            target.spark, [apply_batch, feed.extents]
        )
        last_offsets = offset_bitmaps.select(
            *PARTITION_COLUMNS, *alias_exprs(offset_no=max_member("word", "bits"))
        )
        lag = _advance_offsets(last_offsets, target, transaction, extents)
        progress = {
            name: get_progress(target).get(name, 0) + count
            for name, count in counts.items()
        }
        progress |= {
            "group": group,
            "batch_no": batch_no,
            "rate": counts["applied"] / (time.monotonic() - start_time),
            "lag": lag,
            "read_at": datetime.now(UTC).isoformat(),
        }
        transaction.note(_PROGRESS_METADATA_KEY, progress)
        logger.info(
            "%(events)d events, %(applied)d applied, %(errors)d errors, %(rate).0f/s, lag %(lag)s",
            progress,
        )

    return run_stream(feed, target, group, write_batch, limits)


def catch_up(
    log: DataFrame,
    target: Target,
    before: datetime | None = None,
    batch_size: int | None = None,
) -> None:
    """Apply a static change log, committing about ``batch_size`` messages at a time.

    If ``before`` is set, only messages published before that time are applied. Offsets advance with the final
    commit. After a crash, messages from earlier commits are not decoded again.
    """
    due = f"msg_ts < {timestamp_literal(before)}" if before else "true"
    target.refresh()
    unread = _filter_unread(log, target)
    *earlier_batches, last_batch = split_into_batches(unread.filter(due), batch_size)
    for batch in earlier_batches:
        with target.begin() as transaction:
            _apply_deliveries(batch, target, transaction)
        for dataset in transaction.datasets:
            target.consolidate(dataset)
    with target.begin() as transaction:
        advance_offsets = partial(
            _advance_offsets, unread, target, transaction, {}, due
        )
        run_concurrently(
            target.spark,
            [
                partial(_apply_deliveries, last_batch, target, transaction),
                advance_offsets,
            ],
        )


def get_progress(target: Target) -> dict[str, Any]:
    """Return the consumer's distinct message counts across all runs, plus the last batch's rate and total lag."""
    return target.notes.get(_PROGRESS_METADATA_KEY, {})


def get_partition_lags(feed: ChangeFeed, target: Target) -> DataFrame:
    """Return each partition's current committed offset, end offset and lag. An unread partition's lag is its full size."""
    return _compute_lags(target.positions(), feed.extents())


def _filter_unread(deliveries: DataFrame, target: Target) -> DataFrame:
    return (
        filter_unconsumed(deliveries, target.read(OFFSET_FLOOR))
        if target.folders(OFFSET_FLOOR)
        else deliveries
    )


def _apply_deliveries(
    deliveries: DataFrame, target: Target, transaction: Transaction
) -> tuple[dict[str, int], DataFrame]:
    """Decode new messages once and write their changes, dead letters and offsets.

    Returns the counters for the new messages and the stored offset bitmaps for all deliveries.
    """
    with ExitStack() as cleanup:
        offset_bitmaps = build_offset_bitmaps(deliveries).persist()
        cleanup.callback(offset_bitmaps.unpersist)
        flagged = with_is_new(deliveries, offset_bitmaps, target, _SEEN_OFFSETS)
        # Null out redelivered values so they decode as tombstones and only their offsets are recorded.
        decoded = decode(
            flagged.withColumn("msg_value", F.expr("IF(is_new, msg_value, NULL)")),
            SLOTS,
        ).selectExpr(
            *MESSAGE_ID_COLUMNS,
            *KEY,
            *target.change_columns,
            "kind",
            "reason",
            *(
                f"IF(kind = 'dead_letter', {name}, NULL) AS {name}"
                for name in MESSAGE_COLUMNS
            ),
        )
        decoded.persist()
        cleanup.callback(decoded.unpersist)
        observation = Observation()
        count_exprs = alias_exprs(
            **{name: f"coalesce(sum(bit_count({name})), 0)" for name in _COUNTERS}
        )
        stored_bitmaps = transaction.append(
            _SEEN_OFFSETS,
            build_offset_bitmaps(decoded, **_COUNTERS)
            .observe(observation, *count_exprs)
            .drop(*_COUNTERS),
        )
        changes = decoded.filter("kind = 'change'").drop(
            "topic", "kind", "reason", *MESSAGE_COLUMNS
        )
        writers = {
            "applied": partial(target.apply, transaction, changes),
            "errors": partial(
                transaction.append, DEAD_LETTERS, get_dead_letters(decoded)
            ),
        }
        run_concurrently(
            target.spark,
            [writer for counter, writer in writers.items() if observation.get[counter]],
        )
    return observation.get, stored_bitmaps


def _advance_offsets(
    deliveries: DataFrame,
    target: Target,
    transaction: Transaction,
    extents: OffsetRanges,
    due: str = "true",
) -> int | None:
    """Advance each partition's committed offset past its last delivery and return the total lag.

    An offset never advances past a delivery that fails the ``due`` predicate.
    """
    next_offset_expr = f"least(max(offset_no) + 1, min(IF({due}, NULL, offset_no)))"
    new_offsets = (
        deliveries.filter(IS_SUBSCRIBED_TOPIC)
        .groupBy(*PARTITION_COLUMNS)
        .agg(*alias_exprs(committed_offset=next_offset_expr))
    )
    observation = Observation()
    lags = _compute_lags(new_offsets.unionByName(target.positions()), extents)
    transaction.replace(
        POSITIONS, lags.observe(observation, *alias_exprs(lag="sum(lag)"))
    )
    return observation.get["lag"]


def _compute_lags(positions: DataFrame, extents: OffsetRanges) -> DataFrame:
    range_rows = [
        dict(zip(_OFFSET_RANGE_SCHEMA.names, (*partition, *bounds)))
        for partition, bounds in extents.items()
    ]
    offsets = union_all(
        [
            positions,
            positions.sparkSession.createDataFrame(
                pa.Table.from_pylist(range_rows, _OFFSET_RANGE_SCHEMA)
            ),
        ]
    )
    start_offset_expr = (
        "least(greatest(max(committed_offset), max(low_offset)), max(high_offset))"
    )
    return offsets.groupBy(*PARTITION_COLUMNS).agg(
        *alias_exprs(
            committed_offset="max(committed_offset)", high_offset="max(high_offset)"
        ),
        *alias_exprs(lag=f"max(high_offset) - {start_offset_expr}"),
    )
