"""Streams that monitor the replay: a late-change audit and heartbeats from the marker order.

Results depend on log order rather than arrival order, so a batch can revise the results of earlier batches.
"""

from functools import partial

from pyspark.sql import DataFrame

from keyferry.catalog import KEY_ID_FIRST, IS_MARKER, MARKER_ID, ORDERS, SLOT_BY_COLUMN
from keyferry.functions.bitsets import bit_mask, word_index
from keyferry.functions.expressions import (
    alias_exprs,
    struct_expr,
    seconds_between,
    window_start,
)
from keyferry.operators.decode import LOG_ORDER, changes, decode_change_deliveries
from keyferry.operators.history import find_late_changes
from keyferry.operators.replay import GUARD_COLUMNS, GUARD_SCHEMA, contenders, resolve
from keyferry.operators.skew import broadcast_or_salted_join
from keyferry.session import run_concurrently
from keyferry.sources.feeds import Feed
from keyferry.storage.store import Dataset, Store, Transaction
from keyferry.streaming.runner import UNTIL_DRAINED, Limits, run_stream

_HEARTBEAT_KEY = ["window_start", "partition_no", "word"]
# The audit can resume replaying a key's history at any multiple of 8,192 offsets.
_BLOCK_START = "shiftleft(shiftright(offset_no, 13), 13)"


def _merge_findings(findings: DataFrame) -> DataFrame:
    group_columns = [name for name in findings.columns if name != "weight"]
    return (
        findings.groupBy(*group_columns)
        .agg(*alias_exprs(weight="sum(weight)"))
        .filter("weight != 0")
    )


def _merge_heartbeats(beats: DataFrame) -> DataFrame:
    return beats.groupBy(*_HEARTBEAT_KEY).agg(
        *alias_exprs(bits="bit_or(bits)", newest="max(newest)", delay="max(delay)")
    )


AUDIT_GUARDS = Dataset(
    "late_change_guards",
    GUARD_SCHEMA,
    fold=lambda guards: contenders(guards, _BLOCK_START),
)
AUDIT_TRAIL = Dataset(
    "late_change_trail", f"{GUARD_SCHEMA}, op string", fold=lambda df: df.distinct()
)
# Each finding has weight 1. If later data invalidates it, a copy with weight -1 retracts it.
LATE_CHANGES = Dataset(
    "late_changes",
    "table_name string, partition_no bigint, offset_no bigint, id bigint, op string, source_ts timestamp,"
    " stored_ts timestamp, late_seconds double, weight bigint",
    fold=_merge_findings,
)
MARKER_HEARTBEATS = Dataset(
    "marker_beats",
    "window_start timestamp, partition_no bigint, word bigint, bits bigint,"
    " newest struct<source_ts:timestamp,offset_no:bigint,partition_no:bigint,status:string>, delay double",
    fold=_merge_heartbeats,
)


def audit_late_changes(
    feed: Feed, store: Store, limits: Limits = UNTIL_DRAINED
) -> DataFrame:
    """Update and return the audit table of upserts rejected by the timestamp guard."""

    def write_batch(batch: DataFrame, transaction: Transaction, _: int) -> None:
        batch_changes = transaction.append(
            AUDIT_TRAIL, changes(batch, [*GUARD_COLUMNS, "op"])
        )
        run_concurrently(
            store.spark,
            [
                partial(
                    transaction.append,
                    LATE_CHANGES,
                    _compute_findings_delta(store, batch_changes),
                ),
                partial(
                    transaction.append,
                    AUDIT_GUARDS,
                    AUDIT_GUARDS.fold(batch_changes.drop("op")),
                ),
            ],
        )

    run_stream(feed, store, LATE_CHANGES.name, write_batch, limits)
    return store.folded(LATE_CHANGES).drop("weight")


def monitor_marker(
    feed: Feed, store: Store, seconds: int = 30, limits: Limits = UNTIL_DRAINED
) -> DataFrame:
    """Track the marker's upsert count, latest state and maximum delay per publish-time window.

    Upserts are counted with offset bitmaps and every other aggregate is a maximum, so redeliveries have no effect.
    """
    # The id appears verbatim in the payload unless escaped, so a substring prefilter avoids decoding other orders.
    prefilter = rf"topic = '{ORDERS.topic}' AND (contains(msg_value, '{MARKER_ID}') OR contains(msg_value, r'\u003'))"

    def write_batch(batch: DataFrame, transaction: Transaction, _: int) -> None:
        decoded = decode_change_deliveries(
            batch.filter(prefilter),
            [*GUARD_COLUMNS, SLOT_BY_COLUMN["status"], "msg_ts"],
        )
        heartbeats = decoded.filter(f"{IS_MARKER} AND NOT deleted").select(
            "partition_no",
            *alias_exprs(
                window_start=window_start("msg_ts", seconds),
                word=word_index("offset_no"),
                bits=bit_mask("offset_no"),
                newest=struct_expr(
                    "source_ts", *LOG_ORDER, status=SLOT_BY_COLUMN["status"]
                ),
                delay=seconds_between("source_ts", "msg_ts"),
            ),
        )
        transaction.append(MARKER_HEARTBEATS, _merge_heartbeats(heartbeats))

    run_stream(feed, store, MARKER_HEARTBEATS.name, write_batch, limits)
    summary_exprs = alias_exprs(
        beats="sum(bit_count(bits))",
        newest_ts="max(newest).source_ts",
        status="max(newest).status",
        max_delay_seconds="max(delay)",
    )
    return store.folded(MARKER_HEARTBEATS).groupBy("window_start").agg(*summary_exprs)


def _compute_findings_delta(store: Store, batch_changes: DataFrame) -> DataFrame:
    """Return the weighted findings (additions and retractions) that bring the audit table up to date.

    Each affected key is re-evaluated from the first offset block in which the batch changes it. Its initial state
    comes from the ``contenders`` of earlier blocks, which avoids replaying a hot key's full history.
    """
    if not store.folders(AUDIT_TRAIL):
        return find_late_changes(batch_changes).selectExpr("*", "1L AS weight")
    block_start = f"min({_BLOCK_START})"
    affected_keys = batch_changes.groupBy(*KEY_ID_FIRST).agg(
        *alias_exprs(since=block_start)
    )
    offset_filter = f"offset_no >= {batch_changes.selectExpr(f'coalesce({block_start}, 0)').first()[0]}L"

    def filter_to_affected_keys(df: DataFrame, condition: str) -> DataFrame:
        return (
            broadcast_or_salted_join(
                df, affected_keys, KEY_ID_FIRST, "offset_no", "inner"
            )
            .filter(condition)
            .drop("since")
        )

    initial_state = resolve(
        filter_to_affected_keys(store.read(AUDIT_GUARDS), "offset_no < since")
    ).filter("NOT deleted")
    audit_trail = filter_to_affected_keys(
        store.read(AUDIT_TRAIL).filter(offset_filter), "offset_no >= since"
    )
    current_findings = find_late_changes(
        audit_trail.unionByName(batch_changes).distinct(), initial_state
    ).selectExpr("*", "1L AS weight")
    previous_findings = filter_to_affected_keys(
        store.read(LATE_CHANGES).filter(offset_filter), "offset_no >= since"
    )
    return _merge_findings(
        current_findings.unionByName(
            previous_findings.withColumn("weight", -previous_findings.weight)
        )
    )
