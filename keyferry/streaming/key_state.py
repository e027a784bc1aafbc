"""Per-key replay state, kept in Spark's state store so that a batch looks up only the keys it changes.

The store holds three maxima per key: the newest upsert, the last delete and the last change. These aggregates need
no watermark, tolerate duplicate and out-of-order messages, and pre-aggregate hot keys before the shuffle. They
determine a key's state unless it was deleted and then reinserted with an older source timestamp than it had before.
Only those keys are replayed from the stored changes, starting at that delete.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from keyferry.catalog import KEY_ID_FIRST, KEY
from keyferry.functions.expressions import alias_exprs, struct_expr
from keyferry.operators.decode import LOG_ORDER, decode_change_deliveries
from keyferry.operators.layout import union_all
from keyferry.operators.offsets import build_range_filter
from keyferry.operators.ordered import first_per_group
from keyferry.operators.replay import (
    GUARD_COLUMNS,
    GUARD_SCHEMA,
    POSITION,
    contenders,
    compute_key_states,
)
from keyferry.operators.skew import broadcast_or_salted_join
from keyferry.session import setting
from keyferry.sources.feeds import Feed
from keyferry.storage.scratch import materialize
from keyferry.storage.store import Dataset, Store, Transaction
from keyferry.streaming.runner import UNTIL_DRAINED, Limits, run_stream

STATE_GUARDS = Dataset(
    "key_state_guards",
    GUARD_SCHEMA,
    fold=lambda guards: contenders(guards).orderBy("table_name", "offset_no"),
)
KEY_STATES = Dataset(
    "key_states",
    "table_name string, id bigint, live boolean, source_ts timestamp, winner_offset bigint,"
    " last_delete_offset bigint, last_offset bigint, batch_no bigint",
    fold=lambda states: first_per_group(states, KEY_ID_FIRST, ["batch_no DESC"]),
)

# State never expires, so it must be stored off-heap.
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_IS_LIVE = "NOT last <=> last_delete"
_NEWEST_PRECEDES_DELETE = (
    f"{struct_expr(**{name: f'newest.{name}' for name in LOG_ORDER})} < last_delete"
)
_NEEDS_REPLAY = f"({_IS_LIVE} AND {_NEWEST_PRECEDES_DELETE}) IS TRUE"


def track_key_states(
    feed: Feed, store: Store, limits: Limits = UNTIL_DRAINED
) -> DataFrame:
    """Write the updated replay state of each key that a batch changes, and return the latest state of every key.

    The state store commits once per trigger, so each trigger's input is processed as a single batch.
    """

    def write_batch(batch: DataFrame, transaction: Transaction, batch_no: int) -> None:
        batch = materialize(batch)
        maxima = batch.filter("last IS NOT NULL")
        batch_changes = batch.filter("last IS NULL")
        guards = transaction.append(
            STATE_GUARDS,
            contenders(batch_changes.select(*KEY, *LOG_ORDER, *GUARD_COLUMNS)),
        )
        states = _key_states_from_maxima(maxima.filter(f"NOT ({_NEEDS_REPLAY})"))
        keys_to_replay = maxima.filter(_NEEDS_REPLAY)
        if not keys_to_replay.isEmpty():
            states = states.unionByName(
                _replay_key_states(
                    keys_to_replay, guards.unionByName(store.read(STATE_GUARDS))
                )
            )
        transaction.append(
            KEY_STATES, states.selectExpr("*", f"{batch_no}L AS batch_no")
        )

    with setting(
        store.spark, "spark.sql.streaming.stateStore.providerClass", _ROCKSDB_PROVIDER
    ):
        run_stream(
            _ChangesWithMaximaFeed(feed), store, KEY_STATES.name, write_batch, limits
        )
    return store.folded(KEY_STATES).drop("batch_no")


@dataclass
class _ChangesWithMaximaFeed(Feed):
    """A feed of decoded changes, plus one record of running maxima for each changed key."""

    deliveries: Feed
    stateful = True

    def stream(self) -> DataFrame:
        changes = decode_change_deliveries(self.deliveries.stream(), GUARD_COLUMNS)
        max_exprs = alias_exprs(
            newest=f"max(IF(deleted, NULL, {struct_expr('source_ts', *LOG_ORDER)}))",
            last_delete=f"max(IF(deleted, {POSITION}, NULL))",
            last=f"max({POSITION})",
        )
        return union_all([changes.groupBy(*KEY_ID_FIRST).agg(*max_exprs), changes])


def _key_states_from_maxima(maxima: DataFrame) -> DataFrame:
    state_exprs = alias_exprs(
        live=_IS_LIVE,
        source_ts=f"IF({_IS_LIVE}, newest.source_ts, NULL)",
        winner_offset=f"IF({_IS_LIVE}, newest.offset_no, NULL)",
        last_delete_offset="last_delete.offset_no",
        last_offset="last.offset_no",
    )
    return maxima.select(*KEY, *state_exprs)


def _replay_key_states(maxima: DataFrame, guards: DataFrame) -> DataFrame:
    delete_offsets = maxima.select("table_name", "last_delete.offset_no")
    offset_filter = build_range_filter(
        delete_offsets, ["table_name"], "offset_no", open_ended=True
    )
    return compute_key_states(
        broadcast_or_salted_join(
            guards.filter(offset_filter),
            maxima.select(*KEY),
            KEY_ID_FIRST,
            "offset_no",
            "inner",
        )
    )
