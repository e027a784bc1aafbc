"""Quarantine tables for rejected input records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from keyferry.storage.store import Dataset, Store

DEAD_LETTERS = Dataset(
    "dead_letters",
    "topic string, partition_no bigint, offset_no bigint, reason string,"
    " msg_key string, msg_value string, msg_ts timestamp",
    fold=lambda df: df.distinct(),
)
REJECTED_INSERTS = Dataset(
    "refused_inserts",
    "request_id bigint, column_name string, table_name string, violation string",
    fold=lambda df: df.distinct(),
)


def quarantine(
    store: Store, dataset: Dataset, df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Append rows that are not already quarantined, matching on ``key_columns``, and return the full table."""
    with store.begin() as transaction:
        transaction.append(
            dataset, df.join(store.read(dataset), list(key_columns), "anti")
        )
    store.consolidate(dataset)
    return store.folded(dataset)
