"""Apply write requests to a working copy. Each job commits once, and rerunning it leaves the values unchanged."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyferry.catalog import KEY, ROW_COLUMNS, ROW_SCHEMA, TABLES, Table
from keyferry.operators import capture, constraints, writes
from keyferry.operators.decode import OPS
from keyferry.operators.layout import (
    in_tables,
    pack_rows,
    aggregate_per_table,
    unpack_rows,
)
from keyferry.session import run_concurrently
from keyferry.sources.logs import CHANGE_LOG_SCHEMA
from keyferry.storage.files import write_report
from keyferry.storage.store import Dataset, Transaction
from keyferry.storage.working_copy import ROWS, WorkingCopy

# The id assigned to each insert request. Requests recorded here are skipped on reruns.
INSERTED = Dataset("inserted", "request_id bigint, table_name string, id bigint")
CASCADES = Dataset(
    "cascades", "table_name string, id bigint, outcome string, depth int"
)
PROCESSED_REQUESTS = Dataset("handled", "request_id bigint")
CAPTURED_CHANGES = Dataset(
    "captured",
    f"{ROW_SCHEMA}, request_id bigint, op string, change_no bigint, ts_ms bigint",
)
OUTBOX = Dataset("outbox", CHANGE_LOG_SCHEMA)


def insert_rows(copy: WorkingCopy, requests: DataFrame) -> DataFrame:
    """Append a row for each pending insert request and return the new rows with their ``request_id``."""
    with copy.store.begin() as transaction:
        inserts = writes.filter_requests(requests, "insert").join(
            copy.store.read(INSERTED), "request_id", "anti"
        )

        def append_inserts() -> DataFrame:
            new_rows = transaction.append(
                ROWS, unpack_rows(writes.build_insert_rows(inserts, copy.keys()))
            )
            transaction.append(INSERTED, new_rows.select("request_id", *KEY))
            return new_rows.selectExpr("request_id", *ROW_COLUMNS)

        initial_load_jobs = [
            partial(copy.replace, transaction, copy.read(t), [t])
            for t in TABLES
            if not copy.is_stored(t)
        ]
        for table in TABLES:
            copy.note_write(transaction, table)
        return run_concurrently(copy.spark, [append_inserts, *initial_load_jobs])[0]


def upsert_rows(
    copy: WorkingCopy, requests: DataFrame, table: Table, on_conflict: Sequence[str]
) -> DataFrame:
    """Apply the upsert requests for one table and return the stored table with each row's ``action``."""
    with copy.store.begin() as transaction:
        upserts = writes.filter_requests(requests, "upsert", [table])
        return copy.replace(
            transaction,
            writes.apply_upserts(copy.read(table), table, upserts, on_conflict),
            [table],
        )


def patch_rows(copy: WorkingCopy, requests: DataFrame) -> DataFrame:
    """Apply the update requests and return all stored tables with each row's ``patches`` count."""
    with copy.store.begin() as transaction:
        patched_rows = writes.apply_patches(
            copy.rows(), writes.filter_requests(requests, "update")
        )
        return copy.replace(transaction, unpack_rows(patched_rows), TABLES)


def delete_rows(
    copy: WorkingCopy, requests: DataFrame, tables: Sequence[Table]
) -> DataFrame:
    """Apply the delete requests for ``tables`` and return each outcome with its table's remaining row count."""
    with copy.store.begin() as transaction:
        deletes = writes.filter_requests(requests, "delete", tables)
        outcomes = writes.compute_delete_outcomes(copy.keys(tables), deletes)
        _delete_keys(copy, transaction, deletes.select(*KEY).distinct(), tables)
    remaining_counts = aggregate_per_table(
        copy.keys(tables), tables, rows_left="count(id)"
    )
    return outcomes.join(F.broadcast(remaining_counts), "table_name").select(
        *outcomes.columns, "rows_left"
    )


def delete_cascading(copy: WorkingCopy, requests: DataFrame) -> DataFrame:
    """Apply all delete requests, cascading through foreign keys, and return the deleted or blocked rows."""
    with copy.store.begin() as transaction:
        outcomes = transaction.append(
            CASCADES,
            constraints.resolve_cascading_deletes(
                writes.filter_requests(requests, "delete"), copy
            ),
        )
        _delete_keys(copy, transaction, outcomes.filter("outcome = 'deleted'"), TABLES)
    return outcomes


def capture_writes(copy: WorkingCopy, requests: DataFrame) -> DataFrame:
    """Apply all unprocessed requests in order and publish the resulting CDC messages to ``published_log_path``.

    Write a report of this run's counts and return all changes captured so far.
    """
    store = copy.store
    change_log = copy.spark.read.schema(CHANGE_LOG_SCHEMA).parquet(
        published_log_path(copy)
    )
    with store.begin() as transaction:
        pending_requests = requests.join(
            store.read(PROCESSED_REQUESTS), "request_id", "anti"
        )
        processed_ids = transaction.append(
            PROCESSED_REQUESTS, pending_requests.select("request_id").distinct()
        )
        changes = pack_rows(
            transaction.append(
                CAPTURED_CHANGES,
                unpack_rows(capture.compute_changes(copy.rows(), pending_requests)),
            )
        )
        run_concurrently(
            copy.spark,
            [
                lambda: copy.replace(
                    transaction,
                    unpack_rows(capture.apply_row_changes(copy.rows(), changes)),
                    TABLES,
                ),
                lambda: transaction.append(
                    OUTBOX, capture.to_cdc_messages(changes, change_log)
                ),
            ],
        )
    published_log_path(copy)
    counts_by_op = dict(changes.groupBy("op").count().collect())
    metrics = {
        name: counts_by_op.get(OPS[name], 0)
        for name in ("inserts", "updates", "deletes")
    }
    metrics["without_effect"] = processed_ids.count() - sum(metrics.values())
    write_report(copy.spark, f"{store.path}/reports", "capture", metrics)
    return store.read(CAPTURED_CHANGES)


def published_log_path(copy: WorkingCopy) -> str:
    """Publish all committed outbox messages to the working copy's change log and return its path."""
    log_path = f"{copy.store.path}/change_log.parquet"
    copy.store.release(OUTBOX, log_path)
    return log_path


def _delete_keys(
    copy: WorkingCopy,
    transaction: Transaction,
    keys: DataFrame,
    tables: Sequence[Table],
) -> None:
    def delete_from_table(table: Table) -> None:
        copy.replace(
            transaction,
            copy.read(table).join(keys.filter(in_tables([table])), "id", "anti"),
            [table],
        )

    run_concurrently(
        copy.spark, [partial(delete_from_table, table) for table in tables]
    )
