"""Jobs that export files for other tools. Each output folder is published atomically and is immutable."""

import time
from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from keyferry.catalog import KEY, ROW_SCHEMA, TABLES, VERSION_COLUMNS
from keyferry.functions.expressions import case_when, alias_exprs
from keyferry.operators.documents import ID_FIELD, document_json_expr
from keyferry.operators.layout import in_tables, pack_rows, union_all, unpack_rows
from keyferry.operators.replay import compact_log
from keyferry.operators.snapshot import diff_snapshots
from keyferry.operators.synthetic import (
    DEFAULT_SIZES,
    resolve_table_sizes,
    generate_table,
)
from keyferry.plans.copy import summarize_throughput
from keyferry.session import run_concurrently
from keyferry.sources.logs import CHANGE_LOG_SCHEMA
from keyferry.sources.tables import export_metadata_path, table_path
from keyferry.storage.files import FileSystem, parquet_writer, write_report
from keyferry.storage.store import Dataset, Store

EXPORTED = Dataset("exported", f"{ROW_SCHEMA}, source_ts timestamp")
DELTAS = Dataset(
    "deltas", f"{EXPORTED.schema}, export_no int, action string, doc string"
)
_LAST_EXPORT_METADATA_KEY = "last_export"


def export_documents(rows: DataFrame, folder: str) -> DataFrame:
    """Write packed rows as JSON Lines to ``<folder>/<next version>/<table>``. Return ``table_name`` and ``doc``."""
    spark = rows.sparkSession
    lines = {
        table.name: rows.filter(in_tables([table])).selectExpr(
            document_json_expr(table)
        )
        for table in TABLES
    }
    path = FileSystem(spark, folder).publish_version(
        folder, partial(_write_lines, spark, lines)
    )
    return union_all(
        spark.read.text(f"{path}/{name}").selectExpr(
            f"'{name}' AS table_name", "value AS doc"
        )
        for name in lines
    )


class DeltaExport:
    """Keeps a document store in sync through numbered incremental exports in ``<folder>/exports``.

    Each line has an ``action`` (upsert or delete), the ``_id`` and, for upserts, the full ``doc``, so applying
    an export is idempotent. The last exported snapshot is stored in the same folder.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.store = Store(spark, folder)

    @property
    def last_export(self) -> int | None:
        """The latest export number: 0 if there is only an adopted baseline, or None if there is neither."""
        return self.store.notes.get(_LAST_EXPORT_METADATA_KEY)

    def adopt(self, rows: DataFrame) -> None:
        """Record ``rows`` as the document store's baseline, unless its state is already tracked."""
        transaction = self.store.begin()
        if self.last_export is None:
            transaction.append(
                EXPORTED, unpack_rows(rows.select(*KEY, *VERSION_COLUMNS))
            )
            transaction.note(_LAST_EXPORT_METADATA_KEY, 0)
            transaction.commit()

    def export(self, rows: DataFrame) -> None:
        """Export the diff between packed ``rows`` and the last snapshot. An empty diff gets a number but no folder.

        The diff is committed with the new snapshot and then published. If publishing fails, the next run retries it.
        """
        with self.store.begin() as transaction:
            self._publish_last()
            export_no = (self.last_export or 0) + 1
            snapshot = transaction.replace(
                EXPORTED, unpack_rows(rows.select(*KEY, *VERSION_COLUMNS))
            )
            doc_expr = case_when(
                "table_name",
                {table.name: document_json_expr(table) for table in TABLES},
            )
            action_expr = "IF(deleted, 'delete', 'upsert')"
            export_columns = alias_exprs(
                export_no=str(export_no),
                action=action_expr,
                doc=f"IF(deleted, NULL, {doc_expr})",
            )
            changed_rows = diff_snapshots(
                pack_rows(self.store.read(EXPORTED)), pack_rows(snapshot)
            )
            transaction.append(
                DELTAS,
                unpack_rows(
                    changed_rows.select(*KEY, *VERSION_COLUMNS, *export_columns)
                ),
            )
            transaction.note(_LAST_EXPORT_METADATA_KEY, export_no)
        self._publish_last()

    def deltas(self) -> DataFrame:
        """Return the upserts and deletes of all exports, in the named (unpacked) layout."""
        return self.store.read(DELTAS)

    def _publish_last(self) -> None:
        folder = f"{self.store.path}/exports/{self.last_export or 0:06d}"
        delta = self.deltas().filter(f"export_no = {self.last_export or 0}")
        if (
            self.last_export
            and not self.store.files.exists(folder)
            and not delta.isEmpty()
        ):
            line_expr = f"""concat('{{"action":"', action, '","{ID_FIELD}":', id, coalesce(',"doc":' || doc, ''), '}}')"""
            lines = {
                table.name: delta.filter(in_tables([table])).selectExpr(line_expr)
                for table in TABLES
            }
            self.store.files.publish_once(
                folder, partial(_write_lines, self.store.spark, lines)
            )


def export_compacted_log(log: DataFrame, folder: str) -> DataFrame:
    """Write the compacted log to ``<folder>/<next version>`` and return it."""
    path = FileSystem(log.sparkSession, folder).publish_version(
        folder, parquet_writer(compact_log(log)).parquet
    )
    return log.sparkSession.read.schema(CHANGE_LOG_SCHEMA).parquet(path)


def generate_tables(
    spark: SparkSession,
    folder: str,
    sizes: Mapping[str, int] = DEFAULT_SIZES,
    seed: int = 0,
) -> list[dict[str, Any]]:
    """Write synthetic tables, parents first, as a ``ParquetSource``. Report and return the counts of rows written.

    Rerunning resumes an interrupted run, and fails if the sizes or seed differ.
    """
    sizes = resolve_table_sizes(sizes)
    fs = FileSystem(spark, folder)
    summary = []
    metadata_path = export_metadata_path(folder)
    config = {"seed": seed, "sizes": dict(sizes)}
    if not fs.exists(metadata_path) and not any(
        fs.exists(table_path(folder, table)) for table in TABLES
    ):
        fs.write_json(
            metadata_path,
            {"exported_at": datetime.now(UTC).isoformat(), "recipe": config},
        )
    if (
        not fs.exists(metadata_path)
        or fs.read_json(metadata_path).get("recipe") != config
    ):
        raise FileExistsError(
            f"{folder} holds other tables than those asked for; name a new folder"
        )
    for table in TABLES:
        start_time = time.monotonic()
        writer = parquet_writer(generate_table(spark, table, sizes, seed))
        rows_written = (
            sizes[table.name]
            if fs.publish_once(table_path(folder, table), writer.parquet)
            else 0
        )
        summary.append(
            summarize_throughput(
                table.name, rows_written, time.monotonic() - start_time
            )
        )
    write_report(
        spark, f"{folder}/reports", "generate", {"seed": seed, "tables": summary}
    )
    return summary


def _write_lines(
    spark: SparkSession, lines: Mapping[str, DataFrame], folder: str
) -> None:
    run_concurrently(
        spark,
        [partial(df.write.text, f"{folder}/{name}") for name, df in lines.items()],
    )
