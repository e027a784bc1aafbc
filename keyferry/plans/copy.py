"""Bulk copy of the source tables into a target.

Each table is copied in batches: ascending id ranges, each large enough to saturate a cluster and small enough to
retry after a crash. A batch's rows, its chunk records and the table's checkpoint are committed atomically.
The source is scanned once regardless of the number of batches, and every file is written in id order.
"""

import json
import logging
import math
import time
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation

from keyferry.catalog import CHUNK_WIDTH, COPY_WORKERS, KEY, TABLES, Table
from keyferry.functions.expressions import (
    MAX_LONG,
    MIN_LONG,
    timestamp_literal,
    alias_exprs,
)
from keyferry.operators.chunks import (
    CHUNK_KEY,
    compute_split_points,
    get_finished_chunks,
    with_chunk_id,
)
from keyferry.operators.layout import TOTAL, in_tables, unpack_rows
from keyferry.operators.snapshot import (
    merge_guarded,
    with_late_snapshot_outcomes,
    with_merge_actions,
)
from keyferry.session import run_pipelined
from keyferry.sources.logs import CHECKPOINT_FILES_SCHEMA, CHUNK_LOG_SCHEMA
from keyferry.sources.tables import Source
from keyferry.storage.files import write_report
from keyferry.storage.scratch import Workspace
from keyferry.storage.store import ConflictError, Dataset, Transaction
from keyferry.storage.target import BASE, Target

logger = logging.getLogger(__name__)

BATCH_ROWS_PER_CORE = 20_000_000
CHUNK_COUNTS = {
    "rows_read": "count(*)",
    **{
        action: f"count_if(action = '{action}')"
        for action in ("inserted", "replaced", "kept")
    },
}
CHUNKS = Dataset(
    "chunk_log",
    f"{CHUNK_LOG_SCHEMA}, run_no bigint, "
    + ", ".join(f"{n} bigint" for n in CHUNK_COUNTS),
)


@dataclass(frozen=True)
class CopyBatch:
    """One table's ``rows`` with ids from ``first_id`` to ``last_id``, inclusive."""

    table: Table
    first_id: int
    last_id: int
    rows: DataFrame


@dataclass(frozen=True)
class _WrittenBatch:
    wave: CopyBatch
    transaction: Transaction
    appended: bool
    records: int
    highest_id: int | None
    seconds: float


@dataclass
class BulkCopy:
    """A resumable copy run. Rerunning resumes from its checkpoints; a higher ``run_no`` ignores earlier ones.

    ``earlier_attempts`` is the chunk log of another tool's interrupted copy, whose finished chunks are skipped.
    ``wave_rows`` is the approximate number of rows per batch. Up to ``workers`` batches are written concurrently.
    """

    source: Source
    target: Target
    run_no: int = 1
    earlier_attempts: DataFrame | None = None
    chunk_width: int = CHUNK_WIDTH
    wave_rows: int | None = None
    workers: int = COPY_WORKERS

    def run(self) -> list[dict[str, Any]]:
        """Copy the remaining rows, then report and return record count, duration and throughput per table and in total."""
        start_time = time.monotonic()
        self.target.refresh()
        seconds_by_table = dict.fromkeys(TABLES, 0.0)
        pending_tables = [
            table
            for table in TABLES
            if self.checkpoint(table).get("status") != "complete"
        ]
        # Batches are written concurrently but committed in order: parent tables first, then by ascending id.
        with Workspace(self.source.spark) as workspace:
            write_tasks = [
                partial(self._write, batch)
                for batch in self._plan(pending_tables, workspace)
            ]
            with closing(
                run_pipelined(self.source.spark, write_tasks, at_once=self.workers)
            ) as results:
                for result in results:
                    self._commit(result)
                    seconds_by_table[result.wave.table] += result.seconds
        summary = [
            summarize_throughput(
                t.name, self.checkpoint(t)["records_processed"], seconds_by_table[t]
            )
            for t in TABLES
        ]
        summary.append(
            summarize_throughput(
                TOTAL,
                sum(entry["records"] for entry in summary),
                time.monotonic() - start_time,
            )
        )
        write_report(
            self.source.spark,
            self.target.reports,
            "copy",
            {"run_no": self.run_no, "tables": summary},
        )
        return summary

    def checkpoint(self, table: Table) -> dict[str, Any]:
        """Return this run's checkpoint for a table. Every id up to its ``last_processed_id`` has been copied."""
        return self.target.notes.get(self._checkpoint_name(table), {})

    def copied_chunks(self) -> DataFrame:
        """Return the chunks copied by this run, with row counts by merge action and the current target row count."""
        chunks = (
            self.target.read(CHUNKS)
            .filter(f"run_no = {self.run_no}")
            .select(*CHUNK_KEY, *CHUNK_COUNTS)
        )
        target_counts = (
            with_chunk_id(self.target.keys(), self.chunk_width)
            .groupBy(*CHUNK_KEY)
            .count()
        )
        return chunks.join(target_counts, CHUNK_KEY, "left").selectExpr(
            *chunks.columns, "coalesce(count, 0) AS target_rows"
        )

    def _plan(self, tables: Sequence[Table], workspace: Workspace) -> list[CopyBatch]:
        """Split the ids after each table's checkpoint into similarly sized batches that end on chunk boundaries."""
        if not tables:
            return []
        rows_per_batch = (
            self.wave_rows
            or BATCH_ROWS_PER_CORE * self.source.spark.sparkContext.defaultParallelism
        )
        row_counts = self.source.sizes(tables)
        batches = []
        for table in tables:
            last_processed_id = self.checkpoint(table).get(
                "last_processed_id", MIN_LONG - 1
            )
            num_batches = math.ceil(row_counts[table.name] / rows_per_batch)
            split_points = (
                compute_split_points(self.source.keys([table]), num_batches).collect()
                if num_batches > 1
                else []
            )
            boundaries = {
                (point.cut_id // self.chunk_width + 1) * self.chunk_width - 1
                for point in split_points
            }
            end_ids = [
                *sorted(
                    boundary
                    for boundary in boundaries
                    if last_processed_id < boundary < MAX_LONG
                ),
                MAX_LONG,
            ]
            id_ranges = [
                (prev_end + 1, end)
                for prev_end, end in zip([last_processed_id, *end_ids], end_ids)
            ]
            range_dfs = self.source.rows_by_range(table, id_ranges, workspace)
            batches += [
                CopyBatch(table, *id_range, rows)
                for id_range, rows in zip(id_ranges, range_dfs)
            ]
        return batches

    def _write(self, batch: CopyBatch) -> _WrittenBatch:
        started_at = datetime.now(UTC)
        start_time = time.monotonic()
        table = batch.table
        transaction = Transaction(self.target)
        range_filter = f"id >= {batch.first_id}L AND id <= {batch.last_id}L"
        rows = batch.rows
        if self.earlier_attempts is not None:
            finished_chunks = get_finished_chunks(
                self.earlier_attempts.filter(in_tables([table]))
            )
            rows = (
                with_chunk_id(rows, self.chunk_width)
                .join(finished_chunks, "chunk_id", "anti")
                .drop("chunk_id")
            )

        # Ids above the copy's high-water mark cannot conflict, so append them to the base without a shuffle.
        is_append = batch.first_id > self.target.copied_up_to(table)
        if is_append:
            stored_rows = transaction.append(
                BASE, unpack_rows(rows, table).sortWithinPartitions("id"), table
            )
            stored_rows = stored_rows.selectExpr(*KEY, "'inserted' AS action")
        else:
            merge_rows = with_merge_actions(rows, self.target.rows(table, range_filter))
            stored_rows = self.target.offer(
                transaction, merge_rows.sortWithinPartitions("id"), table
            )

        by_chunk = with_chunk_id(stored_rows, self.chunk_width).groupBy(*CHUNK_KEY)
        attempts = by_chunk.agg(*alias_exprs(**CHUNK_COUNTS, max_id="max(id)")).select(
            "*",
            *alias_exprs(
                run_no=f"{self.run_no}L",
                status="'done'",
                rows_written="inserted + replaced",
                started_at=timestamp_literal(started_at),
                finished_at=timestamp_literal(datetime.now(UTC)),
            ),
        )
        observation = Observation()
        metrics = alias_exprs(
            records="coalesce(sum(rows_written), 0)", highest_id="max(max_id)"
        )
        transaction.append(
            CHUNKS, attempts.observe(observation, *metrics).drop("max_id")
        )
        return _WrittenBatch(
            batch,
            transaction,
            is_append,
            **observation.get,
            seconds=time.monotonic() - start_time,
        )

    def _commit(self, result: _WrittenBatch) -> None:
        batch, table = result.wave, result.wave.table
        if result.appended and batch.first_id <= self.target.copied_up_to(table):
            raise ConflictError(
                f"another job is copying {table.name} into {self.target.path}"
            )
        prev_checkpoint = self.checkpoint(table)
        is_complete = batch.last_id == MAX_LONG
        last_processed_id = result.highest_id if is_complete else batch.last_id
        checkpoint = {
            "table": table.name,
            "last_processed_id": (
                prev_checkpoint.get("last_processed_id", 0)
                if last_processed_id is None
                else last_processed_id
            ),
            "records_processed": prev_checkpoint.get("records_processed", 0)
            + result.records,
            "status": "complete" if is_complete else "in_progress",
            "timestamp": datetime.now(UTC).isoformat(),
        }
        result.transaction.note(self._checkpoint_name(table), checkpoint)
        self.target.note_copied(result.transaction, table, batch.last_id)
        result.transaction.commit()
        logger.info(
            "copy of %(table)s: %(records_processed)d rows, %(status)s", checkpoint
        )

    def _checkpoint_name(self, table: Table) -> str:
        return f"checkpoint/{self.run_no}/{table.name}.json"


def checkpoint_files(target: Target) -> DataFrame:
    """Return the checkpoints of all copy runs into ``target``, in the schema the progress operators expect."""
    rows = [
        (int(name.split("/")[1]), name.split("/")[2], json.dumps(checkpoint))
        for name, checkpoint in target.notes.items()
        if name.startswith("checkpoint/")
    ]
    return target.spark.createDataFrame(rows, CHECKPOINT_FILES_SCHEMA)


def summarize_throughput(
    table_name: str, record_count: int, seconds: float
) -> dict[str, Any]:
    """Build a job summary entry with a table's record count, duration and throughput."""
    rows_per_second = record_count / seconds if seconds > 0 else 0.0
    return {
        "table": table_name,
        "records": record_count,
        "seconds": seconds,
        "rows_per_second": rows_per_second,
    }


def merge_snapshot(source: Source, target: Target) -> DataFrame:
    """Merge all source rows into the target's base in one transaction. Return the new base with each row's ``action``.

    When most rows already exist, this single rewrite is cheaper than a ``BulkCopy`` followed by compaction.
    """
    observation = Observation()
    count_exprs = {
        t.name: f"count_if({in_tables([t])} AND action IN ('inserted', 'updated'))"
        for t in TABLES
    }
    with target.begin() as transaction:
        merged = merge_guarded(source.rows(), target.base())
        new_base = target.rebase(
            transaction, merged.observe(observation, *alias_exprs(**count_exprs))
        )
    write_report(
        source.spark, target.reports, "merge", {"rows_written": observation.get}
    )
    return new_base


def merge_late_snapshot(source: Source, target: Target) -> DataFrame:
    """Merge a snapshot into a target that already has changes, writing only rows that can still affect its state.

    Returns each source row's key with its outcome in the ``fate`` column.
    """
    with target.begin() as transaction:
        outcomes = with_late_snapshot_outcomes(source.rows(), target.changes())
        rows_to_write = outcomes.filter("fate IN ('inserted', 'stored')").drop("fate")
        if target.has_snapshot():
            target.offer(transaction, rows_to_write)
        else:
            target.rebase(transaction, rows_to_write)
        for table in TABLES:
            target.note_copied(transaction, table)
    return outcomes.select(*KEY, "fate")
