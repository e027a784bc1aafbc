"""Merge-on-read target tables: a base with one row per key, plus the changes to apply to it.

Changed keys are spread across a table, so rewriting the files that a batch touches would rewrite nearly all
of them. Instead, each batch appends only its candidate changes, at a cost independent of the target's size.
Readers apply the timestamp guard, and ``compact`` periodically merges the changes into a new base.
"""

from typing import Self

from pyspark.sql import DataFrame

from keyferry.catalog import (
    KEY_ID_FIRST,
    KEY,
    ROW_SCHEMA,
    TABLES,
    VERSION_COLUMNS,
    Table,
)
from keyferry.functions.expressions import (
    MAX_LONG,
    MIN_LONG,
    alias_exprs,
    explode_structs,
    struct_expr,
)
from keyferry.operators.decode import EXTRA_FIELDS, LOG_ORDER, PARTITION_COLUMNS
from keyferry.operators.documents import parse_documents
from keyferry.operators.history import merge_fields, with_outcomes
from keyferry.operators.layout import pack_rows, union_all, unpack_rows
from keyferry.operators.offsets import build_range_filter
from keyferry.operators.replay import (
    POSITION,
    REPLAY_COLUMNS,
    contenders,
    apply_resolved_changes,
    replay_by_position,
    resolve,
)
from keyferry.storage.store import Dataset, Store, Transaction

LOG_ORDER_METADATA_KEY = "in_log_order"
_COMPACTED_METADATA_KEY = "compacted_version"
_PARTITION_UPPER_BOUND = MAX_LONG // 2
_POSITION_SCHEMA = "topic string, partition_no bigint, committed_offset bigint"
_CHANGE_SCHEMA = f"{ROW_SCHEMA}, source_ts timestamp, deleted boolean, offset_no bigint, partition_no bigint"

BASE = Dataset(
    "base",
    f"{ROW_SCHEMA}, source_ts timestamp, absent bigint, unfit bigint",
    by_table=True,
)
CHANGES = Dataset("changes", _CHANGE_SCHEMA, by_table=True, fold=contenders)
# The history needed to re-resolve each row that a compaction changed. Never scanned on the read path.
COMPACTED_CHANGES = Dataset("folded", _CHANGE_SCHEMA, by_table=True)
FIELD_CHANGES = Dataset(
    "field_changes",
    f"{_CHANGE_SCHEMA}, absent bigint, extras array<string>",
    by_table=True,
    fold=lambda df: df,
)
# The next offset to read in each partition, and its lag behind the partition's end offset.
POSITIONS = Dataset("positions", f"{_POSITION_SCHEMA}, high_offset bigint, lag bigint")
# A base bootstrapped by ``adopt`` already reflects the messages below these offsets, so they must not be reapplied.
OFFSET_FLOOR = Dataset("floor", _POSITION_SCHEMA)


class Target(Store):
    """A store with one keyed table per source table. A copy job and a consumer may write to it concurrently."""

    # Columns that ``apply`` requires from a decoded message, in addition to its key and log position.
    change_columns = REPLAY_COLUMNS

    @property
    def reports(self) -> str:
        """The directory for this target's reports."""
        return f"{self.path}/reports"

    def reopened(self) -> Self:
        """Return an independent instance of this target with the same merge strategy, for use in another thread."""
        return type(self)(self.spark, self.path)

    def table(self, table: Table, ids: str = "true") -> DataFrame:
        """Return ``rows`` unpacked into the table's own columns, as an application would read them."""
        return unpack_rows(self.rows(table, ids), table).selectExpr(
            "id", *table.column_names, "source_ts"
        )

    def rows(self, table: Table | None = None, ids: str = "true") -> DataFrame:
        """Return the live packed rows of one or all tables, with ``source_ts`` and the winning change's log position.

        ``ids`` is a SQL predicate on ``id``. Unlike a filter on the result, it is pushed down to the scans.
        """
        base_df = self.base(table).filter(ids)
        if not self.folders(CHANGES, table):
            return base_df.selectExpr(
                "*", *(f"bigint(NULL) AS {name}" for name in LOG_ORDER)
            )
        return apply_resolved_changes(base_df, resolve(self.changes(table).filter(ids)))

    def base(self, table: Table | None = None) -> DataFrame:
        return pack_rows(self.read(BASE, table))

    def changes(self, table: Table | None = None) -> DataFrame:
        return pack_rows(self.read(CHANGES, table))

    def keys(self) -> DataFrame:
        return self.rows().select(*KEY)

    def positions(self) -> DataFrame:
        """Return the next offset to read for each partition consumed so far."""
        offsets_df = union_all([self.read(POSITIONS), self.read(OFFSET_FLOOR)]).filter(
            "committed_offset IS NOT NULL"
        )
        return offsets_df.groupBy(*PARTITION_COLUMNS).agg(
            *alias_exprs(committed_offset="max(committed_offset)")
        )

    def copied_up_to(self, table: Table) -> int:
        """Return the high-water mark id of the snapshot copy of ``table``. The base contains no higher id."""
        return self.notes.get(f"copied_up_to/{table.name}", MIN_LONG - 1)

    def note_copied(
        self, transaction: Transaction, table: Table, last_id: int = MAX_LONG
    ) -> None:
        transaction.note(
            f"copied_up_to/{table.name}", max(last_id, self.copied_up_to(table))
        )

    def has_snapshot(self) -> bool:
        """Return whether any part of a snapshot has been committed."""
        return any(self.copied_up_to(table) >= MIN_LONG for table in TABLES)

    def adopt(
        self, documents_df: DataFrame, offsets_df: DataFrame | None = None
    ) -> None:
        """Bootstrap the target from a dump of a document store whose consumer had reached ``offsets_df``.

        This is a no-op if the target is already initialized, so jobs can call it on every restart.
        """
        transaction = self.begin()
        if self.has_snapshot():
            return
        self.rebase(transaction, parse_documents(documents_df))
        if offsets_df is not None:
            transaction.append(OFFSET_FLOOR, offsets_df)
        transaction.commit()

    def rebase(self, transaction: Transaction, packed_df: DataFrame) -> DataFrame:
        """Replace the base of all tables with ``packed_df`` and return the written rows in the unpacked layout."""
        for table in TABLES:
            self.note_copied(transaction, table)
        return transaction.replace(BASE, unpack_rows(packed_df))

    def apply(self, transaction: Transaction, changes_df: DataFrame) -> None:
        """Merge decoded changes, which may be out of order or duplicated. ``changes_df`` is read more than once."""
        appended_df = transaction.append(CHANGES, unpack_rows(contenders(changes_df)))
        if self.folders(COMPACTED_CHANGES):
            earliest_df = appended_df.groupBy(*KEY_ID_FIRST).agg(
                *alias_exprs(earliest=f"min({POSITION})")
            )
            compacted_df = self._folded().filter(
                build_range_filter(
                    appended_df, ["table_name"], "offset_no", open_ended=True
                )
            )
            late_keys_df = (
                compacted_df.join(earliest_df, KEY_ID_FIRST)
                .filter(f"{POSITION} > earliest")
                .select(*KEY)
            )
            if not late_keys_df.isEmpty():
                transaction.append(
                    CHANGES, self._folded().join(late_keys_df, KEY, "semi")
                )

    def offer(
        self,
        transaction: Transaction,
        snapshot_df: DataFrame,
        table: Table | None = None,
    ) -> DataFrame:
        """Upsert snapshot rows, subject to the timestamp guard, and return the written rows."""
        upserts_df = snapshot_df.selectExpr(
            "*", "false AS deleted", self._before_the_log(), "0L AS partition_no"
        )
        return transaction.append(CHANGES, unpack_rows(upserts_df, table), table)

    def overwrite(self, transaction: Transaction, df: DataFrame) -> None:
        """Upsert rows, or delete those flagged ``deleted``, bypassing the timestamp guard.

        Requires a compacted target.
        """
        if self.folders(CHANGES):
            raise RuntimeError(
                "stop the consumer and compact the target before overwriting rows"
            )
        # The delete resets the timestamp guard for the upsert that follows it.
        operations = [
            struct_expr(deleted="true", partition_no="0L"),
            struct_expr("deleted", partition_no="1L"),
        ]
        changes_df = df.selectExpr(
            *KEY, *VERSION_COLUMNS, self._before_the_log(), explode_structs(operations)
        )
        transaction.append(CHANGES, unpack_rows(changes_df))

    def compact(self) -> None:
        """Merge the changes into a new base, dropping tombstones and superseded versions.

        Safe to run at any time. A late message may precede changes already compacted for its key, so each
        changed row's initial state and candidate changes are retained and replayed if one arrives.
        """
        transaction = self.begin()
        if not self.folders(CHANGES):
            return
        if any(self.copied_up_to(table) < MAX_LONG for table in TABLES):
            raise RuntimeError("delete markers are needed until the copy has finished")
        compacted_df = pack_rows(self._folded())
        new_keys_df = (
            self.changes()
            .select(*KEY)
            .distinct()
            .join(compacted_df, KEY_ID_FIRST, "anti")
        )
        initial_df = union_all(
            [
                new_keys_df.selectExpr(*KEY, "true AS deleted", "-2L AS partition_no"),
                self.base()
                .join(new_keys_df, KEY_ID_FIRST, "semi")
                .selectExpr("*", "false AS deleted", "-1L AS partition_no"),
            ]
        )
        initial_df = initial_df.selectExpr(
            *KEY, *REPLAY_COLUMNS, f"{MIN_LONG}L AS offset_no", "partition_no"
        )
        transaction.replace(
            COMPACTED_CHANGES,
            unpack_rows(
                contenders(union_all([compacted_df, initial_df, self.changes()]))
            ),
        )
        transaction.retire(self.folders(CHANGES))
        transaction.note(_COMPACTED_METADATA_KEY, self.version)
        self.rebase(transaction, self.rows().drop(*LOG_ORDER))
        transaction.commit()

    def _folded(self) -> DataFrame:
        """Return the changes retained by compaction, excluding keys that a copy or repair has since rewritten."""
        compacted_version = self.notes.get(_COMPACTED_METADATA_KEY, 0)
        since_compaction = f"offset_no > {MIN_LONG + compacted_version}L AND offset_no <= {MIN_LONG + self.version}L"
        return self.read(COMPACTED_CHANGES).join(
            self.read(CHANGES).filter(since_compaction), KEY, "anti"
        )

    def _before_the_log(self) -> str:
        """Return a synthetic offset expression that sorts before every log message.

        It sorts after the base and after the synthetic offsets of earlier writes.
        """
        return f"{MIN_LONG + self.version}L AS offset_no"


class LogOrderTarget(Target):
    """A target that applies last-write-wins in log order, for sources with unreliable timestamps.

    The last change is always among the candidates, so storage and compaction work as in any other target.
    """

    def apply(self, transaction: Transaction, changes_df: DataFrame) -> None:
        transaction.note(LOG_ORDER_METADATA_KEY, True)
        super().apply(transaction, changes_df)

    def rows(self, table: Table | None = None, ids: str = "true") -> DataFrame:
        return replay_by_position(
            self.base(table).filter(ids), self.changes(table).filter(ids)
        )


class FieldTarget(Target):
    """A target with document store semantics: an upsert sets only the fields it contains, including undeclared ones.

    A late delete can make any rejected upsert take effect, and each upsert may contain a field that no other
    does. Every change is therefore retained, and there is nothing to compact.
    """

    change_columns = [*REPLAY_COLUMNS, "absent", f"{EXTRA_FIELDS} AS extras"]

    def apply(self, transaction: Transaction, changes_df: DataFrame) -> None:
        """Deduplicate and append changes. They must not have been passed to an earlier call."""
        transaction.append(FIELD_CHANGES, unpack_rows(changes_df.distinct()))

    def rows(self, table: Table | None = None, ids: str = "true") -> DataFrame:
        """Return the live packed rows with ``source_ts``, the JSON object ``extras`` and its ``extra_count``."""
        return merge_fields(
            self.base(table).filter(ids), with_outcomes(self.changes(table).filter(ids))
        )

    def changes(self, table: Table | None = None) -> DataFrame:
        """Return the logged changes plus any snapshot rows upserted by a later copy, which contain every field."""
        snapshot_df = super().changes(table).selectExpr("*", "0L AS absent")
        return union_all([pack_rows(self.read(FIELD_CHANGES, table)), snapshot_df])

    def overwrite(self, transaction: Transaction, df: DataFrame) -> None:
        """Overwrite or delete rows by appending a delete and an upsert that sort right after each key's last change."""
        last_position_df = (
            self.changes()
            .groupBy(*KEY_ID_FIRST)
            .agg(*alias_exprs(last=f"max({POSITION})"))
        )
        max_partition = f"greatest(last.partition_no, {_PARTITION_UPPER_BOUND}L)"
        operations = [
            struct_expr(deleted="true", partition_no=f"{max_partition} + 1"),
            struct_expr("deleted", partition_no=f"{max_partition} + 2"),
        ]
        offset_expr = (
            f"coalesce(last.offset_no, {MIN_LONG + self.version}L) AS offset_no"
        )
        joined_df = df.join(last_position_df, KEY_ID_FIRST, "left")
        changes_df = joined_df.selectExpr(
            *KEY,
            *VERSION_COLUMNS,
            "0L AS absent",
            offset_expr,
            explode_structs(operations),
        )
        transaction.append(FIELD_CHANGES, unpack_rows(changes_df))

    def compact(self) -> None:
        """Do nothing, since every change must be retained."""
