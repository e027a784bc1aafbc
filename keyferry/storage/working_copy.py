"""A writable copy of the source tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from keyferry.catalog import ROW_SCHEMA, Table
from keyferry.sources.tables import Source
from keyferry.storage.store import Dataset, Store, Transaction

ROWS = Dataset("rows", ROW_SCHEMA, by_table=True)


class WorkingCopy(Source):
    """A copy-on-write view of ``origin``. Tables are stored under ``path`` on first write; ``origin`` is never modified."""

    def __init__(self, origin: Source, path: str):
        super().__init__(origin.spark, origin.exported_at)
        self.origin = origin
        self.store = Store(origin.spark, path)

    def is_stored(self, table: Table) -> bool:
        return f"stored/{table.name}" in self.store.notes

    def read(self, table: Table) -> DataFrame:
        if not self.is_stored(table):
            return self.origin.read(table)
        return self.store.read(ROWS, table).selectExpr("id", *table.column_names)

    def replace(
        self, transaction: Transaction, rows: DataFrame, tables: Sequence[Table]
    ) -> DataFrame:
        """Overwrite ``tables`` with ``rows`` and return the stored rows."""
        for table in tables:
            transaction.retire(self.store.folders(ROWS, table))
            self.note_write(transaction, table)
        return transaction.append(ROWS, rows, tables[0] if len(tables) == 1 else None)

    def note_write(self, transaction: Transaction, table: Table) -> None:
        """Mark ``table`` as stored. If two jobs write it concurrently, only one can commit."""
        transaction.note(f"stored/{table.name}", self.store.version)
