"""Readers for the source tables of a migration."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from keyferry.catalog import TABLES, Table
from keyferry.functions.expressions import timestamp_literal
from keyferry.operators.layout import pack_rows
from keyferry.storage.files import FileSystem
from keyferry.storage.scratch import Workspace


class Source(ABC):
    """The source tables as of ``exported_at``."""

    def __init__(self, spark: SparkSession, exported_at: datetime):
        self.spark = spark
        self.exported_at = exported_at

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read one table with its declared schema."""

    def keys(self, tables: Sequence[Table] = TABLES) -> DataFrame:
        """Return ``table_name`` and ``id`` for every row."""
        key_dfs = (
            self.read(table).selectExpr(f"'{table.name}' AS table_name", "id")
            for table in tables
        )
        return reduce(DataFrame.union, key_dfs)

    def sizes(self, tables: Sequence[Table] = TABLES) -> dict[str, int]:
        """Return row counts by table name."""
        row_counts = dict(self.keys(tables).groupBy("table_name").count().collect())
        return {table.name: row_counts.get(table.name, 0) for table in tables}

    def rows(self, tables: Sequence[Table] = TABLES) -> DataFrame:
        """Return all rows in the packed layout, with their source timestamp as ``source_ts``.

        The source timestamp is the first non-null of ``updated_at``, ``created_at`` and the export time.
        """
        return reduce(
            DataFrame.union,
            (self._stamped(table, self.read(table)) for table in tables),
        )

    def rows_by_range(
        self, table: Table, ranges: Sequence[tuple[int, int]], workspace: Workspace
    ) -> list[DataFrame]:
        """Split a table's ``rows`` into one DataFrame per id range. Ranges are inclusive and must be contiguous.

        Files may not be sorted by id, so for multiple ranges the table is scanned once and staged by range.
        """
        df = self.rows([table]).filter(
            f"id >= {ranges[0][0]}L AND id <= {ranges[-1][1]}L"
        )
        if len(ranges) == 1:
            return [df]
        upper_bounds = ", ".join(f"{last_id}L" for _, last_id in ranges)
        staged_df = workspace.keep(
            df.selectExpr(
                "*", f"size(filter(array({upper_bounds}), last -> id > last)) range_no"
            ),
            "range_no",
        )
        return [
            staged_df.filter(f"range_no = {range_no}").drop("range_no")
            for range_no in range(len(ranges))
        ]

    def _stamped(self, table: Table, df: DataFrame) -> DataFrame:
        source_ts_expr = f"coalesce({table.clock}, created_at, {timestamp_literal(self.exported_at)})"
        return pack_rows(
            df.selectExpr(
                f"'{table.name}' AS table_name", "*", f"{source_ts_expr} AS source_ts"
            )
        )


class ParquetSource(Source):
    """Reads an export with one Parquet file or directory per table, named ``src_<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str, exported_at: datetime):
        super().__init__(spark, exported_at)
        self.folder = folder
        self._opened: dict[str, DataFrame] = {}

    def read(self, table: Table) -> DataFrame:
        if table.name not in self._opened:
            path = table_path(self.folder, table)
            self._opened[table.name] = self.spark.read.schema(table.schema).parquet(
                path
            )
        return self._opened[table.name]


def table_path(folder: str, table: Table) -> str:
    return f"{folder}/src_{table.name}.parquet"


def export_metadata_path(folder: str) -> str:
    """Return the path of an export's JSON metadata file, whose ``exported_at`` field is an ISO 8601 timestamp."""
    return f"{folder}/export.json"


def read_export_time(spark: SparkSession, folder: str) -> datetime | None:
    """Read the export time from the metadata file, if any. File timestamps are unreliable, as copying changes them."""
    fs = FileSystem(spark, folder)
    path = export_metadata_path(folder)
    return (
        datetime.fromisoformat(fs.read_json(path)["exported_at"])
        if fs.exists(path)
        else None
    )
