"""JDBC source for reading tables from a live relational database."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from keyferry.catalog import CHUNK_WIDTH, COPY_WORKERS, TABLES, Table
from keyferry.functions.expressions import MAX_LONG, MIN_LONG, alias_exprs
from keyferry.operators.ordered import with_block_windows, sum_before
from keyferry.sources.tables import Source
from keyferry.storage.scratch import Workspace, computed_once

RANGE_ROWS = 1_000_000
MAX_RANGES = 10_000


class DatabaseSource(Source):
    """Reads tables over JDBC while writes continue, with one task and one short transaction per key range.

    Ranges are read at different times, so the snapshot is only consistent after replaying a change log that
    was started before the copy. The JDBC driver jar must be on the classpath. Each read opens at most
    ``connections`` concurrent connections.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        range_rows: int = RANGE_ROWS,
        connections: int = COPY_WORKERS,
    ):
        super().__init__(spark, datetime.now(UTC))
        self.url = url
        self.properties = {"fetchsize": str(CHUNK_WIDTH), **(properties or {})}
        self.range_rows = range_rows
        self.connections = connections
        self._ranges: dict[Table, list[tuple[int, int]]] = {}

    def read(self, table: Table) -> DataFrame:
        return self._read_between(table, MIN_LONG, MAX_LONG)

    def rows_by_range(
        self, table: Table, ranges: Sequence[tuple[int, int]], workspace: Workspace
    ) -> list[DataFrame]:
        """Return one DataFrame per id range. The database serves each from its index, so no staging is needed."""
        return [
            self._stamped(table, self._read_between(table, *id_range))
            for id_range in ranges
        ]

    def _read_between(self, table: Table, first_id: int, last_id: int) -> DataFrame:
        split_points = [
            bound
            for bound, _ in self.key_ranges(table)[:-1]
            if first_id <= bound < last_id
        ]
        predicates = [
            f"id >= {first_id} AND id <= {last_id} AND {p}"
            for p in build_range_predicates(split_points)
        ]
        df = self.spark.read.jdbc(
            self.url, table.name, predicates=predicates, properties=self.properties
        )
        cast_exprs = (
            f"CAST({column.name} AS {column.type}) AS {column.name}"
            for column in table.columns
        )
        return df.coalesce(self.connections).selectExpr("bigint(id) AS id", *cast_exprs)

    def sizes(self, tables: Sequence[Table] = TABLES) -> dict[str, int]:
        return {
            table.name: sum(row_count for _, row_count in self.key_ranges(table))
            for table in tables
        }

    def key_ranges(self, table: Table) -> list[tuple[int, int]]:
        """Return ``(last_id, row_count)`` for key ranges of about ``range_rows`` rows, even if ids are sparse.

        Per-chunk counts are pushed down to the database's primary key index, so no table rows are transferred.
        Ranges are widened if there would otherwise be more than ``MAX_RANGES``.
        """
        if table not in self._ranges:
            query = f"SELECT MAX(id) AS last_id, COUNT(*) AS n FROM {table.name} GROUP BY FLOOR(id / {CHUNK_WIDTH})"
            chunks_df = self.spark.read.jdbc(
                self.url, f"({query}) chunks", properties=self.properties
            )
            chunks_df = computed_once(
                chunks_df.select(*alias_exprs(last_id="bigint(last_id)", n="bigint(n)"))
            )
            cumulative_df = with_block_windows(
                chunks_df, [], ["last_id"], earlier=sum_before("n")
            )
            total_rows = chunks_df.selectExpr("coalesce(sum(n), 0)").first()[0]
            by_range = cumulative_df.groupBy(
                *alias_exprs(
                    range_no=f"earlier DIV {max(self.range_rows, total_rows // MAX_RANGES + 1)}"
                )
            )
            bounds = by_range.agg(
                *alias_exprs(last_id="max(last_id)", n="sum(n)")
            ).collect()
            self._ranges[table] = sorted((bound.last_id, bound.n) for bound in bounds)
        return self._ranges[table]


def build_range_predicates(split_points: Sequence[int]) -> list[str]:
    """Build id predicates from ascending ``split_points``. The outer ranges are unbounded, so no new row is missed."""
    lower = [None, *(f"id > {point}" for point in split_points)]
    upper = [*(f"id <= {point}" for point in split_points), None]
    return [
        " AND ".join(filter(None, bounds)) or "1 = 1" for bounds in zip(lower, upper)
    ]
