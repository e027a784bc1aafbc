"""Convert between the named and packed layouts, and build per-table reports."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from keyferry.catalog import (
    KEY,
    SLOT_COLUMNS,
    SLOT_BY_COLUMN,
    SLOT_TYPES,
    SLOTS,
    TABLES,
    VALUE_COLUMNS,
    Table,
    get_tables_with_column,
)
from keyferry.functions.expressions import case_when, alias_exprs, one_of
from keyferry.functions.json_fields import parse_as

TOTAL = "TOTAL"
FIELD_ERROR_MASKS = ["absent", "unfit"]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def in_tables(tables: Iterable[Table] = TABLES) -> str:
    """Build a predicate that checks whether ``table_name`` is one of ``tables``."""
    return one_of("table_name", (table.name for table in tables))


def pack_rows(df: DataFrame) -> DataFrame:
    """Convert rows from the named layout to the packed layout. Missing value columns are null."""
    input_columns = df.columns

    def slot_value_expr(slot: str) -> str:
        candidates = [name for name in SLOT_COLUMNS[slot] if name in input_columns]
        return (
            f"coalesce({', '.join(candidates)})"
            if candidates
            else f"CAST(NULL AS {SLOT_TYPES[slot]})"
        )

    passthrough_columns = [
        name for name in input_columns if name not in {*KEY, *VALUE_COLUMNS}
    ]
    return df.selectExpr(
        *KEY,
        *(f"{slot_value_expr(slot)} AS {slot}" for slot in SLOTS),
        *passthrough_columns,
    )


def packed_value_expr(column: str) -> str:
    """Build an expression that reads a named column from a packed row."""
    slot = SLOT_BY_COLUMN[column]
    return (
        slot
        if slot == column
        else f"IF({in_tables(get_tables_with_column(column))}, {slot}, NULL)"
    )


def named_value_exprs() -> list[str]:
    """Build expressions that select all value columns of the named layout from packed rows."""
    return [f"{packed_value_expr(name)} AS {name}" for name in VALUE_COLUMNS]


def unpack_rows(df: DataFrame, table: Table | None = None) -> DataFrame:
    """Convert packed rows to the named layout. For rows of one table, pass ``table`` to get only its value columns."""
    value_exprs = (
        [f"{SLOT_BY_COLUMN[name]} AS {name}" for name in table.column_names]
        if table
        else named_value_exprs()
    )
    return df.selectExpr(
        *KEY, *value_exprs, *(name for name in df.columns if name not in {*KEY, *SLOTS})
    )


def column_names(slots: Sequence[str] = SLOTS) -> str:
    """Build a SQL array of the column names that each row's table maps to ``slots``, with null for unused slots."""

    def names_array_expr(table: Table) -> str:
        name_by_slot = {
            SLOT_BY_COLUMN[name]: f"'{name}'" for name in table.column_names
        }
        return f"array({', '.join(name_by_slot.get(slot, 'NULL') for slot in slots)})"

    return case_when(
        "table_name", {table.name: names_array_expr(table) for table in TABLES}
    )


def prefix_columns(df: DataFrame, prefix: str, *extra_exprs: str) -> DataFrame:
    """Prefix all non-key columns to avoid name collisions when joining rows with the same layout."""
    return df.selectExpr(
        *KEY,
        *(f"{name} AS {prefix}{name}" for name in df.columns if name not in KEY),
        *extra_exprs,
    )


def union_source_and_target(source: DataFrame, target: DataFrame) -> DataFrame:
    """Union source and target with an ``is_source`` flag, so that one aggregation can compare them."""
    return union_all(
        [
            source.selectExpr("*", "true AS is_source"),
            target.selectExpr("*", "false AS is_source"),
        ]
    )


def slot_mask(condition: Callable[[str], str], slots: Sequence[str] = SLOTS) -> str:
    """Build a bitmask expression with one bit per slot, set where ``condition(slot)`` is true."""
    bits = [f"IF({condition(slot)}, {1 << SLOTS.index(slot)}L, 0L)" for slot in slots]
    return f"({' | '.join(bits or ['0L'])})"


def in_mask(mask: str, slot: str) -> str:
    """Build a predicate that checks whether the bit for ``slot`` is set in a ``slot_mask``."""
    return f"({mask} & {1 << SLOTS.index(slot)}L != 0)"


def with_parsed_values(
    df: DataFrame, field_map: str, slots: Sequence[str] = SLOTS
) -> DataFrame:
    """Parse ``slots`` from the raw JSON fields in ``field_map``, using the declared schema of each row's table.

    Also adds the slot masks ``absent`` (missing field) and ``unfit`` (type mismatch), which explain null values.
    """
    name_by_slot = {slot: f"get(_names, {index})" for index, slot in enumerate(slots)}
    missing_mask = slot_mask(
        lambda slot: f"_raw_{slot} IS NULL AND {name_by_slot[slot]} IS NOT NULL"
        f" AND map_contains_key({field_map}, {name_by_slot[slot]}) IS NOT TRUE",
        slots,
    )
    value_exprs = [
        f"{parse_as(f'_raw_{slot}', SLOT_TYPES[slot])} AS {slot}" for slot in slots
    ]
    invalid_mask = slot_mask(
        lambda slot: f"_raw_{slot} IS NOT NULL AND {slot} IS NULL", slots
    )
    return (
        df.selectExpr("*", f"{column_names(slots)} AS _names")
        .selectExpr(
            "*",
            *(f"{field_map}[{name_by_slot[slot]}] AS _raw_{slot}" for slot in slots),
        )
        .selectExpr("*", *value_exprs, f"{missing_mask} AS absent")
        .selectExpr(*df.columns, *slots, "absent", f"{invalid_mask} AS unfit")
    )


def pad_tables(df: DataFrame, tables: Sequence[Table] = TABLES) -> DataFrame:
    """Append a placeholder row of nulls per table, so that aggregations also return a result for empty tables."""
    values_sql = ", ".join(f"('{table.name}')" for table in tables)
    padding = df.sparkSession.sql(
        f"SELECT * FROM VALUES {values_sql} AS padding(table_name)"
    )
    return union_all([df, padding.coalesce(1)])


def aggregate_per_table(
    df: DataFrame, tables: Sequence[Table] = TABLES, /, **aggregates: str
) -> DataFrame:
    """Aggregate to exactly one row for each of ``tables``. ``pad_tables`` adds rows, so count a column, not ``*``."""
    return (
        pad_tables(df, tables)
        .groupBy("table_name")
        .agg(*alias_exprs(**aggregates))
        .filter(in_tables(tables))
    )


def with_total_row(report: DataFrame, **aggregates: str) -> DataFrame:
    """Add a ``TOTAL`` row to a per-table report. Columns are summed unless overridden in ``aggregates``."""
    metric_columns = [name for name in report.columns if name != "table_name"]
    # The report has only one row per table, so coalesce to one partition to avoid another shuffle.
    return (
        report.coalesce(1)
        .selectExpr(
            f"explode(array(table_name, '{TOTAL}')) AS table_name", *metric_columns
        )
        .groupBy("table_name")
        .agg(
            *alias_exprs(
                **{
                    name: aggregates.get(name, f"sum({name})")
                    for name in metric_columns
                }
            )
        )
    )
