"""Validate the target, which enforces no constraints, against the constraints declared by the source."""

from pyspark.sql import DataFrame

from keyferry.catalog import (
    FOREIGN_KEYS,
    KEY,
    SLOT_BY_COLUMN,
    SLOTS,
    TABLES,
    Table,
    get_slots,
)
from keyferry.functions.expressions import (
    case_when,
    alias_exprs,
    explode_structs,
    struct_expr,
)
from keyferry.operators.keys import SIDE_COUNTS
from keyferry.operators.layout import (
    union_source_and_target,
    in_tables,
    pad_tables,
    slot_mask,
    union_all,
    packed_value_expr,
)
from keyferry.operators.skew import salted_join
from keyferry.storage.scratch import computed_once

PARENT_TABLE_BY_COLUMN = {column.name: column.parent for _, column in FOREIGN_KEYS}
CHILD_TABLES = [
    table for table in TABLES if any(column.parent for column in table.columns)
]
PARENT_TABLES = [
    table for table in TABLES if table.name in PARENT_TABLE_BY_COLUMN.values()
]
UNIQUE_COLUMNS = [
    column.name for table in TABLES for column in table.columns if column.unique
]
REQUIRED_COLUMNS = list(
    dict.fromkeys(c.name for table in TABLES for c in table.columns if c.required)
)
PARENT_KEY = ["parent_table", "parent_id"]


def find_orphans(
    children: DataFrame, target_keys: DataFrame, source_keys: DataFrame
) -> DataFrame:
    """Return each foreign key in ``children`` with no parent in the target, and whether the source has that parent."""
    explode_foreign_keys = explode_structs(
        struct_expr(
            column_name=f"'{name}'",
            parent_table=f"'{parent}'",
            parent_id=packed_value_expr(name),
        )
        for name, parent in PARENT_TABLE_BY_COLUMN.items()
    )
    references = computed_once(
        children.selectExpr(*KEY, explode_foreign_keys).filter("parent_id IS NOT NULL")
    )
    existing_parents = (
        union_source_and_target(source_keys, target_keys)
        .filter(in_tables(PARENT_TABLES))
        .toDF(*PARENT_KEY, "is_source")
    )
    parents = union_all([existing_parents, references.select(*PARENT_KEY)]).groupBy(
        *PARENT_KEY
    )
    parents = parents.agg(
        *alias_exprs(**SIDE_COUNTS, children="count_if(is_source IS NULL)")
    )
    missing_parents = parents.filter("children > 0 AND target_rows = 0")
    return salted_join(
        references, missing_parents, PARENT_KEY, spread_by="id"
    ).selectExpr(
        *KEY, "column_name", *PARENT_KEY, "source_rows > 0 AS parent_in_source"
    )


def find_unique_violations(
    target: DataFrame, source: DataFrame, column: str
) -> DataFrame:
    """Return one table's target rows with a duplicate value in a unique ``column``, and that value's source row id."""
    value_expr = f"{packed_value_expr(column)} AS {column}"
    values = computed_once(
        target.selectExpr("id", value_expr).filter(f"{column} IS NOT NULL")
    )
    duplicates = (
        values.groupBy(column)
        .agg(*alias_exprs(holders="count(*)"))
        .filter("holders > 1")
    )
    source_ids = (
        source.selectExpr("id", value_expr)
        .groupBy(column)
        .agg(*alias_exprs(source_owner_id="min(id)"))
    )
    violations = salted_join(
        values, duplicates.join(source_ids, column, "left"), [column], spread_by="id"
    )
    return violations.select("id", column, "holders", "source_owner_id")


def count_duplicate_values(df: DataFrame) -> DataFrame:
    """Count distinct values, duplicated values and surplus rows per table and unique column, including id."""

    def build_unique_value_map(table: Table) -> str:
        values = {"id": "id"} | {
            column.name: SLOT_BY_COLUMN[column.name]
            for column in table.columns
            if column.unique
        }
        return f"map({', '.join(f'{name!r}, string({value})' for name, value in values.items())})"

    value_map = case_when(
        "table_name", {table.name: build_unique_value_map(table) for table in TABLES}
    )
    values = pad_tables(df).selectExpr(
        "table_name", f"explode({value_map}) AS (column_name, value)"
    )
    value_counts = values.groupBy("table_name", "column_name", "value").agg(
        *alias_exprs(holders="count(value)")
    )
    return value_counts.groupBy("table_name", "column_name").agg(
        *alias_exprs(
            distinct_values="count(value)",
            repeated_values="count_if(holders > 1)",
            surplus_rows="sum(holders) - count(value)",
        )
    )


def count_null_violations(target: DataFrame) -> DataFrame:
    """Count the target's NOT NULL violations per required column, broken down by cause."""

    def build_required_slot_map(table: Table) -> str:
        slot_numbers = {
            c.name: SLOTS.index(SLOT_BY_COLUMN[c.name])
            for c in table.columns
            if c.required
        }
        return f"map({', '.join(f'{name!r}, {number}' for name, number in slot_numbers.items())})"

    def count_flagged_rows(mask: str) -> str:
        return f"coalesce(sum(count * bit_get({mask}, slot_no)), 0)"

    null_mask = slot_mask(lambda slot: f"{slot} IS NULL", get_slots(REQUIRED_COLUMNS))
    mask_counts = target.groupBy(
        "table_name", "absent", "unfit", *alias_exprs(empty=null_mask)
    )
    mask_counts = pad_tables(
        mask_counts.agg(*alias_exprs(count="count(*)", lowest="min(id)"))
    )
    slot_map = case_when(
        "table_name", {table.name: build_required_slot_map(table) for table in TABLES}
    )
    exploded = mask_counts.selectExpr(
        "*", f"explode({slot_map}) AS (column_name, slot_no)"
    )
    return exploded.groupBy("table_name", "column_name").agg(
        *alias_exprs(
            documents="coalesce(sum(count), 0)",
            absent=count_flagged_rows("absent"),
            nulls=count_flagged_rows("empty & ~absent & ~unfit"),
            unfit=count_flagged_rows("unfit"),
            violations=count_flagged_rows("empty"),
            first_id="min(IF(bit_get(empty, slot_no) = 1, lowest, NULL))",
        )
    )
