"""Evaluate write requests against source constraints: insert validation and cascading deletes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from keyferry.catalog import (
    KEY_ID_FIRST,
    FOREIGN_KEYS,
    KEY,
    SLOT_BY_COLUMN,
    TABLES,
    Column,
    Table,
)
from keyferry.functions.expressions import (
    case_when,
    first_matching_label,
    alias_exprs,
    struct_expr,
)
from keyferry.operators.audits import PARENT_KEY, PARENT_TABLES
from keyferry.operators.layout import in_mask, union_all
from keyferry.operators.skew import broadcast_or_salted_join, salted_join
from keyferry.operators.writes import with_payload
from keyferry.sources.tables import Source
from keyferry.storage.scratch import computed_once

_VIOLATION_KEY = ["request_id", "column_name", "table_name"]
_UNIQUE_VALUE_KEY = ["table_name", "column_name", "claimed"]


def find_insert_violations(inserts: DataFrame, source: Source) -> DataFrame:
    """Return the first violation per insert and column: bad_type, not_null, too_long, foreign_key or unique."""
    checks = case_when(
        "table_name",
        {
            table.name: f"array({', '.join(map(_check_column, table.data_columns))})"
            for table in TABLES
        },
    )
    column_checks = with_payload(inserts).selectExpr(
        "request_id", "table_name", f"inline({checks})"
    )
    candidates = computed_once(
        column_checks.filter(
            "coalesce(violation, string(parent_id), claimed) IS NOT NULL"
        )
    )
    pending_checks = candidates.filter("violation IS NULL")

    parents = source.keys(PARENT_TABLES).toDF(*PARENT_KEY)
    orphans = salted_join(
        pending_checks.filter("parent_id IS NOT NULL"),
        parents,
        PARENT_KEY,
        "request_id",
        "anti",
    )
    return union_all(
        [
            candidates.filter("violation IS NOT NULL").select(
                *_VIOLATION_KEY, "violation"
            ),
            orphans.selectExpr(*_VIOLATION_KEY, "'foreign_key' AS violation"),
            _find_unique_conflicts(
                pending_checks.filter("claimed IS NOT NULL"), source
            ).selectExpr(*_VIOLATION_KEY, "'unique' AS violation"),
        ]
    )


def resolve_cascading_deletes(deletes: DataFrame, source: Source) -> DataFrame:
    """Evaluate the delete requests as one batch and return each affected row as ``deleted`` or ``blocked``.

    Deletes propagate through cascading foreign keys; ``depth`` is the distance from the nearest requested row.
    A non-cascading foreign key blocks deletion of the parent unless the child is also in the delete set.
    """
    to_delete = computed_once(
        source.keys()
        .join(deletes.select(*KEY).distinct(), KEY_ID_FIRST)
        .selectExpr("*", "0 AS depth")
    )
    for foreign_keys in _get_cascade_levels():
        parents = to_delete.selectExpr(
            "table_name AS parent_table", "id AS parent_id", "depth + 1 AS depth"
        )
        children = broadcast_or_salted_join(
            _get_foreign_key_edges(source, foreign_keys),
            parents,
            PARENT_KEY,
            "id",
            "inner",
        ).select(*to_delete.columns)
        to_delete = computed_once(
            to_delete.union(children)
            .groupBy(*KEY_ID_FIRST)
            .agg(*alias_exprs(depth="min(depth)"))
        )

    restrict_edges = _get_foreign_key_edges(
        source,
        [(table, column) for table, column in FOREIGN_KEYS if not column.cascades],
    )
    referenced_keys = (
        restrict_edges.join(to_delete, KEY_ID_FIRST, "anti")
        .select(*PARENT_KEY)
        .toDF(*KEY)
        .distinct()
    )
    return to_delete.join(
        referenced_keys.selectExpr("*", "true AS needed"), KEY_ID_FIRST, "left"
    ).selectExpr(*KEY, "IF(needed, 'blocked', 'deleted') AS outcome", "depth")


def _get_cascade_levels() -> list[list[tuple[Table, Column]]]:
    """Group cascading foreign keys by dependency level, so each level's parents are resolved by earlier levels."""
    levels: list[list[tuple[Table, Column]]] = []
    for table, column in FOREIGN_KEYS:
        if column.cascades:
            if not levels or any(
                child.name == column.parent for child, _ in levels[-1]
            ):
                levels.append([])
            levels[-1].append((table, column))
    return levels


def _get_foreign_key_edges(
    source: Source, foreign_keys: Sequence[tuple[Table, Column]]
) -> DataFrame:
    """Return each child row's key with the key of its parent."""
    return union_all(
        source.read(table).select(
            "id",
            *alias_exprs(
                table_name=f"'{table.name}'",
                parent_table=f"'{column.parent}'",
                parent_id=column.name,
            ),
        )
        for table, column in foreign_keys
    )


def _check_column(column: Column) -> str:
    """Build a SQL struct with a column's row-level violation and any parent key or unique value to look up."""
    slot = SLOT_BY_COLUMN[column.name]
    rules = {"bad_type": in_mask("unfit", slot)}
    if column.required:
        rules["not_null"] = f"{slot} IS NULL"
    if column.max_length:
        rules["too_long"] = f"length({slot}) > {column.max_length}"
    return struct_expr(
        column_name=f"'{column.name}'",
        violation=first_matching_label(**rules),
        parent_table=f"'{column.parent}'" if column.parent else "string(NULL)",
        parent_id=slot if column.parent else "bigint(NULL)",
        claimed=f"string({slot if column.unique else 'NULL'})",
    )


def _find_unique_conflicts(candidates: DataFrame, source: Source) -> DataFrame:
    """Return the candidates whose unique value already exists in the source or in an earlier request."""
    existing_values = [
        source.read(table).select(
            *alias_exprs(
                table_name=f"'{table.name}'",
                column_name=f"'{column.name}'",
                claimed=f"string({column.name})",
            )
        )
        for table in TABLES
        for column in table.columns
        if column.unique
    ]
    by_value = union_all(
        [candidates.select(*_UNIQUE_VALUE_KEY, "request_id"), *existing_values]
    ).groupBy(*_UNIQUE_VALUE_KEY)
    value_stats = by_value.agg(
        *alias_exprs(
            holders="count(*)",
            owner="IF(bool_or(request_id IS NULL), NULL, min(request_id))",
        )
    )
    return salted_join(
        candidates, value_stats.filter("holders > 1"), _UNIQUE_VALUE_KEY, "request_id"
    ).filter("NOT request_id <=> owner")
