"""Apply insert, upsert, update and delete requests to tables in bulk.

Requests are deduplicated and take effect in ``request_id`` order. Each operator aggregates the requests to
one row per key before joining them to a table, so hot keys do not skew the join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyferry.catalog import (
    KEY_ID_FIRST,
    DATA_SLOTS,
    KEY,
    SLOT_BY_COLUMN,
    TABLES,
    Table,
    get_tables_with_column,
)
from keyferry.functions.expressions import (
    case_when,
    first_matching_label,
    alias_exprs,
    struct_expr,
)
from keyferry.functions.json_fields import with_parsed_json
from keyferry.operators.fields import get_latest_fields, patched_value_exprs
from keyferry.operators.layout import (
    in_mask,
    in_tables,
    aggregate_per_table,
    with_parsed_values,
)
from keyferry.operators.ordered import with_block_windows, sum_before
from keyferry.operators.skew import salted_join

_HAS_UPDATED_AT = in_tables(get_tables_with_column("updated_at"))


def filter_requests(
    requests: DataFrame, verb: str, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Return the deduplicated requests on ``tables`` that match ``verb`` exactly, with ``row_id`` renamed to ``id``."""
    matching_requests = requests.filter(f"verb = '{verb}' AND {in_tables(tables)}")
    payload_columns = [] if verb == "delete" else ["payload", "requested_at"]
    return matching_requests.selectExpr(
        "request_id", "table_name", "row_id AS id", *payload_columns
    ).distinct()


def with_payload(requests: DataFrame) -> DataFrame:
    """Parse the payload into ``fields`` (null unless it is a JSON object) and add its values via ``with_parsed_values``."""
    return with_parsed_values(
        with_parsed_json(requests, "payload", "fields"), "fields", DATA_SLOTS
    )


def build_insert_rows(inserts: DataFrame, keys: DataFrame) -> DataFrame:
    """Build a row for each insert, assigning consecutive ids above the table's maximum and filling in defaults."""
    numbered_inserts = with_block_windows(
        inserts.drop("id"), ["table_name"], ["request_id"], ahead=sum_before("1")
    )
    max_ids = aggregate_per_table(keys, highest="coalesce(max(id), 0)")
    return with_payload(
        numbered_inserts.join(F.broadcast(max_ids), "table_name", "left")
    ).selectExpr(
        "request_id",
        "table_name",
        "highest + ahead + 1 AS id",
        *(f"{value_or_default_expr(slot)} AS {slot}" for slot in DATA_SLOTS),
        "requested_at AS created_at",
        f"IF({_HAS_UPDATED_AT}, requested_at, NULL) AS updated_at",
    )


def apply_upserts(
    rows: DataFrame, table: Table, upserts: DataFrame, on_conflict: Sequence[str]
) -> DataFrame:
    """Upsert into one table by id, labeling each row with its ``action``: untouched, updated or inserted.

    A new id gets the full payload; for an existing id, only the ``on_conflict`` columns and updated_at are set.
    """
    data_columns = [column.name for column in table.data_columns]
    insert_exprs = {
        name: (
            value_or_default_expr(SLOT_BY_COLUMN[name])
            if name in data_columns
            else "requested_at"
        )
        for name in table.column_names
    }
    update_exprs = {
        name: expr
        for name, expr in insert_exprs.items()
        if name in {*on_conflict, "updated_at"}
    }
    upserts_by_id = with_payload(upserts.filter("id IS NOT NULL")).groupBy("id")
    upserts_by_id = upserts_by_id.agg(
        *alias_exprs(
            first=f"min_by({struct_expr(**insert_exprs)}, request_id)",
            last=f"max_by({struct_expr(**update_exprs)}, request_id)",
        )
    )

    def build_merge_expr(name: str) -> str:
        return (
            f"IF(last IS NULL, {name}, last.{name})"
            if name in update_exprs
            else f"IF(stored, {name}, first.{name})"
        )

    joined = rows.selectExpr("*", "true AS stored").join(upserts_by_id, "id", "full")
    action_expr = first_matching_label(
        untouched="last IS NULL", updated="stored", inserted="true"
    )
    return joined.select(
        "id",
        *alias_exprs(
            **{name: build_merge_expr(name) for name in table.column_names},
            action=action_expr,
        ),
    )


def apply_patches(rows: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply partial updates to packed rows by id, adding the number of ``patches`` applied to each row."""
    valid_updates = with_payload(updates.filter("id IS NOT NULL")).filter(
        "fields IS NOT NULL"
    )
    latest_fields = get_latest_fields(
        valid_updates,
        "request_id",
        DATA_SLOTS,
        applied="count(*)",
        touched_at="max_by(requested_at, request_id)",
    )
    return rows.join(latest_fields, KEY_ID_FIRST, "left").selectExpr(
        *KEY,
        *patched_value_exprs(DATA_SLOTS),
        "created_at",
        f"IF({_HAS_UPDATED_AT}, coalesce(touched_at, updated_at), NULL) AS updated_at",
        "coalesce(applied, 0) AS patches",
    )


def compute_delete_outcomes(keys: DataFrame, deletes: DataFrame) -> DataFrame:
    """Label each delete request with its ``outcome``: deleted, already_deleted or not_found."""
    first_deletes = (
        deletes.groupBy(*KEY_ID_FIRST)
        .agg(*alias_exprs(first="min(request_id)"))
        .join(keys, KEY_ID_FIRST)
    )
    joined = salted_join(deletes, first_deletes, KEY_ID_FIRST, "request_id", "left")
    outcome_expr = first_matching_label(
        not_found="first IS NULL", deleted="first = request_id", already_deleted="true"
    )
    return joined.select(
        "request_id", "table_name", *alias_exprs(row_id="id", outcome=outcome_expr)
    )


def value_or_default_expr(slot: str) -> str:
    """Return SQL that uses the column default only if the field is absent; null or invalid values stay null."""
    defaults = {
        t.name: c.default
        for t in TABLES
        for c in t.columns
        if c.default and SLOT_BY_COLUMN[c.name] == slot
    }
    return (
        f"IF({in_mask('absent', slot)}, {case_when('table_name', defaults)}, {slot})"
        if defaults
        else slot
    )
