"""Derive a change data capture (CDC) log from a mixed sequence of write requests.

Whether a request's row exists depends only on the last insert, upsert or delete before it, and a column's value
only on the last effective request that set it. Two window passes over each row's requests therefore replace
sequential replay, and a hot key is spread across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyferry.catalog import (
    KEY_ID_FIRST,
    DATA_SLOTS,
    KEY,
    ORDERS,
    SLOT_BY_COLUMN,
    SLOTS,
    TABLES,
    Column,
    Table,
    get_tables_with_column,
)
from keyferry.functions.expressions import (
    case_when,
    first_matching_label,
    floor_div,
    json_object,
    alias_exprs,
    struct_expr,
)
from keyferry.operators.decode import PARTITION_COLUMNS
from keyferry.operators.layout import in_mask, in_tables, union_all
from keyferry.operators.ordered import (
    first_per_group,
    with_block_windows,
    max_before,
    sum_before,
)
from keyferry.operators.writes import (
    build_insert_rows,
    value_or_default_expr,
    filter_requests,
    with_payload,
)
from keyferry.storage.scratch import computed_once

PARTITIONS_PER_TOPIC = 5

# An existing row sorts before all requests for its key.
_STEP_ORDER = ["is_request", "request_id"]


def compute_changes(snapshot: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the packed after image, ``op``, ``change_no`` and ``ts_ms`` of each request that changes ``snapshot``.

    Inserts get serial ids and are no-ops if the id is in use. Only orders can be upserted; on conflict, the upsert
    updates the status. ``change_no`` numbers a row's changes within this sequence.
    """
    steps = _requests_to_steps(snapshot, requests)
    existing_rows = snapshot.join(steps.select(*KEY).distinct(), KEY_ID_FIRST, "semi")
    existing_rows = existing_rows.selectExpr(
        *KEY, *SLOTS, "'stored' AS verb", "0L AS request_id"
    )
    steps = union_all([steps, existing_rows]).selectExpr(
        "*", "verb != 'stored' AS is_request"
    )

    row_state = struct_expr(*_STEP_ORDER, present="verb != 'delete'")
    with_prior_state = with_block_windows(
        steps,
        KEY_ID_FIRST,
        _STEP_ORDER,
        before=max_before(f"IF(verb = 'update', NULL, {row_state})"),
    )
    op = first_matching_label(
        c="before.present IS NOT TRUE AND verb IN ('stored', 'insert', 'upsert')",
        u="before.present AND verb IN ('update', 'upsert')",
        d="before.present AND verb = 'delete'",
    )
    effective_steps = with_prior_state.selectExpr(
        "* EXCEPT (before)", f"{op} AS op"
    ).filter("op IS NOT NULL")

    last_values = {
        f"last_{slot}": max_before(
            f"IF({_sets_slot(slot)}, {struct_expr(*_STEP_ORDER, value=slot)}, NULL)"
        )
        for slot in SLOTS
    }
    forward_filled = with_block_windows(
        effective_steps,
        KEY_ID_FIRST,
        _STEP_ORDER,
        earlier=sum_before("int(is_request)"),
        **last_values,
    )
    return forward_filled.filter("is_request").select(
        *KEY,
        *alias_exprs(
            **{
                slot: f"IF({_sets_slot(slot)}, {slot}, last_{slot}.value)"
                for slot in SLOTS
            }
        ),
        "request_id",
        "op",
        *alias_exprs(
            change_no="earlier + 1", ts_ms=floor_div("unix_micros(requested_at)", 1000)
        ),
    )


def apply_row_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the output of ``compute_changes`` to the packed rows in ``snapshot``."""
    latest_changes = first_per_group(changes, KEY_ID_FIRST, ["request_id DESC"])
    return union_all(
        [
            snapshot.join(latest_changes, KEY_ID_FIRST, "anti"),
            latest_changes.filter("op != 'd'"),
        ]
    ).select(*KEY, *SLOTS)


def to_cdc_messages(changes: DataFrame, log: DataFrame) -> DataFrame:
    """Convert the output of ``compute_changes`` to CDC messages whose offsets continue from ``log``.

    All changes to a row go to the same partition, in order.
    """
    topic = case_when(
        "table_name", {table.name: f"'{table.topic}'" for table in TABLES}
    )
    routed = changes.select(
        "*",
        *alias_exprs(
            topic=topic, partition_no=f"pmod(xxhash64(id), {PARTITIONS_PER_TOPIC})"
        ),
    )
    next_offsets = log.groupBy(*PARTITION_COLUMNS).agg(
        *alias_exprs(next_offset="max(offset_no) + 1")
    )
    numbered = with_block_windows(
        routed, PARTITION_COLUMNS, ["request_id"], ahead=sum_before("1")
    )
    return numbered.join(F.broadcast(next_offsets), PARTITION_COLUMNS, "left").select(
        *PARTITION_COLUMNS,
        *alias_exprs(
            offset_no="coalesce(next_offset, 0) + ahead",
            msg_key=json_object(id="id"),
            msg_value=case_when(
                "table_name", {table.name: _build_envelope(table) for table in TABLES}
            ),
            msg_ts="timestamp_millis(ts_ms)",
        ),
    )


def _requests_to_steps(snapshot: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request that has a row id, with the values it would set."""
    updated_at_expr = f"IF({in_tables(get_tables_with_column('updated_at'))}, requested_at, NULL) AS updated_at"
    inserts = build_insert_rows(
        filter_requests(requests, "insert"), snapshot.select(*KEY)
    )
    upserts = with_payload(filter_requests(requests, "upsert", [ORDERS]))
    updates = with_payload(filter_requests(requests, "update")).filter(
        "fields IS NOT NULL"
    )
    deletes = requests.filter(f"verb = 'delete' AND {in_tables()}").withColumnRenamed(
        "row_id", "id"
    )
    common_columns = [*KEY, "request_id", "requested_at"]
    defaults = [f"{value_or_default_expr(slot)} AS {slot}" for slot in DATA_SLOTS]
    steps = [
        inserts.selectExpr("*", "created_at AS requested_at", "'insert' AS verb"),
        upserts.selectExpr(
            *common_columns,
            *defaults,
            "requested_at AS created_at",
            updated_at_expr,
            "'upsert' AS verb",
        ),
        updates.selectExpr(
            *common_columns, *DATA_SLOTS, "absent", updated_at_expr, "'update' AS verb"
        ),
        deletes.select(*common_columns, "verb").distinct(),
    ]
    return computed_once(union_all(steps).filter("id IS NOT NULL"))


def _sets_slot(slot: str) -> str:
    """Return a SQL predicate for whether an effective step sets ``slot``. Creates and deletes set every slot."""
    if slot == "updated_at":
        return "true"
    set_by_update = f"NOT {in_mask('absent', slot)}" if slot in DATA_SLOTS else "false"
    return f"(op != 'u' OR IF(verb = 'update', {set_by_update}, {slot == SLOT_BY_COLUMN['status']}))"


def _build_envelope(table: Table) -> str:
    return json_object(
        before=f"IF(op = 'd', {struct_expr('id')}, NULL)",
        after=f"IF(op = 'd', NULL, {struct_expr('id', **{column.name: _serialise_column(column) for column in table.columns})})",
        source=struct_expr("ts_ms", table="table_name"),
        op="op",
        ts_ms="ts_ms",
    )


def _serialise_column(column: Column) -> str:
    """Serialise timestamps as epoch microseconds and decimals as strings to preserve precision."""
    slot = SLOT_BY_COLUMN[column.name]
    if column.type == "timestamp":
        return f"unix_micros({slot})"
    return f"string({slot})" if column.type.startswith("decimal") else slot
