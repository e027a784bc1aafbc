"""Convert between typed rows and the JSON documents of a document store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from keyferry.catalog import KEY, SLOT_BY_COLUMN, SLOT_TYPES, SLOTS, Column, Table
from keyferry.functions.expressions import json_object
from keyferry.functions.json_fields import parse_as, with_parsed_json
from keyferry.operators.layout import FIELD_ERROR_MASKS, with_parsed_values

ID_FIELD = "_id"
STORED_TIME_FIELD = "_source_ts"


def parse_documents(documents: DataFrame, slots: Sequence[str] = SLOTS) -> DataFrame:
    """Parse documents into packed rows with the key, ``slots``, stored ``source_ts``, ``absent`` and ``unfit``."""
    has_string_or_decimal = any(
        SLOT_TYPES[slot].startswith(("string", "decimal")) for slot in slots
    )
    parsed = with_parsed_json(
        documents, "doc", "fields", keep_spelling=has_string_or_decimal
    )
    timestamped = parsed.selectExpr(
        *KEY, "fields", f"fields['{STORED_TIME_FIELD}'] AS _stamp"
    )
    return with_parsed_values(timestamped, "fields", slots).selectExpr(
        *KEY,
        *slots,
        f"{parse_as('_stamp', 'timestamp')} AS source_ts",
        *FIELD_ERROR_MASKS,
    )


def document_json_expr(table: Table) -> str:
    """Build SQL to serialize a packed ``table`` row as a JSON line: decimals as doubles, timestamps as ISO 8601 UTC."""
    fields = {
        ID_FIELD: "id",
        **{column.name: _document_value_expr(column) for column in table.columns},
        STORED_TIME_FIELD: _iso_timestamp_expr("source_ts"),
    }
    return json_object(**fields)


def _document_value_expr(column: Column) -> str:
    slot = SLOT_BY_COLUMN[column.name]
    if column.type == "timestamp":
        return _iso_timestamp_expr(slot)
    return f"double({slot})" if column.type.startswith("decimal") else slot


def _iso_timestamp_expr(ts_expr: str) -> str:
    """Format a timestamp as ``2025-03-03T08:00:00.120000+00:00`` in any session time zone, omitting a zero fraction."""
    micros = f"pmod(unix_micros({ts_expr}), 1000000)"
    utc_datetime = f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL '0.000001' SECOND * (unix_micros({ts_expr}) - {micros})"
    fraction = f"IF({micros} = 0, '', concat('.', lpad({micros}, 6, '0')))"
    return f"concat(replace(string({utc_datetime}), ' ', 'T'), {fraction}, '+00:00')"
