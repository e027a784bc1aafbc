"""Detect schema drift by profiling JSON field presence and value types against the declared schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyferry.catalog import COLUMN_TYPES, TABLES
from keyferry.functions.expressions import (
    case_when,
    alias_exprs,
    one_of,
    pass_if,
    quote_literals,
)
from keyferry.functions.json_fields import (
    blank_strings,
    json_type,
    parse_as,
    with_parsed_json,
)
from keyferry.operators.decode import IS_SUBSCRIBED_TOPIC, decode
from keyferry.operators.documents import STORED_TIME_FIELD
from keyferry.operators.layout import in_tables
from keyferry.storage.scratch import computed_once

_FIELD_KEY = ["table_name", "field_name"]


def detect_image_drift(log: DataFrame) -> DataFrame:
    """Profile upsert after images per table and field: presence, nulls, type mismatches, and first and last seen."""
    messages = log.filter(IS_SUBSCRIBED_TOPIC).drop("msg_key").distinct()
    upserts = decode(messages, whole_image=True).filter(
        "id IS NOT NULL AND NOT deleted"
    )
    profile = _profile_fields(
        upserts.selectExpr("table_name", "image AS fields", "msg_ts"),
        {"id": "bigint"},
        nulls="count_if(raw IS NULL)",
        first_seen="min(msg_ts)",
        last_seen="max(msg_ts)",
    )
    return profile.select(
        *_FIELD_KEY,
        "expected",
        "present",
        "absent",
        "nulls",
        "unfit",
        "first_seen",
        "last_seen",
    )


def detect_document_drift(documents: DataFrame) -> DataFrame:
    """Profile documents per table and field: JSON type counts, type mismatches and validation status."""
    parsed = with_parsed_json(documents, "doc", "fields")
    parsed = with_parsed_json(
        parsed, blank_strings("doc"), "shapes", keep_spelling=False
    )
    type_expr = json_type("shapes[field_name]")
    json_types = {
        "nulls": "null",
        "strings": "string",
        "numbers": "number",
        "other_types": "other",
    }
    type_counts = {
        name: f"count_if({type_expr} = '{value}')" for name, value in json_types.items()
    }
    profile = _profile_fields(parsed, {STORED_TIME_FIELD: "timestamp"}, **type_counts)
    status = f"IF(expected, {pass_if('absent + unfit = 0')}, 'EXTRA') AS status"
    return profile.selectExpr(
        *_FIELD_KEY, "expected", "absent", *json_types, "unfit", status
    )


def _profile_fields(
    df: DataFrame, common_fields: Mapping[str, str], **aggregates: str
) -> DataFrame:
    """Compute ``aggregates`` per table for each field that is declared or observed in the ``fields`` map.

    A table's declared fields are its columns plus ``common_fields``. Adds expected, present, absent and unfit.
    """
    declared_fields = case_when(
        "table_name",
        {
            t.name: f"array({quote_literals([*t.column_names, *common_fields])})"
            for t in TABLES
        },
    )
    field_types = COLUMN_TYPES | dict(common_fields)
    mismatch_cases = " ".join(
        f"WHEN {one_of('field_name', (name for name in field_types if field_types[name] == data_type))}"
        f" THEN {parse_as('raw', data_type)} IS NULL"
        for data_type in dict.fromkeys(field_types.values())
    )
    # Append a null field name as a sentinel, so the same pass also counts the records.
    field_names = (
        "array_append(coalesce(array_distinct(map_keys(fields)), array()), NULL)"
    )
    exploded = df.selectExpr("*", f"explode({field_names}) AS field_name").selectExpr(
        "*", "fields[field_name] AS raw"
    )
    metrics = alias_exprs(
        present="count(*)",
        misfits=f"count_if(raw IS NOT NULL AND CASE {mismatch_cases} END)",
        **aggregates,
    )
    observed = computed_once(exploded.groupBy(*_FIELD_KEY).agg(*metrics))

    record_counts = observed.filter(f"field_name IS NULL AND {in_tables()}").selectExpr(
        "table_name", "present AS objects"
    )
    expected = record_counts.selectExpr(
        "table_name", f"explode({declared_fields}) AS field_name", "true AS expected"
    )
    profile = (
        observed.filter("field_name IS NOT NULL")
        .join(expected, _FIELD_KEY, "full")
        .fillna(0)
        .fillna(False)
    )
    return profile.join(F.broadcast(record_counts), "table_name").selectExpr(
        "*", "objects - present AS absent", "IF(expected, misfits, 0) AS unfit"
    )
