"""Decode raw broker deliveries into typed change events.

A *message* is identified by topic, partition and offset; additional rows with the same values are redeliveries.
A *change* is a message on a subscribed topic that is an upsert (op ``c``, ``u`` or ``r`` with an integer
``after.id``) or a delete (op ``d`` with an integer ``before.id``). A message without a value is a
*tombstone*. Every other message is a *dead letter*.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from keyferry.catalog import TIMESTAMP_COLUMNS, KEY, SLOTS, TABLES, TOPICS
from keyferry.functions.expressions import (
    case_when,
    first_matching_label,
    alias_exprs,
    one_of,
    quote_literals,
)
from keyferry.functions.json_fields import (
    FIELD_MAP,
    from_epoch_millis,
    parse_as,
    with_parsed_json,
)
from keyferry.operators.layout import named_value_exprs, with_parsed_values

PARTITION_COLUMNS = ["topic", "partition_no"]
MESSAGE_ID_COLUMNS = [*PARTITION_COLUMNS, "offset_no"]
MESSAGE_COLUMNS = ["msg_key", "msg_value", "msg_ts"]
LOG_ORDER = ["offset_no", "partition_no"]
TIMING_COLUMNS = ["commit_ms", "source_ts", "time_origin"]

IS_SUBSCRIBED_TOPIC = one_of("topic", TOPICS)
TABLE_NAME_FROM_TOPIC = "substring_index(topic, '.', -1)"
OPS = {"inserts": "c", "updates": "u", "reads": "r", "deletes": "d"}

_DECLARED_FIELDS = case_when(
    "table_name",
    {
        table.name: f"array({quote_literals(['id', *table.column_names])})"
        for table in TABLES
    },
)
# Fields not declared in the table's schema, each as a separate JSON object. Requires the full after image.
# Only the few messages with undeclared fields are parsed a second time.
EXTRA_FIELDS = (
    f"IF(size(array_except(map_keys(image), {_DECLARED_FIELDS})) > 0, transform("
    "filter(map_entries(from_json(msg_value, 'after map<string,variant>').after),"
    f" field -> NOT array_contains({_DECLARED_FIELDS}, field.key)), field -> to_json(map(field.key, field.value))), NULL)"
)

_ID_SCHEMA = "struct<id:string>"
_ID_AND_TIMESTAMPS_SCHEMA = "struct<id:string,created_at:string,updated_at:string>"


def classify_messages(log: DataFrame) -> DataFrame:
    """Classify each delivery with minimal parsing. No rows are dropped, and malformed messages never fail the job.

    Adds ``table_name``, ``op``, ``id`` (null unless an upsert or delete), ``deleted``, ``kind`` (change,
    tombstone or dead_letter) and, for dead letters, the ``reason``.
    """
    return _classify_parsed(
        with_parsed_json(
            log,
            "msg_value",
            "envelope",
            _envelope_schema(_ID_SCHEMA),
            keep_spelling=False,
        )
    )


def decode(
    log: DataFrame, slots: Sequence[str] = (), whole_image: bool = False
) -> DataFrame:
    """Classify as ``classify_messages`` does, add ``TIMING_COLUMNS`` and parse ``slots`` via ``with_parsed_values``.

    Also adds the raw after ``image``, with only the id and timestamps unless ``slots`` or ``whole_image`` is set.
    """
    whole_image = whole_image or bool(slots)
    schema = f"{_envelope_schema(FIELD_MAP if whole_image else _ID_AND_TIMESTAMPS_SCHEMA)},source:struct<ts_ms:string>"
    decoded = _classify_parsed(
        with_parsed_json(
            log, "msg_value", "envelope", schema, keep_spelling=whole_image
        )
    )
    decoded = decoded.selectExpr("*", "IF(deleted, NULL, envelope.after) AS image")
    if slots:
        decoded = with_parsed_values(decoded, "image", slots)
    if set(TIMESTAMP_COLUMNS) <= set(slots):
        row_ts = case_when("table_name", {table.name: table.clock for table in TABLES})
    else:
        row_ts = parse_as(
            case_when("table_name", {t.name: f"image['{t.clock}']" for t in TABLES}),
            "timestamp",
        )
    timestamped = decoded.select(
        "*",
        *alias_exprs(
            commit_ms=parse_as("envelope.source.ts_ms", "bigint"), _row_ts=row_ts
        ),
    )
    commit_ts = from_epoch_millis("commit_ms")
    timing_exprs = alias_exprs(
        source_ts=f"coalesce(_row_ts, {commit_ts}, msg_ts)",
        time_origin=first_matching_label(
            row="_row_ts IS NOT NULL",
            envelope=f"{commit_ts} IS NOT NULL",
            message="true",
        ),
    )
    return timestamped.select("*", *timing_exprs).drop("_row_ts")


def decode_change_deliveries(log: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return every change delivery with its key, log position and ``columns`` from the log or ``decode``."""
    slots = [slot for slot in SLOTS if slot in columns]
    subscribed = log.filter(IS_SUBSCRIBED_TOPIC)
    decoded = (
        decode(subscribed, slots)
        if slots or set(TIMING_COLUMNS) & set(columns)
        else classify_messages(subscribed)
    )
    return decoded.filter("id IS NOT NULL").selectExpr(*KEY, *LOG_ORDER, *columns)


def changes(log: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return the deduplicated output of ``decode_change_deliveries``.

    Deduplication runs after decoding, so only the requested columns are shuffled. It uses partial
    aggregation, so a heavily redelivered message cannot overload a single task.
    """
    return decode_change_deliveries(log, columns).distinct()


def decode_typed_changes(log: DataFrame) -> DataFrame:
    """Return each change with its operation, all value columns, source timestamp and timestamp origin."""
    timing_columns = ["source_ts", "time_origin"]
    decoded = changes(log, ["op", *SLOTS, *timing_columns])
    return decoded.selectExpr(
        "table_name",
        "partition_no",
        "offset_no",
        "op",
        "id",
        *named_value_exprs(),
        *timing_columns,
    )


def route_messages(log: DataFrame) -> DataFrame:
    """Return each message on any topic with its table and the action a subscribed consumer would take."""
    action = first_matching_label(
        tombstone="kind = 'tombstone'",
        ignored="id IS NULL",
        delete="deleted",
        upsert="true",
    )
    routing_exprs = alias_exprs(subscribed=IS_SUBSCRIBED_TOPIC, action=action)
    return (
        classify_messages(log)
        .select(*MESSAGE_ID_COLUMNS, "table_name", *routing_exprs, "id")
        .distinct()
    )


def get_dead_letters(classified: DataFrame) -> DataFrame:
    """Return deduplicated dead letters with their failure reason and original content."""
    return (
        classified.filter("kind = 'dead_letter'")
        .select(*MESSAGE_ID_COLUMNS, "reason", *MESSAGE_COLUMNS)
        .distinct()
    )


def _envelope_schema(after_schema: str) -> str:
    return f"op:string,before:{_ID_SCHEMA},after:{after_schema}"


def _classify_parsed(parsed: DataFrame) -> DataFrame:
    is_known_op = one_of("envelope.op", OPS.values())
    raw_id = f"CASE WHEN envelope.op = 'd' THEN envelope.before.id WHEN {is_known_op} THEN envelope.after['id'] END"
    routed = parsed.select(
        "*",
        *alias_exprs(
            table_name=TABLE_NAME_FROM_TOPIC,
            op="envelope.op",
            deleted="envelope.op = 'd'",
            _raw_id=raw_id,
        ),
    )
    classification_exprs = alias_exprs(
        kind=first_matching_label(
            tombstone="coalesce(msg_value, '') = ''",
            change=f"{IS_SUBSCRIBED_TOPIC} AND id IS NOT NULL",
            dead_letter="true",
        ),
        reason=first_matching_label(
            unknown_topic=f"NOT {IS_SUBSCRIBED_TOPIC}",
            undecodable="envelope IS NULL",
            unknown_op=f"({is_known_op}) IS NOT TRUE",
            missing_image="IF(deleted, envelope.before IS NULL, envelope.after IS NULL)",
            bad_id="id IS NULL",
        ),
    )
    return routed.selectExpr(
        "* EXCEPT (_raw_id)", f"{parse_as('_raw_id', 'bigint')} AS id"
    ).select("*", *classification_exprs)
