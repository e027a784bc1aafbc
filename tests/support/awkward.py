"""Generate random input tables biased toward edge cases. All names, addresses and malformed text are synthetic.

IDs, offsets and timestamps cluster around chunk, block and window boundaries and repeat often, so that ties
and cross-block cases occur far more often than in real data.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from keyferry.catalog import CONSUMER_GROUP, MARKER_ID, TABLE_NAMES, TABLES, TOPICS
from keyferry.functions.expressions import epoch_micros
from tests.support.tables import timestamp_at

_ID_CLUSTERS = (
    -(2**60),
    -262_144,
    -10_000,
    0,
    10_000,
    262_144,
    524_288,
    MARKER_ID,
    2**33,
    2**53,
    2**62,
)
IDS = [centre + delta for centre in _ID_CLUSTERS for delta in range(-3, 4)]
COUNTERS = [
    centre + delta
    for centre in (0, 64, 8192, 16_384, 40_960, 2**40)
    for delta in range(-14, 14)
]
TIMES = [
    timestamp_at(centre + delta)
    for centre in (0, 30, 3600, 5400, 7200, 9000)
    for delta in (-1e-6, 0, 0.12, 5)
]

_TEXT_VALUES = [
    *(
        "PAID",
        "PAID",
        "paid",
        "PAID ",
        "PENDING",
        "",
        "555.10",
        "true",
        "null",
        "[]",
        '{"a":1.50}',
        ":x",
    ),
    *(
        'tab\t"quoted"\\',
        "Zoë 名前 😀",
        "x" * 20,
        "😀" * 20,
        "y" * 21,
        "z" * 201,
        "a@example.com",
        "A@example.com",
    ),
]
_AMOUNTS = [
    "0.00",
    "0.01",
    "0.02",
    "-0.50",
    "100.00",
    "100.01",
    "12345678.90",
    "-99999999.99",
]
_INVALID_VALUES = [
    "n/a",
    "1,50",
    "",
    " 7",
    "+7",
    True,
    [1],
    {"id": 1},
    1.5,
    "12345678901.235",
    2**31,
    "2025-02-30 08:00:00",
]
_INVALID_JSON_OBJECTS = [
    "[]",
    "17",
    "null",
    '"text"',
    "{",
    "not json",
    " ",
    '[{"id":1}]',
    '{"id":1} {"id":2}',
    "{'id':1}",
]


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    source = {
        table: {i: _random_row(rng, table) for i in IDS if rng.random() < 0.8}
        for table in TABLES
    }
    return {
        **{
            f"src_{t.name}": [(i, *row.values()) for i, row in rows.items()]
            for t, rows in source.items()
        },
        "change_log": _generate_change_log(rng, source),
        "target_docs": _generate_documents(rng, source),
        "chunk_log": _generate_chunk_log(rng),
        "checkpoint_files": _generate_checkpoint_files(rng),
        "offset_commits": _generate_offset_commits(rng),
        "consumer_readings": _generate_readings(rng),
        "write_requests": _generate_requests(rng),
    }


def _random_row(rng, table):
    def generate_value(column):
        if not column.required and rng.random() < 0.2:
            return None
        pools = {
            "string": _TEXT_VALUES,
            "timestamp": TIMES,
            "int": [0, 1, -5, 2**31 - 1],
            "bigint": IDS,
        }
        return (
            rng.choice(pools[column.type])
            if column.type in pools
            else Decimal(rng.choice(_AMOUNTS))
        )

    return {column.name: generate_value(column) for column in table.columns}


def _perturb_row(rng, table, row):
    """Return a copy of ``row`` with about 10% of its values resampled, or a random row if it is missing."""
    return {
        name: row[name] if row and rng.random() < 0.9 else replacement
        for name, replacement in _random_row(rng, table).items()
    }


def _encode_value(rng, value):
    if isinstance(value, datetime):
        india_tz = timezone(timedelta(hours=5, minutes=30))
        naive_ts = value.replace(tzinfo=None)
        return rng.choice(
            [
                epoch_micros(value),
                f"{naive_ts.isoformat()}Z",
                str(naive_ts),
                str(value.astimezone(india_tz)),
            ]
        )
    if isinstance(value, Decimal):
        return rng.choice(
            [str(value), float(value), float(value), f"{value}4", f"{value}5"]
        )
    return str(value) if isinstance(value, int) and rng.random() < 0.2 else value


def _encode_fields(rng, row, missing_rate=0.04):
    fields = {
        name: (
            rng.choice(_INVALID_VALUES)
            if rng.random() < 0.03
            else _encode_value(rng, value)
        )
        for name, value in row.items()
        if rng.random() > missing_rate
    }
    if rng.random() < 0.1:
        fields.setdefault(
            rng.choice(["note", "Status", "price", "a b", ""]),
            rng.choice([None, *_INVALID_VALUES]),
        )
    return fields


def _serialize_json(rng, content, damaged=0.03):
    text = json.dumps(
        content, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, None, 1])
    )
    return (
        rng.choice([*_INVALID_JSON_OBJECTS, text[:-1], text + "}"])
        if rng.random() < damaged
        else text
    )


def _with_duplicates(rng, rows):
    duplicated_rows = [row for row in rows for _ in range(rng.choice([1, 1, 1, 2, 3]))]
    rng.shuffle(duplicated_rows)
    return duplicated_rows


def _random_skewed_id(rng):
    return rng.choice([MARKER_ID, rng.choice(IDS[20:28]), rng.choice(IDS)])


def _generate_change_log(rng, source):
    def make_message(table):
        row_id = _random_skewed_id(rng)
        op = rng.choice(
            ["c", "r", "d", "d", *"uuuuuuuu", rng.choice(["U", "t", None, 1])]
        )
        row_image = _encode_fields(
            rng,
            {"id": row_id, **_perturb_row(rng, table, source[table].get(row_id))},
            rng.choice([0, 0.3]),
        )
        if rng.random() < 0.8:
            row_image[table.clock] = _encode_value(rng, rng.choice(TIMES))
        source_metadata = {
            "ts_ms": _encode_value(rng, epoch_micros(rng.choice(TIMES)) // 1000)
        }
        envelope = {
            "before" if op == "d" else "after": (
                row_image
                if rng.random() < 0.95
                else rng.choice([None, *_INVALID_VALUES])
            ),
            "after" if op == "d" else "before": rng.choice(
                [None, None, {"id": 5, table.clock: 5}, "odd"]
            ),
            "source": rng.choice(
                [source_metadata] * 6 + [None, {}, 5, {"ts_ms": "soon"}]
            ),
            "op": op,
        }
        key = rng.choice(
            [json.dumps({"id": row_id})] * 20 + [None, '{"id":"4"}', '{"id":null}', "7"]
        )
        return (
            key,
            (
                _serialize_json(rng, envelope)
                if rng.random() < 0.96
                else rng.choice([None, ""])
            ),
            rng.choice(TIMES),
        )

    topics = [
        *zip(TOPICS, TABLES),
        ("staging.public.orders", TABLES[2]),
        ("orders", TABLES[2]),
    ]
    messages = [
        (topic, partition, offset, *make_message(table))
        for topic, table in topics
        for partition, sample_rate in enumerate([0.85, 0.5, 0.02])
        for offset in COUNTERS
        if rng.random() < sample_rate
    ]
    return _with_duplicates(rng, messages)


def _generate_documents(rng, source):
    def make_document(table, row):
        source_ts = rng.choice([rng.choice(TIMES), row and row[table.clock]])
        return _serialize_json(
            rng,
            _encode_fields(
                rng, _perturb_row(rng, table, row) | {"_source_ts": source_ts}
            ),
        )

    target_docs = [
        (t.name, i, make_document(t, source[t].get(i)))
        for t in TABLES
        for i in IDS
        if rng.random() < 0.6
    ]
    return [*target_docs, ("coupons", 1, "{}"), ("Orders", 2, "{}")]


def _generate_chunk_log(rng):
    def make_attempt():
        status = rng.choice(["done", "done", "failed", "running", "DONE"])
        timestamps = rng.choice(TIMES), rng.choice([None, *TIMES])
        chunk_key = rng.choice([*TABLE_NAMES, "coupons"]), rng.choice(IDS) // 10_000
        return *chunk_key, status, rng.choice([None, 3]), *timestamps

    return _with_duplicates(rng, [make_attempt() for _ in range(150)])


def _generate_checkpoint_files(rng):
    def make_content():
        status = rng.choice(["complete", "in_progress", "in_progress", "COMPLETE"])
        record = {
            "last_processed_id": rng.choice(IDS),
            "records_processed": 7,
            "timestamp": rng.choice(TIMES),
        }
        return rng.choice(
            [
                _serialize_json(
                    rng, _encode_fields(rng, record | {"status": status}, 0.2), 0.15
                )
            ]
            * 8
            + [None, ""]
        )

    file_names = [*(f"{name}.json" for name in TABLE_NAMES), "orders.json.tmp"]
    return [
        (run_no, name, make_content())
        for run_no in range(-1, 8)
        for name in file_names
        if rng.random() < 0.85
    ]


def _generate_offset_commits(rng):
    groups = [CONSUMER_GROUP, CONSUMER_GROUP, "audit"]
    topics = [*TOPICS, "orders", "heartbeat"]
    pools = (groups, topics, range(4), COUNTERS, TIMES)
    return _with_duplicates(rng, [tuple(map(rng.choice, pools)) for _ in range(200)])


def _generate_readings(rng):
    readings = []
    for run_no in range(40):
        seconds = event_count = 0
        for _ in range(rng.choice([1, 3, 30])):
            seconds += rng.choice([0.000001, 4.999999, 5, 5, 5, 700])
            event_count += rng.choice([0, 0, 0, 7, -1])
            lag = rng.choice([0, 0, 0, 0, None, rng.randrange(1, 10**6), 5])
            readings.append(
                (
                    run_no,
                    timestamp_at(seconds),
                    event_count,
                    event_count // 2,
                    event_count // 7,
                    lag,
                )
            )
    return _with_duplicates(rng, readings)


def _generate_requests(rng):
    def make_request(request_id):
        table = rng.choice([*TABLES, TABLES[2]])
        operation = rng.choice(
            ["insert", "upsert", "update", "delete"] * 5 + ["UPDATE"]
        )
        payload = _serialize_json(
            rng,
            _encode_fields(
                rng, {"id": 3, **_random_row(rng, table)}, rng.choice([0, 0.5])
            ),
            damaged=0.08,
        )
        row_id, payload = (
            value if rng.random() < 0.95 else None
            for value in (_random_skewed_id(rng), payload)
        )
        return (
            request_id,
            rng.choice([table.name] * 30 + ["coupons"]),
            operation,
            row_id,
            payload,
            rng.choice(TIMES),
        )

    request_ids = {
        base_id + shift for base_id in COUNTERS for shift in range(0, 600_000, 100_000)
    }
    return _with_duplicates(
        rng, [make_request(request_id) for request_id in sorted(request_ids)]
    )
