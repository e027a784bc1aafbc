"""Helpers for building and writing small input tables from Python rows."""

import json
import re
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from keyferry.catalog import TABLES
from keyferry.functions.expressions import epoch_micros
from keyferry.sources import logs

START = datetime(2025, 3, 3, 8, tzinfo=UTC)

SCHEMAS = {
    **{f"src_{table.name}": table.schema for table in TABLES},
    "change_log": logs.CHANGE_LOG_SCHEMA,
    "target_docs": logs.DOCUMENTS_SCHEMA,
    "chunk_log": logs.CHUNK_LOG_SCHEMA,
    "checkpoint_files": logs.CHECKPOINT_FILES_SCHEMA,
    "offset_commits": logs.OFFSET_COMMITS_SCHEMA,
    "consumer_readings": logs.CONSUMER_READINGS_SCHEMA,
    "write_requests": logs.WRITE_REQUESTS_SCHEMA,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
}


def timestamp_at(seconds):
    """Return the timestamp ``seconds`` after the capture start time."""
    return START + timedelta(seconds=seconds)


def arrow_table(schema, rows):
    fields = re.findall(r"(\w+) (\w+(?:\(\d+,\d+\))?)", schema)
    return pa.table(
        {
            name: pa.array([r[i] for r in rows], _ARROW_TYPES[dtype])
            for i, (name, dtype) in enumerate(fields)
        }
    )


def frame(spark, schema, rows):
    return spark.createDataFrame(arrow_table(schema, rows))


def write_inputs(folder, **tables):
    """Write lists of tuples as Parquet input tables. Omitted tables are written empty; pass None to skip a table."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        if (rows := tables.get(name, [])) is not None:
            pq.write_table(arrow_table(schema, rows), f"{folder}/{name}.parquet")
    return str(folder)


def publish(folder, messages):
    """Append a file of messages to an input folder's change log, simulating a broker sink."""
    log_dir = Path(folder, "change_log.parquet")
    log_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(logs.CHANGE_LOG_SCHEMA, messages), log_dir / "_next")
    (log_dir / "_next").rename(log_dir / f"{len(list(log_dir.iterdir())):04d}.parquet")


def make_upsert(offset, row_id, seconds, status="NEW", partition=0):
    """Build a CDC message that sets an order's status, with a source timestamp ``seconds`` after capture start."""
    after_image = {
        "id": row_id,
        "customer_id": 1,
        "status": status,
        "updated_at": epoch_micros(timestamp_at(seconds)),
    }
    return _make_delivery(partition, offset, row_id, {"op": "u", "after": after_image})


def delete(offset, row_id, partition=0):
    """Build a CDC message that deletes an order."""
    return _make_delivery(
        partition, offset, row_id, {"op": "d", "before": {"id": row_id}}
    )


def order(row_id, seconds=0, status="COPIED"):
    """Build a row for the source orders table."""
    return (row_id, 1, status, None, None, timestamp_at(seconds))


def _make_delivery(partition, offset, row_id, envelope):
    return (
        "postgres.public.orders",
        partition,
        offset,
        json.dumps({"id": row_id}),
        json.dumps(envelope),
        START,
    )
