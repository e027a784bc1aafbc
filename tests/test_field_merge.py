"""Tests for the field-level merge consumer."""

import json
import random
from keyferry.functions.expressions import epoch_micros
from keyferry.queries import streams
from tests.support.results import rows
from tests.support.tables import (
    START,
    timestamp_at,
    delete,
    order,
    publish,
    write_inputs,
)


def make_field_update(offset, row_id, seconds, **fields):
    envelope = {
        "op": "u",
        "after": {
            "id": row_id,
            "updated_at": epoch_micros(timestamp_at(seconds)),
            **fields,
        },
    }
    return ("postgres.public.orders", 0, offset, None, json.dumps(envelope), START)


def test_extra_fields_keep_their_types_until_row_is_deleted(spark, tmp_path):
    extra_fields = {
        "text": "1.50",
        "number": 1.5,
        "big": 2**70,
        "flag": True,
        'a "b"': {"c": [1, None, "true"]},
        "none": None,
    }
    log = [
        *(
            make_field_update(0, 1, 6, **extra_fields),
            make_field_update(1, 1, 7, flag=False, status="PAID"),
            make_field_update(2, 1, 1, stale=1),
        ),
        *(
            make_field_update(3, 2, 6, gone=1),
            delete(4, 2),
            make_field_update(5, 2, 0, Status="kept"),
        ),
    ]
    folder = write_inputs(
        tmp_path, src_orders=[order(1, 5), order(2, 5), order(3, 5)], change_log=log
    )
    merged_rows = rows(
        streams.stream_field_merge(spark, folder),
        "id",
        "customer_id",
        "status",
        "extra_count",
        "extras",
    )
    assert [(*row[:-1], json.loads(row[-1])) for row in merged_rows] == [
        (1, 1, "PAID", 6, extra_fields | {"flag": False}),
        (2, None, None, 1, {"Status": "kept"}),
        (3, 1, "COPIED", 0, {}),
    ]


def test_merge_skips_updates_older_than_snapshot_with_duplicate_ids_and_null_timestamps(
    spark, tmp_path
):
    def make_null_ts_update(offset, row_id):
        return (
            *make_field_update(
                offset, row_id, 0, updated_at=None, status="timeless", note=1
            )[:-1],
            None,
        )

    log = [
        *(
            make_field_update(0, 1, 3, customer_id=7, stale=1),
            *2 * [make_field_update(1, 1, 5, status=None, tied=1)],
        ),
        *(
            make_field_update(2, 2, 6, status="between"),
            make_null_ts_update(3, 3),
            make_null_ts_update(4, 4),
            make_field_update(5, None, 9),
        ),
        *(delete(6, 5), make_field_update(7, 5, 1, status="anew")),
    ]
    orders = [
        order(1, 5),
        order(2, 5),
        order(2, 7),
        order(3, 5),
        order(5, 5),
        order(None, 5),
    ]
    merged_df = streams.stream_field_merge(
        spark, write_inputs(tmp_path, src_orders=orders, change_log=log)
    )
    assert rows(merged_df, "id", "customer_id", "status", "source_ts", "extras") == [
        (1, 1, None, timestamp_at(5), '{"tied":1}'),
        (2, 1, "COPIED", timestamp_at(5), "{}"),
        (2, 1, "COPIED", timestamp_at(7), "{}"),
        (3, 1, "COPIED", timestamp_at(5), "{}"),
        (4, None, "timeless", None, '{"note":1}'),
        (5, None, "anew", timestamp_at(1), "{}"),
    ]


def test_empty_tables_produce_empty_target(spark, empty_folder):
    assert streams.stream_field_merge(spark, empty_folder).isEmpty()
