"""Tests that key state is recovered from the state store after crashes and stored changes are read only when needed."""

import time

import pytest

from keyferry.sources.feeds import FileFeed
from keyferry.storage.store import Store
from keyferry.streaming.key_state import STATE_GUARDS, track_key_states
from tests.support.faults import crash_after
from tests.support.results import rows
from tests.support.tables import delete, publish, make_upsert


def test_reads_stored_changes_only_for_key_reinserted_with_older_timestamp(
    spark, tmp_path, monkeypatch
):
    for batch in (
        [make_upsert(0, 1, 9), make_upsert(1, 2, 9)],
        [make_upsert(2, 1, 5), delete(3, 2)],
        [make_upsert(4, 1, 6)],
    ):
        publish(tmp_path, batch)
        time.sleep(0.02)
    feed = FileFeed(spark, f"{tmp_path}/change_log.parquet", batch_bytes=1)
    store = Store(spark, f"{tmp_path}/store")
    datasets_read, original_read = [], store.read
    monkeypatch.setattr(
        store,
        "read",
        lambda dataset: datasets_read.append(dataset) or original_read(dataset),
    )

    def collect_key_states():
        return rows(
            track_key_states(feed, store),
            "id",
            "live",
            "winner_offset",
            "last_delete_offset",
            "last_offset",
        )

    with crash_after(commits=1):
        collect_key_states()
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(store, "consolidate", lambda dataset: 1 / 0)
        collect_key_states()
    assert collect_key_states() == [(1, True, 0, None, 4), (2, False, None, 3, 3)]
    assert STATE_GUARDS not in datasets_read

    for batch in ([make_upsert(5, 2, 4)], [make_upsert(6, 2, 3)]):
        publish(tmp_path, batch)
        time.sleep(0.02)
    assert collect_key_states() == [(1, True, 0, None, 4), (2, True, 5, 3, 6)]
