"""Tests that set-based replay matches applying changes sequentially."""

import random

import pytest

from keyferry.operators.history import with_outcomes
from keyferry.operators.replay import contenders, resolve
from tests.support.models import random_history, replay_sequentially
from tests.support.results import rows
from tests.support.tables import timestamp_at, frame

SCHEMA = "table_name string, id bigint, offset_no bigint, partition_no bigint, deleted boolean, source_ts timestamp"


def collect_latest_versions(changes):
    live_df = resolve(changes).filter("NOT deleted")
    return {
        row_id: (source_ts, offset)
        for row_id, source_ts, offset in rows(live_df, "id", "source_ts", "offset_no")
    }


@pytest.mark.parametrize("seed", range(3))
def test_outcomes_match_sequential_replay_with_existing_rows(spark, seed):
    history = random_history(seed)
    stored_versions = {
        row_id: (timestamp_at(row_id % 6), None) for row_id in range(0, 300, 5)
    }
    base_rows = [
        ("orders", row_id, source_ts)
        for row_id, (source_ts, _) in stored_versions.items()
    ]
    outcomes_df = with_outcomes(
        frame(spark, SCHEMA, history),
        frame(spark, "table_name string, id bigint, source_ts timestamp", base_rows),
    )
    assert rows(
        outcomes_df, "offset_no", "partition_no", "stored_ts", "outcome"
    ) == replay_sequentially(history, stored_versions)


@pytest.mark.parametrize("seed", range(3))
def test_candidates_from_arbitrary_batches_match_full_replay(spark, seed):
    history = random_history(seed)
    stored_versions = {}
    replay_sequentially(history, stored_versions)
    assert collect_latest_versions(frame(spark, SCHEMA, history)) == stored_versions

    deliveries = random.Random(seed).sample(
        history + history[::7], len(history + history[::7])
    )
    first_df, second_df, third_df = (
        contenders(frame(spark, SCHEMA, deliveries[n::3])) for n in range(3)
    )
    candidates_df = contenders(first_df.union(second_df)).union(third_df)
    assert collect_latest_versions(candidates_df) == stored_versions
    assert candidates_df.filter("id = 0").count() < 40


def test_late_delete_promotes_previously_stale_upsert(spark):
    newer = ("orders", 1, 1, 0, False, timestamp_at(9))
    older = ("orders", 1, 3, 0, False, timestamp_at(5))
    candidates_df = contenders(frame(spark, SCHEMA, [newer, older]))
    assert collect_latest_versions(candidates_df) == {1: (timestamp_at(9), 1)}
    assert collect_latest_versions(
        candidates_df.union(
            frame(spark, SCHEMA, [("orders", 1, 2, 0, True, timestamp_at(0))])
        )
    ) == {1: (timestamp_at(5), 3)}
