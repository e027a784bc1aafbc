"""Tests that skew-aware operators match plain windows and joins while distributing hot keys across tasks."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from keyferry.catalog import CONSUMER_GROUP
from keyferry.operators import ordered, skew
from keyferry.operators.history import with_outcomes
from keyferry.operators.offsets import lag_history
from keyferry.operators.ordered import (
    following,
    with_block_windows,
    max_before,
    previous,
    find_contiguous_runs,
    sum_before,
)
from keyferry.operators.replay import contenders, resolve
from tests.support.models import random_history, replay_sequentially
from tests.support.results import rows
from tests.support.tables import frame

SCHEMA = "grp int, position bigint, value bigint"


@pytest.fixture(scope="module")
def points():
    rng = random.Random(5)
    return [
        (group, position, rng.randrange(-2, upper_bound))
        for group, upper_bound in enumerate([1, 4, 40, 4000])
        for position in sorted(rng.sample(range(-200, 200), 150))
    ]


def test_block_windows_match_plain_window(shuffling, points):
    window_specs = {
        func.__name__: func("value")
        for func in (sum_before, max_before, previous, following)
    }
    expected = []
    for group, position, value in points:
        earlier = [v for g, p, v in points if g == group and p < position]
        later = [v for g, p, v in points if g == group and p > position]
        window_values = (
            sum(earlier),
            max(earlier, default=None),
            [None, *earlier][-1],
            [*later, None][0],
        )
        expected.append((group, position, value, *window_values))
    assert (
        rows(
            with_block_windows(
                frame(shuffling, SCHEMA, points), ["grp"], ["position"], **window_specs
            )
        )
        == expected
    )


def test_contiguous_runs_span_block_boundaries(spark, points, monkeypatch):
    monkeypatch.setattr(ordered, "RUN_BLOCK_BITS", (3, 6))
    runs = [
        list(run)
        for (_, is_member), run in groupby(points, lambda p: (p[0], p[2] >= 0))
        if is_member
    ]
    expected = [
        (run[0][0], run[0][1], run[-1][1], len(run), sum(p[2] for p in run))
        for run in runs
    ]
    runs_df = find_contiguous_runs(
        frame(spark, SCHEMA, points), ["grp"], "position", "value >= 0", value="sum"
    )
    assert rows(runs_df) == expected


@pytest.fixture
def shuffling(spark):
    """Return a session with automatic broadcast joins and AQE disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def make_skewed_tables(session):
    skewed_df = session.range(400_000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 4 WHEN id % 5 > 0 THEN id END AS k"
    )
    return skewed_df, session.range(1, 400_000, 3).selectExpr(
        "id AS k", "id * 7 AS fact"
    )


def fingerprint(df):
    return df.selectExpr(
        "count(*)", f"bit_xor(xxhash64({', '.join(sorted(df.columns))}))"
    ).first()


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(shuffling, how):
    skewed_df, lookup_df = make_skewed_tables(shuffling)
    salted_df = skew.salted_join(skewed_df, lookup_df, ["k"], "id", how)
    assert fingerprint(salted_df) == fingerprint(skewed_df.join(lookup_df, "k", how))


def test_salted_join_distributes_hot_key_across_partitions(shuffling):
    joined_df = skew.salted_join(*make_skewed_tables(shuffling), ["k"], "id", "left")
    assert (
        max(
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 100_000
    )


def test_lookup_uses_sort_merge_join_above_broadcast_threshold(shuffling, monkeypatch):
    skewed_df, lookup_df = make_skewed_tables(shuffling)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 1000)
    joined_df = skew.broadcast_or_salted_join(skewed_df, lookup_df, ["k"], "id")
    assert "SortMergeJoin" in joined_df._jdf.queryExecution().executedPlan().toString()
    assert fingerprint(joined_df) == fingerprint(skewed_df.join(lookup_df, "k", "left"))


def make_hot_key_changes(session, stride):
    """Build 200,000 changes to one key within a second. Timestamps decrease, so no upsert supersedes an earlier one."""
    return session.range(200_000).selectExpr(
        *(
            "'orders' AS table_name",
            "id DIV 1000000 AS id",
            f"id * {stride} AS offset_no",
            "0L AS partition_no",
        ),
        *("id = 9 AS deleted", "timestamp_micros(-id) AS source_ts"),
    )


def max_task_shuffle_rows(session, action):
    """Run ``action`` and return the maximum number of shuffle records read by a single task."""
    context = session.sparkContext
    context.setJobGroup(job_group := f"measured-{random.random()}", "")
    try:
        action().write.format("noop").mode("append").save()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    status_store = context._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tasks = [
        stage_tasks.apply(i)
        for stage_tasks in (
            status_store.taskList(stage_id, 0, 100) for stage_id in stage_ids
        )
        for i in range(stage_tasks.size())
    ]
    return max(
        task.taskMetrics().get().shuffleReadMetrics().recordsRead() for task in tasks
    )


def numbered(changes):
    return with_block_windows(changes, ["id"], ["offset_no"], earlier=sum_before("1"))


def lag_of_one_commit(changes):
    log_df = changes.selectExpr(
        "'topic' AS topic", "partition_no", "offset_no", "source_ts AS msg_ts"
    )
    commit_sql = f"SELECT '{CONSUMER_GROUP}' group_name, 'topic' topic, 0L partition_no, 5L committed_offset"
    return lag_history(
        log_df,
        log_df.sparkSession.sql(f"{commit_sql}, timestamp_micros(0) committed_at"),
    )


@pytest.mark.parametrize("stride", [1, 10_000])
@pytest.mark.parametrize(
    "operator", [resolve, contenders, with_outcomes, numbered, lag_of_one_commit]
)
def test_hot_key_is_split_across_tasks_for_dense_and_sparse_offsets(
    shuffling, operator, stride
):
    assert (
        0
        < max_task_shuffle_rows(
            shuffling, lambda: operator(make_hot_key_changes(shuffling, stride))
        )
        < 70_000
    )


def test_outcomes_match_sequential_replay_across_blocks(shuffling):
    history = random_history(seed=7)
    changes = shuffling.createDataFrame(
        history, make_hot_key_changes(shuffling, 1).schema
    )
    outcomes = rows(
        with_outcomes(changes), "offset_no", "partition_no", "stored_ts", "outcome"
    )
    assert outcomes == replay_sequentially(history, {})
