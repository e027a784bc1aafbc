"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from keyferry.operators.offsets import filter_unconsumed
from keyferry.queries.registry import QUERIES
from keyferry.sources.inputs import Inputs
from keyferry.storage.target import OFFSET_FLOOR
from tests.support.tables import frame


@pytest.fixture(scope="module")
def at_scale(spark):
    """Return a session with automatic broadcast joins and AQE disabled to simulate planning for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        *(
            "ordering_conflicts",
            "table_diff",
            "field_mismatches",
            "checksum_drilldown",
            "mismatch_causes",
        ),
    ],
)
def test_plan_avoids_repeated_json_scans_python_udfs_and_cross_joins(
    at_scale, awkward_folder, query
):
    plan = get_executed_plan(QUERIES[query](at_scale, awkward_folder))
    assert plan.count("msg_value:string") <= 1 and plan.count("doc:string") <= 1
    assert not re.search("EvalPython|CartesianProduct|NestedLoopJoin", plan)


@pytest.mark.parametrize(
    "query", ["row_counts", "missing_keys", "range_checksum", "lag_history"]
)
def test_key_and_offset_checks_prune_json_columns(at_scale, awkward_folder, query):
    assert not re.search(
        "msg_value:string|doc:string",
        get_executed_plan(QUERIES[query](at_scale, awkward_folder)),
    )


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        ("marker_check", "EqualTo(id,999999)"),
        ("marker_check", "EqualTo(doc_id,999999)"),
        ("target_as_of", "LessThan(msg_ts,"),
        ("status_counts", "In(table_name, [orders,payments])"),
    ],
)
def test_filters_are_pushed_down(at_scale, awkward_folder, monkeypatch, query, pushed):
    monkeypatch.setattr(
        "keyferry.operators.replay.computed_once", lambda changes: changes
    )
    assert pushed in get_executed_plan(QUERIES[query](at_scale, awkward_folder))


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [("content_checksum", 1), ("missing_keys_screen", 1), ("table_diff", 2)],
)
def test_number_of_shuffles(at_scale, awkward_folder, query, shuffles):
    assert (
        get_executed_plan(QUERIES[query](at_scale, awkward_folder)).count("Exchange")
        == shuffles
    )


def test_committed_offset_filter_is_pushed_down(at_scale, awkward_folder):
    offsets_df = frame(
        at_scale, OFFSET_FLOOR.schema, [("postgres.public.orders", 0, 1234)]
    )
    unconsumed_df = filter_unconsumed(
        Inputs(at_scale, awkward_folder).change_log(), offsets_df
    )
    assert "GreaterThanOrEqual(offset_no,1234)" in get_executed_plan(unconsumed_df)
