"""Test that sketches stay within their error bounds and checksums differ exactly where the data differs."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from keyferry.operators.chunks import compute_split_points
from keyferry.queries import copying, monitoring, reconcile
from tests.support.results import rows, select
from tests.support.tables import write_inputs


@pytest.fixture(params=["sample_folder", "awkward_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def by_table(pairs):
    values = defaultdict(list)
    for table_name, value in pairs:
        values[table_name].append(value)
    return values


def test_split_points_produce_balanced_ranges(spark, folder):
    ids = by_table(select(folder, "SELECT table_name, id FROM source_rows"))
    split_points = rows(copying.balanced_key_ranges(spark, folder))
    assert [point[:2] for point in split_points] == [
        (name, split_no) for name in ids for split_no in range(1, 8)
    ]
    for table_name, split_no, boundary_id, row_count in split_points:
        assert row_count == len(ids[table_name]) and boundary_id in ids[table_name]
        assert (
            abs(bisect_right(ids[table_name], boundary_id) - split_no * row_count / 8)
            <= 0.002 * row_count + 1
        )


def test_split_points_stay_balanced_when_input_exceeds_sketch_capacity(spark):
    keys_df = spark.range(2_000_000).selectExpr(
        "'orders' AS table_name", f"{2**62} + id * 3 AS id"
    )
    for _, split_no, boundary_id, _ in rows(compute_split_points(keys_df, 8)):
        rank, remainder = divmod(boundary_id - 2**62, 3)
        assert remainder == 0 and abs(rank - split_no * 250_000) < 4000


def test_delay_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    sql = "SELECT table_name, epoch_us(msg_ts) // 1000 - commit_ms FROM changes WHERE commit_ms IS NOT NULL"
    delays_by_table = by_table(select(folder, sql))
    result = rows(monitoring.capture_delay_percentiles(spark, folder))
    assert [(r[0], r[1], r[-1]) for r in result] == [
        (name, len(delays), delays[-1]) for name, delays in delays_by_table.items()
    ]
    for table_name, count, *percentiles, _ in result:
        delays, tolerance = delays_by_table[table_name], 0.002 * count + 1
        for quantile, delay in zip((0.5, 0.95, 0.99), percentiles):
            assert delay in delays
            assert (
                bisect_left(delays, delay) + 1 - tolerance
                <= quantile * count
                <= bisect_right(delays, delay) + tolerance
            )


def test_changed_key_estimates_are_within_tolerance(spark, folder):
    changes = select(
        folder, "SELECT table_name, date_trunc('hour', msg_ts), id FROM changes"
    )
    result = rows(monitoring.changed_keys_estimate(spark, folder))
    assert [row[:2] for row in result] == sorted({change[:2] for change in changes})
    for table_name, hour, count, hourly_estimate, cumulative_estimate in result:
        hourly_ids = [
            row_id
            for name, start, row_id in changes
            if (name, start) == (table_name, hour)
        ]
        cumulative_ids = {
            row_id
            for name, start, row_id in changes
            if name == table_name and start <= hour
        }
        assert count == len(hourly_ids)
        assert (hourly_estimate, cumulative_estimate) == pytest.approx(
            (len(set(hourly_ids)), len(cumulative_ids)), rel=0.03, abs=1
        )


def test_checksums_match_exactly_when_all_rows_match(spark, folder):
    expected = select(
        folder,
        "SELECT table_name, id - (id % 100000 + 100000) % 100000, sum(in_source), sum(in_target), bool_and(agrees)"
        " FROM exact_pairs GROUP BY 1, 2",
    )
    result = rows(reconcile.content_checksum(spark, folder))
    assert [(*row[:4], row[6]) for row in result] == expected
    assert all(
        source and target and (source == target) == matches
        for *_, source, target, matches in result
    )


def test_checksums_detect_values_swapped_between_rows_or_columns(spark, tmp_path):
    customers = [
        (row_id, "a", "b", None, None, None)
        for row_id in (0, 100_000, 200_000, 300_000)
    ]
    documents = {
        0: r'{ "email": "b", "name": "a", "note": 1 }',
        100_000: '{"name":"b","email":"a"}',
        200_000: '{"name":"a","phone":"b"}',
        300_000: '{"name":"c","email":"b"}',
        300_001: '{"name":"a","email":"b"}',
    }
    folder = write_inputs(
        tmp_path,
        src_customers=[*customers, (300_001, "c", "b", None, None, None)],
        target_docs=[("customers", *document) for document in documents.items()],
    )
    assert [row[-1] for row in rows(reconcile.content_checksum(spark, folder))] == [
        True,
        False,
        False,
        False,
    ]
