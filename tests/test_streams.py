"""Tests that streaming results are independent of arrival order, batch size and restarts."""

import os
import signal
import threading
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from keyferry.catalog import CONSUMER_GROUP
from keyferry.operators.decode import PARTITION_COLUMNS
from keyferry.operators.offsets import build_offset_bitmaps, build_range_filter
from keyferry.queries.registry import QUERIES
from keyferry.sources.feeds import FileFeed, from_kafka_offsets, from_kafka_records
from keyferry.sources.logs import CHANGE_LOG_SCHEMA
from keyferry.storage import store as store_module
from keyferry.storage.store import Store
from keyferry.storage.target import Target
from keyferry.streaming.consumer import (
    catch_up,
    consume,
    get_partition_lags,
    get_progress,
)
from keyferry.streaming.delivery import BATCHES, count_deliveries
from keyferry.streaming.runner import Limits, run_stream, stop_on_signals
from tests.support.awkward import generate_edge_case_tables
from tests.support.faults import crash_after
from tests.support.results import (
    assert_results_equal,
    rows,
    select,
    run_reference_query,
)
from tests.support.tables import (
    START,
    timestamp_at,
    delete,
    frame,
    publish,
    make_upsert,
    write_inputs,
)
from tests.support.work import count_rows_read

STREAMING_QUERIES = [
    "change_replay",
    "change_replay_resume",
    *(name for name in QUERIES if name.startswith("stream_")),
]
STREAMING_QUERIES.remove("stream_field_merge")


@pytest.fixture(scope="module")
def restarted(spark, tmp_path_factory):
    """Run each streaming query on an out-of-order log delivered in three chunks, restarting between chunks."""
    tables = generate_edge_case_tables(seed=2)
    root = tmp_path_factory.mktemp("restarted")
    folder = write_inputs(root / "in", **tables | {"change_log": None})
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(store_module, "MERGE_AT", 2)
        for chunk_no in range(3):
            publish(folder, tables["change_log"][chunk_no::3])
            results = list(
                pool.map(
                    lambda name: QUERIES[name](spark, folder, f"{root}/{name}"),
                    STREAMING_QUERIES,
                )
            )
    return root, dict(zip(STREAMING_QUERIES, results))


@pytest.mark.parametrize("query", STREAMING_QUERIES)
def test_results_are_independent_of_arrival_order_and_restarts(restarted, query):
    root, results = restarted
    assert_results_equal(results[query], run_reference_query(root / "in", query))


def test_parquet_output_contains_each_message_exactly_once(spark, restarted):
    root, _ = restarted
    expected = run_reference_query(root / "in", "stream_dedup_delivery")
    assert_results_equal(
        spark.read.parquet(f"{root}/stream_dedup_delivery/messages").select(
            expected.column_names
        ),
        expected,
    )


@pytest.fixture
def feed(spark, tmp_path):
    """Return a feed of two files, one per batch. The second includes a duplicate and a synthetic malformed message."""
    publish(tmp_path, [make_upsert(0, 1, 0), make_upsert(1, 2, 0)])
    time.sleep(0.02)
    publish(
        tmp_path,
        [
            make_upsert(1, 2, 0),
            delete(2, 1),
            ("postgres.public.orders", 0, 3, None, '{"op":', START),
        ],
    )
    return FileFeed(spark, f"{tmp_path}/change_log.parquet", batch_bytes=1)


def test_uncommitted_batch_is_reprocessed(spark, feed, tmp_path):
    target = Target(spark, f"{tmp_path}/target")

    def get_target_state():
        counters = [
            get_progress(target)[name]
            for name in ("events", "applied", "errors", "lag")
        ]
        return (
            rows(target.keys(), "id"),
            rows(target.positions(), "committed_offset"),
            counters,
        )

    with crash_after(commits=1):
        consume(feed, target)
    assert get_target_state() == ([(1,), (2,)], [(2,)], [2, 2, 0, 2])
    assert consume(feed, target) == "drained"
    assert get_target_state() == ([(2,)], [(4,)], [4, 3, 1, 0])


def test_batch_committed_before_crash_is_not_counted_twice(
    spark, feed, tmp_path, monkeypatch
):
    store = Store(spark, f"{tmp_path}/store")
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(store, "consolidate", lambda dataset: 1 / 0)
        count_deliveries(feed, store)
    assert rows(count_deliveries(feed, store), "deliveries", "applied", "errors") == [
        (5, 3, 1)
    ]
    assert rows(store.read(BATCHES).filter("rate > 0"), "batch_no", "events") == [
        (0, 2),
        (1, 2),
    ]


def test_stream_with_committed_batches_fails_if_checkpoint_is_missing(
    spark, feed, tmp_path
):
    target = Target(spark, f"{tmp_path}/target")
    with target.begin() as transaction:
        transaction.note(f"stream/{CONSUMER_GROUP}", 4)
    with pytest.raises(RuntimeError, match="is gone"):
        consume(feed, target)


def test_stream_restarts_after_interrupted_first_offset_log_write(
    spark, feed, tmp_path
):
    offsets_dir = tmp_path / "s/streams/s/offsets"
    offsets_dir.mkdir(parents=True)
    (offsets_dir / ".0.interrupted.tmp").write_text("v1")
    assert (
        run_stream(feed, Store(spark, f"{tmp_path}/s"), "s", lambda *_: None)
        == "drained"
    )


def test_follow_mode_reads_new_data_until_idle_timeout(spark, feed, tmp_path):
    batch_sizes = []

    def process_batch(batch, transaction, batch_no):
        batch_sizes.append(batch.count())
        if batch_no == 1:
            time.sleep(2.5)
            publish(tmp_path, [delete(4, 2)])

    assert (
        run_stream(
            feed,
            Store(spark, f"{tmp_path}/s"),
            "s",
            process_batch,
            Limits(follow=True, idle_seconds=2),
        )
        == "idle"
    )
    assert batch_sizes == [2, 3, 1]


def test_follow_mode_reaches_idle_timeout_on_drained_feed(spark, feed, tmp_path):
    store = Store(spark, f"{tmp_path}/s")
    limits = Limits(follow=True, idle_seconds=1, max_seconds=8)
    assert run_stream(feed, store, "s", lambda *_: None) == "drained"
    assert run_stream(feed, store, "s", lambda *_: None, limits) == "idle"


def test_partition_lags_include_unconsumed_partitions(spark, feed, tmp_path):
    target = Target(spark, f"{tmp_path}/target")
    consume(feed, target)
    publish(
        tmp_path, [delete(4, 2), delete(70, 3, partition=1), delete(72, 3, partition=1)]
    )
    assert rows(
        get_partition_lags(feed, target), "partition_no", "committed_offset", "lag"
    ) == [(0, 4, 1), (1, None, 3)]


def test_offset_tracking_avoids_redundant_batch_scans(spark, tmp_path):
    feed = FileFeed(spark, f"{tmp_path}/change_log.parquet")
    target = Target(spark, f"{tmp_path}/target")
    scan_counts = []
    for start_offset in (0, 2000):
        publish(
            tmp_path,
            [
                make_upsert(offset, 1, 0)
                for offset in range(start_offset, start_offset + 2000)
            ],
        )
        scan_counts.append(
            count_rows_read(spark, lambda: consume(feed, target)) // 2000
        )
    # The feed scans each file twice to count and measure it. The consumer scans it once to decode it and,
    # from the second batch on, once more to detect redeliveries.
    assert scan_counts == [3, 4]


def test_redelivery_advances_offset_without_being_reapplied(spark, tmp_path):
    log = [(*make_upsert(0, 1, 0)[:-1], timestamp_at(100)), make_upsert(63, 2, 0)]
    target = Target(spark, f"{tmp_path}/target")
    catch_up(frame(spark, CHANGE_LOG_SCHEMA, log), target, before=timestamp_at(100))
    publish(tmp_path, 2 * log)
    consume(FileFeed(spark, f"{tmp_path}/change_log.parquet"), target)
    assert rows(target.positions(), "committed_offset") == [(64,)]
    assert (get_progress(target)["applied"], target.changes().count()) == (1, 2)


def test_offset_tracking_handles_edge_case_messages(spark, tmp_path):
    tombstone = ("postgres.public.orders", 1, 64, None, None, START)
    unknown_topic_message = ("elsewhere", *delete(9, 3)[1:])
    publish(
        tmp_path,
        [
            tombstone,
            unknown_topic_message,
            delete(-65, 3, 2),
            delete(None, 3, 2),
            delete(5, 3, None),
        ],
    )
    target = Target(spark, f"{tmp_path}/target")
    consume(FileFeed(spark, f"{tmp_path}/change_log.parquet"), target)
    assert rows(target.positions(), "partition_no", "committed_offset") == [
        (None, 6),
        (1, 65),
        (2, -64),
    ]
    assert [
        get_progress(target)[name] for name in ("events", "applied", "errors", "lag")
    ] == [3, 2, 1, 0]


def test_each_timed_out_run_commits_one_batch_of_large_file(spark, tmp_path):
    folder = write_inputs(
        tmp_path / "in",
        change_log=[make_upsert(offset, offset, 0) for offset in reversed(range(90))],
    )

    def run_timed_replay(**limits):
        return rows(
            QUERIES["replay_timed_run"](
                spark, folder, f"{tmp_path}/target", batch_size=30, **limits
            )
        )

    assert [run_timed_replay(max_seconds=0)[0][-2:] for _ in range(3)] == [
        (60, "timeout"),
        (30, "timeout"),
        (0, "timeout"),
    ]
    assert run_timed_replay(idle_seconds=1) == [
        ("postgres.public.orders", 0, 90, 90, 0, 0, "idle")
    ]
    assert Target(spark, f"{tmp_path}/target").keys().count() == 90


def test_range_filter_uses_per_partition_bounds(spark):
    history_df = build_offset_bitmaps(
        frame(
            spark,
            CHANGE_LOG_SCHEMA,
            [delete(0, 1, 1), *(delete(offset, 1) for offset in range(6400))],
        )
    )
    batch_df = build_offset_bitmaps(
        frame(
            spark,
            CHANGE_LOG_SCHEMA,
            [delete(1, 1, partition=1), delete(6399, 1), delete(6400, 1)],
        )
    )
    assert rows(
        history_df.filter(build_range_filter(batch_df, PARTITION_COLUMNS, "word")),
        "partition_no",
        "word",
    ) == [(0, 99), (1, 0)]


def test_sigterm_stops_stream(spark, feed, tmp_path):
    original_handler = signal.getsignal(signal.SIGTERM)
    with stop_on_signals() as stop:
        threading.Timer(1, os.kill, [os.getpid(), signal.SIGTERM]).start()
        limits = Limits(follow=True, max_seconds=60, stop=stop)
        assert (
            run_stream(
                feed, Store(spark, f"{tmp_path}/s"), "s", lambda *_: None, limits
            )
            == "stopped"
        )
    assert (signal.getsignal(signal.SIGTERM), spark.streams.active) == (
        original_handler,
        [],
    )


def test_kafka_records_map_to_change_log_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    log_df = from_kafka_records(
        frame(
            spark, schema, [(b'{"id":1}', None, "postgres.public.orders", 2, 7, START)]
        )
    )
    assert rows(log_df) == [("postgres.public.orders", 2, 7, '{"id":1}', None, START)]
    assert from_kafka_offsets('{"postgres.public.orders": {"2": 8}}') == {
        ("postgres.public.orders", 2): (0, 8)
    }
