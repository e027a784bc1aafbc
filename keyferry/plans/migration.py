"""End-to-end migration, and recovery of another tool's crashed migration. Both are safe to rerun."""

import threading
from collections.abc import Callable
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from keyferry.catalog import CONSUMER_GROUP, TABLES
from keyferry.operators.compare import diff_summary, compare_rows
from keyferry.operators.layout import FIELD_ERROR_MASKS
from keyferry.operators.offsets import get_committed_offsets
from keyferry.plans.copy import BulkCopy
from keyferry.plans.validate import Verdict, validate
from keyferry.plans.writes import capture_writes, published_log_path
from keyferry.session import run_concurrently
from keyferry.sources.feeds import ChangeFeed, Feed, FileFeed
from keyferry.sources.inputs import Inputs
from keyferry.sources.tables import Source
from keyferry.storage.scratch import materialize
from keyferry.storage.target import Target
from keyferry.storage.working_copy import WorkingCopy
from keyferry.streaming.consumer import catch_up, consume
from keyferry.streaming.runner import Limits


class UnreachableError(RuntimeError):
    """Raised when an input or the target cannot be accessed."""


def migrate(
    bulk_copy: BulkCopy, feed: ChangeFeed, group: str = CONSUMER_GROUP
) -> Verdict:
    """Run the bulk copy, replay the feed into its target until the feed is drained, and validate.

    Change capture must have started before the source export, so that the feed covers everything the copy misses.
    Copied rows are always ordered before changes, so the backlog is replayed concurrently with the copy. Changes
    that arrive in the meantime are replayed afterwards.
    """
    check_reachable(bulk_copy.source, feed, bulk_copy.target)
    target = bulk_copy.target.reopened()
    run_concurrently(
        target.spark, [bulk_copy.run, partial(consume, feed, target, group=group)]
    )
    return _drain_and_validate(bulk_copy.source, feed, bulk_copy.target, group)


def migrate_under_load(
    bulk_copy: BulkCopy,
    live_source: WorkingCopy,
    requests: DataFrame,
    batch_size: int | None = None,
    group: str = CONSUMER_GROUP,
) -> Verdict:
    """Migrate while applying ``requests`` to a writable copy of the source, then validate against its final state.

    The consumer tails the published changes until both the bulk copy and the writes have finished.
    """
    spark = bulk_copy.target.spark
    stop_event = threading.Event()
    feed = FileFeed(spark, published_log_path(live_source), batch_size=batch_size)
    check_reachable(bulk_copy.source, feed, bulk_copy.target)

    def copy_and_write() -> None:
        try:
            run_concurrently(
                spark, [bulk_copy.run, partial(capture_writes, live_source, requests)]
            )
        finally:
            stop_event.set()

    run_consumer = partial(
        consume,
        feed,
        bulk_copy.target.reopened(),
        Limits(follow=True, stop=stop_event),
        group,
    )
    run_concurrently(spark, [run_consumer, copy_and_write])
    return _drain_and_validate(live_source, feed, bulk_copy.target, group)


def recover(inputs: Inputs, target: Target) -> DataFrame:
    """Resume a crashed copy and consumer from their logs, up to the export time, and return a per-table diff summary."""
    source = inputs.source
    target.adopt(inputs.documents(), get_committed_offsets(inputs.offset_commits()))
    BulkCopy(source, target, earlier_attempts=inputs.chunk_log()).run()
    catch_up(inputs.change_log(), target, before=source.exported_at)
    return diff_summary(
        compare_rows(source.rows(), target.rows().drop(*FIELD_ERROR_MASKS))
    )


def check_reachable(source: Source, feed: Feed, target: Target) -> None:
    """Fail fast if any source table, the feed or the target cannot be opened, listing every failure."""
    probes: dict[str, Callable[[], object]] = {
        f"table {t.name}": partial(source.read, t) for t in TABLES
    }
    probes["change feed"] = feed.stream
    probes["target"] = partial(target.files.make_folder, target.path)
    errors = []
    for name, probe in probes.items():
        try:
            probe()
        except (PySparkException, Py4JJavaError, OSError) as error:
            errors.append(f"{name}: {error}")
    if errors:
        raise UnreachableError("\n".join(errors))


def _drain_and_validate(
    source: Source, feed: ChangeFeed, target: Target, group: str
) -> Verdict:
    consume(feed, target, group=group)
    return validate(source, materialize(target.rows()), target.reports)
