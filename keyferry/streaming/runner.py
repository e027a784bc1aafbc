"""Stream a feed into a store with exactly-once batch commits.

Spark's checkpoint guarantees that a micro-batch (the input of one trigger) is retried with the same content until
it succeeds. Its ID is committed atomically with its output, so retries of a committed micro-batch are skipped.
A micro-batch that exceeds the feed's batch size, such as one large file, is first staged as a queue of batches.
"""

import logging
import math
import signal
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyferry.session import setting
from keyferry.sources.feeds import Feed
from keyferry.storage.store import Store, Transaction

logger = logging.getLogger(__name__)

BatchWriter = Callable[[DataFrame, Transaction, int], None]

_POLL_INTERVAL = "1 second"
_TERMINATION_CHECK_SECONDS = 0.2


@dataclass(frozen=True)
class Limits:
    """Termination conditions for a stream. By default it stops after reading all data available at startup.

    With ``follow``, it keeps reading new data until ``max_seconds`` have elapsed in total, no data has arrived
    for ``idle_seconds``, or ``stop`` is set. Without any of these limits it runs indefinitely.
    """

    follow: bool = False
    max_seconds: float | None = None
    idle_seconds: float | None = None
    stop: threading.Event | None = None


UNTIL_DRAINED = Limits()


def run_stream(
    feed: Feed,
    store: Store,
    name: str,
    write_batch: BatchWriter,
    limits: Limits = UNTIL_DRAINED,
    after_commit: Callable[[], None] = lambda: None,
) -> str:
    """Start or resume the stream ``name``, calling ``write_batch(batch, transaction, batch_no)`` for each new batch.

    Returns the termination reason: drained, idle, timeout or stopped. A run ends only between commits and commits
    at least once if data is available, so it overruns a limit by at most one batch. An exception in ``write_batch``
    ends the run and is propagated; the failed batch is not committed and is retried by the next run.
    """
    # Stopping while Spark logs its first micro-batch leaves a temporary file, and Spark would then reject the
    # checkpoint directory as possibly stale. Skipping the check is safe: no state exists until a micro-batch is logged.
    with setting(
        store.spark,
        "spark.sql.streaming.verifyCheckpointDirectoryEmptyOnStart",
        "false",
    ):
        reason = _StreamRun(
            feed, store, name, write_batch, limits, after_commit
        ).until_ended()
    logger.info("stream %s ended: %s", name, reason)
    return reason


@contextmanager
def stop_on_signals() -> Iterator[threading.Event]:
    """Yield an event for ``Limits.stop`` that is set on SIGINT or SIGTERM. Only the main thread receives signals."""
    stop_event = threading.Event()
    signums = (
        [signal.SIGINT, signal.SIGTERM]
        if threading.current_thread() is threading.main_thread()
        else []
    )
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set()) for signum in signums
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


@dataclass
class _StreamRun:
    feed: Feed
    store: Store
    name: str
    write: BatchWriter
    limits: Limits
    after_commit: Callable[[], None]

    def __post_init__(self) -> None:
        self._started = self._active_at = time.monotonic()
        self._commits = 0
        self._busy, self._closed = threading.Lock(), threading.Event()
        self._query: StreamingQuery | None = None

    def until_ended(self) -> str:
        checkpoint = f"{self.store.path}/streams/{self.name}"
        self.store.refresh()
        if self._noted("stream") is not None and not self.store.files.exists(
            checkpoint
        ):
            raise RuntimeError(
                f"{checkpoint} is gone, so new batches cannot be told from stored ones"
            )
        self._work_off_queue()
        if self._commits and (reason := self._limit_reached()):
            return reason
        trigger = (
            {"processingTime": _POLL_INTERVAL}
            if self.limits.follow
            else {"availableNow": True}
        )
        writer = (
            self.feed.stream()
            .writeStream.foreachBatch(self._take)
            .option("checkpointLocation", checkpoint)
        )
        self._query = (
            writer.outputMode("update" if self.feed.stateful else "append")
            .trigger(**trigger)
            .start()
        )
        try:
            return self._watch(self._query)
        finally:
            with self._busy:
                self._closed.set()
            self._query.stop()

    def _take(self, micro_batch: DataFrame, micro_batch_id: int) -> None:
        with self._busy:
            if self._closed.is_set():
                raise InterruptedError(
                    "the run has ended; the next one reads this again"
                )
            if micro_batch_id > self._noted("stream", -1):
                transaction = self.store.begin()
                transaction.note(f"stream/{self.name}", micro_batch_id)
                if (num_batches := self.feed.batches_in(micro_batch)) > 1:
                    self._enqueue(self.feed.cut(micro_batch, num_batches), transaction)
                    self._work_off_queue()
                else:
                    self._commit(micro_batch, transaction)
            elif self.feed.stateful:
                # The output is already committed, but the state store only advances if the micro-batch is evaluated.
                micro_batch.write.format("noop").mode("append").save()
        # Block once a limit is reached. Spark would otherwise start the next micro-batch, where it cannot stop cleanly.
        while (
            self._commits
            and self._limit_reached()
            and (self._query is None or self._query.isActive)
        ):
            time.sleep(_TERMINATION_CHECK_SECONDS)

    def _enqueue(self, batches: DataFrame, transaction: Transaction) -> None:
        queue_dir = f"{self.store.path}/streams/_queue-{uuid4().hex}"
        batches.withColumn("batch", F.spark_partition_id()).write.partitionBy(
            "batch"
        ).parquet(queue_dir)
        batch_numbers = sorted(
            int(name.partition("=")[2])
            for name in self.store.files.names(queue_dir)
            if "=" in name
        )
        transaction.note(
            f"queue/{self.name}", {"folder": queue_dir, "batches": batch_numbers}
        )
        transaction.commit()

    def _work_off_queue(self) -> None:
        while (queue := self._noted("queue", {})).get("batches") and not (
            self._commits and self._limit_reached()
        ):
            next_batch, *remaining = queue["batches"]
            transaction = self.store.begin()
            transaction.note(f"queue/{self.name}", queue | {"batches": remaining})
            self._commit(
                self.store.spark.read.parquet(f"{queue['folder']}/batch={next_batch}"),
                transaction,
            )

    def _commit(self, batch: DataFrame, transaction: Transaction) -> None:
        batch_no = self._noted("batch", -1) + 1
        transaction.note(f"batch/{self.name}", batch_no)
        self.write(batch, transaction, batch_no)
        transaction.commit()
        self.after_commit()
        for dataset in transaction.datasets:
            self.store.consolidate(dataset)
        self._commits, self._active_at = self._commits + 1, time.monotonic()

    def _noted(self, prefix: str, default: Any = None) -> Any:
        return self.store.notes.get(f"{prefix}/{self.name}", default)

    def _limit_reached(self) -> str | None:
        if self.limits.stop is not None and self.limits.stop.is_set():
            return "stopped"
        if (
            self.limits.max_seconds is not None
            and time.monotonic() - self._started >= self.limits.max_seconds
        ):
            return "timeout"
        return None

    def _watch(self, query: StreamingQuery) -> str:
        """Wait until the query terminates or a limit is reached, and return the termination reason."""
        while not query.awaitTermination(_TERMINATION_CHECK_SECONDS):
            is_idle = (
                query.lastProgress is not None and not query.status["isDataAvailable"]
            )
            if (self._commits or is_idle) and (reason := self._limit_reached()):
                return reason
            if not is_idle:
                self._active_at = time.monotonic()
            elif time.monotonic() - self._active_at >= (
                self.limits.idle_seconds or math.inf
            ):
                return "idle"
        return "drained"
