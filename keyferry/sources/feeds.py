"""Streaming sources that read logs from files or Kafka in bounded micro-batches."""

import json
import math
from abc import ABC, abstractmethod
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from keyferry.catalog import TOPICS
from keyferry.functions.expressions import alias_exprs
from keyferry.operators.decode import PARTITION_COLUMNS, IS_SUBSCRIBED_TOPIC
from keyferry.sources.logs import CHANGE_LOG_SCHEMA
from keyferry.storage.files import FileSystem
from keyferry.storage.scratch import materialize

# Default batch sizes per cluster core, large enough to make the per-batch overhead negligible.
BATCH_BYTES_PER_CORE = 64 << 20
BATCH_MESSAGES_PER_CORE = 2_000_000

# Maps (topic, partition) to (inclusive start offset, exclusive end offset).
OffsetRanges = dict[tuple[str, int], tuple[int, int]]


class Feed(ABC):
    """A replayable streaming source that starts from the earliest record."""

    # Whether the stream aggregates in Spark's state store and therefore emits the groups updated by each trigger.
    stateful = False

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame. Raises if the source cannot be found."""

    def batches_in(self, trigger_df: DataFrame) -> int:
        """Return the number of batches to split one trigger's input into."""
        return 1

    def cut(self, trigger_df: DataFrame, num_batches: int) -> DataFrame:
        """Range-partition ``trigger_df`` by ascending offset, with one batch per partition."""
        return trigger_df.repartitionByRange(
            num_batches, "offset_no", *PARTITION_COLUMNS
        )


class ChangeFeed(Feed):
    """A feed of messages with the change log schema."""

    @abstractmethod
    def extents(self) -> OffsetRanges:
        """Return the offset ranges published so far in the subscribed partitions, whether consumed or not."""


class FileFeed(ChangeFeed):
    """Streams Parquet files as they arrive in a directory, or a single Parquet file.

    Each trigger reads whole files totaling about ``batch_bytes``, committed in batches of about ``batch_size`` rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        batch_bytes: int | None = None,
        batch_size: int | None = None,
        schema: str = CHANGE_LOG_SCHEMA,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.batch_bytes = (
            batch_bytes or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
        self.batch_size = (
            batch_size
            or BATCH_MESSAGES_PER_CORE * spark.sparkContext.defaultParallelism
        )
        self.schema = schema
        self._measured: set[str] = set()
        self._extents: OffsetRanges = {}

    def stream(self) -> DataFrame:
        if not FileSystem(self.spark, self.path).exists(self.path):
            raise FileNotFoundError(self.path)
        parent, sep, name = self.path.rpartition("/")
        reader = self.spark.readStream.schema(self.schema).option(
            "maxBytesPerTrigger", self.batch_bytes
        )
        # By default Spark skips files much older than the newest. It also needs a glob to stream a single file.
        return reader.option("maxFileAge", "36500d").parquet(f"{parent}{sep}{{{name}}}")

    def batches_in(self, trigger_df: DataFrame) -> int:
        return math.ceil(trigger_df.count() / self.batch_size)

    def extents(self) -> OffsetRanges:
        """Return the published offset ranges, scanning only files that have not been seen before."""
        reader = self.spark.read.schema(self.schema)
        if new_files := set(reader.parquet(self.path).inputFiles()) - self._measured:
            partitions = (
                reader.parquet(*map(unquote, new_files))
                .filter(IS_SUBSCRIBED_TOPIC)
                .groupBy(*PARTITION_COLUMNS)
            )
            offset_ranges_df = partitions.agg(
                *alias_exprs(low="min(offset_no)", high="max(offset_no)")
            )
            for topic, partition, min_offset, max_offset in offset_ranges_df.collect():
                known_start, known_end = self._extents.get(
                    (topic, partition), (min_offset, max_offset)
                )
                self._extents[topic, partition] = min(min_offset, known_start), max(
                    max_offset + 1, known_end
                )
            self._measured |= new_files
        return self._extents


class KafkaFeed(ChangeFeed):
    """Streams JSON messages from the subscribed Kafka topics. Requires Spark's Kafka connector."""

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        batch_size: int | None = None,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.options = {
            "kafka.bootstrap.servers": servers,
            "subscribe": ",".join(TOPICS),
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(
                batch_size
                or BATCH_MESSAGES_PER_CORE * spark.sparkContext.defaultParallelism
            ),
            **(options or {}),
        }
        self._extents: OffsetRanges = {}

    def stream(self) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**self.options).load()
        )

    def extents(self) -> OffsetRanges:
        """Return the offset ranges as of the last micro-batch Spark planned. Empty before the first one."""
        progress_reports = filter(
            None, (query.lastProgress for query in self.spark.streams.active)
        )
        for source in (
            source for progress in progress_reports for source in progress.sources
        ):
            if source.description.startswith("Kafka") and source.latestOffset:
                self._extents |= from_kafka_offsets(source.latestOffset)
        return self._extents


def split_into_batches(
    messages_df: DataFrame, batch_size: int | None = None
) -> list[DataFrame]:
    """Split messages into one or more batches of about ``batch_size`` rows, in ascending offset order.

    Multiple batches are staged in a single write.
    """
    batch_size = (
        batch_size
        or BATCH_MESSAGES_PER_CORE
        * messages_df.sparkSession.sparkContext.defaultParallelism
    )
    num_batches = math.ceil(messages_df.count() / batch_size)
    if num_batches <= 1:
        return [messages_df]
    partitioned_df = messages_df.repartitionByRange(
        num_batches, "offset_no", *PARTITION_COLUMNS
    )
    staged_df = materialize(
        partitioned_df.selectExpr("*", "spark_partition_id() AS batch"), "batch"
    )
    return [
        staged_df.filter(f"batch = {batch_no}").drop("batch")
        for batch_no in range(num_batches)
    ]


def from_kafka_offsets(offsets_json: str) -> OffsetRanges:
    """Parse the JSON offsets of a progress report into offset ranges, assuming each partition starts at 0."""
    end_offsets = {
        topic: partitions
        for topic, partitions in json.loads(offsets_json).items()
        if topic in TOPICS
    }
    return {
        (topic, int(partition)): (0, end)
        for topic in end_offsets
        for partition, end in end_offsets[topic].items()
    }


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Map records from Spark's Kafka source to the change log schema."""
    return records_df.selectExpr(
        "topic",
        "bigint(partition) AS partition_no",
        "offset AS offset_no",
        "string(key) AS msg_key",
        "string(value) AS msg_value",
        "timestamp AS msg_ts",
    )
