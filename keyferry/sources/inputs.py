"""Readers for the directory that holds all input datasets of a migration."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from keyferry.operators.layout import in_tables
from keyferry.sources import logs
from keyferry.sources.feeds import FileFeed
from keyferry.sources.tables import ParquetSource, read_export_time

EXPORT_TIME_SETTING = "spark.keyferry.exportedAt"
DEFAULT_EXPORT_TIME = datetime(2025, 3, 3, 10, tzinfo=UTC)


class Inputs:
    """A migration's Parquet inputs: the source export, change log, document store dump and operational logs.

    The export time comes from the session config ``spark.keyferry.exportedAt`` (ISO 8601), falling back to
    the directory's ``export.json`` and then to ``DEFAULT_EXPORT_TIME``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        configured_time = spark.conf.get(EXPORT_TIME_SETTING, None)
        exported_at = (
            datetime.fromisoformat(configured_time)
            if configured_time
            else read_export_time(spark, folder)
        )
        self.source = ParquetSource(spark, folder, exported_at or DEFAULT_EXPORT_TIME)

    def change_log(self) -> DataFrame:
        """Return every message delivered by the broker."""
        return self._read("change_log", logs.CHANGE_LOG_SCHEMA)

    def delivery_positions(self) -> DataFrame:
        """Return the change log without message keys and values."""
        return self._read("change_log", logs.CHANGE_LOG_SCHEMA).drop(
            "msg_key", "msg_value"
        )

    def change_feed(self, batch_size: int | None = None) -> FileFeed:
        """Return the change log as a streaming source."""
        return FileFeed(self.spark, self._path("change_log"), batch_size=batch_size)

    def commit_feed(self) -> FileFeed:
        """Return the offset commits as a streaming source."""
        return FileFeed(
            self.spark, self._path("offset_commits"), schema=logs.OFFSET_COMMITS_SCHEMA
        )

    def documents(self) -> DataFrame:
        """Return ``table_name``, ``id`` and ``doc`` for documents in the migrated tables."""
        return (
            self._read("target_docs", logs.DOCUMENTS_SCHEMA)
            .filter(in_tables())
            .withColumnRenamed("doc_id", "id")
        )

    def document_keys(self) -> DataFrame:
        """Return ``table_name`` and ``id`` for documents in the migrated tables."""
        return self.all_document_keys().filter(in_tables())

    def all_document_keys(self) -> DataFrame:
        """Return ``table_name`` and ``id`` for all documents, including those in tables outside the migration."""
        return self._read("target_docs", logs.DOCUMENTS_SCHEMA).selectExpr(
            "table_name", "doc_id AS id"
        )

    def chunk_log(self) -> DataFrame:
        """Return the chunk copy attempts for the migrated tables. May contain duplicates."""
        return self._read("chunk_log", logs.CHUNK_LOG_SCHEMA).filter(in_tables())

    def checkpoint_files(self) -> DataFrame:
        return self._read("checkpoint_files", logs.CHECKPOINT_FILES_SCHEMA)

    def offset_commits(self) -> DataFrame:
        return self._read("offset_commits", logs.OFFSET_COMMITS_SCHEMA)

    def consumer_readings(self) -> DataFrame:
        return self._read("consumer_readings", logs.CONSUMER_READINGS_SCHEMA)

    def write_requests(self) -> DataFrame:
        return self._read("write_requests", logs.WRITE_REQUESTS_SCHEMA)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))
