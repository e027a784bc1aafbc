"""Schemas and readers for the messages, documents and progress records produced by a running migration."""

from pyspark.sql import DataFrame, SparkSession

CHANGE_LOG_SCHEMA = "topic string, partition_no bigint, offset_no bigint, msg_key string, msg_value string, msg_ts timestamp"
DOCUMENTS_SCHEMA = "table_name string, doc_id bigint, doc string"
CHUNK_LOG_SCHEMA = (
    "table_name string, chunk_id bigint, status string, rows_written bigint,"
    " started_at timestamp, finished_at timestamp"
)
CHECKPOINT_FILES_SCHEMA = "run_no bigint, file_name string, content string"
OFFSET_COMMITS_SCHEMA = "group_name string, topic string, partition_no bigint, committed_offset bigint, committed_at timestamp"
CONSUMER_READINGS_SCHEMA = (
    "run_id bigint, read_at timestamp, events_total bigint, applied_total bigint,"
    " errors_total bigint, lag_total bigint"
)
WRITE_REQUESTS_SCHEMA = "request_id bigint, table_name string, verb string, row_id bigint, payload string, requested_at timestamp"


def read_checkpoint_folders(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Read the ``<checkpoint_dir>/run_no=<n>/<name>`` files written by copy runs, without parsing them.

    Spark does not list zero-byte files, so they are treated as not yet written.
    """
    files_df = spark.read.format("binaryFile").load(checkpoint_dir)
    return files_df.selectExpr(
        "bigint(run_no) AS run_no",
        "_metadata.file_name AS file_name",
        "string(content) AS content",
    )
