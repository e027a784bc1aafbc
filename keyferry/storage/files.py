"""File utilities for any Hadoop-compatible file system. Nothing here deletes or overwrites files."""

import json
from collections.abc import Callable
from datetime import UTC, datetime
from itertools import count
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from keyferry.catalog import TIMESTAMP_COLUMNS

# These columns have very high cardinality, and attempting dictionary encoding on them takes a third of the write time.
_NO_DICTIONARY_COLUMNS = [
    "id",
    *TIMESTAMP_COLUMNS,
    "source_ts",
    "offset_no",
    "msg_key",
    "msg_value",
    "msg_ts",
]


class FileSystem:
    """A wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )

    def make_folder(self, directory: str) -> None:
        if not self._system.mkdirs(self._path(directory)):
            raise OSError(f"cannot create {directory}")

    def move(self, src_path: str, dest_path: str) -> None:
        if not self._system.rename(self._path(src_path), self._path(dest_path)):
            raise OSError(f"cannot publish {src_path} as {dest_path}")

    def read_json(self, path: str) -> Any:
        stream = self._system.open(self._path(path))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, path: str, content: Any) -> None:
        """Create a small JSON file. Raises if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(json.dumps(content, indent=1, default=str).encode())
        finally:
            stream.close()

    def publish_once(self, output_dir: str, write_fn: Callable[[str], object]) -> bool:
        """Create ``output_dir`` atomically: ``write_fn`` writes to a hidden staging directory, which is then renamed.

        Returns False without modifying ``output_dir`` if it already exists. If two writers race, the loser's
        staging directory ends up hidden inside the winner's output, where readers ignore it.
        """
        if self.exists(output_dir):
            return False
        staging_dir = (
            f"{output_dir.rstrip('/').rpartition('/')[0] or '.'}/_draft-{uuid4().hex}"
        )
        write_fn(staging_dir)
        self.move(staging_dir, output_dir)
        return True

    def publish_version(self, base_dir: str, write_fn: Callable[[str], object]) -> str:
        """Publish the next versioned subdirectory of ``base_dir`` (v000001, v000002, ...) and return its path."""
        paths = (f"{base_dir}/v{version:06d}" for version in count(1))
        return next(path for path in paths if self.publish_once(path, write_fn))


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer configured for Parquet that fails if the output directory exists."""
    return df.write.options(
        **{
            f"parquet.enable.dictionary#{name}": "false"
            for name in _NO_DICTIONARY_COLUMNS
        }
    )


def write_report(
    spark: SparkSession, report_dir: str, report_type: str, content: dict[str, Any]
) -> str:
    """Write a timestamped JSON report alongside any earlier reports and return its path."""
    now = datetime.now(UTC)
    path = f"{report_dir}/{report_type}-{now:%Y%m%dT%H%M%S%fZ}.json"
    FileSystem(spark, report_dir).write_json(
        path, {"timestamp": now.isoformat(), **content}
    )
    return path
