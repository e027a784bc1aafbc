"""Scratch storage for intermediate data, kept in a shared directory so that it survives executor loss."""

import re
from functools import cache
from tempfile import TemporaryDirectory
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from keyferry.session import setting

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-process session may go without one."""
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(_CHECKPOINT_DIR_SETTING, None) or current_checkpoint_dir
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        shared_dir = _get_process_temp_dir().name
    if not current_checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/keyferry-{uuid4().hex}"


def computed_once(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Use for results that are expensive to compute and read more than once."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory. Unlike a checkpoint, it is compact and columnar."""
    return _materialize_to(scratch_folder(df.sparkSession), df, *partition_by)


class Workspace:
    """A scratch directory for the steps of one long-running job, deleted when the ``with`` block exits.

    Each step's shuffle files are cleaned up once its result is written, so the job needs disk space only for its
    largest step, not all steps combined. Use ``materialize`` for results that must outlive the block.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = scratch_folder(spark)

    def keep(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Eagerly write ``df`` to the workspace and read it back."""
        return _materialize_to(f"{self._folder}/{uuid4().hex}", df, *partition_by)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        workspace_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            self._folder
        )
        workspace_path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(
            workspace_path, True
        )


@cache
def _get_process_temp_dir() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="keyferry-", ignore_cleanup_errors=True)


def _materialize_to(path: str, df: DataFrame, *partition_by: str) -> DataFrame:
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
