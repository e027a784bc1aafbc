"""Atomic commits of multiple Parquet writes together with their progress metadata.

Spark writes each result to a new directory, called a *part*. A versioned manifest then lists the live parts
and some metadata (``notes``), such as the last streaming batch. Data and progress are therefore committed
atomically, and readers get snapshot isolation::

    <store>/manifests/<version>/manifest.json
    <store>/<dataset>/part=<tier>-<id>/[table_name=<table>/]*.parquet
"""

from collections.abc import Callable, Iterable
from contextlib import suppress
from dataclasses import dataclass
from typing import Any, Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keyferry.catalog import Table
from keyferry.storage.files import FileSystem, parquet_writer

# Number of parts in a tier that triggers a merge into a single part in the next tier.
MERGE_AT = 16


class ConflictError(RuntimeError):
    """A concurrent job modified state that the transaction depends on. Nothing was committed; rerun the job."""


@dataclass(frozen=True)
class Dataset:
    """A table in a store. ``fold`` compacts the rows of any subset of its parts, preserving their logical content."""

    name: str
    schema: str
    by_table: bool = False
    fold: Callable[[DataFrame], DataFrame] | None = None


class Store:
    """The datasets in one directory, as of the last ``refresh``, ``begin`` or commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.files = FileSystem(spark, self.path)
        self.version = 0
        self.notes: dict[str, Any] = {}
        self.live_folders: list[str] = []
        self.refresh()

    def refresh(self) -> None:
        """Load the latest manifest, found by exponential search in O(log n) existence checks."""
        version, step = self.version, 1
        while step:
            if self.files.exists(self._manifest_folder(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > self.version:
            manifest = self._read_manifest(version)
            self.version, self.notes, self.live_folders = (
                version,
                manifest["notes"],
                manifest["folders"],
            )

    def folders(self, dataset: Dataset, table: Table | None = None) -> list[str]:
        """Return the live directories of a dataset, or of one table in it, relative to the store root."""
        suffix = f"/table_name={table.name}" if table else ""
        return [
            f
            for f in self.live_folders
            if f.startswith(f"{dataset.name}/") and f.endswith(suffix)
        ]

    def read(self, dataset: Dataset, table: Table | None = None) -> DataFrame:
        """Read all live parts without applying ``dataset.fold``."""
        return self.scan(dataset, self.folders(dataset, table))

    def folded(self, dataset: Dataset) -> DataFrame:
        """Read all live parts, compacted with ``dataset.fold``. Each part must have been compacted on write."""
        df = self.read(dataset)
        return (
            dataset.fold(df) if len(_get_part_paths(self.folders(dataset))) > 1 else df
        )

    def scan(
        self, dataset: Dataset, folders: list[str], schema: StructType | None = None
    ) -> DataFrame:
        """Read the given directories of a dataset."""
        if not folders:
            return self.spark.createDataFrame([], schema or dataset.schema).limit(0)
        reader = self.spark.read.schema(schema or dataset.schema)
        reader = reader.option("basePath", f"{self.path}/{dataset.name}")
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders)).drop(
            "part"
        )

    def begin(self) -> "Transaction":
        """Start a transaction on the latest version. Read any data it depends on after this call."""
        self.refresh()
        return Transaction(self)

    def consolidate(self, dataset: Dataset) -> None:
        """Merge small parts using tiered compaction, so each row is rewritten only O(log n) times."""
        for tier in range(1 + max(map(_parse_tier, self.folders(dataset)), default=0)):
            folders = [
                folder
                for folder in self.folders(dataset)
                if _parse_tier(folder) == tier
            ]
            if dataset.fold and len(_get_part_paths(folders)) >= MERGE_AT:
                # If a concurrent job has already removed these parts, there is nothing left to merge.
                with suppress(ConflictError), Transaction(self) as transaction:
                    transaction.retire(folders)
                    transaction.append(
                        dataset,
                        dataset.fold(self.scan(dataset, folders)),
                        tier=tier + 1,
                    )

    def release(self, dataset: Dataset, folder: str) -> None:
        """Move a dataset's committed files to ``folder``, for readers that do not support manifests.

        Never exposes duplicate or uncommitted files. If interrupted, the next call completes the move.
        """
        self.files.make_folder(folder)
        transaction = self.begin()
        for src_dir in self.folders(dataset):
            dest_dir = "/".join([folder, *src_dir.split("/")[2:]])
            self.files.make_folder(dest_dir)
            for name in self.files.names(f"{self.path}/{src_dir}"):
                if name.endswith(".parquet"):
                    self.files.move(
                        f"{self.path}/{src_dir}/{name}", f"{dest_dir}/{name}"
                    )
        if self.folders(dataset):
            transaction.retire(self.folders(dataset))
            transaction.commit()

    def unused_parts(self) -> list[str]:
        """Return the parts not referenced by the latest manifest. They are safe to delete while no job is running."""
        self.refresh()
        live_parts = _get_part_paths(self.live_folders)
        datasets = [name for name in self.files.names(self.path) if name != "manifests"]
        parts = (
            f"{name}/{part}"
            for name in datasets
            for part in self.files.names(f"{self.path}/{name}")
        )
        return [
            f"{self.path}/{part}"
            for part in parts
            if "/part=" in part and part not in live_parts
        ]

    def publish(self, folders: list[str], notes: dict[str, Any]) -> bool:
        """Try to write the next manifest. Returns False if a concurrent job committed that version first."""
        version = self.version + 1
        manifest = {"id": uuid4().hex, "folders": folders, "notes": notes}
        self.files.publish_once(
            self._manifest_folder(version),
            lambda staging_dir: self.files.write_json(
                f"{staging_dir}/manifest.json", manifest
            ),
        )
        self.refresh()
        return self._read_manifest(version)["id"] == manifest["id"]

    def _manifest_folder(self, version: int) -> str:
        return f"{self.path}/manifests/{version:012d}"

    def _read_manifest(self, version: int) -> dict[str, Any]:
        return self.files.read_json(f"{self._manifest_folder(version)}/manifest.json")


class Transaction:
    """An atomic update of parts and metadata. As a context manager, it commits unless the block raises."""

    def __init__(self, store: Store):
        self.store = store
        self.datasets: set[Dataset] = set()
        self._added: list[str] = []
        self._retired: set[str] = set()
        self._notes: dict[str, Any] = {}
        self._notes_before: dict[str, Any] = {}

    def append(
        self, dataset: Dataset, df: DataFrame, table: Table | None = None, tier: int = 0
    ) -> DataFrame:
        """Write ``df`` as a new part and read it back, including any columns outside the dataset's schema.

        Pass ``table`` if all rows belong to it, to avoid a sort on write.
        """
        part = f"{dataset.name}/part={tier}-{uuid4().hex}"
        folders = [f"{part}/table_name={table.name}" if table else part]
        path = f"{self.store.path}/{folders[0]}"
        if table:
            parquet_writer(df.drop("table_name")).parquet(path)
        elif dataset.by_table:
            parquet_writer(df).partitionBy("table_name").parquet(path)
            folders = [
                f"{part}/{name}" for name in self.store.files.names(path) if "=" in name
            ]
        else:
            parquet_writer(df).parquet(path)
        self.datasets.add(dataset)
        self._added.extend(folders)
        return self.store.scan(dataset, folders, df.schema).selectExpr(*df.columns)

    def replace(self, dataset: Dataset, df: DataFrame) -> DataFrame:
        """Overwrite the entire dataset with ``df`` and return the written rows."""
        self.retire(self.store.folders(dataset))
        return self.append(dataset, df)

    def retire(self, folders: Iterable[str]) -> None:
        """Remove ``folders`` from the manifest on commit. Their files are retained for active readers."""
        self._retired.update(folders)

    def note(self, name: str, value: Any) -> None:
        """Set a small JSON metadata value. The commit fails if a concurrent job changes it first."""
        self._notes_before.setdefault(name, self.store.notes.get(name))
        self._notes[name] = value

    def commit(self) -> None:
        """Commit on top of any concurrent commits, or raise ``ConflictError`` if they conflict."""
        store = self.store
        while True:
            store.refresh()
            conflicting_keys = [
                name
                for name, value in self._notes_before.items()
                if store.notes.get(name) != value
            ]
            if conflicting_keys or not self._retired.issubset(store.live_folders):
                raise ConflictError(
                    f"another job changed {', '.join(conflicting_keys) or 'parts'} in {store.path}"
                )
            retained_folders = [
                folder for folder in store.live_folders if folder not in self._retired
            ]
            if store.publish(retained_folders + self._added, store.notes | self._notes):
                return

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        if exc_type is None:
            self.commit()


def _get_part_paths(folders: Iterable[str]) -> set[str]:
    return {"/".join(folder.split("/")[:2]) for folder in folders}


def _parse_tier(folder: str) -> int:
    return int(folder.partition("/part=")[2].partition("-")[0])
