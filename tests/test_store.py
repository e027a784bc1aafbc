"""Tests for atomic commits, reader isolation and concurrent writers."""

from types import SimpleNamespace

import pytest

from keyferry.storage import store as store_module
from keyferry.storage.files import FileSystem
from keyferry.storage.scratch import shared_folder
from keyferry.storage.store import ConflictError, Dataset, Store
from tests.support.results import rows

NUMBERS = Dataset("numbers", "id bigint", fold=lambda df: df.distinct())


def add(store, number):
    with store.begin() as transaction:
        transaction.append(
            NUMBERS, store.spark.range(number, number + 1, numPartitions=1)
        )


def test_failed_transaction_commits_no_rows_or_metadata(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(OSError), store.begin() as transaction:
        transaction.append(NUMBERS, spark.range(3))
        transaction.note("done", True)
        raise OSError
    reopened = Store(spark, str(tmp_path))
    assert (rows(reopened.read(NUMBERS)), reopened.notes) == ([], {})
    assert len(reopened.unused_parts()) == 1


def test_concurrent_appends_both_commit(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    with first_writer.begin() as transaction:
        transaction.append(NUMBERS, spark.range(1))
        add(second_writer, 7)
    assert rows(first_writer.read(NUMBERS)) == [(0,), (7,)]


@pytest.mark.parametrize(
    "clash",
    [
        lambda txn: txn.note("batch", 1),
        lambda txn: txn.retire(txn.store.folders(NUMBERS)),
    ],
)
def test_second_conflicting_commit_is_rejected(spark, tmp_path, clash):
    add(Store(spark, str(tmp_path)), 1)
    first_txn, second_txn = (Store(spark, str(tmp_path)).begin() for _ in range(2))
    clash(first_txn)
    clash(second_txn)
    first_txn.commit()
    with pytest.raises(ConflictError):
        second_txn.commit()


def test_publish_once_does_not_overwrite_concurrent_publish(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    folder = f"{tmp_path}/result"

    def write_with_concurrent_publish(staging_dir):
        fs.write_json(f"{staging_dir}/content.json", "loser")
        fs.publish_once(
            folder,
            lambda other_staging_dir: fs.write_json(
                f"{other_staging_dir}/content.json", "winner"
            ),
        )

    fs.publish_once(folder, write_with_concurrent_publish)
    assert fs.read_json(f"{folder}/content.json") == "winner"


def test_tiered_compaction_merges_small_parts_and_preserves_reader_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MERGE_AT", 2)
    store = Store(spark, str(tmp_path))
    add(store, 0)
    snapshot_df = store.read(NUMBERS)
    for number in (1, 1, 2, 3):
        add(store, number)
        store.consolidate(NUMBERS)
    assert len(store.folders(NUMBERS)) == 2
    assert rows(Store(spark, str(tmp_path)).folded(NUMBERS)) == [(0,), (1,), (2,), (3,)]
    assert rows(snapshot_df) == [(0,)]


def make_fake_cluster_session(settings):
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_scratch_space_requires_checkpoint_dir():
    assert (
        shared_folder(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_cluster_session({}))
