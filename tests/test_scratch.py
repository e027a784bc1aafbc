"""Tests that intermediate results use the shared scratch folder and each workspace cleans up only its own files."""

from pathlib import Path
from urllib.parse import urlparse

from keyferry.storage.scratch import Workspace, shared_folder, materialize


def files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_workspace_cleans_up_only_its_own_files(spark):
    with Workspace(spark) as outer_workspace:
        outer_df = outer_workspace.keep(spark.range(3))
        with Workspace(spark) as inner_workspace:
            inner_df = inner_workspace.keep(spark.range(5))
            result_df = materialize(inner_df.filter("id > 0"))
        assert not any(path.exists() for path in files(inner_df))
        assert (result_df.count(), outer_df.count()) == (4, 3)
    assert all(
        urlparse(shared_folder(spark)).path in str(path) for path in files(result_df)
    )
