"""End-to-end tests for the command-line interface."""

import pytest

from keyferry.catalog import ORDERS
from keyferry.cli import main
from keyferry.queries.registry import QUERIES
from keyferry.storage.target import FieldTarget, LogOrderTarget
from tests.support.results import rows
from tests.support.tables import delete, order, publish, make_upsert, write_inputs


def test_end_to_end_migration(spark, tmp_path, capsys):
    source_arg = f"--source={tmp_path}/source"
    target_arg = f"--target={tmp_path}/target"
    log_arg = f"--log={tmp_path}/change_log.parquet"
    size_args = [
        "--customers=5",
        "--products=5",
        "--orders=20",
        "--order-items=40",
        "--payments=10",
    ]
    publish(tmp_path, [delete(0, 777)])

    assert main(["generate", f"--output={tmp_path}/source", *size_args], spark) == 0
    assert main(["copy", source_arg, target_arg], spark) == 0
    assert main(["migrate", source_arg, log_arg, target_arg], spark) == 0

    publish(tmp_path, [delete(1, 3)])
    assert (
        main(["replay", log_arg, target_arg, "--batch-size=1", "--group=second"], spark)
        == 0
    )
    assert main(["validate", source_arg, target_arg], spark) == 1
    assert main(["validate", source_arg, target_arg, "--screen"], spark) == 1
    capsys.readouterr()
    assert main(["status", source_arg, target_arg], spark) == 0
    assert "|orders|20|19|95.0|COMPLETE|" in capsys.readouterr().out.replace(" ", "")

    assert main(["repair", source_arg, target_arg], spark) == 0
    assert main(["compact", target_arg], spark) == 0
    assert f"{tmp_path}/target/changes/part=" in capsys.readouterr().out
    assert main(["export", target_arg, f"--output={tmp_path}/documents"], spark) == 0
    assert spark.read.json(f"{tmp_path}/documents/v000001/orders").count() == 20
    assert (
        main(["export", target_arg, "--delta", f"--output={tmp_path}/deltas"], spark)
        == 0
    )
    assert spark.read.json(f"{tmp_path}/deltas/exports/000001/orders").count() == 20


def test_query_saves_result(spark, awkward_folder, tmp_path):
    assert (
        main(
            ["query", "row_counts", awkward_folder, f"--save={tmp_path}/counts"], spark
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/counts").count() == 6


def test_query_accepts_parameters_and_export_timestamp(spark, tmp_path, capsys):
    folder = write_inputs(tmp_path, src_orders=[(1, 1, None, None, None, None)])
    for exported_at, expected_counts in [
        ("2031-01-01T00:00Z", "|1|0|0|0|0|PASS|"),
        ("2029-01-01T00:00Z", "|0|0|0|1|0|FAIL|"),
    ]:
        options = ["--cutoff=2030-01-01T00:00Z", f"--exported-at={exported_at}"]
        main(["query", "validate_as_of", folder, *options], spark.newSession())
        assert f"|orders{expected_counts}" in capsys.readouterr().out.replace(" ", "")


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert set(QUERIES) <= set(capsys.readouterr().out.split())


def test_copy_rejects_source_without_export_timestamp(spark, empty_folder, tmp_path):
    with pytest.raises(SystemExit, match="--exported-at"):
        main(["copy", f"--source={empty_folder}", f"--target={tmp_path}"], spark)


def test_log_order_mode_persists_through_compaction_and_late_changes(spark, tmp_path):
    folder = write_inputs(
        tmp_path, src_orders=[order(1, 5), order(2, 5), order(3, 5)], change_log=None
    )
    target_arg = f"--target={tmp_path}/target"
    log_arg = f"--log={tmp_path}/change_log.parquet"
    main(
        ["copy", f"--source={folder}", "--exported-at=2030-01-01T00:00Z", target_arg],
        spark,
    )
    publish(folder, [make_upsert(0, 1, 9, "newest"), make_upsert(2, 1, 1, "last")])
    main(["replay", log_arg, target_arg, "--log-order"], spark)
    main(["compact", target_arg], spark)
    publish(folder, [make_upsert(1, 1, 20, "late"), make_upsert(3, 2, 1, "stale")])
    main(["replay", log_arg, target_arg], spark)
    orders_df = LogOrderTarget(spark, f"{tmp_path}/target").table(ORDERS)
    assert rows(orders_df, "id", "status") == [(1, "last"), (2, "stale"), (3, "COPIED")]
    with pytest.raises(SystemExit, match="another way"):
        main(["replay", log_arg, target_arg, "--merge-fields"], spark)


@pytest.mark.parametrize(
    "merging, status", [("--merge-fields", "newest"), ("--log-order", "last")]
)
def test_migrate_applies_merge_mode_and_later_commands_reuse_it(
    spark, tmp_path, merging, status
):
    messages = [
        make_upsert(0, 1, 9, "newest"),
        make_upsert(1, 1, 1, "last"),
        delete(2, 2),
    ]
    folder = write_inputs(
        tmp_path / "in", src_orders=[order(1, 5), order(2, 5)], change_log=messages
    )
    source_args = [f"--source={folder}", "--exported-at=2030-01-01T00:00Z"]
    target_arg = f"--target={tmp_path}/target"
    assert (
        main(
            [
                "migrate",
                *source_args,
                f"--log={folder}/change_log.parquet",
                target_arg,
                merging,
            ],
            spark,
        )
        == 1
    )
    main(["export", target_arg, f"--output={tmp_path}/documents"], spark)
    assert rows(
        spark.read.json(f"{tmp_path}/documents/v000001/orders"), "_id", "status"
    ) == [(1, status)]


def test_field_merge_target_supports_second_copy_and_repair(spark, tmp_path):
    messages = [make_upsert(0, 1, 9, "drifted"), delete(1, 2), make_upsert(2, 4, 1)]
    first_folder = write_inputs(
        tmp_path / "first", src_orders=[order(1), order(2), order(3)], change_log=None
    )
    second_folder = write_inputs(
        tmp_path / "second", src_orders=[order(1), order(2), order(3, 7, "RECOPIED")]
    )
    target_arg = f"--target={tmp_path}/target"
    exported_at_arg = "--exported-at=2030-01-01T00:00Z"

    def run_and_get_statuses(*command):
        main([*command, target_arg], spark)
        return dict(
            rows(FieldTarget(spark, f"{tmp_path}/target").table(ORDERS), "id", "status")
        )

    main(["copy", f"--source={first_folder}", exported_at_arg, target_arg], spark)
    publish(first_folder, messages)
    main(
        [
            "replay",
            f"--log={first_folder}/change_log.parquet",
            "--merge-fields",
            target_arg,
        ],
        spark,
    )
    main(
        ["copy", f"--source={second_folder}", exported_at_arg, "--run=2", target_arg],
        spark,
    )
    assert run_and_get_statuses("compact") == {1: "drifted", 3: "RECOPIED", 4: "NEW"}
    assert run_and_get_statuses(
        "repair", f"--source={second_folder}", exported_at_arg
    ) == {1: "COPIED", 2: "COPIED", 3: "RECOPIED"}
    publish(first_folder, [make_upsert(3, 1, 2, "after"), delete(4, 3)])
    assert run_and_get_statuses(
        "replay", f"--log={first_folder}/change_log.parquet"
    ) == {1: "after", 2: "COPIED"}
