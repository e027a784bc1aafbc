"""Validate a target against its source and repair mismatched rows."""

import json
import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame

from keyferry.catalog import KEY, ROW_SCHEMA, SLOTS
from keyferry.functions.expressions import first_matching_label
from keyferry.operators.checksums import prune_matching_ranges
from keyferry.operators.compare import compare_rows, plan_repairs
from keyferry.operators.layout import pack_rows, unpack_rows
from keyferry.operators.offsets import with_consumed_flag
from keyferry.operators.replay import apply_resolved_changes, resolve_log
from keyferry.operators.snapshot import diff_snapshots
from keyferry.operators.verdicts import ALL_TABLES, OVERALL, run_validation_checks
from keyferry.sources.tables import Source
from keyferry.storage.files import write_report
from keyferry.storage.store import Dataset
from keyferry.storage.target import POSITIONS, Target

logger = logging.getLogger(__name__)

REPAIRS = Dataset("repairs", f"{ROW_SCHEMA}, source_ts timestamp, action string")
RECOVERED = Dataset("recovered", f"{ROW_SCHEMA}, source_ts timestamp, fault string")


@dataclass(frozen=True)
class Verdict:
    """The overall result, per-check results, JSON report path and the target ``rows`` that were validated."""

    passed: bool
    checks: DataFrame
    report: str
    rows: DataFrame


def validate(
    source: Source, target_rows: DataFrame, report_folder: str, screen: bool = False
) -> Verdict:
    """Run all checks, even if some fail, and write the report. Source and target data are not modified.

    With ``screen``, only key ranges whose checksums differ are compared row by row, which is far cheaper for
    large tables that mostly match. It finds the same failures, but the report's details cover only those ranges.
    """
    start_time = time.monotonic()
    source_and_target = (
        prune_matching_ranges(source.rows(), target_rows)
        if screen
        else (source.rows(), target_rows)
    )
    # Safe to collect: there is one row per check and table, regardless of table size.
    results = run_validation_checks(
        compare_rows(*source_and_target), source.keys()
    ).toArrow()
    results_by_check: dict[str, dict] = {}
    for row in results.to_pylist():
        check_name, table_name, details = (
            row.pop(name) for name in ("check_name", "table_name", "details")
        )
        results_by_check.setdefault(check_name, {})[table_name] = row | json.loads(
            details, parse_float=str
        )
    status = results_by_check.pop(OVERALL)[ALL_TABLES]["status"]
    report = {
        "status": status,
        "screened": screen,
        "seconds": time.monotonic() - start_time,
        "checks": results_by_check,
    }
    report_path = write_report(source.spark, report_folder, "validation", report)
    logger.info("validation: %s, see %s", status, report_path)
    return Verdict(
        status == "PASS",
        source.spark.createDataFrame(results).drop("details"),
        report_path,
        target_rows,
    )


def repair(source: Source, target: Target) -> tuple[DataFrame, Verdict]:
    """Rewrite only the mismatched rows from the source, then revalidate. Stop the consumer first.

    Returns each mismatched key with the ``action`` taken, and the new validation result. Both are saved in the target.
    """
    target.compact()
    with target.begin() as transaction:
        repairs = plan_repairs(
            compare_rows(source.rows(), target.rows()), source.exported_at
        )
        repairs = pack_rows(transaction.append(REPAIRS, unpack_rows(repairs)))
        target.overwrite(
            transaction,
            repairs.filter("action != 'skip'").selectExpr(
                "*", "action = 'delete' AS deleted"
            ),
        )
    return repairs.select(*KEY, "action"), validate(
        source, target.rows(), target.reports
    )


def recover_lost_changes(log: DataFrame, target: Target) -> DataFrame:
    """Reapply changes that are missing from an adopted target even though its consumer committed their offsets.

    Returns each recovered row with its ``fault``: missing, undeleted or stale. Committed offsets are unchanged.
    Must run before the consumer resumes; otherwise an old delete could remove a row that has since been recreated.
    """
    target.compact()
    with target.begin() as transaction:
        if target.folders(POSITIONS):
            raise RuntimeError("the consumer has already resumed; use repair instead")
        consumed_log = (
            with_consumed_flag(log, target.positions())
            .filter("consumed")
            .drop("consumed")
        )
        expected_rows = apply_resolved_changes(
            target.base(), resolve_log(consumed_log, SLOTS)
        )
        fault_expr = first_matching_label(
            missing="added", undeleted="deleted", stale="true"
        )
        mismatches = diff_snapshots(target.base(), expected_rows).selectExpr(
            "* EXCEPT (added, deleted)", f"{fault_expr} AS fault"
        )
        recovered_rows = transaction.append(RECOVERED, unpack_rows(mismatches))
        target.overwrite(
            transaction,
            pack_rows(recovered_rows).selectExpr("*", "fault = 'undeleted' AS deleted"),
        )
    return recovered_rows
