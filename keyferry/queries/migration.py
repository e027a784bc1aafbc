"""End-to-end jobs: migration, migration under load, recovery, validation, repair and cutover readiness."""

from pyspark.sql import DataFrame, SparkSession

from keyferry.catalog import (
    KEY_ID_FIRST,
    CHUNK_WIDTH,
    CONSUMER_GROUP,
    COPY_WORKERS,
    KEY,
    SLOTS,
    VALUE_COLUMNS,
)
from keyferry.functions.expressions import struct_expr
from keyferry.operators import progress, verdicts
from keyferry.operators.compare import compare_rows
from keyferry.operators.documents import parse_documents
from keyferry.operators.layout import named_value_exprs
from keyferry.operators.offsets import get_committed_offsets
from keyferry.operators.snapshot import with_live_flag
from keyferry.plans.copy import BulkCopy
from keyferry.plans.export import generate_tables
from keyferry.plans.migration import migrate, migrate_under_load, recover
from keyferry.plans.validate import recover_lost_changes, repair, validate
from keyferry.plans.writes import CAPTURED_CHANGES
from keyferry.sources.inputs import Inputs
from keyferry.sources.tables import ParquetSource
from keyferry.storage.scratch import scratch_folder
from keyferry.storage.target import Target
from keyferry.storage.working_copy import WorkingCopy


def migration_run(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Copy the tables, replay the change log and validate. Return the target rows even if validation fails."""
    inputs = Inputs(spark, folder)
    target = Target(spark, output or scratch_folder(spark))
    result = migrate(BulkCopy(inputs.source, target), inputs.change_feed())
    return result.rows.selectExpr(*KEY, *named_value_exprs(), "source_ts")


def migration_under_load(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    workers: int = COPY_WORKERS,
    chunk_width: int = CHUNK_WIDTH,
    batch_size: int | None = None,
    group: str = CONSUMER_GROUP,
) -> DataFrame:
    """Migrate while applying write requests to the source, then validate against the final source state.

    Return the target rows, each with its ``changes`` count and whether it ``matches`` the final source row.
    """
    inputs = Inputs(spark, folder)
    output = output or scratch_folder(spark)
    live_source = WorkingCopy(inputs.source, f"{output}/source")
    copy_job = BulkCopy(
        inputs.source,
        Target(spark, f"{output}/target"),
        chunk_width=chunk_width,
        workers=workers,
    )
    target_rows = migrate_under_load(
        copy_job, live_source, inputs.write_requests(), batch_size, group
    ).rows
    final_source_rows = live_source.rows().selectExpr(
        *KEY, f"{struct_expr(*SLOTS)} AS final"
    )
    change_counts = (
        live_source.store.read(CAPTURED_CHANGES).groupBy(*KEY_ID_FIRST).count()
    )
    validation_exprs = [
        "coalesce(count, 0) AS changes",
        f"final <=> {struct_expr(*SLOTS)} AS matches",
    ]
    joined = target_rows.join(change_counts, KEY_ID_FIRST, "left").join(
        final_source_rows, KEY_ID_FIRST, "left"
    )
    return joined.selectExpr(*KEY, *named_value_exprs(), "source_ts", *validation_exprs)


def lost_change_recovery(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Replay changes lost in an outage (offset committed but data never written) and return the repaired rows."""
    inputs = Inputs(spark, folder)
    target = Target(spark, output or scratch_folder(spark))
    target.adopt(inputs.documents(), get_committed_offsets(inputs.offset_commits()))
    return recover_lost_changes(inputs.change_log(), target).select(
        *KEY, "fault", *VALUE_COLUMNS, "source_ts"
    )


def crash_recovery(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Resume a crashed copy and consumer from their checkpoints and return the remaining differences per table."""
    return recover(
        Inputs(spark, folder), Target(spark, output or scratch_folder(spark))
    )


def validation_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run all validation checks on the documents, write a JSON report and return the failures per check."""
    inputs = Inputs(spark, folder)
    return validate(
        inputs.source,
        parse_documents(inputs.documents()),
        output or scratch_folder(spark),
    ).checks


def target_repair(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Repair mismatched documents from the source and return each affected key with its action and final state."""
    inputs = Inputs(spark, folder)
    target = Target(spark, output or scratch_folder(spark))
    target.adopt(inputs.documents())
    actions, _ = repair(inputs.source, target)
    return with_live_flag(actions, target.rows())


def migration_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the migration's row counts, percent complete and checkpoint state, per table and in total."""
    inputs = Inputs(spark, folder)
    return progress.compute_migration_status(
        inputs.source.keys(), inputs.document_keys(), inputs.checkpoint_files()
    )


def mismatch_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each mismatched key by cause: consumer lag, a newer change, an incomplete chunk or a real error."""
    inputs = Inputs(spark, folder)
    return verdicts.mismatch_causes(
        compare_rows(inputs.source.rows(), parse_documents(inputs.documents())),
        inputs.change_log(),
        get_committed_offsets(inputs.offset_commits()),
        inputs.chunk_log(),
        inputs.source.exported_at,
    )


def cutover_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether applications can cut over to the target and report any blockers."""
    inputs = Inputs(spark, folder)
    return verdicts.check_cutover_readiness(
        compare_rows(inputs.source.rows(), parse_documents(inputs.documents())),
        inputs.source.keys(),
        inputs.delivery_positions(),
        get_committed_offsets(inputs.offset_commits()),
        inputs.chunk_log(),
    )


def synthetic_tables(
    spark: SparkSession, folder: str, output: str | None = None, seed: int = 42
) -> DataFrame:
    """Write synthetic tables matching the source sizes, to test a migration without real data. Return their rows."""
    source = Inputs(spark, folder).source
    output = output or scratch_folder(spark)
    generate_tables(spark, output, source.sizes(), seed)
    return (
        ParquetSource(spark, output, source.exported_at)
        .rows()
        .selectExpr(*KEY, *named_value_exprs())
    )
