"""Queries to plan, run, resume and monitor the bulk copy."""

from pyspark.sql import DataFrame, SparkSession

from keyferry.catalog import TIMESTAMP_COLUMNS, KEY, MONEY_COLUMNS, ROW_COLUMNS
from keyferry.functions.expressions import alias_exprs
from keyferry.operators import chunks, progress
from keyferry.operators.documents import ID_FIELD, STORED_TIME_FIELD
from keyferry.operators.layout import named_value_exprs
from keyferry.plans.copy import BulkCopy, merge_snapshot
from keyferry.plans.export import export_documents
from keyferry.sources.inputs import Inputs
from keyferry.storage.scratch import scratch_folder
from keyferry.storage.target import Target


def bulk_copy(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Copy the source tables into a target with checkpointing and return the stored rows."""
    target = Target(spark, output or scratch_folder(spark))
    BulkCopy(Inputs(spark, folder).source, target).run()
    return target.rows().selectExpr(*KEY, *named_value_exprs(), "source_ts")


def bulk_copy_guarded(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge the source into the existing documents without overwriting newer ones. Return each row and its action."""
    inputs = Inputs(spark, folder)
    target = Target(spark, output or scratch_folder(spark))
    target.adopt(inputs.documents())
    return merge_snapshot(inputs.source, target).selectExpr(
        *ROW_COLUMNS, "source_ts", "action"
    )


def bulk_copy_resume(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Copy only the chunks not marked complete in the chunk log and return the results per chunk."""
    inputs = Inputs(spark, folder)
    target = Target(spark, output or scratch_folder(spark))
    target.adopt(inputs.documents())
    copy_job = BulkCopy(inputs.source, target, earlier_attempts=inputs.chunk_log())
    copy_job.run()
    return copy_job.copied_chunks()


def document_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the source as JSON Lines and return each document with its id, monetary value and timestamps."""
    documents = export_documents(
        Inputs(spark, folder).source.rows(), output or scratch_folder(spark)
    )
    field_types = {ID_FIELD: "bigint", **dict.fromkeys(MONEY_COLUMNS, "double")}
    field_types |= dict.fromkeys([*TIMESTAMP_COLUMNS, STORED_TIME_FIELD], "string")
    schema = ", ".join(f"{name} {data_type}" for name, data_type in field_types.items())
    parsed_documents = documents.selectExpr(
        "*", f"inline(array(from_json(doc, '{schema}')))"
    )
    return parsed_documents.select(
        "table_name",
        *alias_exprs(
            doc_id=ID_FIELD,
            doc="doc",
            money_value=f"coalesce({', '.join(MONEY_COLUMNS)})",
            created_text="created_at",
            updated_text="updated_at",
            source_ts_text=STORED_TIME_FIELD,
        ),
    )


def key_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source table's row count, key range and the chunks that range spans."""
    return chunks.get_key_bounds(Inputs(spark, folder).source.keys())


def chunk_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each table's non-empty chunks and their key density."""
    return chunks.plan_chunks(Inputs(spark, folder).source.keys())


def balanced_key_ranges(
    spark: SparkSession, folder: str, workers: int = 8
) -> DataFrame:
    """Compute id split points that partition each table evenly across ``workers`` readers, even with skewed keys."""
    return chunks.compute_split_points(Inputs(spark, folder).source.keys(), workers)


def pending_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the chunks that are still pending according to the chunk log."""
    inputs = Inputs(spark, folder)
    return chunks.get_pending_chunks(inputs.source.keys(), inputs.chunk_log())


def resume_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return each table's safe resume id and the rows that resuming after its highest completed chunk would skip."""
    inputs = Inputs(spark, folder)
    return chunks.find_resume_points(inputs.source.keys(), inputs.chunk_log())


def finished_chunk_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find chunks marked complete that have missing rows. Resuming the copy would not repair them."""
    inputs = Inputs(spark, folder)
    return chunks.find_chunks_with_missing_rows(
        inputs.source.keys(), inputs.document_keys(), inputs.chunk_log()
    )


def checkpoint_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each copy run's state and resume id per table, parsed from possibly corrupt checkpoint files."""
    return progress.parse_checkpoint_states(Inputs(spark, folder).checkpoint_files())


def copy_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows copied, percent complete and throughput at each chunk completion in the chunk log."""
    inputs = Inputs(spark, folder)
    return progress.compute_copy_progress(inputs.source.keys(), inputs.chunk_log())


def copy_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize record counts, failures, duration and throughput from the chunk log, per table and in total."""
    return progress.summarize_copy(Inputs(spark, folder).chunk_log())
