"""Individual reconciliation checks between the source and the target document store."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from keyferry.catalog import (
    AUDITED_TABLES,
    CUSTOMERS,
    KEY,
    ORDERS,
    TABLES,
    VALUE_COLUMNS,
    Table,
    get_slots,
    get_tables_with_column,
)
from keyferry.functions.expressions import case_when, timestamp_literal
from keyferry.operators import audits, checksums, compare, drift, keys
from keyferry.operators.chunks import with_chunk_id
from keyferry.operators.documents import parse_documents
from keyferry.operators.layout import in_tables, union_all
from keyferry.session import run_concurrently
from keyferry.sources.inputs import Inputs

DEFAULT_CUTOFF = datetime(2025, 3, 3, 9, 30, tzinfo=UTC)


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare source and target row counts, per table and in total."""
    return keys.row_counts(*_load_keys(spark, folder))


def collection_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each expected table exists in the target and report any unexpected tables."""
    return keys.check_table_presence(Inputs(spark, folder).all_document_keys())


def key_sample_check(
    spark: SparkSession, folder: str, size: int = 1000, seed: int = 42
) -> DataFrame:
    """Check whether a seeded random sample of each table's keys exists in the target."""
    source_keys, target_keys = _load_keys(spark, folder)
    return keys.with_found_flag(keys.sample_keys(source_keys, size, seed), target_keys)


def newest_keys_check(spark: SparkSession, folder: str, size: int = 1000) -> DataFrame:
    """Check whether the highest source keys exist in the target, and vice versa."""
    source_keys, target_keys = _load_keys(spark, folder)

    def check_side(
        side: str, side_keys: DataFrame, lookup_keys: DataFrame
    ) -> DataFrame:
        flagged_keys = keys.with_found_flag(
            keys.get_highest_keys(side_keys, size), lookup_keys
        )
        return flagged_keys.selectExpr(
            "table_name", f"'{side}' AS side", "id", "rank_no", "found"
        )

    jobs = [
        partial(check_side, "source", source_keys, target_keys),
        partial(check_side, "target", target_keys, source_keys),
    ]
    return union_all(run_concurrently(spark, jobs))


def missing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return source keys missing from the target, with their chunk id and source timestamp."""
    inputs = Inputs(spark, folder)
    missing_rows = keys.exclude_keys(inputs.source.rows(), inputs.document_keys())
    return with_chunk_id(missing_rows).selectExpr(
        *KEY, "chunk_id", "source_ts AS row_clock"
    )


def extra_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return target keys with no source row, flagging documents written after the source export."""
    inputs = Inputs(spark, folder)
    extra_rows = parse_documents(
        keys.exclude_keys(inputs.documents(), inputs.source.keys()), slots=[]
    )
    after_export_expr = f"(source_ts > {timestamp_literal(inputs.source.exported_at)}) IS TRUE AS after_export"
    return extra_rows.selectExpr(*KEY, "source_ts AS stored_ts", after_export_expr)


def missing_key_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Group missing rows into contiguous key ranges for backfilling."""
    return keys.find_missing_key_ranges(*_load_keys(spark, folder))


def missing_keys_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Find keys missing from the target using compact bitmaps instead of a join."""
    return keys.find_missing_keys_by_bitmap(*_load_keys(spark, folder))


def range_checksum(spark: SparkSession, folder: str) -> DataFrame:
    """Compare source and target row counts and id sums per key range to cheaply locate missing and extra keys."""
    return checksums.compute_range_checksums(*_load_keys(spark, folder))


def content_checksum(spark: SparkSession, folder: str) -> DataFrame:
    """Compute full-row checksums per key range to detect content drift."""
    return checksums.compute_content_checksums(*_rows(spark, folder))


def checksum_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Find mismatched key ranges, narrowing the range width from 100,000 ids to 100."""
    return checksums.find_mismatched_ranges(*_rows(spark, folder))


def amount_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compare order and payment totals between source and target."""
    return checksums.compare_amount_totals(
        *_rows(spark, folder, AUDITED_TABLES, [t.amount for t in AUDITED_TABLES])
    )


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare order and payment counts by status between source and target."""
    return checksums.compare_value_counts(
        *_rows(spark, folder, get_tables_with_column("status"), ["status"]), "status"
    )


def table_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each key as same, changed, missing or extra."""
    return compare.table_diff(compare.compare_rows(*_rows(spark, folder)))


def field_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Return each field that differs between a document and its source row, with both values."""
    return compare.field_mismatches(compare.compare_rows(*_rows(spark, folder)))


def column_match_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the match rate per column to detect incorrect type mappings."""
    return compare.column_match_rates(compare.compare_rows(*_rows(spark, folder)))


def row_sample_check(
    spark: SparkSession, folder: str, size: int = 100, seed: int = 7
) -> DataFrame:
    """Compare a seeded random sample of each table's rows with the target, parsing only the sampled documents."""
    inputs = Inputs(spark, folder)
    sampled_keys = keys.sample_keys(inputs.source.keys(), size, seed)
    source_rows, documents = (
        keys.filter_by_keys(df, sampled_keys)
        for df in (inputs.source.rows(), inputs.documents())
    )
    comparison = compare.compare_rows(source_rows, parse_documents(documents))
    result_expr = case_when(
        "kind", {"same": "'match'", "changed": "'mismatch'"}, "kind"
    )
    return comparison.selectExpr(*KEY, "sample_no", f"{result_expr} AS result")


def schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check documents for schema drift, reporting missing and extra fields, JSON types and incompatible values."""
    return drift.detect_document_drift(Inputs(spark, folder).documents())


def marker_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the marker order has reached the target as paid and report its replication lag."""
    return compare.get_marker_state(*_rows(spark, folder, [ORDERS], ["status"]))


def replication_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Count stale documents and measure how far they lag behind their source rows."""
    return compare.measure_staleness(*_rows(spark, folder, columns=[]))


def validate_as_of(
    spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Validate each table while writes continue, treating rows changed after ``cutoff`` as in flight."""
    return compare.diff_as_of(compare.compare_rows(*_rows(spark, folder)), cutoff)


def fk_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Find documents whose foreign key references a parent missing from the target."""
    _, child_rows = _rows(
        spark, folder, audits.CHILD_TABLES, list(audits.PARENT_TABLE_BY_COLUMN)
    )
    source_keys, target_keys = _load_keys(spark, folder)
    return audits.find_orphans(child_rows, target_keys, source_keys)


def duplicate_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Find customer documents with duplicate emails, along with the source customer that owns each email."""
    source_rows, target_rows = _rows(spark, folder, [CUSTOMERS], ["email"])
    return audits.find_unique_violations(target_rows, source_rows, "email")


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicates in source and target ids and unique columns. Copying and comparison assume there are none."""
    sides = zip(
        ("source", "target"), _rows(spark, folder, columns=audits.UNIQUE_COLUMNS)
    )
    return union_all(
        audits.count_duplicate_values(rows).selectExpr(f"'{side}' AS side", "*")
        for side, rows in sides
    )


def not_null_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count documents with a null or missing value in each required column."""
    return audits.count_null_violations(
        parse_documents(
            Inputs(spark, folder).documents(), get_slots(audits.REQUIRED_COLUMNS)
        )
    )


def _load_keys(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, folder)
    return inputs.source.keys(), inputs.document_keys()


def _rows(
    spark: SparkSession,
    folder: str,
    tables: Sequence[Table] = TABLES,
    columns: Sequence[str] = VALUE_COLUMNS,
) -> tuple[DataFrame, DataFrame]:
    """Load the source rows and target documents for ``tables``, parsing only ``columns`` from the documents."""
    inputs = Inputs(spark, folder)
    return inputs.source.rows(tables), parse_documents(
        inputs.documents().filter(in_tables(tables)), get_slots(columns)
    )
