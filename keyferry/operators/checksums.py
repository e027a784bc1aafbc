"""Reconcile source and target using aggregates. Only partial aggregates are shuffled, never the rows."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyferry.catalog import (
    AUDITED_TABLES,
    CHECKSUM_WIDTH,
    CHUNK_WIDTH,
    KEY,
    MARKER_ID,
    ORDERS,
    SLOT_BY_COLUMN,
    SLOTS,
)
from keyferry.functions.expressions import MIN_LONG, case_when, floor_to, alias_exprs
from keyferry.operators.keys import SIDE_COUNTS
from keyferry.operators.layout import (
    FIELD_ERROR_MASKS,
    union_source_and_target,
    in_mask,
    in_tables,
    aggregate_per_table,
    slot_mask,
    packed_value_expr,
)
from keyferry.operators.skew import broadcast_or_salted_join
from keyferry.storage.scratch import computed_once

# Totals that differ by less than this are considered equal.
TOTAL_TOLERANCE = Decimal("0.10")
DRILLDOWN_WIDTHS = (100_000, 10_000, 1_000, 100)


def audited_amount(prefix: str = "") -> str:
    """Return a SQL expression for a row's audited amount column."""
    return case_when(
        "table_name",
        {table.name: prefix + SLOT_BY_COLUMN[table.amount] for table in AUDITED_TABLES},
    )


def with_key_range(
    df: DataFrame, source_keys: DataFrame, width: int = CHECKSUM_WIDTH
) -> DataFrame:
    """Add ``range_start`` and the id's ``range_offset``. Ranges are aligned to each table's minimum source id."""
    range_alignment = aggregate_per_table(
        source_keys, phase=f"pmod(coalesce(min(id), 0), {width})"
    )
    offset = f"pmod(pmod(id, {width}) - phase, {width})"
    return df.join(F.broadcast(range_alignment), "table_name", "left").selectExpr(
        *df.columns,
        f"try_subtract(id, {offset}) AS range_start",
        f"{offset} AS range_offset",
    )


def compute_range_checksums(
    source_keys: DataFrame, target_keys: DataFrame, width: int = CHECKSUM_WIDTH
) -> DataFrame:
    """Compute the source and target row counts and id sums per key range."""
    ranges = with_key_range(
        union_source_and_target(source_keys, target_keys), source_keys, width
    )
    sums = ranges.groupBy("table_name", "range_start").agg(
        *alias_exprs(
            **SIDE_COUNTS,
            source_offsets="sum(IF(is_source, range_offset, 0))",
            target_offsets="sum(IF(is_source, 0, range_offset))",
        )
    )
    start_expr = "CAST(range_start AS decimal(19,0))"
    id_sums = {
        f"{side}_id_sum": f"CAST({start_expr} * {side}_rows + {side}_offsets AS decimal(38,0))"
        for side in ("source", "target")
    }
    matches = "source_rows = target_rows AND source_offsets = target_offsets"
    return sums.select(
        "table_name",
        "range_start",
        *SIDE_COUNTS,
        *alias_exprs(**id_sums, matches=matches),
    )


def compute_content_checksums(
    source: DataFrame,
    target: DataFrame,
    width: int = CHECKSUM_WIDTH,
    with_flaws: bool = False,
) -> DataFrame:
    """Compute an order-independent 128-bit digest of each side's ids and values per key range.

    Absent and invalid (``unfit``) fields hash as null, unless ``with_flaws`` adds their error masks to the digest.
    """

    def hash_rows(df: DataFrame) -> DataFrame:
        error_masks = [
            f"nullif({mask}, 0)"
            for mask in FIELD_ERROR_MASKS
            if with_flaws and mask in df.columns
        ]
        # Hash functions skip nulls, so include a null mask to detect a value shifting to an adjacent column.
        hash_inputs = ", ".join(
            ["id", slot_mask(lambda slot: f"{slot} IS NULL"), *SLOTS, *error_masks]
        )
        return df.select(
            *KEY,
            *alias_exprs(
                high=f"xxhash64(1, {hash_inputs})", low=f"xxhash64(2, {hash_inputs})"
            ),
        )

    def digest_expr(side_filter: str) -> str:
        return " || ".join(
            f"lpad(hex(bit_xor(IF({side_filter}, {half}, 0L))), 16, '0')"
            for half in ("high", "low")
        )

    ranges = union_source_and_target(hash_rows(source), hash_rows(target)).groupBy(
        "table_name", *alias_exprs(range_start=floor_to("id", width))
    )
    digests = alias_exprs(
        **SIDE_COUNTS,
        source_digest=digest_expr("is_source"),
        target_digest=digest_expr("NOT is_source"),
    )
    return ranges.agg(*digests).selectExpr(
        "*", "source_digest = target_digest AS matches"
    )


def prune_matching_ranges(
    source: DataFrame, target: DataFrame, width: int = CHUNK_WIDTH
) -> tuple[DataFrame, DataFrame]:
    """Drop key ranges with matching digests from both sides, always keeping the marker's range.

    This costs a second scan, but avoids nearly all the shuffle of a row comparison if the sides mostly match.
    """
    has_marker = f"{in_tables([ORDERS])} AND range_start = {MARKER_ID // width * width}"
    digests = compute_content_checksums(source, target, width, with_flaws=True)
    # The start of the lowest range underflows bigint to null, and a null join key would never match.
    start_expr = f"coalesce(range_start, {MIN_LONG}L) AS _start"
    ranges_to_compare = computed_once(
        digests.filter(f"NOT matches OR {has_marker}").selectExpr(
            "table_name", start_expr
        )
    )

    def prune(df: DataFrame) -> DataFrame:
        with_range_start = df.selectExpr(
            "*", f"{floor_to('id', width)} AS range_start"
        ).selectExpr("*", start_expr)
        return broadcast_or_salted_join(
            with_range_start,
            ranges_to_compare,
            ranges_to_compare.columns,
            "id",
            "inner",
        ).selectExpr(*df.columns)

    return prune(source), prune(target)


def find_mismatched_ranges(
    source: DataFrame, target: DataFrame, widths: Sequence[int] = DRILLDOWN_WIDTHS
) -> DataFrame:
    """Return the key ranges where source and target differ, at each width. The narrowest must divide the others.

    Both sides are read once: the wider ranges are rolled up from the narrowest digests.
    """
    if any(width % min(widths) for width in widths):
        raise ValueError(
            f"the narrowest of the widths {widths} does not divide the others"
        )
    explode_widths = (
        f"explode(array({', '.join(f'{width}L' for width in widths)})) AS width"
    )
    base_checksums = compute_content_checksums(source, target, min(widths)).selectExpr(
        "*", explode_widths
    )
    ranges = base_checksums.groupBy(
        "table_name",
        "width",
        *alias_exprs(range_start=floor_to("range_start", "width")),
    )
    totals = alias_exprs(
        source_rows="sum(source_rows)",
        target_rows="sum(target_rows)",
        matches="bool_and(matches)",
    )
    return ranges.agg(*totals).filter("NOT matches").drop("matches")


def compare_amount_totals(
    source: DataFrame, target: DataFrame, tolerance: Decimal = TOTAL_TOLERANCE
) -> DataFrame:
    """Compare the exact source and target totals of the audited amount columns."""
    amount_expr = f"{audited_amount()} AS amount"
    is_invalid = case_when(
        "table_name",
        {
            table.name: in_mask("unfit", SLOT_BY_COLUMN[table.amount])
            for table in AUDITED_TABLES
        },
    )
    amounts = union_source_and_target(
        source.selectExpr("table_name", amount_expr),
        target.selectExpr("table_name", amount_expr, f"{is_invalid} AS unfit"),
    )

    def total_expr(value_expr: str) -> str:
        return f"coalesce(sum(CAST({value_expr} AS decimal(38,2))), 0)"

    totals = aggregate_per_table(
        amounts.filter(in_tables(AUDITED_TABLES)),
        AUDITED_TABLES,
        column_name=case_when(
            "table_name", {table.name: f"'{table.amount}'" for table in AUDITED_TABLES}
        ),
        source_total=total_expr("IF(is_source, amount, NULL)"),
        target_total=total_expr("IF(is_source, NULL, amount)"),
        unfit_values="count_if(unfit)",
    )
    difference = "target_total - source_total"
    result_columns = alias_exprs(
        difference=difference, matches=f"abs({difference}) < {tolerance}"
    )
    return totals.select(
        "table_name",
        "column_name",
        "source_total",
        "target_total",
        *result_columns,
        "unfit_values",
    )


def compare_value_counts(
    source: DataFrame, target: DataFrame, column: str
) -> DataFrame:
    """Compare the source and target counts of each value of ``column`` per table, including null."""
    value_expr = f"{packed_value_expr(column)} AS {column}"
    values = union_source_and_target(
        source.selectExpr("table_name", value_expr),
        target.selectExpr("table_name", value_expr),
    )
    counts = values.groupBy("table_name", column).agg(*alias_exprs(**SIDE_COUNTS))
    return counts.selectExpr("*", "source_rows = target_rows AS matches")
