"""Reconcile source and target by key, without comparing column values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyferry.catalog import KEY_ID_FIRST, KEY, TABLES
from keyferry.functions.bitsets import bit_mask, decode_members, word_index
from keyferry.functions.expressions import first_matching_label, alias_exprs
from keyferry.operators.layout import (
    union_source_and_target,
    in_tables,
    pad_tables,
    aggregate_per_table,
    union_all,
    with_total_row,
)
from keyferry.operators.ordered import find_contiguous_runs
from keyferry.operators.skew import BROADCAST_ROWS
from keyferry.storage.scratch import computed_once

SIDE_COUNTS = {
    "source_rows": "count_if(is_source)",
    "target_rows": "count_if(NOT is_source)",
}


def row_counts(source_keys: DataFrame, target_keys: DataFrame) -> DataFrame:
    """Compare source and target row counts per table. The total matches only if every table does."""
    counts = aggregate_per_table(
        union_source_and_target(source_keys, target_keys), **SIDE_COUNTS
    )
    comparison_exprs = alias_exprs(
        difference="target_rows - source_rows", matches="target_rows = source_rows"
    )
    return with_total_row(
        counts.select("*", *comparison_exprs), matches="bool_and(matches)"
    )


def check_table_presence(target_keys: DataFrame) -> DataFrame:
    """Label each migrated table as PRESENT or MISSING in the target, and any other target table as UNEXPECTED."""
    status = first_matching_label(
        UNEXPECTED=f"NOT {in_tables()}", PRESENT="count(id) > 0", MISSING="true"
    )
    metrics = alias_exprs(
        status=status, documents="count(id)", min_id="min(id)", max_id="max(id)"
    )
    return pad_tables(target_keys).groupBy("table_name").agg(*metrics)


def sample_keys(keys: DataFrame, size: int, seed: int) -> DataFrame:
    """Return a reproducible random sample of ``size`` keys per table, numbered by ``sample_no``."""
    return _top_n_per_table(
        keys, [F.expr(f"md5(concat('{seed}:', id))"), F.col("id")], size, "sample_no"
    )


def get_highest_keys(keys: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` highest keys per table, numbered by ``rank_no``."""
    return _top_n_per_table(keys, [F.desc("id")], size, "rank_no")


def filter_by_keys(df: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Filter to keys from ``sample_keys`` or ``get_highest_keys`` and add their rank, without shuffling ``df``."""
    return df.join(F.broadcast(selected_keys), KEY_ID_FIRST)


def exclude_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose key is not in ``keys``.

    Spark would repeat an anti join for each table in a union; an outer join shuffles ``keys`` only once.
    """
    flagged = df.join(keys.selectExpr(*KEY, "true AS _listed"), KEY_ID_FIRST, "left")
    return flagged.filter("_listed IS NULL").selectExpr(*df.columns)


def with_found_flag(selected_keys: DataFrame, other_keys: DataFrame) -> DataFrame:
    """Add ``found``: whether each key from ``sample_keys`` or ``get_highest_keys`` exists in ``other_keys``."""
    matched_keys = filter_by_keys(other_keys, selected_keys).selectExpr(
        *KEY, "true AS hit"
    )
    return selected_keys.join(
        F.broadcast(matched_keys), KEY_ID_FIRST, "left"
    ).selectExpr(*selected_keys.columns, "hit IS NOT NULL AS found")


def find_missing_key_ranges(
    source_keys: DataFrame, target_keys: DataFrame
) -> DataFrame:
    """Return the maximal ranges of consecutive source rows, ordered by id, that are missing from the target."""
    flagged = source_keys.join(
        target_keys.selectExpr(*KEY, "true AS held"), KEY_ID_FIRST, "left"
    )
    gaps = find_contiguous_runs(flagged, ["table_name"], "id", "held IS NULL")
    return gaps.select(
        "table_name", *alias_exprs(first_id="first", last_id="last", missing="members")
    )


def find_missing_keys_by_bitmap(
    source_keys: DataFrame, target_keys: DataFrame
) -> DataFrame:
    """Find source keys missing from the target by comparing bitmaps built with map-side aggregation.

    Dense keys are shuffled at under four bits each and, unlike a Bloom filter, a bitmap detects every missing key.
    """
    source_bits, target_bits = (
        f"bit_or(IF({side}, {bit_mask('id')}, 0L))"
        for side in ("is_source", "NOT is_source")
    )
    by_word = union_source_and_target(source_keys, target_keys).groupBy(
        "table_name", *alias_exprs(word=word_index("id"))
    )
    missing_bitmaps = by_word.agg(
        *alias_exprs(bits=f"{source_bits} & ~{target_bits}")
    ).filter("bits != 0")
    return missing_bitmaps.selectExpr(
        "table_name", f"explode({decode_members('word', 'bits')}) AS id"
    )


def _top_n_per_table(
    keys: DataFrame, order_by: Sequence[Column], size: int, rank_column: str
) -> DataFrame:
    """Return the first ``size`` keys per table. Each task keeps a heap of that size, avoiding a full sort."""
    if size * len(TABLES) > BROADCAST_ROWS:
        raise ValueError(
            f"{size} keys per table are too many for a spot check; compare all keys instead"
        )
    top_keys = union_all(
        keys.filter(in_tables([table])).orderBy(*order_by).limit(size)
        for table in TABLES
    )
    window = Window.partitionBy("table_name").orderBy(*order_by)
    return computed_once(top_keys.withColumn(rank_column, F.row_number().over(window)))
