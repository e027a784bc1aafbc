"""Approximate quantiles in one pass, without a sort."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from keyferry.functions.expressions import alias_exprs

# This size keeps the rank error below 0.1%.
_SKETCH_SIZE = 4096
_MERGE_GROUPS = 256


def quantiles_per_table(
    df: DataFrame, value_col: str, probabilities: Iterable[float]
) -> DataFrame:
    """Compute approximate quantiles of an integer column per table.

    Returns the quantile array ``cuts``, whose values all occur in the data, and the exact row count (``size``)
    and maximum (``highest``).

    A KLL sketch keeps 64-bit integers exact, whereas ``percentile_approx`` would convert them to doubles.
    Per-task sketches are merged in two stages, since a large scan yields gigabytes of them.
    """
    bucketed = df.selectExpr(
        "table_name", value_col, f"spark_partition_id() % {_MERGE_GROUPS} AS share"
    )
    sketches = bucketed.groupBy("table_name", "share").agg(
        *alias_exprs(
            sketch=f"kll_sketch_agg_bigint({value_col}, {_SKETCH_SIZE})",
            size="count(*)",
            highest=f"max({value_col})",
        )
    )
    ranks = ", ".join(f"{probability}D" for probability in probabilities)
    quantiles = f"kll_sketch_get_quantile_bigint(kll_merge_agg_bigint(sketch, {_SKETCH_SIZE}), array({ranks}))"
    return sketches.groupBy("table_name").agg(
        *alias_exprs(cuts=quantiles, size="sum(size)", highest="max(highest)")
    )
