"""Joins that handle key skew on the left side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Any key outside the 1,000 most frequent has under 0.1% of the rows and is joined unsalted.
HOT_KEYS = 1_000
ROWS_PER_SALT = 10_000
MAX_SALTS = 1_024
BROADCAST_ROWS = 200_000


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Compute ``left.join(right, on, how)`` with hot keys salted. Supports inner, left, semi and anti joins.

    A hot key's left rows are salted by hashing the ``spread_by`` expression, and its right rows are replicated for
    each salt. Other keys are not replicated. ``left`` is read twice, so it should be cheap to compute.
    """
    hot_keys = _find_hot_keys(left, on)
    salted_left = _apply_salt(left, hot_keys, on, _salt_expr(spread_by))
    salted_right = _apply_salt(
        right, hot_keys, on, "explode(sequence(0L, coalesce(_salts, 1) - 1))"
    )
    return salted_left.join(salted_right, [*on, "_salt"], how).drop("_salt")


def with_salt(df: DataFrame, key_cols: Sequence[str], spread_by: str) -> DataFrame:
    """Add ``_salt``: a hash bucket of ``spread_by`` for hot keys and 0 for all others. Reads ``df`` twice."""
    return _apply_salt(
        df, _find_hot_keys(df, key_cols), key_cols, _salt_expr(spread_by)
    )


def broadcast_or_salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Count ``right`` and broadcast it if it is small (the usual case); otherwise fall back to ``salted_join``."""
    if right.count() <= BROADCAST_ROWS:
        return left.join(F.broadcast(right), list(on), how)
    return salted_join(left, right, on, spread_by, how)


def _find_hot_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    frequent_keys = df.groupBy(*key_cols).count().filter(f"count > {ROWS_PER_SALT}")
    hot_keys = frequent_keys.orderBy(F.desc("count"), *key_cols).limit(HOT_KEYS)
    return hot_keys.selectExpr(
        *(f"{key} AS _hot_{key}" for key in key_cols),
        f"least(count DIV {ROWS_PER_SALT} + 1, {MAX_SALTS}) AS _salts",
    )


def _salt_expr(spread_by: str) -> str:
    return f"pmod(xxhash64({spread_by}), coalesce(_salts, 1))"


def _apply_salt(
    df: DataFrame, hot_keys: DataFrame, key_cols: Sequence[str], salt: str
) -> DataFrame:
    join_condition = F.expr(" AND ".join(f"{key} <=> _hot_{key}" for key in key_cols))
    return df.join(F.broadcast(hot_keys), join_condition, "left").selectExpr(
        *df.columns, f"{salt} AS _salt"
    )
