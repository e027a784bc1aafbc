"""Helpers for building Spark SQL expression strings.

Row-level logic uses SQL strings rather than ``Column`` chains: the plans are identical, and a
twenty-column projection is built in milliseconds instead of requiring thousands of JVM calls.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_LONG = -(2**63)
MAX_LONG = 2**63 - 1

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
CUMULATIVE_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def alias_exprs(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for use in ``select`` or ``agg``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def quote_literals(names: Iterable[str]) -> str:
    """Format identifiers as comma-separated SQL string literals."""
    return ", ".join(f"'{name}'" for name in names)


def one_of(expression: str, names: Iterable[str]) -> str:
    """Build an ``IN`` predicate that matches ``expression`` against the given identifiers."""
    return f"{expression} IN ({quote_literals(names)})"


def struct_expr(*columns: str, **fields: str) -> str:
    """Build a struct from the given columns and named expressions."""
    return f"struct({', '.join([*columns, *(f'{value} AS {name}' for name, value in fields.items())])})"


def json_object(**fields: str) -> str:
    """Serialize the named expressions as a JSON object, including null fields."""
    return f"to_json({struct_expr(**fields)}, map('ignoreNullFields', 'false'))"


def explode_structs(structs: Iterable[str]) -> str:
    """Build a generator that explodes each input row into one row per ``struct_expr``."""
    return f"inline(array({', '.join(structs)}))"


def over(
    partition_by: Sequence[str], order_by: Sequence[str] = (), frame: str = ""
) -> str:
    """Build the ``OVER`` clause of a window function."""
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    order_clause = f"ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"OVER ({partition_clause} {order_clause} {frame})"


def case_when(
    expression: str, cases: Mapping[str, str], otherwise: str = "NULL"
) -> str:
    """Build a ``CASE`` expression that matches ``expression`` against the keys of ``cases``."""
    branches = " ".join(
        f"WHEN '{name}' THEN {result}" for name, result in cases.items()
    )
    return f"CASE {expression} {branches} ELSE {otherwise} END"


def first_matching_label(**conditions: str) -> str:
    """Build a ``CASE`` expression that returns the name of the first true condition, or null if none match."""
    return f"CASE {' '.join(f'WHEN {condition} THEN {label!r}' for label, condition in conditions.items())} END"


def floor_div(value: str, divisor: int) -> str:
    """Build a floor division that is exact over the full bigint range (``/`` casts to double)."""
    return f"({value} DIV {divisor} - IF({value} % {divisor} < 0, 1, 0))"


def floor_to(value: str, width: int | str) -> str:
    """Round ``value`` down to a multiple of ``width``; null on bigint overflow."""
    return f"try_subtract({value}, pmod({value}, {width}))"


def epoch_micros(moment: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    return (moment.replace(tzinfo=moment.tzinfo or UTC) - _EPOCH) // timedelta(
        microseconds=1
    )


def timestamp_literal(moment: datetime) -> str:
    """Build a timestamp literal that is independent of the session time zone."""
    return f"timestamp_micros({epoch_micros(moment)}L)"


def window_start(timestamp: str, seconds: int) -> str:
    """Return the start of the epoch-aligned tumbling window that contains ``timestamp``."""
    return f"timestamp_micros({floor_to(f'unix_micros({timestamp})', seconds * 1_000_000)})"


def seconds_between(start: str, end: str) -> str:
    """Return the fractional seconds from ``start`` to ``end``."""
    return f"((unix_micros({end}) - unix_micros({start})) / 1e6)"


def pass_if(condition: str) -> str:
    """Map a check condition to ``PASS`` or ``FAIL``."""
    return f"IF({condition}, 'PASS', 'FAIL')"
