"""Merge partial updates that each set a subset of a row's columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from keyferry.catalog import KEY_ID_FIRST
from keyferry.functions.expressions import alias_exprs
from keyferry.operators.layout import in_mask


def get_latest_fields(
    writes: DataFrame, order: str, slots: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return ``new_<slot>`` per key, taken from the latest write that does not mark the slot as ``absent``.

    The ``unwritten`` bitmask flags slots that no write sets. This is a plain aggregation, so writes
    to a hot key are combined before the shuffle.
    """
    latest_exprs = {
        f"new_{slot}": f"max_by({slot}, IF({in_mask('absent', slot)}, NULL, {order}))"
        for slot in slots
    }
    return writes.groupBy(*KEY_ID_FIRST).agg(
        *alias_exprs(**latest_exprs, unwritten="bit_and(absent)", **aggregates)
    )


def patched_value_exprs(slots: Sequence[str]) -> list[str]:
    """Build expressions that apply partial updates to stored rows outer-joined to ``get_latest_fields`` output."""
    return [
        f"IF(NOT {in_mask('unwritten', slot)}, new_{slot}, {slot}) AS {slot}"
        for slot in slots
    ]
