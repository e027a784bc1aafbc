"""Offset-based message deduplication with no limit on lateness.

Neither a watermark nor a maximum offset can distinguish a late first delivery from a redelivery, so seen offsets
are retained indefinitely. They are stored as bitmaps, which need 1/64 of the state rows of ``dropDuplicates``.
"""

from pyspark.sql import DataFrame

from keyferry.functions.bitsets import has_bit, word_index
from keyferry.functions.expressions import alias_exprs
from keyferry.operators.decode import PARTITION_COLUMNS
from keyferry.operators.offsets import build_range_filter
from keyferry.operators.skew import broadcast_or_salted_join
from keyferry.storage.store import Dataset, Store

_OFFSET_WORD_KEY = [*PARTITION_COLUMNS, "word"]


def seen_offsets_dataset(name: str) -> Dataset:
    """Return the dataset that stores the offset bitmaps of the batches processed by the stream ``name``."""
    schema = "topic string, partition_no bigint, word bigint, bits bigint"
    return Dataset(
        f"{name}_seen",
        schema,
        fold=lambda words: _merge_offset_words(words).orderBy(*_OFFSET_WORD_KEY),
    )


def with_is_new(
    messages: DataFrame, words: DataFrame, store: Store, seen_offsets: Dataset
) -> DataFrame:
    """Add an ``is_new`` column that is true for messages not seen in any committed batch.

    ``words`` holds the offset bitmaps of ``messages``. The scan is limited to the batch's offset range in each
    partition, so older data is skipped.
    """
    if not store.folders(seen_offsets):
        return messages.selectExpr("*", "true AS is_new")
    seen_in_range = store.read(seen_offsets).filter(
        build_range_filter(words, PARTITION_COLUMNS, "word")
    )
    keyed_messages = messages.selectExpr("*", f"{word_index('offset_no')} AS word")
    joined = broadcast_or_salted_join(
        keyed_messages,
        _merge_offset_words(seen_in_range.join(words, _OFFSET_WORD_KEY, "semi")),
        _OFFSET_WORD_KEY,
        spread_by="offset_no",
    )
    return joined.selectExpr(
        *messages.columns, f"{has_bit('bits', 'offset_no')} IS NOT TRUE AS is_new"
    )


def _merge_offset_words(words: DataFrame) -> DataFrame:
    return words.groupBy(*_OFFSET_WORD_KEY).agg(*alias_exprs(bits="bit_or(bits)"))
