"""DataFrame helpers shared by the corpus operators."""

import pickle
from collections.abc import Callable
from itertools import count

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyferry.llm.arrays import iter_slices

# Kernels allocate several 8-byte values per byte of text, and run fastest when those fit in the CPU cache.
SLICE_BYTES = 1 << 17


def text_bytes(text_col: str = "text") -> Column:
    """Return the UTF-8 bytes of a text column, treating null as empty."""
    return F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))


def text_digest(text_col: str = "text") -> Column:
    """Return a 128-bit content hash of a text column."""
    return F.unhex(F.substring(F.sha2(text_bytes(text_col), 256), 1, 32))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it inside a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def map_texts(
    kernel: Callable[[pa.BinaryArray], pa.Array],
    return_type: str,
    text_col: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` to slices of whole texts, so its memory use scales with slice size rather than batch size."""

    @F.arrow_udf(return_type)
    def text_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(text_slice) for text_slice in iter_slices(texts, slice_bytes)]
        )

    return text_kernel(text_col)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size, using cloudpickle to include the code that a plain broadcast would omit."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def join_distinct_texts(docs: DataFrame, digests: DataFrame) -> DataFrame:
    """Add each document's bytes to ``digests`` as ``text``, joining on the ``digest`` column.

    Texts are deduplicated before the shuffle so that heavily duplicated documents do not cause skew.
    """
    texts = docs.select(text_digest().alias("digest"), text_bytes().alias("text"))
    return texts.dropDuplicates(["digest"]).join(digests, "digest")


def join_lookup(df: DataFrame, key: Column, lookup: DataFrame) -> DataFrame:
    """Left join ``df`` to ``lookup``, matching ``key`` to its first column and adding its remaining columns.

    ``lookup`` should be materialized so that adaptive query execution can split skewed join keys.
    """
    key_col = _unused_column_name(df)
    value_cols = lookup.columns[1:]
    return (
        df.withColumn(key_col, key)
        .drop(*value_cols)
        .join(lookup.toDF(key_col, *value_cols), key_col, "left")
        .drop(key_col)
    )


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` to ``df`` as a top-level column."""
    temp_col = _unused_column_name(df)
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Sample at most ``max_rows`` rows by the hash of ``key_cols``, deterministically across runs and partitionings.

    Rows are counted first so that each task emits little more than its share of the sample.
    """
    fraction = 1.1 * max_rows / max(df.count(), 1)
    return (
        df.filter(hash_fraction(*key_cols) < fraction)
        .orderBy(hash_fraction(*key_cols), *key_cols)
        .limit(max_rows)
    )


def hash_fraction(*columns: str | Column) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def _unused_column_name(df: DataFrame) -> str:
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for name in map("_spare{}".format, count()) if name not in existing_names
    )
