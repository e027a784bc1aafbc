"""Distributed suffix array construction using the DC3 difference-cover algorithm (Kärkkäinen and Sanders, 2003).

1. Suffixes at positions 1 and 2 modulo 3 form the *sample*. Their leading triples are sorted and assigned
   lexicographic names (order-preserving ids).
2. The names form strings one third as long, which are sorted recursively to rank the sample.
3. Any two suffixes both reach sampled positions after a common shift of at most two, so two symbols and a rank
   are enough to compare them. A sample sort uses this comparison to merge in the remaining suffixes.

The input has ``string_id`` (bigint) and ``symbols`` (an array of non-negative bigints). Suffixes never cross string
boundaries. Recursion stops once a name represents ``depth`` symbols; suffixes that match to that depth may appear
in any order. Equal suffixes are spread across buckets like any others, so frequent repeats cannot overload a task.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyferry.llm.frames import bounded_sample
from keyferry.storage.scratch import Workspace

BUCKET_SUFFIXES = 100_000
SAMPLES_PER_BUCKET = 16
MAX_SAMPLES = 1_000_000

# The shift that moves two suffixes onto sampled positions, indexed by their positions modulo 3.
_SHIFT = np.array([[1, 1, 2], [1, 0, 0], [2, 0, 0]])
# Comparison fields: a suffix's residue, its first two symbols, the sample ranks at offsets 0 to 2, and its unique key.
_FIELDS = (
    "residue",
    "symbol0",
    "symbol1",
    "rank0",
    "rank1",
    "rank2",
    "string_id",
    "pos",
)


def compute_suffix_ranks(work: Workspace, strings: DataFrame, depth: int) -> DataFrame:
    """Return ``string_id``, ``pos`` and a ``rank`` that orders the suffixes by their first ``depth`` symbols."""
    return _rank_suffixes(
        work, strings.select("string_id", F.lit(0).alias("first"), "symbols"), 1, depth
    )


def find_longest_matches(work: Workspace, strings: DataFrame, depth: int) -> DataFrame:
    """Return ``string_id`` and ``matched``: each suffix's longest common prefix (LCP) length with any other suffix.

    The longest match is always a neighbour in the suffix array, so only adjacent prefixes are compared. The
    ``horizons`` array in ``strings`` gives the number of symbols to compare for each suffix, at most ``depth``.
    """
    strings = strings.select(
        "string_id", F.lit(0).alias("first"), "symbols", "horizons"
    )
    suffixes = _build_comparison_keys(
        work, strings, 1, depth, "slice(symbols, at + 1, horizons[at]) AS prefix"
    )
    matches = _apply_in_range_buckets(
        suffixes, _compute_adjacent_lcp, "matched int"
    ).repartition("string_id")
    longest_matches = matches.groupBy("string_id", "pos").agg(
        F.max("matched").alias("matched")
    )
    return longest_matches.groupBy("string_id").agg(
        _collect_by_position("matched").alias("matched")
    )


def _rank_suffixes(
    work: Workspace, strings: DataFrame, stride: int, depth: int
) -> DataFrame:
    """Rank suffixes, where symbol ``i`` represents ``stride`` original symbols starting at ``first + i * stride``."""
    return _apply_in_range_buckets(
        _build_comparison_keys(work, strings, stride, depth),
        _rank_bucket,
        "rank bigint",
    )


def _build_comparison_keys(
    work: Workspace, strings: DataFrame, stride: int, depth: int, *extra_exprs: str
) -> DataFrame:
    """Return one row of comparison fields per suffix, releasing the scratch storage of deeper recursion levels."""
    with Workspace(work.spark) as recursion_work:
        ranks = _rank_sample_suffixes(recursion_work, strings, stride, depth)
        ranks = ranks.groupBy("string_id", F.expr(f"pos % {stride} AS first")).agg(
            _collect_by_position("rank").alias("ranks")
        )
        ranked = work.keep(strings.join(ranks, ["string_id", "first"], "left"))
    rank_template = "IF((at + {0}) % 3 = 0, -1, coalesce(get(ranks, int(at + {0} - (at + {0}) DIV 3 - 1)), -1)) AS rank{0}"
    return _explode_suffixes(
        ranked, stride, 2, *map(rank_template.format, range(3)), *extra_exprs
    )


def _rank_sample_suffixes(
    work: Workspace, strings: DataFrame, stride: int, depth: int
) -> DataFrame:
    triple_cols = ["symbol0", "symbol1", "symbol2"]
    sample = _explode_suffixes(strings, stride, 3).filter("residue != 0")
    names = (
        sample.select(triple_cols)
        .distinct()
        .orderBy(triple_cols)
        .withColumn("name", F.monotonically_increasing_id())
    )
    named = sample.join(work.keep(names), triple_cols)
    stride *= 3
    if stride >= depth:
        return named.selectExpr("string_id", "pos", "name AS rank")
    reduced = named.groupBy("string_id", F.expr(f"pos % {stride} AS first")).agg(
        _collect_by_position("name").alias("symbols")
    )
    return _rank_suffixes(work, work.keep(reduced), stride, depth)


def _explode_suffixes(
    strings: DataFrame, stride: int, prefix_length: int, *extra_exprs: str
) -> DataFrame:
    return strings.select(
        "*", F.posexplode("symbols").alias("at", "symbol0")
    ).selectExpr(
        "string_id",
        f"first + at * {stride} AS pos",
        "at % 3 AS residue",
        "symbol0",
        *(
            f"coalesce(get(symbols, at + {offset}), -1) AS symbol{offset}"
            for offset in range(1, prefix_length)
        ),
        *extra_exprs,
    )


def _collect_by_position(value_col: str) -> Column:
    return F.sort_array(F.collect_list(F.struct("pos", value_col)))[value_col]


def _apply_in_range_buckets(
    suffixes: DataFrame,
    func: Callable[[int, pa.Table, pa.Table], pa.Table],
    extra_schema: str,
) -> DataFrame:
    """Range-partition suffixes into ascending buckets and apply ``func`` to each bucket and its boundary splitters."""
    spark = suffixes.sparkSession
    n_buckets = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        suffixes.count() // BUCKET_SUFFIXES,
    )
    sample = bounded_sample(
        suffixes, min(n_buckets * SAMPLES_PER_BUCKET, MAX_SAMPLES), "string_id", "pos"
    ).toArrow()
    step = max(len(sample) // n_buckets, 1)
    bounds = _sort_suffixes(sample).take(np.arange(step, len(sample), step))
    splitters = spark.sparkContext.broadcast(bounds)
    splitter_fields = spark.sparkContext.broadcast(_fields_to_numpy(bounds))

    @F.arrow_udf("bigint")
    def assign_bucket(fields: pa.Array) -> pa.Array:
        return pa.array(
            _count_splitters_below(
                splitter_fields.value,
                _fields_to_numpy(pa.Table.from_struct_array(fields)),
            )
        )

    def process_bucket(key: tuple, rows: pa.Table) -> pa.Table:
        bucket = key[0].as_py()
        rows = rows.drop_columns("bucket")
        return func(
            bucket,
            rows,
            splitters.value[max(bucket - 1, 0) : bucket + 1].cast(rows.schema),
        )

    bucketed = suffixes.withColumn("bucket", assign_bucket(F.struct(*_FIELDS)))
    return bucketed.groupBy("bucket").applyInArrow(
        process_bucket, f"string_id bigint, pos int, {extra_schema}"
    )


def _fields_to_numpy(suffixes: pa.Table) -> np.ndarray:
    return np.array([suffixes[name].to_numpy() for name in _FIELDS], np.int64)


def _sort_key(fields: np.ndarray, shift: np.ndarray | int) -> list[np.ndarray]:
    """Build a sort key from the first ``shift`` symbols and the following rank, least significant field first."""
    _, symbol0, symbol1, *ranks, string_id, pos = fields
    return [
        pos,
        string_id,
        np.choose(shift, ranks),
        symbol1 * (shift > 1),
        symbol0 * (shift > 0),
    ]


def _count_splitters_below(splitters: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Count the splitters that sort before each suffix, using a vectorized binary search."""
    n_splitters = splitters.shape[1]
    counts = np.zeros(suffixes.shape[1], np.int64)
    for bit in reversed(range(n_splitters.bit_length())):
        probe = np.minimum(counts + (1 << bit), n_splitters)
        splitter = splitters[:, probe - 1]
        shift = _SHIFT[splitter[0], suffixes[0]]
        is_below = False
        for left, right in zip(_sort_key(splitter, shift), _sort_key(suffixes, shift)):
            is_below = (left < right) | (left == right) & is_below
        counts = np.where(is_below, probe, counts)
    return counts


def _sort_suffixes(suffixes: pa.Table) -> pa.Table:
    """Sort each pair of residue classes by its own key, then sum the predecessor counts to get the overall order."""
    fields = _fields_to_numpy(suffixes)
    residue = fields[0]
    ranks = np.zeros(len(suffixes), np.int64)
    for left, right in ((0, 1), (1, 2), (2, 0)):
        indices = np.flatnonzero((residue == left) | (residue == right))
        indices = indices[
            np.lexsort(_sort_key(fields[:, indices], _SHIFT[left, right]))
        ]
        is_left = residue[indices] == left
        ranks[indices] += np.where(is_left, np.arange(len(indices)), np.cumsum(is_left))
    return suffixes.take(np.argsort(ranks, kind="stable"))


def _rank_bucket(bucket: int, suffixes: pa.Table, _borders: pa.Table) -> pa.Table:
    ranks = pa.array((bucket << 32) + np.arange(len(suffixes)))
    return (
        _sort_suffixes(suffixes)
        .select(["string_id", "pos"])
        .append_column("rank", ranks)
    )


def _compute_adjacent_lcp(
    _bucket: int, suffixes: pa.Table, borders: pa.Table
) -> pa.Table:
    """Compute each suffix's maximum LCP length with its neighbours in sort order.

    Each splitter is compared in both adjacent buckets, so pairs that cross a bucket boundary are not missed.
    """
    string_id, pos = _fields_to_numpy(suffixes)[-2:]
    is_interior = np.ones(len(suffixes), bool)
    for border_id, border_pos in _fields_to_numpy(borders)[-2:].T:
        is_interior &= (string_id != border_id) | (pos != border_pos)
    sorted_suffixes = _sort_suffixes(
        pa.concat_tables([suffixes.filter(is_interior), borders])
    )
    prefixes = sorted_suffixes["prefix"].combine_chunks()
    symbols = prefixes.values.to_numpy()
    offsets = prefixes.offsets.to_numpy()
    lengths = np.diff(offsets)
    lcp = np.zeros(len(sorted_suffixes) + 1, np.int32)
    matching = np.arange(1, len(sorted_suffixes))
    for i in range(lengths.max()):
        matching = matching[(lengths[matching] > i) & (lengths[matching - 1] > i)]
        matching = matching[
            symbols[offsets[matching] + i] == symbols[offsets[matching - 1] + i]
        ]
        lcp[matching] += 1
    match_lengths = np.maximum(lcp[:-1], lcp[1:])
    return sorted_suffixes.select(["string_id", "pos"]).append_column(
        "matched", pa.array(match_lengths)
    )
