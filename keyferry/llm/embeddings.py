"""Exact near-duplicate clustering of vectors by cosine similarity, prefiltered with tiled int8 dot products.

A unit vector ``x`` is stored as int8 codes times a scale, along with the norm ``e(x)`` of its quantisation error.
By the Cauchy-Schwarz inequality, the cosine of two vectors differs from the dot product of their quantised forms by
at most ``e(x) + e(y) + e(x) e(y)``. The prefilter therefore has no false negatives, and only pairs whose dot product
is within that margin of the threshold are recomputed in double precision.

Vectors are hash-partitioned into blocks, and each pair of blocks forms a *tile*. Only the codes are replicated
across tiles. Full vectors are shuffled only for rows in a candidate pair, and each tile returns counts and a spanning
forest instead of its pairs. Memory per task is bounded but, as with any exact search, the number of dot products is
quadratic in the number of distinct vectors.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyferry.llm import arrays
from keyferry.llm.components import find_local_roots, with_component_id
from keyferry.llm.frames import join_lookup
from keyferry.storage.scratch import Workspace, materialize

_CODE_MAX = 127
# Well above the rounding error of the prefilter's few single-precision operations.
_ROUNDING_TOLERANCE = 1e-5
# Sized so that a strip of dot products fits in the CPU cache regardless of tile size.
_STRIP_ROWS, _STRIP_COLUMNS = 64, 4096
_BLOCK_CODES = 1 << 22
_TILES_PER_CORE = 4
_EXACT_VALUES_PER_BATCH = 1 << 17
_TILE_KEY = ("dimensions", "low", "high")


def with_cosine_components(
    vectors: DataFrame, threshold: float = 0.9, block_rows: int = 1 << 16
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to a DataFrame with ``vec_id`` and ``embedding`` columns.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``. ``n_links`` counts a
    row's direct links, ``component_id`` is the smallest id in its connected component, and ``kept`` marks the row
    with that id.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked, and neither are
    vectors of different dimensions. Duplicate rows are linked to each other. A row with a null id is linked as usual,
    but is kept only if all ids in its component are null. ``block_rows`` bounds memory per task and does not affect
    the result.
    """
    if not threshold <= 1 or block_rows < 1:
        raise ValueError("threshold must be at most 1 and block_rows positive")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_vectors = vectors.filter(
        is_finite & F.exists("embedding", lambda value: value != 0)
    )
    distinct_vectors = valid_vectors.groupBy("embedding").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("label")
    )
    with Workspace(vectors.sparkSession) as workspace:
        quantise_udf = F.arrow_udf(
            _quantise, "struct<codes: binary, scale: double, error: double>"
        )
        nodes = distinct_vectors.withColumns(
            {"node": F.monotonically_increasing_id(), "int8": quantise_udf("embedding")}
        )
        nodes = workspace.keep(nodes.select("*", "int8.*").drop("int8"))
        num_blocks = _block_count(nodes, block_rows)
        nodes = nodes.withColumn("block", F.pmod(F.xxhash64("node"), F.lit(num_blocks)))
        tile_links = workspace.keep(
            _compute_tile_links(
                nodes, _find_candidates(nodes, num_blocks, threshold), threshold
            )
        )
        link_counts = tile_links.groupBy("node").agg(F.sum("links").alias("links"))
        labelled = with_component_id(
            workspace, nodes, tile_links.select("node", "root")
        ).join(link_counts, "node", "left")
        components = materialize(
            labelled.selectExpr(
                "embedding", "coalesce(links, 0) + copies - 1 n_links", "component_id"
            )
        )
    result = join_lookup(vectors, F.col("embedding"), components).withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "component_id": F.coalesce("component_id", "vec_id"),
        }
    )
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _block_count(nodes: DataFrame, block_rows: int) -> int:
    """Return the fewest blocks that fit in a task and keep all cores busy, as codes are shuffled once per block."""
    num_rows, num_codes = nodes.selectExpr(
        "count(*)", "coalesce(sum(length(codes)), 0)"
    ).first()
    blocks_for_parallelism = math.isqrt(
        2 * _TILES_PER_CORE * nodes.sparkSession.sparkContext.defaultParallelism
    )
    return math.ceil(
        max(
            num_rows / block_rows,
            num_codes / _BLOCK_CODES,
            min(blocks_for_parallelism, num_rows / _STRIP_COLUMNS),
            1,
        )
    )


def _find_candidates(nodes: DataFrame, num_blocks: int, threshold: float) -> DataFrame:
    """Return, per tile, the nodes in any pair whose similarity upper bound meets the threshold."""

    def prefilter_tile(tile: pa.Table) -> pa.Table:
        is_candidate = np.zeros(len(tile), bool)
        for rows, columns, candidate_mask, _ in _iter_strip_link_masks(tile, threshold):
            is_candidate[rows] |= candidate_mask.any(axis=1)
            is_candidate[columns] |= candidate_mask.any(axis=0)
        return tile.select([*_TILE_KEY, "node"]).filter(is_candidate)

    replicated = nodes.selectExpr(
        "*", f"explode(sequence(0L, {num_blocks - 1})) AS partner"
    ).selectExpr(
        "length(codes) AS dimensions",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
        *("node", "block", "codes", "scale", "error"),
    )
    return replicated.groupBy(*_TILE_KEY).applyInArrow(
        prefilter_tile, "dimensions int, low bigint, high bigint, node bigint"
    )


def _compute_tile_links(
    nodes: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Return, per tile, each linked node's number of linked rows and the ``root`` of its tile-local component."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        values = _rescale(tile["embedding"].combine_chunks())[0].reshape(len(tile), -1)
        dot = partial(np.einsum, "ij,ij->i")
        norms = np.sqrt(dot(values, values))
        copies = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for rows, columns, candidate_mask, link_mask in _iter_strip_link_masks(
            tile, threshold
        ):
            borderline_pairs = np.flatnonzero(candidate_mask & ~link_mask)
            for pairs in _iter_chunks(
                borderline_pairs, _EXACT_VALUES_PER_BATCH // values.shape[1] + 1
            ):
                left = rows[pairs // len(columns)]
                right = columns[pairs % len(columns)]
                link_mask.flat[pairs] = (
                    dot(values[left], values[right]) / (norms[left] * norms[right])
                    >= threshold
                )
            link_counts[rows] += np.einsum("ij,j->i", link_mask, copies[columns])
            link_counts[columns] += np.einsum("ij,i->j", link_mask, copies[rows])
            if len(
                pairs_to_merge := np.flatnonzero(
                    link_mask & (roots[rows, None] != roots[columns])
                )
            ):
                left = rows[pairs_to_merge // len(columns)]
                right = columns[pairs_to_merge % len(columns)]
                roots = find_local_roots(len(tile), roots[left], roots[right])[roots]
        return pa.table(
            {
                "node": tile["node"],
                "root": tile["node"].take(roots),
                "links": link_counts,
            }
        ).filter(link_counts > 0)

    tiles = candidates.join(nodes.drop("label"), "node").groupBy(*_TILE_KEY)
    return tiles.applyInArrow(verify_tile, "node bigint, root bigint, links bigint")


def _iter_strip_link_masks(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each strip's row and column indices in the tile, with masks of candidate and guaranteed links."""
    codes = (
        arrays.flatten_bytes(tile["codes"].combine_chunks().cast(pa.binary()))[0]
        .view(np.int8)
        .reshape(len(tile), -1)
    )
    # Sums of int8 products are integers, so the faster floating-point matmul is exact while they fit in the mantissa.
    codes = codes.astype(
        np.float32 if codes.shape[1] * _CODE_MAX**2 < 2**24 else np.float64
    )
    scale, error = (
        tile[name].to_numpy().astype(np.float32) for name in ("scale", "error")
    )
    block = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    for columns in _iter_chunks(np.flatnonzero(block == high), _STRIP_COLUMNS):
        column_codes = codes[columns].T.copy()
        column_scale = scale[columns]
        column_error = error[columns]
        max_error = column_error.max()
        for strip in _iter_chunks(
            np.flatnonzero(block == low) if low < high else np.arange(columns[-1]),
            _STRIP_ROWS,
        ):
            product = codes[strip] @ column_codes
            product *= column_scale
            is_candidate = (
                product.max(axis=1) * scale[strip]
                + _cosine_error_bound(error[strip], max_error)
                >= threshold
            )
            if len(rows := strip[is_candidate]):
                excess = product[is_candidate] * scale[rows, None] - threshold
                if low == high:
                    excess[rows[:, None] >= columns] = -np.inf
                margin = _cosine_error_bound(error[rows, None], column_error)
                yield rows, columns, excess >= -margin, excess >= margin


def _cosine_error_bound(error: np.ndarray, other_error: np.ndarray) -> np.ndarray:
    """Return an upper bound on the difference between a cosine similarity and its int8 estimate."""
    return (1 + error) * other_error + (error + _ROUNDING_TOLERANCE)


def _iter_chunks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))


def _rescale(embeddings: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten to doubles and offsets, scaling each vector near 1 by an exact power of two so squares can't overflow."""
    offsets = arrays.lengths_to_offsets(embeddings.value_lengths().to_numpy())
    values = embeddings.flatten().to_numpy().astype(np.float64)
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))
    return np.ldexp(values, -exponents[arrays.parent_indices(offsets)]), offsets


def _quantise(embeddings: pa.Array) -> pa.Array:
    values, offsets = _rescale(embeddings)
    vector_idx = arrays.parent_indices(offsets)
    starts = offsets[:-1]
    normalised = values / np.sqrt(np.add.reduceat(values**2, starts))[vector_idx]
    scale = np.maximum.reduceat(np.abs(normalised), starts) / _CODE_MAX
    codes = np.rint(normalised / scale[vector_idx])
    error = np.sqrt(
        np.add.reduceat((normalised - codes * scale[vector_idx]) ** 2, starts)
    )
    return arrays.to_struct_array(
        codes=arrays.to_binary_array(codes.astype(np.int8), offsets),
        scale=scale,
        error=error,
    )
