"""Hierarchical packing of documents into training sequences of several context sizes.

Documents are hash-partitioned into shards, which mixes sources and balances the load across tasks. Within a shard:

1. Each document is split into as many full windows of the largest size as possible. The remainder is assigned to
   the smallest *tier* (window size) that fits it.
2. Tiers are packed from largest to smallest. A window starts with the longest pending piece and is then filled
   best-fit with pieces from the same or smaller tiers. A piece is split to fill the window only if none fits.
3. Each tier's sequences are grouped into steps by attention cost, and balanced across each step's replicas.

Every sequence fills its window exactly, except for the last one in each pool of several million tokens.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyferry.llm import arrays
from keyferry.llm.frames import broadcast_model
from keyferry.llm.tokens import SLICE_BYTES, Encoder

_SEQUENCE_SCHEMA = (
    "sequence_id bigint, window int, step_id bigint, replica int, token_ids binary, "
    "pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)
_SEQUENCES_PER_BATCH = 512


@dataclass(frozen=True)
class PackingLayout:
    """Packing configuration: window sizes in ascending order, and the shape of a training step.

    Each of the ``replicas`` gets ``replica_tokens`` tokens per step. A shard has ``shard_docs`` documents on
    average and is packed about ``pool_tokens`` tokens at a time. Shards are distributed over at most ``max_tasks``
    tasks, which keeps the shuffle of a very large corpus manageable and does not change the result.
    """

    tiers: tuple[int, ...] = (256, 512, 1024, 2048)
    replicas: int = 8
    replica_tokens: int = 4096
    shard_docs: int = 4096
    pool_tokens: int = 1 << 23
    max_tasks: int = 50_000

    def __post_init__(self) -> None:
        if (
            not self.tiers
            or self.tiers[0] < 1
            or list(self.tiers) != sorted(set(self.tiers))
        ):
            raise ValueError("tiers must be positive and ascending")
        if self.replicas < 1 or self.replica_tokens < self.tiers[-1]:
            raise ValueError("a step needs a replica that can hold the longest window")
        if min(self.shard_docs, self.pool_tokens, self.max_tasks) < 1:
            raise ValueError("shard_docs, pool_tokens and max_tasks must be positive")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    layout: PackingLayout = PackingLayout(),
) -> DataFrame:
    """Return one row per packed sequence, with its ``window`` size, step, replica, ``token_ids`` and source ``pieces``.

    ``token_ids`` are little-endian uint32 values without padding. Each document is encoded as its token ids followed
    by ``eos_id``, so a null or empty text yields only ``eos_id``; invalid UTF-8 is replaced with U+FFFD. Every row
    is packed, including duplicates and rows with a null ``doc_id``. Other columns are ignored. The result does not
    depend on input order or partitioning, so a retried task produces the same sequences.
    """
    encoder = broadcast_model(docs.sparkSession, Encoder(tokenizer_path))

    def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_batches in groupby(
            _split_batches_by_shard(batches), lambda batch: batch["shard"][0].as_py()
        ):
            next_id = shard << 32
            for pool in _iter_token_pools(
                shard_batches, encoder.value, layout.pool_tokens
            ):
                sequences = _pack_pool(pool, eos_id, layout, next_id)
                next_id += len(sequences)
                yield from sequences.to_batches(_SEQUENCES_PER_BATCH)

    num_shards = max(math.ceil(docs.count() / layout.shard_docs), 1)
    hashed_docs = docs.selectExpr(
        "bigint(doc_id) doc_id",
        "make_valid_utf8(text) text",
        "xxhash64(doc_id, text) lot",
    )
    hashed_docs = hashed_docs.selectExpr("*", f"int(pmod(lot, {num_shards})) AS shard")
    num_partitions = min(num_shards, layout.max_tasks)
    partitioned = hashed_docs.repartitionById(
        num_partitions, F.col("shard") % num_partitions
    ).sortWithinPartitions("shard", "lot", "doc_id")
    return partitioned.mapInArrow(pack_shards, _SEQUENCE_SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per document piece, with its slice of ``token_ids``."""
    piece_token_ids = F.expr("substring(token_ids, 4 * offset + 1, 4 * length)")
    return (
        sequences.select("*", F.inline("pieces"))
        .drop("pieces")
        .withColumn("token_ids", piece_token_ids)
    )


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in pairwise(
            arrays.run_offsets(batch["shard"].to_numpy()).tolist()
        ):
            yield batch.slice(start, end - start)


def _iter_token_pools(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, pool_tokens: int
) -> Iterator[pa.RecordBatch]:
    pool, num_tokens = [], 0
    for batch in batches:
        start = 0
        for texts in arrays.iter_slices(batch["text"], min(SLICE_BYTES, pool_tokens)):
            token_ids = encoder.encode(texts)
            pool.append(
                pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(start, len(texts)),
                        "ids": token_ids,
                    }
                )
            )
            start = start + len(texts)
            num_tokens = num_tokens + len(token_ids.values) + len(texts)
            if num_tokens >= pool_tokens:
                yield pa.concat_batches(pool)
                pool, num_tokens = [], 0
    if pool:
        yield pa.concat_batches(pool)


def _pack_pool(
    pool: pa.RecordBatch, eos_id: int, layout: PackingLayout, first_id: int
) -> pa.Table:
    doc_lengths = pool["ids"].value_lengths().to_numpy().astype(np.int64) + 1
    tokens = np.insert(
        pool["ids"].flatten().to_numpy(), np.cumsum(doc_lengths - 1), eos_id
    ).astype("<u4", copy=False)
    window_sizes, window_pieces = zip(
        *_fill_windows(doc_lengths.tolist(), layout.tiers)
    )
    doc_idx, starts, lengths = np.array(
        [piece for pieces in window_pieces for piece in pieces]
    ).T.copy()
    piece_offsets = arrays.lengths_to_offsets([len(pieces) for pieces in window_pieces])
    token_offsets = arrays.lengths_to_offsets(lengths)
    source_offsets = (arrays.lengths_to_offsets(doc_lengths)[doc_idx] + starts).tolist()
    packed_tokens = np.concatenate(
        [
            tokens[offset : offset + size]
            for offset, size in zip(source_offsets, lengths.tolist())
        ]
    )
    pieces = arrays.to_struct_array(
        doc_id=pool["doc_id"].take(doc_idx),
        start=starts,
        length=lengths,
        doc_tokens=doc_lengths[doc_idx],
        offset=token_offsets[:-1]
        - token_offsets[piece_offsets][arrays.parent_indices(piece_offsets)],
    )
    window_sizes = np.array(window_sizes, np.int32)
    step_ids, replica_ids = _assign_balanced_steps(
        window_sizes, arrays.segment_sums(lengths**2, piece_offsets), layout
    )
    return pa.table(
        {
            "sequence_id": first_id + np.arange(len(window_sizes)),
            "window": window_sizes,
            "step_id": first_id + step_ids,
            "replica": replica_ids,
            "token_ids": arrays.to_binary_array(
                packed_tokens, 4 * token_offsets[piece_offsets]
            ),
            "pieces": arrays.to_list_array(piece_offsets, pieces),
        }
    )


def _fill_windows(
    doc_lengths: list[int], tiers: tuple[int, ...]
) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
    """Bin-pack documents, yielding each window's size and its pieces as (document index, start, length)."""
    pending_by_length: dict[int, list[tuple[int, int]]] = defaultdict(list)
    sorted_lengths: list[int] = []

    def add_pending(doc_idx: int, start: int, length: int) -> None:
        if not pending_by_length[length]:
            insort(sorted_lengths, length)
        pending_by_length[length].append((doc_idx, start))

    max_window = tiers[-1]
    for doc_idx, doc_length in enumerate(doc_lengths):
        remainder_start = doc_length - doc_length % max_window
        yield from (
            (max_window, [(doc_idx, start, max_window)])
            for start in range(0, remainder_start, max_window)
        )
        if doc_length > remainder_start:
            add_pending(doc_idx, remainder_start, doc_length - remainder_start)

    while sorted_lengths:
        remaining = window_size = tiers[bisect_left(tiers, sorted_lengths[-1])]
        pieces = []
        while remaining and sorted_lengths:
            best_fit_idx = max(bisect_right(sorted_lengths, remaining) - 1, 0)
            length = sorted_lengths[best_fit_idx]
            doc_idx, start = pending_by_length[length].pop()
            if not pending_by_length[length]:
                del sorted_lengths[best_fit_idx]
            if length > remaining:
                add_pending(doc_idx, start + remaining, length - remaining)
            pieces.append((doc_idx, start, min(length, remaining)))
            remaining -= min(length, remaining)
        yield window_size, pieces


def _assign_balanced_steps(
    window_sizes: np.ndarray, costs: np.ndarray, layout: PackingLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Group each tier's sequences into steps by similar cost, and assign them to replicas in zigzag order."""
    step_ids = np.zeros(len(window_sizes), np.int64)
    replica_ids = np.zeros(len(window_sizes), np.int32)
    num_steps = 0
    for tier in layout.tiers:
        indices = np.flatnonzero(window_sizes == tier)
        indices = indices[np.argsort(-costs[indices], kind="stable")]
        sequences_per_step = layout.replicas * (layout.replica_tokens // tier)
        step_in_tier, pos_in_step = np.divmod(
            np.arange(len(indices)), sequences_per_step
        )
        round_idx, slot = np.divmod(pos_in_step, layout.replicas)
        step_ids[indices], replica_ids[indices] = num_steps + step_in_tier, np.where(
            round_idx % 2, layout.replicas - 1 - slot, slot
        )
        num_steps += math.ceil(len(indices) / sequences_per_step)
    return step_ids, replica_ids
