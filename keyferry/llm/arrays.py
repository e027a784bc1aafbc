"""Vectorized helpers for processing Arrow batches in Spark tasks.

Ragged data is stored as a flat array plus ``offsets``: segment ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _FIRST_MULTIPLIER, _SECOND_MULTIPLIER = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(
    starts: np.ndarray | int, counts: np.ndarray, step: int = 1
) -> np.ndarray:
    """Concatenate ranges, where range ``i`` has ``counts[i]`` values starting at ``starts[i]``."""
    offsets = lengths_to_offsets(counts)
    return np.repeat(starts - offsets[:-1] * step, counts) + np.arange(
        0, offsets[-1] * step, step
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges. ``starts`` must be sorted in ascending order."""
    ends = np.maximum.accumulate(ends)
    gap_idx = np.flatnonzero(starts[1:] > ends[:-1])
    return np.concatenate([starts[:1], starts[gap_idx + 1]]), np.concatenate(
        [ends[gap_idx], ends[-1:]]
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_slices(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield slices of at most ``max_bytes``. An oversized text gets its own slice; nulls are treated as empty."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    _, offsets = flatten_bytes(texts)
    start = 0
    while start < len(texts):
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield texts[start:end]
        start = end


def flatten_bytes(
    texts: pa.BinaryArray, terminator: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat byte array and offsets for ``texts``, with ``terminator`` appended to each text."""
    if terminator:
        texts = pc.binary_join_element_wise(texts, b"", terminator)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from flat bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def find_word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of words delimited by ASCII whitespace."""
    return find_true_runs(
        (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]``."""
    block_counts = (ends - starts + 7) >> 3
    block_starts = concat_ranges(starts, block_counts, step=8)
    remaining_bytes = np.repeat(ends, block_counts) - block_starts
    blocks = (
        _sliding_uint64_view(data)[block_starts]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    return segment_sums(
        mix64(blocks + remaining_bytes.view(np.uint64) * GOLDEN),
        lengths_to_offsets(block_counts),
    )


def hash_prefixes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of up to the first eight bytes of each ``data[start:end]``."""
    return mix64(
        _sliding_uint64_view(data)[starts]
        & _LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]
    )


def hash_windows(data: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``window_size`` bytes."""
    initial_size = min(window_size, 8)
    hashes = mix64(
        (_sliding_uint64_view(data) & _LOW_BYTE_MASKS[initial_size]) + GOLDEN
    )
    return extend_window_hashes(hashes, initial_size, window_size)[
        : max(len(data) - window_size + 1, 0)
    ]


def extend_window_hashes(
    hashes: np.ndarray, current_size: int, window_size: int
) -> np.ndarray:
    """Extend sliding-window hashes from ``current_size`` to ``window_size`` items by repeated doubling."""
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        combined = hashes[:-step] * _FIRST_MULTIPLIER
        combined ^= combined >> 32
        combined += hashes[step:]
        hashes = combined
        current_size = current_size + step
    return hashes


def sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the leftmost minimum hash in each sliding window, comparing only the upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-step], minima[step:])
        current_size = current_size + step
    return minima.astype(np.uint32)


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))
