"""Locality-sensitive hashing (LSH) index for fuzzy matching of benchmark items in text.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a string: each step emits the
current byte, and a random bit derived from the step and the byte decides whether to advance. Two walks misaligned
by an edit resynchronise, so a small edit distance maps to a small Hamming distance. Sampling positions of the
embedding gives a locality-sensitive hash for that distance. Mismatches occur in bursts, one per edit, so each band
samples its positions from one contiguous segment of the embedding, which is likely to fall between two bursts.

Items are bucketed into size classes. Each class splits the text into the longest windows for which any occurrence
of an item is guaranteed to contain a full window. An item is indexed under every window such a split could produce.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from keyferry.llm import arrays

MAX_EMBEDDINGS = 32
_STRETCH_STEPS, _POSITIONS_PER_SAMPLING = 44, 20
_MIN_SAMPLINGS, _BYTES_PER_SAMPLING = 4, 16
_RECALL_TRIALS = 1_000
_FILTER_BITS = 18


def window_size(item_bytes: int) -> int:
    """Return the largest power of two that fits in an item twice, plus a quarter window for shifting its start."""
    return 1 << max(item_bytes * 4 // 9, 1).bit_length() - 1


class CgkEmbedding:
    """A random CGK embedding of fixed-size windows, with several LSH bands of sampled positions."""

    def __init__(self, window: int, rng: np.random.Generator):
        # The advance bit is the top bit of the byte times an odd multiplier, so the walk stops at the zero padding.
        # A walk averages two steps per byte, so one of this length rarely reaches the padding.
        num_steps = window * 7 // 4
        self._coins = rng.integers(0, 128, num_steps, np.uint8) * 2 + 1
        segment_length = min(_STRETCH_STEPS, window * 5 // 4)
        num_bands = max(window // _BYTES_PER_SAMPLING, _MIN_SAMPLINGS)
        starts = np.linspace(0, num_steps - segment_length, num_bands).astype(int)
        self._samplings = [
            start + rng.permutation(segment_length)[:_POSITIONS_PER_SAMPLING]
            for start in starts
        ]

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return one embedding column per row of ``windows``. Each row must be zero-terminated."""
        flat = windows.ravel()
        cursors = np.arange(0, windows.size, windows.shape[1])
        embedded = np.empty((len(self._coins), len(windows)), np.uint8)
        for step_output, multiplier in zip(embedded, self._coins):
            flat.take(cursors, out=step_output, mode="clip")
            cursors += step_output * multiplier >> 7
        return embedded

    def signatures(self, windows: np.ndarray) -> np.ndarray:
        """Hash the sampled positions of each window, returning one row of signatures per band."""
        embedded = self.embed(windows)
        hashes = np.empty((len(self._samplings), len(windows)), np.uint64)
        hashes[:] = np.arange(len(self._samplings), dtype=np.uint64)[:, None] << 8
        for positions in np.transpose(self._samplings):
            hashes += embedded[positions]
            hashes *= arrays.GOLDEN
        return hashes


class SizeClassIndex:
    """LSH tables for items that share a window size.

    Tables are added, up to ``MAX_EMBEDDINGS``, until they reach ``target_recall`` on synthetic copies of the items
    with random offsets and random edits at ``edit_rate`` per byte. Exact copies are always found.
    """

    def __init__(
        self,
        window: int,
        items: list[bytes],
        edit_rate: float,
        target_recall: float,
        seed: int,
    ):
        self.window = window
        self._leeway = max(window // 4, 1)
        rng = np.random.default_rng([seed, window])
        data, offsets = arrays.flatten_bytes(pa.array(items, pa.binary()))
        starts = np.unique(self._starts(data, offsets, stride=1))
        self._item = np.searchsorted(offsets, starts, "right") - 1
        self._shift = starts - offsets[self._item]
        self._tables: list[tuple[CgkEmbedding, np.ndarray, np.ndarray, np.ndarray]] = []

        expected_items = rng.integers(0, len(items), _RECALL_TRIALS)
        trial_texts = [
            rng.bytes(rng.integers(window))
            + apply_random_edits(items[i], edit_rate, rng)
            for i in expected_items
        ]
        trial_data, trial_offsets = arrays.flatten_bytes(
            pa.array(trial_texts, pa.binary()), terminator=b"\xff" * window
        )
        trial_starts = self._starts(trial_data, trial_offsets, stride=window)
        trial_idx = np.searchsorted(trial_offsets, trial_starts, "right") - 1
        item_windows = self._windows(data, starts)
        trial_windows = self._windows(trial_data, trial_starts)
        found = np.zeros(_RECALL_TRIALS, bool)
        while not self._tables or (
            found.mean() < target_recall and len(self._tables) < MAX_EMBEDDINGS
        ):
            self._tables.append(
                _build_hash_table(CgkEmbedding(window, rng), item_windows)
            )
            query_idx, entry_idx = _find_collisions(*self._tables[-1], trial_windows)
            found[
                trial_idx[query_idx][
                    self._item[entry_idx] == expected_items[trial_idx[query_idx]]
                ]
            ] = True
        self.recall, self.walks = found.mean(), len(self._tables)

    def candidates(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the text index, item index and the item's estimated start in the text for each colliding window."""
        starts = self._starts(data, offsets, stride=self.window)
        if len(starts):
            windows = self._windows(data, starts)
            query_idx, entry_idx = np.concatenate(
                [_find_collisions(*table, windows) for table in self._tables], axis=1
            )
            query_idx, entry_idx = np.divmod(
                np.unique(query_idx * len(self._item) + entry_idx), len(self._item)
            )
            text_idx = np.searchsorted(offsets, starts[query_idx], "right") - 1
            match_starts = (
                starts[query_idx] - offsets[text_idx] - self._shift[entry_idx]
            )
            yield from zip(
                text_idx.tolist(), self._item[entry_idx].tolist(), match_starts.tolist()
            )

    def _starts(self, data: np.ndarray, offsets: np.ndarray, stride: int) -> np.ndarray:
        """Return a start every ``stride`` bytes, aligned to the smallest nearby byte to limit windows per item."""
        counts = np.maximum(
            (np.diff(offsets) - self.window - self._leeway + 1) // stride + 1, 0
        )
        starts = arrays.concat_ranges(offsets[:-1], counts, stride)
        return (
            starts + sliding_window_view(data, self._leeway)[starts].argmin(axis=1)
            if len(starts)
            else starts
        )

    def _windows(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        windows = np.zeros((len(starts), self.window + 1), np.uint8)
        windows[:, :-1] = sliding_window_view(data, self.window)[starts]
        return windows


def build_size_class_index(
    window: int, items: list[bytes], edit_rate: float, target_recall: float, seed: int
) -> SizeClassIndex:
    """Index ``items``, halving the window until ``target_recall`` is reached at the given edit rate."""
    while (
        index := SizeClassIndex(window, items, edit_rate, target_recall, seed)
    ).recall < target_recall:
        if window == 1:
            raise ValueError(
                f"a recall of only {index.recall:.2f} can be reached at this edit rate"
            )
        window //= 2
    return index


def apply_random_edits(
    item: bytes, edit_rate: float, rng: np.random.Generator
) -> bytes:
    """Return ``item`` with insertions, deletions and substitutions applied at random positions."""
    result = bytearray(item)
    for position_draw, op_draw, source_draw in rng.random(
        (int(edit_rate * len(item)), 3)
    ).tolist():
        pos = int(position_draw * len(result))
        result[pos : pos + (op_draw > 1 / 3)] = [item[int(source_draw * len(item))]] * (
            op_draw < 2 / 3
        )
    return bytes(result)


def infix_distance(item: bytes, text: bytes) -> int:
    """Return the minimum edit distance from ``item`` to any substring of ``text`` (Myers' bit-parallel algorithm)."""
    if item in text:
        return 0
    match_masks = [0] * 256
    for i, byte in enumerate(item):
        match_masks[byte] |= 1 << i
    full_mask = (1 << len(item)) - 1
    last_bit = len(item) - 1
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(item)
    for byte in text:
        match_mask = match_masks[byte]
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos) ^ vert_pos | match_mask | vert_neg
        )
        horiz_pos = vert_neg | full_mask & ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit) - (horiz_neg >> last_bit)
        min_distance = min(min_distance, distance)
        vert_pos = full_mask & (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1))
        vert_neg = full_mask & horiz_pos << 1 & diag_zero
    return min_distance


def _build_hash_table(
    embedding: CgkEmbedding, windows: np.ndarray
) -> tuple[CgkEmbedding, np.ndarray, np.ndarray, np.ndarray]:
    """Return the embedding, its sorted signatures, their window indices and a prefilter that rejects most misses."""
    signatures = embedding.signatures(windows).ravel()
    order = np.argsort(signatures)
    prefilter = np.zeros(1 << _FILTER_BITS, bool)
    prefilter[signatures >> 64 - _FILTER_BITS] = True
    return (
        embedding,
        signatures[order],
        (order % len(windows)).astype(np.int32),
        prefilter,
    )


def _find_collisions(
    embedding: CgkEmbedding,
    indexed_signatures: np.ndarray,
    entries: np.ndarray,
    prefilter: np.ndarray,
    windows: np.ndarray,
) -> np.ndarray:
    """Return the indices of the query window and the indexed window for each matching signature."""
    signatures = embedding.signatures(windows).ravel()
    probe_idx = np.flatnonzero(
        prefilter.take((signatures >> 64 - _FILTER_BITS).view(np.int64))
    )
    start, end = (
        np.searchsorted(indexed_signatures, signatures[probe_idx], side)
        for side in ("left", "right")
    )
    return np.stack(
        [
            np.repeat(probe_idx % len(windows), end - start),
            entries[arrays.concat_ranges(start, end - start)],
        ]
    )
