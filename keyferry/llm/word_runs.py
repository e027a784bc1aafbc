"""Executor-side helpers that ``repeats`` uses to track word runs through its prefilter and suffix array.

A *run* is a word n-gram: ``min_words`` consecutive whole words and the whitespace between them. Only runs shorter
than a window are listed, since a longer repeated run is already covered by repeated windows.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from keyferry.llm import arrays


class WordRuns:
    """Word runs in a batch of texts. ``starts`` and ``ends`` index into ``data``, where a space follows each text."""

    def __init__(self, texts: pa.BinaryArray, min_words: int, window: int):
        self.min_words, self.window = min_words, window
        self.data, self.offsets = arrays.flatten_bytes(texts, b" ")
        self.words = starts, ends = arrays.find_word_spans(self.data)
        text_idx = arrays.parent_indices(np.searchsorted(starts, self.offsets))
        last_word_offset = min_words - 1
        self.first = np.flatnonzero(
            (text_idx[:-last_word_offset] == text_idx[last_word_offset:])
            & (ends[last_word_offset:] - starts[:-last_word_offset] < window)
        )
        self.owner, self.starts, self.ends = (
            text_idx[self.first],
            starts[self.first],
            ends[self.first + last_word_offset],
        )

    def fingerprints(
        self, winnow: Callable[[pa.BinaryArray], pa.ListArray]
    ) -> pa.ListArray:
        """Return the run fingerprints, plus the ``winnow`` fingerprints of windows that contain no run.

        A window that contains a run and both its delimiters repeats only if the run does, so the run's fingerprint
        covers it.
        """
        hashes, positions = self._marks()
        first, last = _find_constant_ranges(self.owner, hashes)
        position_changes = np.cumsum(np.diff(positions, prepend=positions[:1]) != 0)
        text_idx = self.owner[first]
        starts = np.maximum(self.ends[first] - self.window, self.offsets[text_idx])
        ends = np.minimum(
            self.starts[last] + self.window, self.offsets[text_idx + 1] - 1
        )
        counts = (position_changes[last] - position_changes[first] + 1).astype(np.int32)
        run_fingerprints = arrays.to_struct_array(
            mark=hashes[first], **self._within(text_idx, starts, ends), places=counts
        )

        starts, ends = self._without_runs()
        windows = winnow(
            arrays.to_binary_array(
                self.data[arrays.concat_ranges(starts, ends - starts)],
                arrays.lengths_to_offsets(ends - starts),
            )
        )
        base_offsets = starts[arrays.parent_indices(windows.offsets.to_numpy())]
        window_text_idx = np.searchsorted(self.offsets, base_offsets, "right") - 1
        hashes, starts, ends, counts = (
            field.to_numpy() for field in windows.flatten().flatten()
        )
        window_fingerprints = arrays.to_struct_array(
            mark=hashes,
            **self._within(window_text_idx, base_offsets + starts, base_offsets + ends),
            places=counts
        )

        text_idx = np.concatenate([text_idx, window_text_idx])
        order = np.argsort(text_idx, kind="stable")
        return self._per_text(
            text_idx[order],
            pa.concat_arrays([run_fingerprints, window_fingerprints]).take(order),
        )

    def candidates(
        self, candidate_mask: np.ndarray, **flags: np.ndarray
    ) -> pa.ListArray:
        """Return the contiguous spans of runs in ``candidate_mask`` that share a fingerprint and ``flags``."""
        hashes, _ = self._marks()
        first, last = _find_constant_ranges(
            self.first - np.arange(len(self.first)),
            hashes,
            candidate_mask,
            *flags.values()
        )
        first, last = first[candidate_mask[first]], last[candidate_mask[first]]
        fields = self._within(self.owner[first], self.starts[first], self.ends[last])
        fields |= {name: values[first] for name, values in flags.items()}
        return self._per_text(
            self.owner[first], arrays.to_struct_array(mark=hashes[first], **fields)
        )

    def hashed(self) -> pa.ListArray:
        """Return every run with its content hash."""
        content_hashes = arrays.hash_spans(self.data, self.starts, self.ends).view(
            np.int64
        )
        span = self._within(self.owner, self.starts, self.ends)
        return self._per_text(
            self.owner, arrays.to_struct_array(content=content_hashes, **span)
        )

    def _without_runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte ranges covered by windows that contain no run with both its delimiters."""
        starts = np.sort(
            np.concatenate([self.offsets[:-1], self.starts]), kind="stable"
        )
        ends = np.sort(np.concatenate([self.offsets[1:] - 1, self.ends]), kind="stable")
        fits_window = ends - starts >= self.window
        return arrays.merge_ranges(starts[fits_window], ends[fits_window])

    def _marks(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each run's fingerprint (the minimum hash of its half-length n-grams) and that n-gram's word index.

        Fingerprints only need to be equal for equal runs, so only the first bytes of each word are hashed.
        """
        ngram_size = self.min_words // 2
        hashes = arrays.extend_window_hashes(
            arrays.hash_prefixes(self.data, *self.words), 1, ngram_size
        )
        positions = arrays.sliding_argmin(hashes, self.min_words - ngram_size + 1)[
            self.first
        ]
        return hashes[positions].view(np.int64), positions

    def _within(
        self, text_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> dict[str, np.ndarray]:
        base_offsets = self.offsets[text_idx]
        return {
            "start": (starts - base_offsets).astype(np.int32),
            "end": (ends - base_offsets).astype(np.int32),
        }

    def _per_text(self, text_idx: np.ndarray, values: pa.Array) -> pa.ListArray:
        return arrays.to_list_array(
            np.searchsorted(text_idx, np.arange(len(self.offsets))), values
        )


def _find_constant_ranges(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each range over which all columns are constant."""
    boundaries = arrays.run_offsets(*columns)
    return boundaries[:-1], boundaries[1:] - 1
