"""Detect benchmark contamination in a corpus, including edited copies of benchmark items.

Texts and items are normalised by lowercasing A-Z and collapsing each run of ASCII whitespace to one space. LSH
tables over CGK embeddings generate candidate positions, which are verified by the exact byte-level edit distance
between the item and the item-sized window around each position. The search never shuffles text: the benchmark is
broadcast in shards of bounded size.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyferry.llm import arrays
from keyferry.llm.cgk import infix_distance, build_size_class_index, window_size
from keyferry.llm.frames import (
    broadcast_model,
    map_texts,
    text_bytes,
    text_digest,
    join_lookup,
)
from keyferry.operators.layout import union_all
from keyferry.storage.scratch import materialize

_LEAKS_SCHEMA = "array<struct<item_id: bigint, distance: int>>"
_SLICE_BYTES = 1 << 20
_NORMALISATION_TABLE = bytes.maketrans(b"\0\t\n\v\f\r", b" " * 6).lower()


@dataclass(frozen=True)
class MatchTolerance:
    """Fuzzy matching thresholds, with rates measured in edits per byte of the benchmark item.

    Matches above ``max_edit_rate`` are never reported. Exact matches are always found, and hash tables are added
    until they reach ``target_recall`` on copies with random edits at ``recall_edit_rate``. Recall is higher with
    fewer edits, or with clustered edits such as replaced words.
    """

    max_edit_rate: float = 0.15
    recall_edit_rate: float = 0.1
    target_recall: float = 0.95
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 <= self.recall_edit_rate <= self.max_edit_rate < 1
            and 0 <= self.target_recall <= 1
        ):
            raise ValueError(
                "need 0 <= recall_edit_rate <= max_edit_rate < 1 and a target_recall in [0, 1]"
            )


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    shard_bytes: int = 1 << 21,
) -> DataFrame:
    """Add ``leaks``: the ``item_id`` and minimum edit ``distance`` of each item found in ``text``, sorted by id.

    ``benchmark`` must have ``item_id`` and ``text``. Null or blank items and texts never match. Each item is listed
    once per document, even if its row is duplicated. Items with identical text are all listed, and a null id is
    listed as null.

    At most ``shard_bytes`` of items are indexed at a time, using roughly 25 to 250 times that much memory. Larger
    benchmarks need one corpus scan per shard. Only matches are materialized between scans, then joined back once.
    """
    empty_leaks = F.array().cast(_LEAKS_SCHEMA)
    index = None
    shard_matches = []
    for items in _iter_shards(benchmark, shard_bytes):
        if index:
            shard_matches.append(
                materialize(
                    docs.select(
                        text_digest().alias("digest"),
                        F.explode(_find_leaks(index)).alias("leak"),
                    )
                )
            )
            index.destroy()
        index = broadcast_model(docs.sparkSession, _BenchmarkIndex(items, tolerance))
    leaks = _find_leaks(index) if index else empty_leaks
    if shard_matches:
        previous_leaks = materialize(
            union_all(shard_matches)
            .groupBy("digest")
            .agg(F.collect_set("leak").alias("leaks"))
        )
        docs = join_lookup(docs, text_digest(), previous_leaks)
        leaks = F.concat(F.coalesce("leaks", empty_leaks), leaks)
    return docs.withColumn("leaks", F.sort_array(F.array_distinct(leaks)))


def _iter_shards(
    benchmark: DataFrame, shard_bytes: int
) -> Iterator[list[tuple[int | None, bytes]]]:
    items = benchmark.select(
        F.col("item_id").cast("bigint"), text_bytes().alias("text")
    ).filter("length(text) > 0")
    shard, size = [], 0
    for item_id, text in (
        items.distinct().orderBy(F.length("text"), "item_id", "text").toLocalIterator()
    ):
        if shard and size + len(text) > shard_bytes:
            yield shard
            shard, size = [], 0
        shard.append((item_id, bytes(text)))
        size += len(text)
    if shard:
        yield shard


def _find_leaks(index: Broadcast) -> Column:
    return map_texts(
        lambda texts: index.value.search(texts),
        _LEAKS_SCHEMA,
        F.col("text"),
        _SLICE_BYTES,
    )


class _BenchmarkIndex:
    """Fuzzy search index over one benchmark shard."""

    def __init__(
        self, items: list[tuple[int | None, bytes]], tolerance: MatchTolerance
    ):
        self._max_edit_rate = tolerance.max_edit_rate
        self._ids = defaultdict(set)
        for item_id, text in items:
            self._ids[b" ".join(text.translate(_NORMALISATION_TABLE).split())].add(
                item_id
            )
        texts_by_window = defaultdict(list)
        for text in filter(None, self._ids):
            texts_by_window[window_size(len(text))].append(text)
        self._classes = [
            (
                texts,
                build_size_class_index(
                    window,
                    texts,
                    tolerance.recall_edit_rate,
                    tolerance.target_recall,
                    tolerance.seed,
                ),
            )
            for window, texts in texts_by_window.items()
        ]

    def search(self, texts: pa.BinaryArray) -> pa.ListArray:
        data, offsets = _normalise_texts(texts)
        distances: list[dict[bytes, int]] = [{} for _ in range(len(texts))]
        for items, index in self._classes:
            for text_idx, item_idx, start in set(index.candidates(data, offsets)):
                item, matches = items[item_idx], distances[text_idx]
                if matches.get(item) != 0:
                    max_edits = int(self._max_edit_rate * len(item))
                    text = data[offsets[text_idx] : offsets[text_idx + 1]]
                    window = text[
                        max(start - 2 * max_edits, 0) : start
                        + len(item)
                        + 2 * max_edits
                    ]
                    if (
                        distance := infix_distance(item, window.tobytes())
                    ) <= matches.get(item, max_edits):
                        matches[item] = distance
        leaks = [
            [
                (item_id, matches[item])
                for item in matches
                for item_id in self._ids[item]
            ]
            for matches in distances
        ]
        return pa.array(
            leaks, pa.list_(pa.struct({"item_id": pa.int64(), "distance": pa.int32()}))
        )


def _normalise_texts(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.flatten_bytes(texts)
    data = np.frombuffer(data.tobytes().translate(_NORMALISATION_TABLE), np.uint8)
    is_space = data == ord(" ")
    repeated_spaces = np.flatnonzero(is_space[1:] & is_space[:-1]) + 1
    return np.delete(data, repeated_spaces), offsets - np.searchsorted(
        repeated_spaces, offsets
    )
