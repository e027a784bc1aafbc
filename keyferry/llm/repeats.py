"""Exact substring deduplication using a suffix array.

A *window* is a substring of ``min_bytes`` bytes within one text. If a window also occurs at any other position,
all of its bytes count as repeated. Sorting one suffix per byte would shuffle the corpus dozens of times, so the
search space is reduced without losing any matches:

1. Identical texts are deduplicated. Winnowing fingerprints, which identical windows always share, identify the
   *regions* that may contain a repeat.
2. Regions are split into *phrases* by content-defined chunking, so identical passages split the same way. The
   difference-cover algorithm sorts the suffixes of these phrase sequences and compares adjacent prefixes.
3. This resolves windows that lie within matching phrases or span a mismatch. A match may start or end
   mid-phrase, so the windows at both match boundaries are verified at the byte level.

Word runs (n-grams) shorter than a window can go through the same three steps and share the suffix array.
Texts, phrases, boundary windows and boundary runs are identified by 128-, 63-, 96- and 64-bit hashes respectively.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyferry.llm import arrays
from keyferry.llm.frames import (
    SLICE_BYTES,
    join_distinct_texts,
    map_texts,
    text_bytes,
    text_digest,
    join_lookup,
)
from keyferry.llm.suffix_array import find_longest_matches
from keyferry.llm.word_runs import WordRuns
from keyferry.storage.scratch import Workspace, materialize

# Three recursion levels of triples. A window has about half this many phrases; any that exceeds the depth is
# verified at the byte level.
_SUFFIX_SORT_DEPTH = 27
_PHRASES_PER_WINDOW = 12
# Number of bytes hashed from each position to decide whether a phrase starts there.
_BOUNDARY_HASH_BYTES = 4
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_FINGERPRINTS_SCHEMA = "array<struct<mark: bigint, start: int, end: int, places: int>>"
_REGION_SCHEMA = (
    "digest binary, start int, text binary, ends_text boolean, bounds array<int>, symbols array<bigint>, "
    "contexts array<bigint>, horizons array<int>"
)


def with_repeated_spans(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Add ``spans``: the sorted, maximal byte ranges [start, end) of ``text`` covered by repeated windows.

    Every occurrence counts, including the first and any that overlap within a text. Matches never cross document
    boundaries. Null, empty and short texts have no spans. Duplicate rows match each other, so they are fully
    covered. Only ``text`` is read. A task's memory use is proportional to its longest text.
    """
    return _with_spans(
        docs,
        F.octet_length("text") >= min_bytes,
        min_bytes,
        lambda work, regions, spans: spans,
    )


def with_repeated_spans_and_runs(
    docs: DataFrame, min_bytes: int = 400, min_words: int = 51
) -> DataFrame:
    """Add ``spans`` as in ``with_repeated_spans``, and ``passages``: the spans plus the repeated runs outside them.

    A run is ``min_words`` consecutive whole words, including the ASCII whitespace between them. It is repeated if
    any other run in the input has the same bytes, so removing ``passages`` leaves no repeated run intact. A
    duplicate text containing a run or a window is a single passage. Both columns use the same suffix array.
    """
    if min_words < 2:
        raise ValueError("a run must have at least 2 words")
    make_runs = partial(WordRuns, min_words=min_words, window=min_bytes)
    fingerprints = map_texts(
        lambda batch: make_runs(batch).fingerprints(partial(_winnow, window=min_bytes)),
        _FINGERPRINTS_SCHEMA,
        F.col("text"),
    )
    with Workspace(docs.sparkSession) as work:
        duplicates, regions = _find_duplicates_and_regions(
            work, docs, _meets_min_length(min_words, min_bytes), min_bytes, fingerprints
        )
        with Workspace(work.spark) as sort_work:
            matches = work.keep(
                find_longest_matches(sort_work, regions, _SUFFIX_SORT_DEPTH)
            )
        window_spans = work.keep(
            _find_repeated_windows(work, regions, matches, min_bytes)
        )
        runs = _find_repeated_runs(work, regions, matches, window_spans, make_runs)
        ranges = window_spans.selectExpr("digest", "span", "span AS long").unionByName(
            runs, allowMissingColumns=True
        )
        repeats = ranges.groupBy("digest").agg(
            F.sort_array(F.collect_list("long")).alias("spans"),
            _merge_spans(F.collect_list("span")).alias("passages"),
        )
        spans_expr = f"IF(whole[0].end >= {min_bytes}, whole, spans) AS spans"
        repeats = repeats.join(duplicates, "digest", "full").selectExpr(
            "digest", spans_expr, "coalesce(whole, passages) passages"
        )
        annotated = join_lookup(docs, text_digest(), materialize(repeats))
    return annotated.withColumns(
        {
            name: F.coalesce(name, F.array().cast(_SPANS_SCHEMA))
            for name in ("spans", "passages")
        }
    )


def with_repeated_passages(
    docs: DataFrame, min_words: int = 51, min_bytes: int = 400
) -> DataFrame:
    """Like ``with_repeated_spans``, but also detect shorter passages of at least ``min_words`` words.

    The window size is capped at the minimum byte length of ``min_words`` words. A span is reported in full if it
    contains ``min_words`` consecutive words that also occur elsewhere, or if it is at least ``min_bytes`` long,
    which supports languages written without spaces. Words are delimited by ASCII whitespace; a partial word at a
    span boundary counts as one word.
    """
    window = min(2 * min_words - 1, min_bytes)
    filter_spans = partial(_filter_passages, min_words=min_words, min_bytes=min_bytes)
    return _with_spans(
        docs, _meets_min_length(min_words, min_bytes), window, filter_spans
    )


def bytes_without_spans() -> Column:
    """Return the bytes of ``text`` outside ``spans``. A span may start or end inside a multi-byte character."""
    return _remove_spans(F.col("spans")).cast("binary")


def text_without_spans() -> Column:
    """Return ``text`` without the characters that overlap ``spans``. Nulls are preserved."""
    data = text_bytes()

    def align_to_char(offset: Column, step: int) -> Column:
        aligned = offset + 3 * step
        for pos in (offset + 2 * step, offset + step, offset):
            is_continuation_byte = F.substring(data, pos + 1, 1).between(
                F.lit(b"\x80"), F.lit(b"\xbf")
            )
            aligned = F.when(is_continuation_byte, aligned).otherwise(pos)
        return aligned

    def widen_span(span: Column) -> Column:
        return F.struct(
            align_to_char(span.start, -1).alias("start"),
            align_to_char(span.end, 1).alias("end"),
        )

    return F.when(
        F.size("spans") > 0, _remove_spans(F.transform("spans", widen_span))
    ).otherwise(F.col("text"))


def _meets_min_length(min_words: int, min_bytes: int) -> Column:
    has_min_words = (
        F.col("text").cast("string").rlike(rf"^\s*+(?:\S++\s++){{{min_words - 1}}}\S")
    )
    return (F.octet_length("text") >= min_bytes) | has_min_words


def _with_spans(
    docs: DataFrame,
    length_filter: Column,
    window: int,
    filter_spans: Callable[[Workspace, DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Add ``spans``: the full range for duplicate texts, otherwise the spans that pass ``filter_spans``."""
    fingerprints = map_texts(
        partial(_winnow, window=window),
        _FINGERPRINTS_SCHEMA,
        F.col("text"),
        SLICE_BYTES // 4,
    )
    with Workspace(docs.sparkSession) as work:
        duplicates, regions = _find_duplicates_and_regions(
            work, docs, length_filter, window, fingerprints
        )
        window_spans = _find_repeated_windows(
            work,
            regions,
            find_longest_matches(work, regions, _SUFFIX_SORT_DEPTH),
            window,
        )
        repeats = (
            filter_spans(work, regions, window_spans)
            .groupBy("digest")
            .agg(F.expr("sort_array(collect_list(span)) AS spans"))
        )
        spans = materialize(
            repeats.join(duplicates, "digest", "full").selectExpr(
                "digest", "coalesce(whole, spans) AS spans"
            )
        )
    return join_lookup(docs, text_digest(), spans).withColumn(
        "spans", F.coalesce("spans", F.array().cast(_SPANS_SCHEMA))
    )


def _find_duplicates_and_regions(
    work: Workspace,
    docs: DataFrame,
    length_filter: Column,
    window: int,
    fingerprints: Column,
) -> tuple[DataFrame, DataFrame]:
    """Return the duplicate texts and the candidate regions for suffix sorting.

    ``length_filter`` checks that ``text`` is long enough to contain a qualifying repeat. Texts and regions that
    fail it are excluded from the sort.
    """
    if window < 3 * _BOUNDARY_HASH_BYTES:
        raise ValueError(
            f"a repeat must have at least {3 * _BOUNDARY_HASH_BYTES} bytes"
        )
    eligible_docs = docs.filter(length_filter).select(text_bytes().alias("text"))
    duplicates, ranges = _screen_by_fingerprint(work, eligible_docs, fingerprints)
    return duplicates, work.keep(
        _extract_regions(join_distinct_texts(eligible_docs, ranges), window).filter(
            length_filter
        )
    )


def _find_repeated_windows(
    work: Workspace, regions: DataFrame, matches: DataFrame, window: int
) -> DataFrame:
    candidates = work.keep(_find_candidate_windows(regions, matches, window))
    return _get_covered_spans(
        regions,
        candidates,
        _find_unique_windows(work, regions, candidates, window),
        window,
    )


def _remove_spans(spans: Column) -> Column:
    data = text_bytes()
    starts = F.array_prepend(spans.end, 0)
    ends = F.array_append(spans.start, F.length(data))
    segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(segments, "")


def _screen_by_fingerprint(
    work: Workspace, docs: DataFrame, fingerprints: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the duplicate texts and candidate byte ranges, releasing the fingerprints' scratch storage."""
    with Workspace(work.spark) as fingerprint_work:
        texts = fingerprint_work.keep(_fingerprint_texts(docs, fingerprints))
        duplicates = texts.filter("copies > 1").selectExpr(
            "digest", "array(struct(0 AS start, size AS end)) AS whole"
        )
        return work.keep(duplicates), work.keep(
            _find_shared_ranges(fingerprint_work, texts)
        )


def _fingerprint_texts(docs: DataFrame, fingerprints: Column) -> DataFrame:
    """Return the occurrence count and fingerprints of each distinct text."""
    texts = docs.select(
        text_digest().alias("digest"),
        F.length("text").alias("size"),
        fingerprints.alias("marks"),
    )
    return texts.groupBy("digest", "size").agg(
        F.count("*").alias("copies"), F.first("marks").alias("marks")
    )


def _winnow(texts: pa.BinaryArray, window: int) -> pa.ListArray:
    """Fingerprint each window with the minimum hash of its substrings of ``window // 3`` bytes.

    Adjacent windows with the same fingerprint are merged into one entry.
    """
    data, offsets = arrays.flatten_bytes(texts)
    hashes = arrays.hash_windows(data, window // 3)
    min_indices = arrays.sliding_argmin(hashes, window - window // 3 + 1)
    window_counts = np.maximum(np.diff(offsets) - window + 1, 0)
    text_offsets = arrays.lengths_to_offsets(window_counts)
    min_indices = min_indices[arrays.concat_ranges(offsets[:-1], window_counts)]
    window_offsets = arrays.run_offsets(min_indices)
    fingerprints = hashes[min_indices[window_offsets[:-1]]].view(np.int64)
    text_idx = np.searchsorted(text_offsets, window_offsets[:-1], "right") - 1
    run_offsets = arrays.run_offsets(text_idx, fingerprints)
    text_idx = text_idx[run_offsets[:-1]]
    entries = arrays.to_struct_array(
        mark=fingerprints[run_offsets[:-1]],
        start=(window_offsets[run_offsets[:-1]] - text_offsets[text_idx]).astype(
            np.int32
        ),
        end=(
            window_offsets[run_offsets[1:]] - text_offsets[text_idx] + window - 1
        ).astype(np.int32),
        places=np.diff(run_offsets).astype(np.int32),
    )
    return arrays.to_list_array(
        np.searchsorted(text_idx, np.arange(len(texts) + 1)), entries
    )


def _find_shared_ranges(work: Workspace, texts: DataFrame) -> DataFrame:
    """For each text, return the byte ranges of windows whose fingerprint occurs at more than one position."""
    fingerprints = texts.select("digest", F.inline("marks"))
    shared = work.keep(
        fingerprints.groupBy("mark")
        .agg(F.sum("places").alias("places"))
        .filter("places > 1")
        .select("mark")
    )
    ranges = F.sort_array(F.collect_list(F.struct("start", "end")))
    return (
        fingerprints.join(shared, "mark", "left_semi")
        .groupBy("digest")
        .agg(ranges.alias("ranges"))
    )


def _extract_regions(texts: DataFrame, window: int) -> DataFrame:
    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, starts, regions, ends_text = [], [], [], []
            for digest, text, ranges in zip(
                batch["digest"], batch["text"], batch["ranges"]
            ):
                text = text.as_py()
                for start, end in zip(
                    *arrays.merge_ranges(
                        *(field.to_numpy() for field in ranges.values.flatten())
                    )
                ):
                    digests.append(digest.as_py())
                    starts.append(start)
                    regions.append(text[start:end])
                    ends_text.append(end == len(text))
            regions = pa.array(regions, pa.binary())
            phrases = pa.concat_arrays(
                [
                    _split_phrases(chunk, window)
                    for chunk in arrays.iter_slices(regions, SLICE_BYTES)
                ]
            )
            columns = {
                "digest": pa.array(digests),
                "start": pa.array(starts, pa.int32()),
                "text": regions,
            }
            columns["ends_text"] = pa.array(ends_text, pa.bool_())
            yield pa.record_batch(
                columns | dict(zip(phrases.type.names, phrases.flatten()))
            )

    return texts.mapInArrow(extract_from_batches, _REGION_SCHEMA).withColumn(
        "string_id", F.monotonically_increasing_id()
    )


def _split_phrases(regions: pa.BinaryArray, window: int) -> pa.StructArray:
    """Split regions into phrases at content-defined boundaries.

    Returns each phrase's start offset, its hash, the hash of the bytes that follow it, and the number of phrases
    its windows span.
    """
    data, offsets = arrays.flatten_bytes(regions)
    splits = np.flatnonzero(
        arrays.hash_windows(data, _BOUNDARY_HASH_BYTES)
        <= (2**64 - 1) // (window // _PHRASES_PER_WINDOW)
    )
    splits = splits[
        splits + _BOUNDARY_HASH_BYTES
        <= offsets[np.searchsorted(offsets, splits, "right")]
    ]
    bounds = np.union1d(splits, offsets)
    starts, ends = bounds[:-1], bounds[1:]
    phrase_offsets = np.searchsorted(bounds, offsets)
    region_idx = arrays.parent_indices(phrase_offsets)
    region_end = offsets[region_idx + 1]
    prefix_lengths = np.searchsorted(
        bounds, np.minimum(ends - 1 + window, region_end)
    ) - np.arange(len(starts))
    fields = {
        "bounds": (starts - offsets[region_idx]).astype(np.int32),
        "symbols": (arrays.hash_spans(data, starts, ends) >> 1).view(np.int64),
        "contexts": arrays.hash_spans(
            data, ends, np.minimum(ends + window // 3, region_end)
        ).view(np.int64),
        "horizons": np.minimum(prefix_lengths, _SUFFIX_SORT_DEPTH).astype(np.int32),
    }
    return arrays.to_struct_array(
        **{
            name: arrays.to_list_array(phrase_offsets, values)
            for name, values in fields.items()
        }
    )


def _find_candidate_windows(
    regions: DataFrame, matches: DataFrame, window: int
) -> DataFrame:
    """For each phrase, return the window starts within it, ``first`` to ``last``, not ruled out by the suffix array.

    A window is ruled out if it fully contains the phrase where the next suffix stops matching. The rest are
    ``proven`` if the phrase's own suffix matches past their ends and each of them contains the full context.
    """
    strings = regions.selectExpr(
        "string_id", "contexts", "array_append(bounds, length(text)) AS bounds"
    )
    phrases = strings.join(matches, "string_id").select(
        "*", F.posexplode("contexts").alias("at", "context")
    )
    mismatch_end = f"IF(get(matched, at + 1) < {_SUFFIX_SORT_DEPTH}, get(bounds, at + 2 + get(matched, at + 1)), NULL)"
    candidates = phrases.selectExpr(
        "string_id",
        "context",
        "bounds[at] AS first",
        f"least(bounds[at + 1] - 1, least(element_at(bounds, -1), {mismatch_end} + {_BOUNDARY_HASH_BYTES - 1}) - {window}) last",
        "bounds[at + matched[at]] AS match_end",
        f"bounds[at + 1] + {window // 3} AS context_end",
    )
    proven_expr = (
        f"last + {window} <= match_end AND context_end <= first + {window} AS proven"
    )
    return candidates.filter("first <= last").selectExpr(
        "string_id", "context", "first", "last", proven_expr
    )


def _find_unique_windows(
    work: Workspace, regions: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """For each region, return the start offsets of unproven windows that occur only once.

    Identical windows share a context hash, so it identifies the proven windows that must be included in the count.
    """
    unproven_contexts = work.keep(
        candidates.filter("NOT proven").select("context").distinct()
    )
    to_verify = candidates.join(unproven_contexts, "context", "left_semi").join(
        regions.select("string_id", "text"), "string_id"
    )
    segment_expr = f"substring(text, first + 1, last - first + {window}) AS piece"
    segments = to_verify.selectExpr("string_id", "first", "last", segment_expr)
    windows = segments.selectExpr(
        "*", "explode(sequence(first, last)) AS start"
    ).selectExpr(
        "string_id", "start", f"substring(piece, start - first + 1, {window}) AS bytes"
    )
    unique_windows = _find_unique_occurrences(
        windows, F.xxhash64("bytes"), F.hash("bytes")
    )
    return unique_windows.groupBy("string_id").agg(
        F.collect_list("start").alias("unique")
    )


def _get_covered_spans(
    regions: DataFrame, candidates: DataFrame, unique_windows: DataFrame, window: int
) -> DataFrame:
    """Merge the non-unique candidate windows into spans and return one row per span."""

    @F.arrow_udf(_SPANS_SCHEMA)
    def covered_spans(
        region_starts: pa.Array, ranges: pa.Array, unique_starts: pa.Array
    ) -> pa.Array:
        spans = []
        for region_start, region_ranges, excluded in zip(
            region_starts.to_pylist(), ranges, unique_starts
        ):
            first, last = (field.to_numpy() for field in region_ranges.values.flatten())
            is_repeated = np.zeros(last.max() + 1, bool)
            is_repeated[arrays.concat_ranges(first, last - first + 1)] = True
            if excluded.is_valid:
                is_repeated[excluded.values.to_numpy()] = False
            starts, ends = arrays.find_true_runs(is_repeated)
            spans.append(
                list(
                    zip(
                        *arrays.merge_ranges(
                            region_start + starts, region_start + ends - 1 + window
                        )
                    )
                )
            )
        return pa.array(
            spans, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
        )

    ranges = candidates.groupBy("string_id").agg(
        F.collect_list(F.struct("first", "last")).alias("ranges")
    )
    joined = (
        regions.select("string_id", "digest", "start")
        .join(ranges, "string_id")
        .join(unique_windows, "string_id", "left")
    )
    return joined.select(
        "string_id",
        "digest",
        F.explode(covered_spans("start", "ranges", "unique")).alias("span"),
    )


def _find_repeated_runs(
    work: Workspace,
    regions: DataFrame,
    matches: DataFrame,
    window_spans: DataFrame,
    make_runs: Callable[..., WordRuns],
) -> DataFrame:
    """Return ``digest`` and ``span`` for the repeated runs that do not overlap ``window_spans``.

    A span covers one run or several consecutive runs. Identical runs share a fingerprint, so it identifies the
    other runs that must be counted with the unproven ones.
    """

    @F.arrow_udf(
        "array<struct<mark: bigint, start: int, end: int, intact: boolean, proven: boolean>>"
    )
    def run_candidates(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        results = []
        for chunk in arrays.iter_slices(texts, SLICE_BYTES):
            results.append(
                _find_candidate_runs(make_runs(chunk), metadata[: len(chunk)])
            )
            metadata = metadata[len(chunk) :]
        return pa.concat_arrays(results)

    spans = window_spans.groupBy("string_id").agg(
        F.expr("sort_array(collect_list(span)) AS spans")
    )
    metadata = F.expr(
        "struct(start, ends_text, coalesce(spans, array()) AS spans, "
        "array_append(bounds, length(text)) AS bounds, array_append(matched, 0) AS matched)"
    )
    joined = regions.join(matches, "string_id").join(spans, "string_id", "left")
    candidates = work.keep(
        joined.select("string_id", F.inline(run_candidates("text", metadata)))
    )
    unproven_fingerprints = work.keep(
        candidates.filter("intact AND NOT proven").select("mark").distinct()
    )
    runs = work.keep(
        _hash_runs(
            regions,
            candidates.join(unproven_fingerprints, "mark", "left_semi"),
            make_runs,
        )
    )
    duplicate_hashes = work.keep(
        runs.groupBy("content").count().filter("count > 1").select("content")
    )
    confirmed = (
        runs.filter("intact AND NOT proven")
        .join(duplicate_hashes, "content", "left_semi")
        .drop("content")
    )
    repeated = (
        candidates.filter("intact AND proven").drop("mark").unionByName(confirmed)
    )
    with_offsets = repeated.join(
        regions.selectExpr("string_id", "digest", "start AS at"), "string_id"
    )
    return with_offsets.selectExpr(
        "digest", "struct(at + start AS start, at + end AS end) AS span"
    )


def _find_candidate_runs(runs: WordRuns, regions: pa.StructArray) -> pa.ListArray:
    """Like ``_find_candidate_windows``, but for word runs.

    A run is proven only if the match includes the whitespace on both sides, since whole words must match.
    """
    region_starts, ends_text, spans, bounds, match_lengths = regions.flatten()
    region_starts = region_starts.to_numpy()
    ends_text = ends_text.to_numpy(zero_copy_only=False)
    bounds = bounds.flatten().to_numpy() + np.repeat(
        runs.offsets[:-1], bounds.value_lengths().to_numpy()
    )
    match_lengths = match_lengths.flatten().to_numpy()
    space_before = runs.starts > runs.offsets[runs.owner]
    space_after = runs.ends < runs.offsets[runs.owner + 1] - 1
    has_whole_words = (space_before | (region_starts[runs.owner] == 0)) & (
        space_after | ends_text[runs.owner]
    )
    phrase_idx = np.searchsorted(bounds, runs.starts - space_before, "right") - 1
    mismatch_end = bounds.take(
        phrase_idx + 2 + match_lengths[phrase_idx + 1], mode="clip"
    )
    ruled_out = (match_lengths[phrase_idx + 1] < _SUFFIX_SORT_DEPTH) & (
        runs.ends >= mismatch_end + _BOUNDARY_HASH_BYTES
    )
    shift = np.repeat(
        runs.offsets[:-1] - region_starts, spans.value_lengths().to_numpy()
    )
    span_starts, span_ends = (
        shift + field.to_numpy() for field in spans.flatten().flatten()
    )
    return runs.candidates(
        has_whole_words & ~ruled_out,
        intact=np.searchsorted(span_starts, runs.ends)
        == np.searchsorted(span_ends, runs.starts, "right"),
        proven=space_before
        & (runs.ends < bounds[phrase_idx + match_lengths[phrase_idx]]),
    )


def _hash_runs(
    regions: DataFrame, ranges: DataFrame, make_runs: Callable[..., WordRuns]
) -> DataFrame:
    """Return one hashed row per run in ``ranges``. Ranges are sliced per region so that none carries the full text."""
    region_ranges = ranges.groupBy("string_id").agg(
        F.expr("collect_list(struct(start, end, intact, proven)) AS own")
    )
    segment_expr = "struct(it.intact, it.proven, it.start AS at, substring(text, it.start + 1, it.end - it.start) AS piece)"
    segments = regions.join(region_ranges, "string_id").selectExpr(
        "string_id", f"inline(transform(own, it -> {segment_expr}))"
    )
    return_type = "array<struct<content: bigint, start: int, end: int>>"
    runs = segments.select(
        "*",
        F.inline(
            map_texts(
                lambda batch: make_runs(batch).hashed(), return_type, F.col("piece")
            )
        ),
    )
    return runs.selectExpr(
        "string_id",
        "content",
        "at + start AS start",
        "at + end AS end",
        "intact",
        "proven",
    )


def _merge_spans(spans: Column) -> Column:
    """Sort ``spans`` and merge those that overlap or are adjacent."""

    @F.arrow_udf(_SPANS_SCHEMA)
    def merged_spans(rows: pa.Array) -> pa.Array:
        row_offsets = np.repeat(
            np.arange(len(rows)) << 32, rows.value_lengths().to_numpy()
        )
        starts, ends = arrays.merge_ranges(
            *(row_offsets + field.to_numpy() for field in rows.flatten().flatten())
        )
        merged = arrays.to_struct_array(
            start=starts.astype(np.int32), end=ends.astype(np.int32)
        )
        return arrays.to_list_array(
            np.searchsorted(starts >> 32, np.arange(len(rows) + 1)), merged
        )

    return merged_spans(F.sort_array(spans))


def _filter_passages(
    work: Workspace,
    regions: DataFrame,
    spans: DataFrame,
    min_words: int,
    min_bytes: int,
) -> DataFrame:
    """Keep spans that are at least ``min_bytes`` long or contain a repeated run of ``min_words`` words.

    This avoids flagging short repeats, such as common lines, that just happen to be adjacent.
    """
    segment_expr = (
        "string(substring(text, span.start - start + 1, span.end - span.start))"
    )
    tokenized = spans.join(
        regions.select("string_id", "start", "text"), "string_id"
    ).selectExpr(
        "string_id",
        "digest",
        "span",
        "span.start",
        rf"regexp_extract_all({segment_expr}, r'\S+', 0) AS words",
    )
    tokenized = work.keep(
        tokenized.filter(
            f"span.end - start >= {min_bytes} OR size(words) >= {min_words}"
        )
    )
    n_runs = f"size(words) - {min_words - 1}"
    run_expr = f"explode(transform(sequence(1, {n_runs}), at -> xxhash64(slice(words, at, {min_words})))) AS run"
    runs = tokenized.filter(f"{n_runs} > 0").selectExpr("string_id", "start", run_expr)
    unique_counts = (
        _find_unique_occurrences(runs, F.col("run"))
        .groupBy("string_id", "start")
        .count()
    )
    joined = tokenized.selectExpr("* EXCEPT (words)", f"{n_runs} AS runs").join(
        unique_counts, ["string_id", "start"], "left"
    )
    return joined.filter(
        f"span.end - start >= {min_bytes} OR coalesce(count, 0) < runs"
    )


def _find_unique_occurrences(occurrences: DataFrame, *keys: Column) -> DataFrame:
    """Return ``string_id`` and ``start`` for rows with unique ``keys``. Map-side aggregation collapses hot keys."""
    counts = occurrences.groupBy(*keys).agg(
        F.count("*").alias("places"),
        F.min("string_id").alias("string_id"),
        F.min("start").alias("start"),
    )
    return counts.filter("places = 1")
