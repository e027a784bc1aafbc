"""Document quality classification using gradient-boosted trees over document-level text statistics."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyferry.llm import arrays
from keyferry.llm.boosting import BoostingConfig, Forest
from keyferry.llm.frames import bounded_sample, map_texts

# Byte classes whose relative frequencies are used as features. All other ASCII bytes count as symbols.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "blanks": b" \t\r",
    "line_breaks": b"\n",
    "punctuation": b".,;:'\"-()",
    "exclamations": b"!?",
    "beyond_ascii": bytes(range(0x80, 0x100)),
}
_CLASS_BY_BYTE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES.values())
            if byte in members
        ),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
STATISTICS = (
    *(
        "bytes",
        "words",
        "mean_word_bytes",
        "short_words",
        "long_words",
        "full_stops_per_word",
        "words_per_line",
    ),
    *("repeated_words", "repeated_word_triples", "repeated_lines", "doubled_words"),
    *_BYTE_CLASSES,
    "symbols",
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Fit a forest on at most ``max_rows`` labelled documents, sampled by the hash of ``doc_id``.

    ``labels`` has columns ``doc_id`` and ``quality`` (1 for good, 0 for bad). Null or other label values, null ids
    and labels with no matching document are ignored. Multiple labels for one document are averaged. Without
    training data, every text scores 0.5.
    """
    targets = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("target"))
    )
    sampled_targets = bounded_sample(
        targets.join(docs.select("doc_id"), "doc_id", "left_semi"), max_rows, "doc_id"
    )

    def extract_features(texts: pa.BinaryArray) -> pa.ListArray:
        return arrays.to_list_array(
            np.arange(len(texts) + 1) * len(STATISTICS),
            compute_text_statistics(texts).ravel(),
        )

    labelled = docs.select("doc_id", "text").join(
        F.broadcast(sampled_targets), "doc_id"
    )
    features = labelled.select(
        "doc_id",
        "target",
        map_texts(extract_features, "array<double>", F.col("text")).alias("values"),
    )
    training_data = (
        features.groupBy("doc_id", "target")
        .agg(F.min("values").alias("values"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = (
        training_data["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    return boosting.fit(feature_matrix, training_data["target"].to_numpy())


def quality_score(forest: Forest, text_col: str = "text") -> Column:
    """Return the probability that a text is high quality, based only on the text. Null is scored as an empty string."""
    return map_texts(
        lambda texts: pa.array(forest.probabilities(compute_text_statistics(texts))),
        "double",
        F.col(text_col),
    )


def compute_text_statistics(texts: pa.BinaryArray) -> np.ndarray:
    """Return one row per text and one column per entry in ``STATISTICS``. Ratios with a zero denominator are 0."""
    data, offsets = arrays.flatten_bytes(texts, terminator=b"\n")
    text_lengths = np.diff(offsets) - 1

    class_ids = np.frombuffer(data.tobytes().translate(_CLASS_BY_BYTE), np.uint8)
    num_classes = len(_BYTE_CLASSES) + 1
    class_counts = np.bincount(
        arrays.parent_indices(offsets) * num_classes + class_ids,
        minlength=len(texts) * num_classes,
    ).reshape(-1, num_classes)
    class_counts[:, _CLASS_BY_BYTE[ord("\n")]] -= 1

    starts, ends = arrays.find_word_spans(data)
    word_offsets = np.searchsorted(starts, offsets)
    word_hashes = arrays.hash_spans(data, starts, ends)
    word_to_text = arrays.parent_indices(word_offsets)
    word_lengths = ends - starts
    line_starts, line_ends = arrays.find_true_runs(data != ord("\n"))
    line_offsets = np.searchsorted(line_starts, offsets)
    trigram_hashes = (
        word_hashes[:-2] * arrays.GOLDEN + word_hashes[1:-1]
    ) * arrays.GOLDEN + word_hashes[2:]
    same_text = word_to_text[:-2] == word_to_text[2:]
    repeats_previous = np.zeros(len(word_hashes), bool)
    repeats_previous[1:] = (word_hashes[1:] == word_hashes[:-1]) & (
        word_to_text[1:] == word_to_text[:-1]
    )

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return arrays.segment_sums(values, word_offsets) / np.maximum(
            np.diff(word_offsets), 1
        )

    def duplicate_ratio(hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
        keys = np.sort(text_idx << 40 | (hashes >> 24).view(np.int64))
        duplicate_counts = np.bincount(
            keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=len(texts)
        )
        return duplicate_counts / np.maximum(
            np.bincount(text_idx, minlength=len(texts)), 1
        )

    columns = {
        "bytes": text_lengths,
        "words": np.diff(word_offsets),
        "mean_word_bytes": mean_per_word(word_lengths),
        "short_words": mean_per_word(word_lengths <= 3),
        "long_words": mean_per_word(word_lengths >= 12),
        "full_stops_per_word": mean_per_word(data[ends - 1] == ord(".")),
        "words_per_line": np.diff(word_offsets) / np.maximum(np.diff(line_offsets), 1),
        "repeated_words": duplicate_ratio(word_hashes, word_to_text),
        "repeated_word_triples": duplicate_ratio(
            trigram_hashes[same_text], word_to_text[2:][same_text]
        ),
        "repeated_lines": duplicate_ratio(
            arrays.hash_spans(data, line_starts, line_ends),
            arrays.parent_indices(line_offsets),
        ),
        "doubled_words": mean_per_word(repeats_previous),
        **dict(
            zip(
                [*_BYTE_CLASSES, "symbols"],
                class_counts.T / np.maximum(text_lengths, 1),
            )
        ),
    }
    return np.column_stack([columns[name] for name in STATISTICS])
