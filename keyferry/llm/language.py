"""Word-level language identification with a linear-chain conditional random field (CRF).

A word is a contiguous run of letters. Its features are its character n-grams, affixes and lexicon entry.
Learned transition weights favour the same label for adjacent words unless the features indicate a language switch.
Documents have only one label, so code-switched training text is synthesised by splicing segments of different
documents.
"""

from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyferry.llm import arrays
from keyferry.llm.crf import forward_backward
from keyferry.llm.frames import broadcast_model, hash_fraction, map_texts, expand_struct

UNDETERMINED = "und"
PASSAGE_CHARS = 500

_FEATURE_BITS = 17
_AFFIX_LETTERS = (3, 4)
_LEXICON_MIN_COUNT, _LEXICON_MIN_SHARE = 3, 0.9
_MEAN_RUN_WORDS = 12
_RUNS_PER_SEQUENCE = 4
_RUNS_PER_BATCH = 400
_TRAINING_STEPS = 60
# A word's score sums dozens of feature weights but only one transition, so transitions need a higher learning rate.
_WEIGHT_RATE, _TRANSITION_RATE = 0.05, 0.5
# The score matrix grows with the number of labels, so the slice size shrinks as languages are added.
_SLICE_BYTES_TIMES_LABELS = 1 << 23
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, lang_spans: array<struct<lang: string, start: int, end: int>>>"


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters and lexicon for language identification.

    ``lexicon`` holds sorted word hashes. ``entries`` holds each word's label index, or ``len(labels)`` if the
    word is shared between languages.
    """

    labels: list[str]
    lexicon: np.ndarray
    entries: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray


class _Words:
    """A batch of texts split into words, stored as one array of lower-case code points with a zero after each word."""

    def __init__(self, texts: list[str]):
        code_points = np.frombuffer(
            "".join(f"{text} " for text in texts).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        lowercase_table = np.bincount(code_points).astype(np.uint32)
        distinct_code_points = np.flatnonzero(lowercase_table)
        lowercase_table[distinct_code_points] = [
            ord(char.lower()[0]) * char.isalpha()
            for char in map(chr, distinct_code_points)
        ]
        letters = lowercase_table.take(code_points)
        starts, ends = arrays.find_true_runs(keep_mask := letters != 0)
        keep_mask[ends] = True
        text_offsets = arrays.lengths_to_offsets([len(text) + 1 for text in texts])
        self.offsets = np.searchsorted(starts, text_offsets)
        self.owner = arrays.parent_indices(self.offsets)
        self.starts = starts - text_offsets[self.owner]
        self.lengths = ends - starts
        self.stream, self.bounds = letters[keep_mask], arrays.lengths_to_offsets(
            self.lengths + 1
        )
        self.hashes = arrays.hash_spans(
            self.stream.view(np.uint8), 4 * self.bounds[:-1], 4 * self.bounds[1:] - 4
        )


class _Features:
    """Hashed feature indices: n-gram features per character, and affix and lexicon features per word."""

    def __init__(self, words: _Words, model: LanguageModel):
        self._bounds = words.bounds
        padded = np.pad(words.stream, max(_AFFIX_LETTERS))
        word_starts = words.bounds[:-1] + max(_AFFIX_LETTERS)
        context = [
            padded[max(_AFFIX_LETTERS) + shift :][: len(words.stream)]
            for shift in (-1, 0, 1)
        ]
        self._of_characters = [
            _hash_features(1, context[1:2]),
            _hash_features(2, context[:2]),
            _hash_features(3, context),
        ]

        affix_positions = range(max(_AFFIX_LETTERS))
        prefix_chars = [
            padded[word_starts + i] * (i < words.lengths) for i in affix_positions
        ]
        suffix_chars = [
            padded[word_starts + words.lengths - 1 - i] * (i < words.lengths)
            for i in affix_positions
        ]
        lexicon_idx = np.minimum(
            np.searchsorted(model.lexicon, words.hashes), len(model.lexicon) - 1
        )
        entries = np.where(
            model.lexicon[lexicon_idx] == words.hashes,
            model.entries[lexicon_idx] + 1,
            0,
        ).astype(np.uint32)
        self._of_words = [
            *(_hash_features(4, prefix_chars[:length]) for length in _AFFIX_LETTERS),
            *(_hash_features(5, suffix_chars[:length]) for length in _AFFIX_LETTERS),
            _hash_features(6, [entries]),
        ]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return emission scores (summed feature weights), with one row per word and one column per label."""
        columns = [
            np.add.reduceat(
                sum(map(label_weights.take, self._of_characters)), self._bounds[:-1]
            )
            + sum(map(label_weights.take, self._of_words))
            for label_weights in weights
        ]
        return np.array(columns).T

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` over each feature's occurrences, with one row per label and one column per feature."""
        feature_idx = np.concatenate(self._of_characters + self._of_words)
        char_to_word = [arrays.parent_indices(self._bounds)] * len(self._of_characters)
        word_idx = np.concatenate(
            char_to_word + [np.arange(len(word_values))] * len(self._of_words)
        )
        return np.array(
            [
                np.bincount(feature_idx, column[word_idx], 1 << _FEATURE_BITS)
                for column in word_values.T
            ],
            np.float32,
        )


def fit_language_model(
    docs: DataFrame, max_passages: int = 3_000, seed: int = 0
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, using at most ``max_passages`` passages of ``PASSAGE_CHARS`` characters.

    The passage limit is split equally between languages, regardless of their frequency. Rows with a null language
    or no letters are ignored, and passages are deduplicated. Without training data, the model has no labels.
    """
    passages = _sample_training_passages(docs, max_passages)
    labels = sorted({lang for lang, _ in passages})
    rng = np.random.default_rng(seed)
    runs = []
    for lang, passage in passages:
        tokens = passage.split()
        while tokens:
            run_length = rng.geometric(1 / _MEAN_RUN_WORDS)
            runs.append((labels.index(lang), " ".join(tokens[:run_length])))
            tokens = tokens[run_length:]
    rng.shuffle(runs)
    batches = []
    for batch_runs in batched(runs, _RUNS_PER_BATCH):
        words = _Words([text for _, text in batch_runs])
        batches.append(
            (words, np.array([label for label, _ in batch_runs])[words.owner])
        )
    model = LanguageModel(
        labels,
        *_build_lexicon(batches, len(labels)),
        weights=np.zeros((len(labels), 1 << _FEATURE_BITS), np.float32),
        transitions=np.zeros((len(labels), len(labels)), np.float32),
    )
    if batches:
        _train(model, batches)
    return model


def with_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans``, computed only from each row's full ``text``.

    ``lang_pred`` is the language with the highest expected word count, with ties broken alphabetically, and
    ``score`` is its expected fraction of the words. ``lang_spans`` are the character ranges [start, end) of
    consecutive words with the same most likely language. Null texts and texts without letters get ``und``, 0 and
    no spans, as does every text if the model has no labels.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    slice_bytes = _SLICE_BYTES_TIMES_LABELS // max(len(model.labels), 4)
    prediction = map_texts(
        lambda texts: _predict(model_broadcast.value, texts),
        _PREDICTION_SCHEMA,
        F.col("text"),
        slice_bytes,
    )
    return expand_struct(docs, prediction)


def _predict(model: LanguageModel, texts: pa.BinaryArray) -> pa.StructArray:
    words = _Words(
        [
            text.decode(errors="replace") if model.labels else ""
            for text in texts.to_pylist()
        ]
    )
    label_names = pa.array([*model.labels, UNDETERMINED])
    word_counts = np.diff(words.offsets)
    posteriors = np.zeros((0, 1))
    if word_counts.any():
        emissions = _Features(words, model).scores(model.weights)
        posteriors, _ = forward_backward(emissions, model.transitions, words.offsets)
    expected_counts = np.array(
        [np.bincount(words.owner, column, len(texts)) for column in posteriors.T]
    )
    word_labels = posteriors.argmax(axis=1)
    span_offsets = arrays.run_offsets(words.owner, word_labels)
    spans = arrays.to_struct_array(
        lang=label_names.take(word_labels[span_offsets[:-1]]),
        start=words.starts[span_offsets[:-1]].astype(np.int32),
        end=(words.starts + words.lengths)[span_offsets[1:] - 1].astype(np.int32),
    )
    return arrays.to_struct_array(
        lang_pred=label_names.take(
            np.where(word_counts > 0, expected_counts.argmax(axis=0), len(model.labels))
        ),
        score=np.minimum(expected_counts.max(axis=0) / np.maximum(word_counts, 1), 1.0),
        lang_spans=arrays.to_list_array(
            np.searchsorted(span_offsets, words.offsets), spans
        ),
    )


def _hash_features(feature_type: int, parts: list[np.ndarray]) -> np.ndarray:
    state = np.full(len(parts[0]), feature_type << 24, np.uint32)
    for part in parts:
        state += part
        state *= np.uint32(arrays.GOLDEN >> 32)
        state ^= state >> 15
    return (state >> 32 - _FEATURE_BITS).astype(np.intp)


def _sample_training_passages(
    docs: DataFrame, max_passages: int
) -> list[tuple[str, str]]:
    """Sample documents stratified by language, then select their passages round-robin across languages."""
    labelled = docs.select("lang", F.make_valid_utf8("text").alias("text")).filter(
        "lang IS NOT NULL"
    )
    labelled = labelled.filter(F.col("text").rlike(r"\p{L}"))
    lang_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(max_passages)
        .collect()
    )
    if not lang_counts:
        return []
    fractions = {
        lang: max_passages / len(lang_counts) / count for lang, count in lang_counts
    }
    fraction = F.create_map(
        *(F.lit(value) for pair in fractions.items() for value in pair)
    )[F.col("lang")]
    sampled = labelled.filter(hash_fraction("text") < fraction)
    passage_array = F.regexp_extract_all(
        "text", F.lit(rf"(?s)\p{{L}}.{{0,{PASSAGE_CHARS - 1}}}"), 0
    )
    passages = sampled.select(
        "lang", F.explode(passage_array).alias("passage")
    ).distinct()
    rank_in_lang = F.expr(
        "row_number() OVER (PARTITION BY lang ORDER BY xxhash64(passage), passage) AS turn"
    )
    selected = (
        passages.select("*", rank_in_lang).orderBy("turn", "lang").limit(max_passages)
    )
    return [(row.lang, row.passage) for row in selected.collect()]


def _build_lexicon(
    batches: list[tuple[_Words, np.ndarray]], num_labels: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of frequent words and each word's dominant label, or ``num_labels`` if none dominates.

    The first entry is a sentinel.
    """
    if not batches:
        return np.zeros(1, np.uint64), np.zeros(1, np.int64)
    hashes, word_idx = np.unique(
        np.concatenate([words.hashes for words, _ in batches]), return_inverse=True
    )
    flat_idx = word_idx * num_labels + np.concatenate(
        [targets for _, targets in batches]
    )
    counts = np.bincount(flat_idx, minlength=len(hashes) * num_labels).reshape(
        -1, num_labels
    )
    freqs = counts / np.maximum(counts.sum(axis=0), 1)
    entries = np.where(
        freqs.max(axis=1) >= _LEXICON_MIN_SHARE * freqs.sum(axis=1),
        freqs.argmax(axis=1),
        num_labels,
    )
    is_frequent = counts.sum(axis=1) >= _LEXICON_MIN_COUNT
    return np.insert(hashes[is_frequent], 0, 0), np.insert(
        entries[is_frequent], 0, num_labels
    )


def _train(model: LanguageModel, batches: list[tuple[_Words, np.ndarray]]) -> None:
    """Maximise the conditional log-likelihood in place with AdaGrad. The gradient is observed minus expected counts."""
    one_hot = np.eye(len(model.labels), dtype=np.float32)
    training_batches = []
    for words, targets in batches:
        same_sequence = np.diff(words.owner // _RUNS_PER_SEQUENCE) == 0
        observed_transitions = (
            one_hot[targets[:-1][same_sequence]].T @ one_hot[targets[1:][same_sequence]]
        )
        sequence_offsets = np.append(
            words.offsets[:-1:_RUNS_PER_SEQUENCE], len(targets)
        )
        training_batches.append(
            (
                _Features(words, model),
                sequence_offsets,
                one_hot[targets],
                observed_transitions,
            )
        )
    params = (model.weights, model.transitions)
    grad_sq_sums = [np.ones_like(param) for param in params]
    for step in range(max(_TRAINING_STEPS, len(training_batches))):
        features, sequence_offsets, targets, observed_transitions = training_batches[
            step % len(training_batches)
        ]
        posteriors, expected_transitions = forward_backward(
            features.scores(model.weights), model.transitions, sequence_offsets
        )
        grads = (
            features.totals(targets - posteriors),
            observed_transitions - expected_transitions,
        )
        for param, grad, grad_sq_sum, learning_rate in zip(
            params, grads, grad_sq_sums, (_WEIGHT_RATE, _TRANSITION_RATE)
        ):
            grad_sq_sum += grad**2
            param += learning_rate * grad / np.sqrt(grad_sq_sum)
