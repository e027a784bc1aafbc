"""Test the quality classifier's boosted trees, text statistics and held-out accuracy."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from keyferry.llm.boosting import BoostingConfig
from keyferry.llm.quality import (
    STATISTICS,
    fit_quality_model,
    quality_score,
    compute_text_statistics,
)
from keyferry.llm.queries import document_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_conflicting_columns,
    documents,
    random_text,
    read_sample_table,
)
from tests.support.results import rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_trees_learn_feature_interaction_and_scores_match_naive_traversal():
    samples = np.random.default_rng(1).normal(size=(3000, 4))
    targets = (samples[:, 0] > 0.3) ^ (samples[:, 2] > -0.5)
    model = BoostingConfig(feature_share=1).fit(
        samples[:2000], targets[:2000].astype(float)
    )
    scores = model.probabilities(samples[2000:])
    assert ((scores > 0.5) == targets[2000:]).mean() > 0.97
    for sample, score in zip(samples[2000:2050], scores):
        margin = model.base
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (
                    2 if sample[features[node]] > thresholds[node] else 1
                )
            margin += leaves[node - len(features)]
        assert score == pytest.approx(1 / (1 + math.exp(-margin)))


def test_statistics_match_known_values_regardless_of_batching():
    text = b"Go go go.\nGo go go.\n## ##"
    [single_stats], batch_stats = compute_text_statistics(
        pa.array([text])
    ), compute_text_statistics(pa.array([b"Go", text, b"", b"##"]))
    assert (batch_stats[1] == single_stats).all() and not batch_stats[2].any()
    expected = {
        "bytes": 25,
        "words": 8,
        "repeated_words": 4 / 8,
        "repeated_word_triples": 1 / 6,
    }
    expected |= {
        "repeated_lines": 1 / 3,
        "doubled_words": 1 / 8,
        "symbols": 4 / 25,
        "line_breaks": 2 / 25,
    }
    assert {name: single_stats[STATISTICS.index(name)] for name in expected} == expected


def test_invalid_labels_edge_case_rows_and_trailing_spam(spark):
    rng = random.Random(2)
    # Synthetic low-quality texts consist of a single repeated word.
    texts = [
        random_text(rng, 20 + doc_id) if doc_id % 2 else "spam " * (20 + doc_id)
        for doc_id in range(200)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(200)] * 2 + [
        (None, 1),
        (1, None),
        (3, 7),
        (999, 0),
    ]
    train_df = documents(
        spark,
        texts * 2,
        [*range(200)] * 2,
        **make_conflicting_columns(400, "quality", "target"),
    )
    model = fit_quality_model(
        train_df, spark.createDataFrame(labels, LABELS_SCHEMA), max_rows=150
    )
    eval_texts = [
        random_text(rng, 100),
        random_text(rng, 100) + " spam" * 100_000,
        *EDGE_CASE_TEXTS,
    ]
    scores = [
        score
        for _, score in rows(
            documents(spark, eval_texts).select("doc_id", quality_score(model))
        )
    ]
    assert scores[0] > 0.9 and scores[1] < 0.1 and scores[2] == scores[3]
    assert all(0 <= score <= 1 for score in scores)


def test_empty_tables(spark):
    model = fit_quality_model(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert rows(documents(spark, ["text"]).select(quality_score(model))) == [(0.5,)]
    assert rows(documents(spark, []).select(quality_score(model))) == []


def test_held_out_accuracy_on_sample_data(spark, sample_folder):
    predictions = collect_by_id(document_quality(spark, sample_folder))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    held_out = [
        label
        for label in read_sample_table(sample_folder, "labels")
        if predictions[label["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [
                predictions[label["doc_id"]]["predicted"] == label["quality"]
                for label in held_out
            ]
        )
        > 0.97
    )
