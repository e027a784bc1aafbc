"""Test forward-backward against exhaustive enumeration, and language identification on held-out data."""

import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from keyferry.llm.crf import forward_backward
from keyferry.llm.language import fit_language_model, with_languages
from keyferry.llm.queries import document_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_conflicting_columns,
    documents,
    random_text,
    read_sample_table,
)
from tests.support.results import rows

# Synthetic languages that share a third of their syllables, so some words are valid in all of them.
SYLLABLES_BY_LANGUAGE = {
    "aa": ("ta", "ni", "ro", "kel", "mur", "sok", "wa", "hin", "pel"),
    "bb": ("ta", "ni", "ro", "zé", "qui", "lon", "fé", "vau", "dro"),
    "cc": ("ta", "ni", "ro", "да", "ли", "жен", "ко", "мир", "вы"),
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    langs = ["aa"] * 200 + ["bb"] * 40 + ["cc"] * 8
    texts = [random_text(rng, 80, SYLLABLES_BY_LANGUAGE[lang]) for lang in langs]
    return fit_language_model(
        documents(
            spark, [*texts, None, "123", "words"], lang=[*langs, "dd", "dd", None]
        ),
        300,
    )


def test_forward_backward_matches_sum_over_all_label_sequences():
    rng = np.random.default_rng(1)
    offsets = np.array([0, 3, 3, 4, 9, 11])
    emissions = rng.normal(0, 2, (11, 3))
    transitions = rng.normal(0, 2, (3, 3))
    posteriors = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        paths = [list(path) for path in product(range(3), repeat=end - start)]
        scores = np.exp(
            [
                emissions[range(start, end), p].sum() + transitions[p[:-1], p[1:]].sum()
                for p in paths
            ]
        )
        for path, weight in zip(paths, scores / scores.sum()):
            posteriors[range(start, end), path] += weight
            np.add.at(transition_counts, (path[:-1], path[1:]), weight)
    for actual, expected in zip(
        forward_backward(emissions, transitions, offsets),
        (posteriors, transition_counts),
    ):
        np.testing.assert_allclose(actual, expected)


def test_learns_transitions_and_rare_languages(model):
    assert model.labels == list(SYLLABLES_BY_LANGUAGE)
    assert (model.transitions.argmax(axis=1) == range(3)).all()


def test_labels_words_in_code_switched_text(spark, model):
    rng = random.Random(2)
    expected_labels = [
        [
            lang
            for lang in rng.sample(list(SYLLABLES_BY_LANGUAGE), 3)
            for _ in range(rng.randint(6, 20))
        ]
        for _ in range(50)
    ]
    texts = [
        " ".join(
            random_text(rng, 1, SYLLABLES_BY_LANGUAGE[lang]) for lang in doc_labels
        )
        for doc_labels in expected_labels
    ]
    correct = []
    for doc_id, row in collect_by_id(
        with_languages(documents(spark, texts), model)
    ).items():
        spans = [
            (span["lang"], row["text"][span["start"] : span["end"]])
            for span in row["lang_spans"]
        ]
        predicted_labels = [lang for lang, passage in spans for _ in passage.split()]
        correct += [
            predicted == expected
            for predicted, expected in zip(
                predicted_labels, expected_labels[doc_id], strict=True
            )
        ]
    assert np.mean(correct) > 0.98


def test_prediction_uses_entire_document(spark, model):
    rng = random.Random(3)
    text = (
        random_text(rng, 20_000, SYLLABLES_BY_LANGUAGE["aa"])
        + " "
        + random_text(rng, 30_000, SYLLABLES_BY_LANGUAGE["bb"]).upper()
    )
    [(lang, score)] = rows(
        with_languages(documents(spark, [text]), model), "lang_pred", "score"
    )
    assert (lang, score) == ("bb", pytest.approx(0.6, abs=0.01))


def test_edge_case_rows_and_conflicting_columns(spark, model):
    docs = documents(
        spark,
        EDGE_CASE_TEXTS * 2,
        [None] * 20,
        **make_conflicting_columns(20, "score", "lang", "_spare0"),
    )
    actual = rows(
        with_languages(docs, model), "text", "lang_pred", "score", "lang", "_spare0"
    )
    assert actual[::2] == actual[1::2]
    for text, lang, score, *extra_values in actual:
        assert (
            (lang == "und") == (score == 0) == (not any(map(str.isalpha, text or "")))
        )
        assert 0 <= score <= 1 and extra_values == ["mine", "mine"]


def test_empty_training_and_prediction_tables(spark, model):
    empty_model = fit_language_model(
        documents(spark, [], **make_conflicting_columns(0, "lang"))
    )
    assert rows(
        with_languages(documents(spark, ["some words"]), empty_model),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert with_languages(documents(spark, []), model).collect() == []


def test_held_out_accuracy_on_sample_data(spark, sample_folder):
    docs = read_sample_table(sample_folder, "documents")
    predictions = collect_by_id(document_languages(spark, sample_folder))
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1]
    assert {doc["doc_id"] for doc in held_out} == {
        doc_id for doc_id, row in predictions.items() if row["held_out"]
    }
    assert (
        np.mean(
            [predictions[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out]
        )
        > 0.98
    )
