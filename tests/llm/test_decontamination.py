"""Test edit distances against a dynamic programming reference, and recall on injected benchmark items."""

import random

import numpy as np
import pytest

from keyferry.llm.cgk import (
    CgkEmbedding,
    infix_distance,
    build_size_class_index,
    window_size,
)
from keyferry.llm.decontamination import MatchTolerance, with_leaks
from keyferry.llm.queries import benchmark_leaks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_conflicting_columns,
    documents,
    random_text,
    read_sample_table,
)
from tests.support.results import records

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_edit_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, item_char in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (item_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def add_typos(rng, text, rate):
    """Apply random character deletions, substitutions and insertions at the given rate."""
    chars = list(text)
    for _ in range(int(rate * len(text))):
        pos = rng.randrange(len(chars))
        chars[pos : pos + 1] = rng.choice(
            [[], [rng.choice("wxz")], [rng.choice("wxz"), chars[pos]]]
        )
    return "".join(chars)


def collect_leak_distances(spark, texts, items, **kwargs):
    rows_by_id = collect_by_id(
        with_leaks(
            documents(spark, texts),
            spark.createDataFrame(items, ITEMS_SCHEMA),
            **kwargs,
        )
    )
    return [
        {leak["item_id"]: leak["distance"] for leak in rows_by_id[doc_id]["leaks"]}
        for doc_id in range(len(texts))
    ]


def test_bit_parallel_distance_matches_reference():
    rng = random.Random(1)
    for _ in range(500):
        item, text = (
            bytes(rng.choices(b"abc", k=rng.randint(min_length, 30)))
            for min_length in (1, 0)
        )
        assert infix_distance(item, text) == reference_edit_distance(item, text)


def test_cgk_embeddings_of_shifted_text_have_small_hamming_distance():
    rng = np.random.default_rng(2)
    text = rng.integers(ord("a"), ord("z"), 257, np.uint8)
    windows = np.array([[*text[:256], 0], [*text[1:], 0]], np.uint8)
    embeddings = [CgkEmbedding(256, rng).embed(windows) for _ in range(40)]
    assert (windows[0] != windows[1]).mean() > 0.9
    assert (
        np.median(
            [(embedding[:, 0] != embedding[:, 1]).mean() for embedding in embeddings]
        )
        < 0.05
    )


def test_finds_exact_copies_of_any_size_with_sharding(spark):
    rng = random.Random(3)
    items = [
        (size, f"{size}#{random_text(rng, 400)}"[: size - 1] + "#")
        for size in [*range(8, 160, 3), 300, 1500]
    ]
    texts = [
        random_text(rng, 20)[:shift] + text + "x" * (shift % 2)
        for _, text in items
        for shift in range(0, 40, 3)
    ]
    leaks_by_doc = collect_leak_distances(
        spark, texts, items, tolerance=MatchTolerance(0, 0), shard_bytes=2500
    )
    assert leaks_by_doc == [
        {item_id: 0 for item_id, item in items if item in text} for text in texts
    ]


@pytest.mark.parametrize(
    "rate, least_recall", [(0.02, 0.99), (0.04, 0.98), (0.1, 0.92)]
)
def test_edited_copies_meet_minimum_recall_with_exact_distances(
    spark, rate, least_recall
):
    rng = random.Random(4)
    items = [(item_id, random_text(rng, rng.randint(12, 60))) for item_id in range(100)]
    texts = [
        f"{random_text(rng, rng.randint(0, 20))} {add_typos(rng, text, rate)} {random_text(rng, 9)}"
        for _, text in items * 6
    ]
    leaks_by_doc = collect_leak_distances(spark, texts, items)
    assert (
        np.mean([doc_id % 100 in leaks for doc_id, leaks in enumerate(leaks_by_doc)])
        >= least_recall
    )
    assert all(
        set(leaks) <= {doc_id % 100} for doc_id, leaks in enumerate(leaks_by_doc)
    )
    for (item_id, item), text, leaks in zip(items[:25], texts, leaks_by_doc):
        assert not leaks or leaks[item_id] == reference_edit_distance(
            item.encode(), " ".join(text.split()).encode()
        )


@pytest.mark.parametrize("size", [1, 3, 10, 18, 20, 36, 40, 72, 144, 288, 2400])
def test_items_of_any_size_reach_the_target_recall(size):
    rng = random.Random(size)
    items = [random_text(rng, size).encode()[:size] for _ in range(5)]
    assert (
        build_size_class_index(
            window_size(size), items, edit_rate=0.1, target_recall=0.95, seed=0
        ).recall
        >= 0.95
    )


def test_handles_edge_case_inputs_and_ignores_partial_copies(spark):
    rng = random.Random(5)
    item = "What is the " + random_text(rng, 30)
    items = [
        (1, item),
        (1, item),
        (2, item),
        (None, item),
        (3, None),
        (4, ""),
        (5, " \n"),
    ]
    reformatted = item.replace("What is", "WHAT\n\n is")
    texts = [
        item,
        random_text(rng, 60_000) + reformatted,
        item[: len(item) * 2 // 3],
        *EDGE_CASE_TEXTS,
    ]
    assert (
        collect_leak_distances(spark, texts, items)
        == [{None: 0, 1: 0, 2: 0}] * 2 + [{}] * 11
    )


def test_handles_duplicate_rows_conflicting_columns_and_empty_tables(spark):
    item = random_text(random.Random(6), 20)
    docs = documents(
        spark,
        [item, item],
        [None, None],
        **make_conflicting_columns(2, "leaks", "item_id"),
    )
    rows = records(with_leaks(docs, spark.createDataFrame([(1, item)], ITEMS_SCHEMA)))
    assert [(row["item_id"], len(row["leaks"])) for row in rows] == [("mine", 1)] * 2
    assert (
        collect_leak_distances(spark, [item], []) == [{}]
        and collect_leak_distances(spark, [], [(1, item)]) == []
    )


def test_sharding_preserves_rows_and_deduplicates_items_across_shards(spark):
    rng = random.Random(7)
    short_item = random_text(rng, 20)
    long_item = random_text(rng, 40)
    items = spark.createDataFrame(
        [(1, short_item), (1, f"{short_item} "), (2, long_item), (2, f"{long_item}\n")],
        ITEMS_SCHEMA,
    )
    texts = [short_item, short_item, f"{long_item} {short_item}", *EDGE_CASE_TEXTS]
    docs = documents(
        spark,
        texts,
        [None] * len(texts),
        **make_conflicting_columns(len(texts), "leaks", "digest"),
    )
    rows = records(with_leaks(docs, items, shard_bytes=1))
    actual = sorted(
        (row["digest"], [leak["item_id"] for leak in row["leaks"]]) for row in rows
    )
    assert actual == [("mine", [])] * len(EDGE_CASE_TEXTS) + [("mine", [1])] * 2 + [
        ("mine", [1, 2])
    ]


def test_benchmark_leaks_on_sample_data(spark, sample_folder):
    items = [item["text"] for item in read_sample_table(sample_folder, "benchmark")]
    rows_by_id = collect_by_id(benchmark_leaks(spark, sample_folder))
    for doc in read_sample_table(sample_folder, "documents"):
        row = rows_by_id[doc["doc_id"]]
        num_exact_matches = sum(item in doc["text"] for item in items)
        assert row["n_items"] >= num_exact_matches and row["contaminated"] == (
            row["n_items"] > 0
        )
        assert (row["edit_distance"] == 0) == (num_exact_matches > 0)
