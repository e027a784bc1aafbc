"""Test Jaccard clustering and connected components against brute-force implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from keyferry.llm import jaccard
from keyferry.llm.components import find_roots
from keyferry.llm.jaccard import with_jaccard_components
from keyferry.llm.queries import similar_documents
from keyferry.storage.scratch import Workspace
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_conflicting_columns,
    documents,
    random_text,
    read_sample_table,
    label_connected_components,
    words,
)
from tests.support.results import records, rows


def brute_force_components(texts, threshold_percent=75, shingle_size=5):
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in texts.items():
        tokens = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(tokens[pos : pos + shingle_size])
            for pos in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 100 * overlap >= threshold_percent * len(shingles[a] | shingles[b])
    ]
    component_ids = label_connected_components(texts, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), component_ids[doc_id]) for doc_id in texts
    )


def generate_near_duplicates(rng):
    """Generate texts by successive random edits, so that many pairs are near the similarity threshold."""
    texts = []
    for n_words, n_variants in [
        (8, 6),
        (20, 12),
        (45, 90),
        (60, 30),
        (120, 60),
        (300, 10),
    ]:
        variants = [words(rng, n_words)]
        for _ in range(n_variants):
            variant = list(rng.choice(variants))
            for _ in range(rng.randint(1, 1 + n_words // 25)):
                pos = rng.randrange(len(variant))
                variant[pos : pos + rng.randint(0, 1)] = words(rng, rng.randint(0, 2))
            variants.append(variant)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


def collect_components(df, **options):
    return rows(
        with_jaccard_components(df, **options), "doc_id", "n_shingles", "component_id"
    )


@pytest.mark.parametrize("percent, size", [(75, 5), (50, 3)])
def test_near_duplicate_components_match_brute_force(spark, percent, size):
    texts = generate_near_duplicates(random.Random(percent))
    actual = collect_components(
        documents(spark, texts), threshold=percent / 100, shingle_words=size
    )
    assert actual == brute_force_components(dict(enumerate(texts)), percent, size)


def test_matrix_finds_pairs_missed_by_grouping_over_multiple_rounds(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_LEADERS_TRIED", 1)
    monkeypatch.setattr(jaccard, "_MEMBERS_OPENED_FIRST", 2)
    texts = generate_near_duplicates(random.Random(5))
    assert collect_components(documents(spark, texts)) == brute_force_components(
        dict(enumerate(texts))
    )


def test_edge_case_texts_and_threshold_boundary(spark):
    rng = random.Random(6)
    long_doc = words(rng, 60_000)
    first = words(rng, 104)
    second = words(rng, 104)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            "One two",
            "one\tTWO ",
            "two one",
            "É a",
            "é a",
            "a b c d e",
            "a b c d",
            "a a a a a a a",
            "a a a a a",
        ),
        *map(
            " ".join,
            (first, first[:79], second, second[:78], long_doc, long_doc[:50_000]),
        ),
    ]
    actual = collect_components(documents(spark, texts))
    assert actual == brute_force_components(dict(enumerate(texts)))
    assert [doc_id == component_id for doc_id, _, component_id in actual[-6:]] == [
        True,
        False,
        True,
        True,
        True,
        False,
    ]


def test_null_and_duplicate_ids_and_conflicting_columns(spark):
    rng = random.Random(7)
    duplicate_text = random_text(rng, 30)
    unique_text = random_text(rng, 30)
    extra_columns = make_conflicting_columns(
        5, "component_id", "digest", "node", "size"
    )
    result_df = with_jaccard_components(
        documents(
            spark,
            [duplicate_text, duplicate_text, duplicate_text, unique_text, None],
            [None, 4, 4, 4, None],
            **extra_columns,
        )
    )
    assert rows(result_df, "doc_id", "component_id") == [
        (None, None),
        (None, 4),
        (4, 4),
        (4, 4),
        (4, 4),
    ]
    assert {
        (row["digest"], row["node"], row["size"]) for row in records(result_df)
    } == {("mine",) * 3}


def test_empty_table(spark):
    assert collect_components(documents(spark, [])) == []


def test_query_on_sample_data(spark, sample_folder):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in read_sample_table(sample_folder, "documents")
    }
    assert rows(similar_documents(spark, sample_folder)) == brute_force_components(
        texts
    )


def test_finds_connected_components_across_partitions(spark):
    rng = random.Random(8)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(400, 600)),
        (700, 700),
        (701, 702),
        (702, 701),
    ]
    component_ids = label_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        with Workspace(spark) as workspace:
            actual = rows(
                find_roots(
                    workspace, spark.createDataFrame(edges, "a bigint, b bigint")
                )
            )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert actual == sorted(
        (node, root) for node, root in component_ids.items() if node != root
    )
