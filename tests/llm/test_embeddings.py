"""Test cosine similarity components against a double-precision all-pairs comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest

from keyferry.llm import embeddings
from keyferry.llm.embeddings import with_cosine_components
from tests.llm.support import make_conflicting_columns, label_connected_components
from tests.support.results import rows


def make_vectors_df(spark, vectors, ids=None, kind=pa.float32(), **columns):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    table = pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(kind)), **columns}
    )
    return spark.createDataFrame(table).repartition(3)


def collect_components(df, **options):
    return rows(
        with_cosine_components(df, **options),
        "vec_id",
        "n_links",
        "component_id",
        "kept",
    )


def brute_force_components(vectors):
    normalized = (
        vectors.astype(np.float64)
        / np.linalg.norm(vectors.astype(np.float64), axis=1)[:, None]
    )
    adjacency = (normalized @ normalized.T >= 0.9) & ~np.eye(
        len(normalized), dtype=bool
    )
    component_ids = label_connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    return [
        (row, adjacency[row].sum(), component_ids[row], row == component_ids[row])
        for row in range(len(normalized))
    ]


@pytest.mark.parametrize("dimensions, block_rows", [(3, 64), (64, 100), (1100, 4096)])
def test_pairs_within_int8_error_of_threshold_match_brute_force(
    spark, dimensions, block_rows
):
    rng = np.random.default_rng(dimensions)
    # With a heavy-tailed distribution, one outlier sets the scale and makes quantization coarse.
    centers = rng.standard_t(2, (150, dimensions))
    centers /= np.linalg.norm(centers, axis=1)[:, None]
    orthogonal = rng.normal(size=centers.shape)
    orthogonal -= centers * (orthogonal * centers).sum(axis=1)[:, None]
    orthogonal /= np.linalg.norm(orthogonal, axis=1)[:, None]
    cosine = 0.9 + rng.uniform(-1e-4, 1e-4, (150, 1))
    cluster = centers[0] + rng.normal(0, 0.3 / math.sqrt(dimensions), (80, dimensions))
    vectors = np.vstack(
        [
            centers,
            7 * (cosine * centers + np.sqrt(1 - cosine**2) * orthogonal),
            cluster,
            cluster[:20],
        ]
    )
    vectors = rng.permutation(vectors).astype(np.float32)
    assert collect_components(
        make_vectors_df(spark, vectors.tolist()), block_rows=block_rows
    ) == brute_force_components(vectors)


def test_large_cluster_across_multi_strip_tiles_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "_STRIP_COLUMNS", 40)
    monkeypatch.setattr(embeddings, "_TILES_PER_CORE", 0)
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=32) + rng.normal(size=(300, 32)) * rng.uniform(
        0.01, 0.5, (300, 1)
    )
    vectors = rng.permutation(
        np.vstack([cluster, cluster[:30], rng.normal(size=(660, 32))])
    ).astype(np.float32)
    assert collect_components(
        make_vectors_df(spark, vectors.tolist()), block_rows=500
    ) == brute_force_components(vectors)


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ] * 2
    vectors = [
        *invalid_vectors,
        [1.0, 0.0],
        [1e300, -0.0],
        [1e-300, 0.0],
        [1.0, 0.0, 0.0],
        [-1.0, 0.0],
    ]
    assert collect_components(
        make_vectors_df(spark, vectors, kind=pa.float64()), block_rows=2
    ) == [
        *((row, 0, row, True) for row in range(14)),
        *(
            (14, 2, 14, True),
            (15, 2, 14, False),
            (16, 2, 14, False),
            (17, 0, 17, True),
            (18, 0, 18, True),
        ),
    ]


def test_null_and_duplicate_ids_and_conflicting_columns(spark):
    df = make_vectors_df(
        spark,
        [[1.0, 2.0]] * 3,
        [5, 5, None],
        **make_conflicting_columns(3, "label", "kept", "node")
    )
    actual = rows(
        with_cosine_components(df),
        "vec_id",
        "n_links",
        "component_id",
        "kept",
        "label",
        "node",
    )
    assert actual == [
        (None, 2, 5, False, "mine", "mine"),
        *[(5, 2, 5, True, "mine", "mine")] * 2,
    ]


def test_empty_table(spark):
    assert collect_components(make_vectors_df(spark, [])) == []
