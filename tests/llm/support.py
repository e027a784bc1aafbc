"""Synthetic text and small DataFrames for the corpus tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.results import records

SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "vo",
    "né",
    "dor",
    "pi",
    "qua",
    "ßel",
    "ny",
    "ob",
    "gri",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\t ",
    "x",
    "12 34",
    "\x00",
    "日本語のテキスト",
    "🙂🙂",
    "a b",
)


def words(rng: random.Random, num_words: int, syllables=SYLLABLES) -> list[str]:
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int, syllables=SYLLABLES) -> str:
    return " ".join(words(rng, num_words, syllables))


def documents(spark, texts, ids=None, **columns):
    """Create a multi-partition DataFrame with ``doc_id``, ``text`` and any extra columns."""
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            **columns,
        }
    )
    return spark.createDataFrame(table).repartition(3)


def make_conflicting_columns(num_rows, *names):
    """Build extra columns whose names collide with those an operator uses."""
    return {name: pa.array(["mine"] * num_rows, pa.string()) for name in names}


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in records(df)}


def read_sample_table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def label_connected_components(nodes, edges):
    """Map each node to its connected component by propagating the minimum label until convergence."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for left, right in edges:
            if labels[left] != labels[right]:
                labels[left] = labels[right] = min(labels[left], labels[right])
                changed = True
    return labels
