"""Test each pipeline stage on a synthetic corpus seeded with known cases."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from keyferry.storage.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_conflicting_columns,
    documents,
    random_text,
)
from tests.support.results import records, rows


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write the input tables and return their folder and the expected text of each retained document."""
    rng = random.Random(1)
    folder = tmp_path_factory.mktemp("corpus")
    clean_texts = [random_text(rng, rng.randint(80, 300)) for _ in range(120)]
    spam_texts = [
        f"{word}!!! " * rng.randint(50, 200) for word in random_text(rng, 60).split()
    ]
    benchmark_text = random_text(rng, 30)
    passage = random_text(rng, 90)
    unique_texts = [random_text(rng, 150) for _ in range(3)]
    cases = [
        clean_texts[0],
        f"{clean_texts[1]} addendum",
        f"{unique_texts[0]}.{passage}",
        f"{unique_texts[1]},{passage}",
        f"{unique_texts[2]} {benchmark_text}",
    ]
    texts = [*clean_texts, *cases, *spam_texts]
    docs = documents(spark, texts).selectExpr(
        "*", "'xx' AS lang", "'web' AS source", "bigint(length(text)) n_chars"
    )
    labels = [
        (doc_id, int(text not in spam_texts))
        for doc_id, text in enumerate(texts)
        if doc_id % 3
    ]
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    spark.createDataFrame(
        [(0, benchmark_text)], "item_id bigint, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder), dict(enumerate(clean_texts)) | {
        122: f"{unique_texts[0]}.",
        123: f"{unique_texts[1]},",
    }


def test_removes_seeded_cases_and_preserves_clean_documents(
    spark, planted, tokenizer_path
):
    folder, expected = planted
    token_ids_by_doc = {}
    for piece in sorted(
        records(corpus_pipeline.run(spark, folder)), key=lambda piece: piece["start"]
    ):
        token_ids_by_doc.setdefault(piece["doc_id"], []).extend(
            np.frombuffer(piece["token_ids"], "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == expected


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_edge_case_rows_conflicting_columns_and_empty_table(
    spark, planted, tokenizer_path, name
):
    stage = dict(corpus_pipeline.STAGES)[name]
    long_text = random_text(random.Random(2), 40_000)
    texts = [*EDGE_CASE_TEXTS, long_text, "twice", "twice", "no id"]
    ids = [*range(12), 11, None]
    extra_columns = make_conflicting_columns(
        len(texts), "row", "spans", "leaks", "component_id", "changed", "score"
    )
    docs = materialize(
        documents(spark, texts, ids, **extra_columns).selectExpr(
            "*", "bigint(NULL) AS n_chars"
        )
    )
    assert stage(spark, docs.limit(0), planted[0]).count() == 0
    result_df = stage(spark, docs, planted[0])
    if name == "packing":
        assert {piece["doc_id"] for piece in records(result_df)} == set(ids)
    elif name == "quality_classifier":
        assert result_df.dtypes == docs.dtypes and set(rows(result_df)) <= set(
            rows(docs)
        )
    else:
        assert result_df.dtypes == docs.dtypes
        assert rows(result_df) == rows(
            docs.distinct() if name == "ngram_jaccard_join" else docs
        )


def test_passage_removal_updates_length_and_drops_emptied_documents(spark):
    passage = random_text(random.Random(3), 100)
    docs = documents(spark, [f"é{passage}", f"{passage}\n"]).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    assert rows(corpus_pipeline.cut_repeated_passages(spark, docs, "")) == [(0, "é", 1)]


def test_removes_51_word_passage_and_keeps_50_word_passage(spark):
    rng = random.Random(4)
    long_passage, short_passage = (
        " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n_words))
        for n_words in (51, 50)
    )
    texts = [
        f"1 {long_passage} 2",
        f"3 {long_passage} 4",
        f"5 {short_passage} 6",
        f"7 {short_passage} 8",
    ]
    result_df = corpus_pipeline.cut_repeated_passages(
        spark, documents(spark, texts), ""
    )
    assert rows(result_df) == [(0, "12"), (1, "34"), (2, texts[2]), (3, texts[3])]
