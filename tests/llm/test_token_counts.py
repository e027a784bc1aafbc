"""Test incremental token counts against a full recount of the corpus after each batch."""

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from keyferry.llm.token_counts import TokenCounts
from keyferry.llm.tokens import Encoder, resolve_tokenizer_path
from keyferry.storage import store
from tests.llm.support import EDGE_CASE_TEXTS, random_text
from tests.support.results import rows

SCHEMA = "doc_id bigint, source string, lang string, text string, deleted boolean"


@pytest.fixture
def counts(spark, tmp_path):
    return TokenCounts(spark, str(tmp_path / "counts"))


def test_totals_reflect_inserts_updates_and_deletes(
    spark, counts, tokenizer_path, monkeypatch
):
    monkeypatch.setattr(store, "MERGE_AT", 2)
    rng, corpus = random.Random(1), {}
    paths = [tokenizer_path, resolve_tokenizer_path("word_bpe_49k.json")]
    tokenizers = {Encoder(path).version: Tokenizer.from_file(path) for path in paths}
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 5_000),
        *(random_text(rng, 20) for _ in range(30)),
    ]
    for batch_index in range(4):
        changes = [
            (
                doc_id,
                rng.choice(["a", "b", None]),
                rng.choice(["en", None]),
                rng.choice(texts),
                rng.random() < 0.3,
            )
            for doc_id in rng.sample(range(50), 30)
        ]
        assert counts.commit(
            f"batch {batch_index}",
            spark.createDataFrame(changes + changes[:5], SCHEMA),
            paths,
        )
        corpus |= {change[0]: change for change in changes}
        expected = defaultdict(int)
        for _, source, lang, text, _ in (doc for doc in corpus.values() if not doc[-1]):
            for version, tokenizer in tokenizers.items():
                token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
                expected[source, lang, version] += np.array(
                    [1, len((text or "").encode()), len(token_ids)]
                )
        assert set(rows(counts.totals())) == {
            (*key, *sums.tolist()) for key, sums in expected.items()
        }


def test_batches_apply_exactly_once_after_replay_or_crash(
    spark, counts, tokenizer_path, monkeypatch
):
    first_batch = spark.createDataFrame(
        [(1, "a", "en", "one two", None), (2, "a", "de", "drei", False)], SCHEMA
    )
    second_batch = spark.createDataFrame(
        [(2, None, None, None, True), (9, None, None, None, True)], SCHEMA
    )
    assert counts.commit("first", first_batch, [tokenizer_path])
    totals_before_crash = rows(counts.totals())
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store.Transaction, "commit", lambda _: 1 / 0)
        counts.commit("second", second_batch, [tokenizer_path])
    assert rows(counts.totals()) == totals_before_crash
    assert counts.commit("second", second_batch, [tokenizer_path])
    assert not counts.commit("first", first_batch, [tokenizer_path])
    assert rows(
        counts.rollups(),
        "source",
        "lang",
        "all_sources",
        "all_langs",
        "n_docs",
        "n_tokens",
    ) == [
        (None, None, True, True, 1, 2),
        (None, "en", True, False, 1, 2),
        ("a", None, False, True, 1, 2),
        ("a", "en", False, False, 1, 2),
    ]


def test_conflicting_rows_and_columns_null_ids_and_empty_batches(
    spark, counts, tokenizer_path
):
    assert counts.commit("empty", spark.createDataFrame([], SCHEMA), [tokenizer_path])
    assert rows(counts.totals()) == []
    changes = [
        *((1, "a", "en", "kept", False), (1, "a", "en", "kept", True)),
        *((2, "a", "en", "one", False), (2, "b", "en", "one two", False)),
        (None, "a", "en", "nameless", False),
    ]
    changes_df = spark.createDataFrame(changes, SCHEMA).selectExpr(
        "*", "'mine' AS n_tokens", "'mine' AS counts"
    )
    counts.commit("odd", changes_df, [tokenizer_path])
    assert rows(counts.totals(), "source", "n_docs", "n_bytes", "n_tokens") == [
        ("b", 1, 7, 2)
    ]
