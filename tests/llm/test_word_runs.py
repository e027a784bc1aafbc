"""Test repeated word n-grams and byte windows against a brute-force reference. All texts are synthetic."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from keyferry.llm.queries import repeated_passages
from keyferry.llm.repeats import with_repeated_spans_and_runs
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_conflicting_columns,
    documents,
    random_text,
)
from tests.llm.test_passages import extract_word_ngrams
from tests.llm.test_repeats import brute_force_repeats

LETTERS = "abcdefgh"


def expected_spans_and_passages(texts, min_bytes, min_words):
    """Yield the expected (spans, passages) pair for each text."""
    counts = Counter(
        ngram for text in texts for _, _, ngram in extract_word_ngrams(text, min_words)
    )
    for text, (spans, _) in zip(texts, brute_force_repeats(texts, min_bytes)):
        covered = bytearray(len((text or "").encode()))
        ranges = [(span["start"], span["end"]) for span in spans]
        repeated = [
            (start, end)
            for start, end, ngram in extract_word_ngrams(text, min_words)
            if counts[ngram] > 1
        ]
        ranges += [
            (start, end)
            for start, end in repeated
            if all(end <= low or high <= start for low, high in ranges)
        ]
        for start, end in (
            [(0, len(covered))] if ranges and texts.count(text) > 1 else ranges
        ):
            covered[start:end] = b"x" * (end - start)
        yield spans, [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", covered)
        ]


def test_query_reports_short_repeat_over_50_words_without_removing_it(spark, tmp_path):
    rng = random.Random(1)
    at_threshold = random_text(rng, 51, LETTERS)
    below_threshold = random_text(rng, 50, LETTERS)
    texts = [
        f"{random_text(rng, 80)}{n} {passage} {n}{random_text(rng, 80)}"
        for passage in (at_threshold, below_threshold)
        for n in range(2)
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_by_id(repeated_passages(spark, str(tmp_path)))
    assert [
        (actual[n]["n_passages"], actual[n]["n_passage_bytes"]) for n in range(4)
    ] == [
        *[(1, len(at_threshold))] * 2,
        *[(0, 0)] * 2,
    ]
    for n, text in enumerate(map(str.encode, texts)):
        assert list(actual[n].values())[:5] == [
            n,
            len(text),
            0,
            0,
            sha256(text).hexdigest(),
        ]


@pytest.mark.parametrize(("min_bytes", "min_words"), [(400, 51), (48, 7)])
def test_matches_brute_force_near_byte_and_word_thresholds(spark, min_bytes, min_words):
    rng = random.Random(min_bytes)
    sources = [
        random_text(rng, 20 * min_words),
        random_text(rng, 40 * min_words, LETTERS),
        " ".join(random_text(rng, 500, LETTERS)),
    ]

    def sample_excerpt():
        source = rng.choice(sources)
        start = rng.randrange(len(source) - 2 * min_bytes)
        return source[
            start : start + rng.randint(2 * min_words, rng.choice([1, 2]) * min_bytes)
        ]

    texts = [
        random_text(rng, rng.randint(0, 150)).join(
            sample_excerpt() for _ in range(rng.randint(1, 3))
        )
        for _ in range(60)
    ]
    for word_count in (min_words - 1, min_words, min_words + 1):
        ngram, duplicate_text, internal_repeat = (
            random_text(rng, word_count, LETTERS) for _ in range(3)
        )
        texts += [
            ngram,
            f"{random_text(rng, 90)}\n{ngram}",
            f"{ngram}\t{random_text(rng, 90)}",
            f"x{ngram}",
            f"{ngram}x",
        ]
        texts += [
            ngram.replace(" ", "\n", 1),
            duplicate_text,
            duplicate_text,
            f"{internal_repeat} {random_text(rng, 20_000)} {internal_repeat}",
        ]
    texts += [
        *EDGE_CASE_TEXTS,
        "y " * min_words,
        "z " * (min_words + 1),
        "日本" * min_bytes,
        *[random_text(rng, 90)] * 2,
    ]
    docs_df = documents(
        spark,
        texts,
        **make_conflicting_columns(len(texts), "digest", "spans", "passages"),
    )
    actual = collect_by_id(with_repeated_spans_and_runs(docs_df, min_bytes, min_words))
    assert [
        (actual[n]["spans"], actual[n]["passages"]) for n in range(len(texts))
    ] == list(expected_spans_and_passages(texts, min_bytes, min_words))


def test_empty_input_returns_no_rows(spark):
    assert with_repeated_spans_and_runs(documents(spark, [])).count() == 0
