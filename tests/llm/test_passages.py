"""Test word-based repeated passage detection against exhaustive n-gram counts. All texts are synthetic."""

import random
import re
from collections import Counter

from keyferry.llm.repeats import with_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_conflicting_columns,
    documents,
    random_text,
)


def collect_spans(spark, texts, **thresholds):
    docs = documents(
        spark,
        texts,
        **make_conflicting_columns(len(texts), "span", "spans", "words", "count"),
    )
    rows_by_id = collect_by_id(with_repeated_passages(docs, **thresholds))
    return [
        [(span["start"], span["end"]) for span in rows_by_id[doc_id]["spans"]]
        for doc_id in range(len(texts))
    ]


def extract_word_ngrams(text, n):
    """Return the start offset, end offset and bytes of each sequence of ``n`` consecutive words."""
    data = (text or "").encode()
    words = list(re.finditer(rb"\S+", data))
    boundary_words = zip(words, words[n - 1 :])
    return [
        (first.start(), last.end(), data[first.start() : last.end()])
        for first, last in boundary_words
    ]


def test_spans_cover_all_repeated_ngrams_without_false_positives(spark):
    rng = random.Random(1)
    passages = [random_text(rng, n_words) for n_words in (8, 12, 17, 20, 21, 25, 60)]
    texts = [
        f"{random_text(rng, rng.randint(1, 40))} {rng.choice(passages)}\n{random_text(rng, 5)}"
        for _ in range(40)
    ]
    intra_doc_repeat = random_text(rng, 20)
    at_threshold = random_text(rng, 20)
    below_threshold = random_text(rng, 19)
    texts += [
        f"{intra_doc_repeat} {random_text(rng, 20_000)} {intra_doc_repeat}",
        at_threshold,
        at_threshold,
        below_threshold,
        below_threshold,
        *EDGE_CASE_TEXTS,
    ]
    ngram_counts = Counter(
        ngram for text in texts for _, _, ngram in extract_word_ngrams(text, 20)
    )
    for text, spans in zip(texts, collect_spans(spark, texts, min_words=20)):
        repeated = [
            (start, end)
            for start, end, ngram in extract_word_ngrams(text, 20)
            if ngram_counts[ngram] > 1
        ]
        assert all(
            any(
                span_start <= start and end <= span_end
                for span_start, span_end in spans
            )
            for start, end in repeated
        )
        assert all(
            any(span_start <= start and end <= span_end for start, end in repeated)
            for span_start, span_end in spans
        )


def test_ignores_adjacent_short_repeats_and_measures_unspaced_text_in_bytes(spark):
    rng = random.Random(2)
    first, second = (random_text(rng, 30, "abcdefgh") for _ in range(2))
    long_cjk, short_cjk = (
        "".join(chr(0x4E00 + rng.randrange(5_000)) for _ in range(n_chars))
        for n_chars in (134, 133)
    )
    texts = [
        f"{first} {second}",
        f"{random_text(rng, 60)} {first} 1",
        f"2 {second} {random_text(rng, 60)}",
    ]
    texts += [f"a{short_cjk}b", f"c{short_cjk}d", f"a{long_cjk}b", f"c{long_cjk}d"]
    assert collect_spans(spark, texts) == [[], [], [], [], [], [(1, 403)], [(1, 403)]]


def test_empty_table(spark):
    assert collect_spans(spark, []) == []
