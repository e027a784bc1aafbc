"""Test the suffix array and repeated span detection against brute-force implementations."""

import random
from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import pytest

from keyferry.llm.queries import repeated_passages
from keyferry.llm.repeats import (
    bytes_without_spans,
    text_without_spans,
    with_repeated_spans,
)
from keyferry.llm.suffix_array import find_longest_matches, compute_suffix_ranks
from keyferry.storage.scratch import Workspace
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_conflicting_columns,
    documents,
    random_text,
    read_sample_table,
)
from tests.support.results import records


def brute_force_repeats(texts, width):
    """Yield each text's repeated spans and the byte segments outside them."""
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(text[pos : pos + width])
        for text in texts
        for pos in range(len(text) - width + 1)
    )
    for text in texts:
        spans = []
        for pos in range(len(text) - width + 1):
            if window_counts[hash(text[pos : pos + width])] > 1:
                if spans and pos <= spans[-1]["end"]:
                    spans[-1]["end"] = pos + width
                else:
                    spans.append({"start": pos, "end": pos + width})
        boundaries = [
            0,
            *(boundary for span in spans for boundary in span.values()),
            len(text),
        ]
        yield spans, [
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ]


def assert_matches_brute_force(spark, texts, width):
    spans_df = with_repeated_spans(documents(spark, texts), width)
    actual = collect_by_id(
        spans_df.select(
            "doc_id",
            "spans",
            bytes_without_spans().alias("bytes"),
            text_without_spans().alias("text"),
        )
    )
    for doc_id, (spans, segments) in enumerate(brute_force_repeats(texts, width)):
        assert actual[doc_id]["spans"] == spans
        assert actual[doc_id]["bytes"] == b"".join(segments)
        if texts[doc_id] is not None:
            assert actual[doc_id]["text"] == "".join(
                segment.decode(errors="ignore") for segment in segments
            )


def generate_symbol_sequences(rng):
    return [rng.choices(range(3), k=rng.randint(1, 26)) for _ in range(40)] + [
        [1] * 26,
        [0, 1] * 13,
        [2],
        [2],
    ]


def test_ranks_sort_all_suffixes(spark):
    strings = generate_symbol_sequences(random.Random(1))
    df = spark.createDataFrame(
        enumerate(strings), "string_id bigint, symbols array<bigint>"
    )
    with Workspace(spark) as workspace:
        ranked = compute_suffix_ranks(workspace, df, depth=27).orderBy("rank").collect()
    assert [strings[row.string_id][row.pos :] for row in ranked] == sorted(
        string[pos:] for string in strings for pos in range(len(string))
    )


def test_finds_longest_common_prefix_for_each_suffix(spark):
    strings = generate_symbol_sequences(random.Random(2))
    depth = 9
    df = spark.createDataFrame(
        [
            (string_id, string, [depth] * len(string))
            for string_id, string in enumerate(strings)
        ],
        "string_id bigint, symbols array<bigint>, horizons array<int>",
    )
    with Workspace(spark) as workspace:
        actual = dict(find_longest_matches(workspace, df, depth).collect())
    prefixes = {
        (string_id, pos): string[pos : pos + depth]
        for string_id, string in enumerate(strings)
        for pos in range(len(string))
    }
    for (string_id, pos), prefix in prefixes.items():
        other_prefixes = (
            other
            for location, other in prefixes.items()
            if location != (string_id, pos)
        )
        assert actual[string_id][pos] == max(
            len(commonprefix([prefix, other])) for other in other_prefixes
        )


@pytest.mark.parametrize("width", [12, 50, 400])
def test_overlapping_excerpts_near_minimum_span_length(spark, width):
    rng = random.Random(width)
    source = random_text(rng, 3 * width)

    def sample_excerpt():
        start = rng.randrange(len(source) - 3 * width)
        return source[
            start : start
            + rng.randint(width * 3 // 4, rng.choice([width + 5, 3 * width]))
        ]

    texts = [
        random_text(rng, rng.randint(0, 40)).join(
            sample_excerpt() for _ in range(rng.randint(1, 3))
        )
        for _ in range(25)
    ]
    for length in (width - 1, width, width + 1):
        passage = "".join(rng.choices("abcdefgh ", k=length))
        texts += [
            f"{random_text(rng, 70)}<{passage}>{random_text(rng, 70)}",
            f"[{passage}]",
            passage,
        ]
    assert_matches_brute_force(spark, texts, width)


def test_periodic_texts_duplicates_and_split_multibyte_characters(spark):
    rng = random.Random(3)
    passage = random_text(rng, 90)
    text_to_split = random_text(rng, 100)
    thue_morse = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "q" * 400,
            "r" * 401,
            "st" * 201,
            "uv" * 200 + "u",
            "word " * 500,
            thue_morse,
        ),
        *(
            f"{word} " * 90 + random_text(rng, 30)
            for word in random_text(rng, 30).split()
        ),
        *(f"é{passage}é", f"©{passage}è", f"日{passage}本" * 2),
        *[random_text(rng, 80)] * 3,
        *[random_text(rng, 10)] * 2,
        *(text_to_split, text_to_split[:350], text_to_split[350:]),
        random_text(rng, 60_000) + passage,
    ]
    assert_matches_brute_force(spark, texts, 400)


def test_null_and_duplicate_ids_and_conflicting_columns(spark):
    rng = random.Random(4)
    duplicate_text = random_text(rng, 100)
    unique_text = random_text(rng, 100)
    extra_columns = make_conflicting_columns(4, "digest", "spans", "_spare0", "start")
    actual = records(
        with_repeated_spans(
            documents(
                spark,
                [duplicate_text, duplicate_text, unique_text, None],
                [7, 7, 7, None],
                **extra_columns,
            )
        )
    )
    assert (
        sorted((row["text"] == duplicate_text, len(row["spans"])) for row in actual)
        == [(False, 0)] * 2 + [(True, 1)] * 2
    )
    assert {(row["digest"], row["_spare0"], row["start"]) for row in actual} == {
        ("mine",) * 3
    }


def test_empty_table(spark):
    assert with_repeated_spans(documents(spark, [])).count() == 0


def test_query_on_sample_data(spark, sample_folder):
    docs = read_sample_table(sample_folder, "documents")
    actual = collect_by_id(repeated_passages(spark, sample_folder))
    for doc, (spans, segments) in zip(
        docs, brute_force_repeats([doc["text"] for doc in docs], 400)
    ):
        row = actual[doc["doc_id"]]
        retained_bytes = b"".join(segments)
        assert (row["n_spans"], row["n_bytes"] - row["n_removed"]) == (
            len(spans),
            len(retained_bytes),
        )
        assert row["kept_sha256"] == sha256(retained_bytes).hexdigest()
