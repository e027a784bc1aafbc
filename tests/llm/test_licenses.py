"""Test license matching against a word-by-word scan."""

import random
import re

from keyferry.llm.license_templates import BASE_PHRASES, NOTICES
from keyferry.llm.licenses import with_licenses
from keyferry.llm.queries import document_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_conflicting_columns,
    documents,
    random_text,
)
from tests.support.results import records


def labels(spark, texts):
    rows_by_id = collect_by_id(with_licenses(documents(spark, texts)))
    return [
        {match["label"] for match in rows_by_id[doc_id]["licenses"]}
        for doc_id in range(len(texts))
    ]


def test_finds_all_base_phrase_occurrences(spark):
    rng = random.Random(1)
    fragments = [
        "cc",
        "CC",
        "by",
        "BY",
        "cc by",
        "general public",
        "License",
        "all rights",
        "reserved",
        "byé",
        "ſ",
        "İ",
    ]
    separators = [" ", "-", "\n", "_", ", ", "", " "]
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice(separators)
            for _ in range(rng.randint(1, 30))
        )
        for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "cc by " * 20_000,
        random_text(rng, 60_000) + " All Rights Reserved",
    ]
    actual = collect_by_id(with_licenses(documents(spark, texts), BASE_PHRASES))
    for doc_id, text in enumerate(texts):
        words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        expected = [
            (pos, template.label)
            for pos in range(len(words))
            for template in BASE_PHRASES
            if words[pos : pos + len(template.wording.split())]
            == template.wording.encode().split()
        ]
        assert actual[doc_id]["n_words"] == len(words)
        assert [
            (match["word"], match["label"]) for match in actual[doc_id]["licenses"]
        ] == expected


def test_detects_every_license_notice(spark):
    rng = random.Random(2)
    actual = labels(
        spark,
        [
            f"{random_text(rng, 30)}\n# {notice.wording.upper()}\n{random_text(rng, 5)}"
            for notice in NOTICES
        ],
    )
    assert all(
        notice.label in doc_labels for notice, doc_labels in zip(NOTICES, actual)
    )


def test_allows_wording_variations_but_requires_key_phrases(spark):
    # Synthetic variations of real notices.
    texts = [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this font",
        "Permission is hereby granted, for a charge, to any person obtaining a copy of this software and "
        "associated documentation files",
        "Apache License, Version 2.0",
        "Licensed under the Apache License, Version 1.1",
        "This work is licensed under the GNU General Public License, version 3.",
        "Er kam mit dem Zug, under the bridge, ohne License.",
        "Licensed under CC BY-NC 4.0.",
    ]
    expected = [
        {"mit"},
        set(),
        {"apache-2.0"},
        set(),
        {"gpl", "gpl-3.0"},
        set(),
        {"cc-by", "cc-by-nc"},
    ]
    assert labels(spark, texts) == expected


def test_duplicate_rows_conflicting_columns_and_empty_table(spark):
    docs = documents(
        spark,
        ["cc by"] * 2,
        [None, None],
        **make_conflicting_columns(2, "n_words", "word", "_spare0"),
    )
    actual = records(with_licenses(docs))
    assert [(row["n_words"], row["word"], len(row["licenses"])) for row in actual] == [
        (2, "mine", 1)
    ] * 2
    assert labels(spark, []) == []


def test_query_plan_has_no_python_udf_or_shuffle(spark, sample_folder, capsys):
    document_licenses(spark, sample_folder).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
