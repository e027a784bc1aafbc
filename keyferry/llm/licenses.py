"""Licence detection with a positional index of rare words, in built-in expressions only.

A first pass counts in how many documents each licence word occurs. The rarest words of each template become its
*postings*, with their positions in it. The second pass looks up the rare words that a text holds; each posting
says where its template would start. A start is scored by the words that stand in place, and is accepted if the
template's key phrases stand there too. Neither pass shuffles any text.
"""

import json
import math
import re
import string
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyferry.llm.frames import let, expand_struct
from keyferry.llm.license_templates import TEMPLATES, Template

# What lies between the words of lower-cased text: all of ASCII but digits and small letters.
_WORD_SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NUM_RAREST_WORDS = 8
_INDEX_SCHEMA = "map<string, array<struct<template: int, offset: int>>>"
_DETAILS_SCHEMA = (
    "array<struct<label: string, leeway: int, phrases: array<string>, "
    "words: array<struct<word: string, offset: int, weight: double>>>>"
)


def with_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_score: float = 0.5
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, with one entry for each place where a template matches ``text``.

    An entry has the ``template``'s number, its ``label``, the ``word`` at which it starts, counted from 0, and
    a ``score``: the share of its words' IDF that stands in place, at least ``min_score``. Entries are in
    order of position. Null and empty texts have no words and no entries; repeated rows get equal results.
    """
    if not templates or not all(
        _split_words(text)
        for each in templates
        for text in (each.wording, *each.key_phrases)
    ):
        raise ValueError(
            "a scan needs templates, and each wording and key phrase needs a word"
        )
    idf = _compute_idf(docs, templates)
    details = [_build_template_details(template, idf) for template in templates]
    index = defaultdict(list)
    for number, detail in enumerate(details):
        for posting in detail["words"][: detail["postings"]]:
            index[posting["word"]].append(
                {"template": number, "offset": posting["offset"]}
            )

    def scanned(words: Column) -> Column:
        matches = _verify_matches(
            words,
            _starts(words, index),
            _typed_literal(details, _DETAILS_SCHEMA),
            min_score,
        )
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"), matches.alias("licenses")
        )

    return expand_struct(docs, let(_words(), scanned))


def _words() -> Column:
    lowered = F.translate(
        F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.array_remove(F.split(lowered, _WORD_SEPARATOR), "")


def _split_words(wording: str) -> list[str]:
    return [
        word
        for word in re.split(_WORD_SEPARATOR, wording.encode().lower().decode())
        if word
    ]


def _typed_literal(value: dict | list, kind: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), kind)


def _compute_idf(docs: DataFrame, templates: Sequence[Template]) -> dict[str, float]:
    """The IDF over all documents of each word that a template has."""
    vocabulary = sorted(
        {word for template in templates for word in _split_words(template.wording)}
    )
    present = docs.select(
        F.explode(F.array_intersect(_words(), F.lit(vocabulary))).alias("word")
    )
    holders = dict(present.groupBy("word").count().collect())
    total = docs.count()
    return {
        word: 1 + math.log((1 + total) / (1 + holders.get(word, 0)))
        for word in vocabulary
    }


def _build_template_details(template: Template, idf: dict[str, float]) -> dict:
    """A template's words with its postings first: its rarest words, and the rarest of each key phrase."""
    words = _split_words(template.wording)
    phrases = [
        _split_words(phrase) for phrase in template.key_phrases or [template.wording]
    ]
    rare = sorted(words, key=idf.get, reverse=True)[
        : min(math.ceil(len(words) / 2), _NUM_RAREST_WORDS)
    ]
    rare += [max(phrase, key=lambda word: idf.get(word, 0)) for phrase in phrases]
    placed = sorted(enumerate(words), key=lambda at: at[1] not in rare)
    total = sum(map(idf.get, words))
    return {
        "label": template.label,
        "leeway": len(words) // 4 + 1 if template.key_phrases else 0,
        "phrases": [f" {' '.join(phrase)} " for phrase in phrases],
        "words": [
            {"word": word, "offset": offset, "weight": idf[word] / total}
            for offset, word in placed
        ],
        "postings": sum(word in rare for word in words),
    }


def _starts(words: Column, index: dict[str, list]) -> Column:
    """A ``start``, a ``template`` and the ``offset`` that led there, for each posting of each rare word."""
    places = F.array_compact(
        F.transform(words, lambda word, at: F.when(word.isin(list(index)), at))
    )

    def proposals(at: Column) -> Column:
        return F.transform(
            _typed_literal(index, _INDEX_SCHEMA)[words[at]],
            lambda hit: F.struct(
                (at - hit.offset).alias("start"),
                hit.template.alias("template"),
                hit.offset.alias("offset"),
            ),
        )

    return F.sort_array(F.flatten(F.transform(places, proposals)))


def _verify_matches(
    words: Column, proposals: Column, details: Column, min_score: float
) -> Column:
    def intersected(proposal: Column) -> Column:
        expected = details[proposal.template].words
        in_place = F.filter(
            expected,
            lambda each: F.get(words, proposal.start + each.offset) == each.word,
        )
        score = F.round(
            F.aggregate(in_place, F.lit(0.0), lambda total, each: total + each.weight),
            9,
        )
        # All postings in place proposed this start. The first one speaks for them.
        return proposal.withField(
            "score", F.when(F.get(in_place, 0).offset == proposal.offset, score)
        )

    def verified(proposal: Column) -> Column:
        detail = details[proposal.template]
        first = F.greatest(proposal.start - detail.leeway, F.lit(0))
        nearby = F.slice(
            words,
            first + 1,
            proposal.start + F.size(detail.words) + detail.leeway - first,
        )
        passage = F.concat(F.lit(" "), F.array_join(nearby, " "), F.lit(" "))
        has_phrases = F.forall(detail.phrases, lambda phrase: passage.contains(phrase))
        return F.when(proposal.score >= min_score, has_phrases).otherwise(False)

    def described(match: Column) -> Column:
        return F.struct(
            match.template.alias("template"),
            details[match.template].label.alias("label"),
            F.greatest(match.start, F.lit(0)).alias("word"),
            match.score.alias("score"),
        )

    return F.transform(
        F.filter(F.transform(proposals, intersected), verified), described
    )
