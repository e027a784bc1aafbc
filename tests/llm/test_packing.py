"""Test token IDs against the reference tokenizer, and sequence packing with a lossless round trip."""

import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from keyferry.llm import tokens
from keyferry.llm.packing import PackingLayout, pack_documents, explode_pieces
from keyferry.llm.queries import packed_pieces
from keyferry.llm.tokens import Encoder, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_conflicting_columns,
    documents,
    random_text,
    read_sample_table,
)
from tests.support.results import records, rows

SMALL_LAYOUT = PackingLayout(
    tiers=(16, 32, 64), replicas=2, replica_tokens=128, shard_docs=150, pool_tokens=4000
)


@pytest.fixture(scope="module")
def ids_of(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return [
        *EDGE_CASE_TEXTS,
        random_text(rng, 20_000),
        *(random_text(rng, int(rng.expovariate(1 / 12))) for _ in range(400)),
    ]


@pytest.fixture(scope="module")
def sequences(spark, texts, tokenizer_path):
    return pack_documents(documents(spark, texts), tokenizer_path, 1, SMALL_LAYOUT)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(tokenizer_path, monkeypatch, name):
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 50_000)
    rng = random.Random(2)
    path = resolve_tokenizer_path(name)
    fragments = [
        *" \n\t\r.,!'sdAé日1  　\u0085 \x1c\x7f",
        "  ",
        "\n\n",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    encoder = Encoder(path)
    tokenizer = Tokenizer.from_file(path)
    for _ in range(8):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(1000)
        ]
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert encoder.encode(pa.array(texts).cast(pa.binary())).to_pylist() == expected


def test_concatenated_pieces_reconstruct_each_document(sequences, texts, ids_of):
    reconstructed = defaultdict(list)
    for piece in sorted(
        records(explode_pieces(sequences)), key=lambda piece: piece["start"]
    ):
        assert piece["start"] == len(reconstructed[piece["doc_id"]])
        reconstructed[piece["doc_id"]] += np.frombuffer(
            piece["token_ids"], "<u4"
        ).tolist()
    assert reconstructed == dict(enumerate(map(ids_of, texts)))


def test_uses_all_tiers_with_minimal_padding(sequences):
    packed = records(sequences)
    assert len({row["sequence_id"] for row in packed}) == len(packed)
    assert {row["window"] for row in packed} == set(SMALL_LAYOUT.tiers)
    padding = [row["window"] - len(row["token_ids"]) // 4 for row in packed]
    assert min(padding) == 0 and sum(padding) < 0.005 * sum(
        row["window"] for row in packed
    )
    for row in packed:
        lengths = [piece["length"] for piece in row["pieces"]]
        assert [piece["offset"] for piece in row["pieces"]] == np.cumsum(
            [0, *lengths[:-1]]
        ).tolist()


def test_steps_use_one_tier_and_balance_cost_across_replicas(sequences):
    rows_by_step = defaultdict(list)
    for row in records(sequences):
        rows_by_step[row["step_id"]].append(row)
    imbalance_ratios = []
    for step_rows in rows_by_step.values():
        [window] = {row["window"] for row in step_rows}
        assert (
            max(Counter(row["replica"] for row in step_rows).values()) * window
            <= SMALL_LAYOUT.replica_tokens
        )
        costs = Counter()
        for row in step_rows:
            costs[row["replica"]] += sum(
                piece["length"] ** 2 for piece in row["pieces"]
            )
        if (
            len(step_rows) * window
            == SMALL_LAYOUT.replicas * SMALL_LAYOUT.replica_tokens
        ):
            imbalance_ratios.append(max(costs.values()) / min(costs.values()))
    assert max(imbalance_ratios) < 1.25


def test_result_is_independent_of_partitioning(spark, sequences, texts, tokenizer_path):
    repacked_df = pack_documents(
        documents(spark, texts).repartition(7), tokenizer_path, 1, SMALL_LAYOUT
    )
    assert rows(repacked_df, "sequence_id", "token_ids") == rows(
        sequences, "sequence_id", "token_ids"
    )


def test_shards_in_same_task_are_packed_independently(
    spark, sequences, texts, tokenizer_path
):
    repacked_df = pack_documents(
        documents(spark, texts), tokenizer_path, 1, replace(SMALL_LAYOUT, max_tasks=2)
    )
    assert rows(repacked_df.selectExpr("spark_partition_id() AS task").distinct()) == [
        (0,),
        (1,),
    ]
    columns = ("sequence_id", "step_id", "replica", "token_ids")
    assert rows(repacked_df, *columns) == rows(sequences, *columns)


def test_null_and_duplicate_rows_and_conflicting_columns(spark, tokenizer_path):
    extra_columns = make_conflicting_columns(3, "lot", "shard", "start", "pieces")
    docs = documents(spark, ["one two", "one two", None], [3, 3, None], **extra_columns)
    assert rows(
        explode_pieces(pack_documents(docs, tokenizer_path, 1)), "doc_id", "length"
    ) == [(None, 1), (3, 3), (3, 3)]


def test_empty_table(spark, tokenizer_path):
    assert pack_documents(documents(spark, []), tokenizer_path, 1).count() == 0


def test_query_on_sample_data(spark, sample_folder, ids_of):
    token_ids_by_doc = {
        doc["doc_id"]: np.array(ids_of(doc["text"]), "<u4")
        for doc in read_sample_table(sample_folder, "documents")
    }
    sequence_lengths = Counter()
    for piece in records(packed_pieces(spark, sample_folder)):
        token_ids = token_ids_by_doc[piece["doc_id"]]
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[piece["start"] :][: piece["length"]]
        )
        assert piece["doc_tokens"] == len(token_ids)
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert sequence_lengths.total() == sum(map(len, token_ids_by_doc.values()))
    assert (
        max(sequence_lengths.values()) == 2048
        and sum(length.bit_count() > 1 for length in sequence_lengths.values()) <= 1
    )
