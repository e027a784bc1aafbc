"""Predefined corpus queries. Each takes a SparkSession and a folder of Parquet tables, and scans its inputs in full.

Input tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding).
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyferry.llm.decontamination import with_leaks
from keyferry.llm.embeddings import with_cosine_components
from keyferry.llm.frames import text_bytes
from keyferry.llm.jaccard import with_jaccard_components
from keyferry.llm.language import fit_language_model, with_languages
from keyferry.llm.license_templates import BASE_PHRASES
from keyferry.llm.licenses import with_licenses
from keyferry.llm.packing import pack_documents, explode_pieces
from keyferry.llm.quality import fit_quality_model, quality_score
from keyferry.llm.repeats import bytes_without_spans, with_repeated_spans_and_runs
from keyferry.llm.tokens import resolve_tokenizer_path

TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
MIN_QUALITY = 0.3


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def get_reference_sql(query_name: str) -> str:
    """Return the independent DuckDB SQL implementation of a query, used as a reference in tests."""
    return (Path(__file__).with_name("sql") / f"{query_name}.sql").read_text()


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, holding out a third of the documents from training."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", _assign_fold(3) == 1
    )
    predictions = with_languages(docs, fit_language_model(docs.filter("NOT held_out")))
    return predictions.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        F.size("lang_spans").alias("n_spans"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, number of matching benchmark items and closest match."""
    docs = with_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return docs.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "array_min(arrays_zip(leaks.distance, leaks.item_id)).item_id AS closest_item",
        "array_min(leaks.distance) AS edit_distance",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 400-byte substrings, and hash the remaining bytes.

    ``n_passage_bytes`` and ``n_passages`` also count shorter duplicates of more than 50 words.
    """

    def sum_span_bytes(spans_col: str) -> Column:
        return F.expr(
            f"aggregate({spans_col}, 0L, (total, span) -> total + span.end - span.start)"
        )

    return with_repeated_spans_and_runs(read_table(spark, folder, "documents")).select(
        "doc_id",
        F.length(text_bytes()).cast("bigint").alias("n_bytes"),
        sum_span_bytes("spans").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2(bytes_without_spans(), 256).alias("kept_sha256"),
        sum_span_bytes("passages").alias("n_passage_bytes"),
        F.size("passages").cast("bigint").alias("n_passages"),
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's edge count and connected component at a cosine similarity threshold of 0.9."""
    vectors = with_cosine_components(read_table(spark, folder, "embeddings"))
    return vectors.select("vec_id", "n_links", "component_id", "kept")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into sequences of at most 2048 tokens, and return each piece's position and token id checksum."""
    sequences = pack_documents(
        read_table(spark, folder, "documents"),
        resolve_tokenizer_path(TOKENIZER),
        END_OF_DOCUMENT,
    )
    return explode_pieces(sequences).selectExpr(
        *("doc_id", "start", "length", "crc32(token_ids) AS ids_crc32", "doc_tokens"),
        *("sequence_id", "offset", "window AS tier", "step_id", "replica"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base licence phrase positions and the labels of all detected licences."""

    def build_labels_expr(matches_col: str) -> str:
        return f"array_join(array_sort(array_distinct({matches_col}.label)), ',')"

    docs = with_licenses(read_table(spark, folder, "documents"))
    return docs.withColumn(
        "base", F.filter("licenses", lambda match: match.template < len(BASE_PHRASES))
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.word)) AS first_word",
        "bigint(array_max(base.word)) AS last_word",
        f"{build_labels_expr('base')} AS base_labels",
        f"{build_labels_expr('licenses')} AS labels",
        "coalesce(array_max(licenses.score), 0D) AS score",
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component at a Jaccard similarity threshold of 0.75 over five-word shingles."""
    docs = with_jaccard_components(read_table(spark, folder, "documents"))
    return docs.select("doc_id", "n_shingles", "component_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of every document, holding out the labels of a fifth of the documents from training."""
    docs = read_table(spark, folder, "documents")
    forest = fit_quality_model(
        docs, read_table(spark, folder, "labels").filter(_assign_fold(5) != 0)
    )
    scored = docs.select(
        "doc_id",
        (_assign_fold(5) == 0).alias("held_out"),
        quality_score(forest).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
