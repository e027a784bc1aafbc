"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input table directory. All but the last
preserve the input schema, including any extra columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyferry.llm.decontamination import with_leaks
from keyferry.llm.jaccard import with_jaccard_components
from keyferry.llm.packing import pack_documents, explode_pieces
from keyferry.llm.quality import fit_quality_model, quality_score
from keyferry.llm.queries import END_OF_DOCUMENT, MIN_QUALITY, TOKENIZER, read_table
from keyferry.llm.repeats import text_without_spans, with_repeated_passages
from keyferry.llm.tokens import resolve_tokenizer_path
from keyferry.operators.ordered import first_per_group
from keyferry.storage.scratch import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on ``labels``. Null text scores as empty; no-op without labels."""
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(quality_score(model) >= MIN_QUALITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by Jaccard similarity, keeping a single row with the lowest id in each cluster.

    Null and blank texts never match and are kept. A cluster with only null ids keeps one row per distinct text.
    """
    canonical_df = with_jaccard_components(_wrap_rows(docs)).filter(
        "doc_id <=> component_id"
    )
    keyed_df = canonical_df.selectExpr(
        "row", "doc_id", "IF(doc_id IS NULL, sha2(text, 256), NULL) AS unnamed"
    )
    return first_per_group(keyed_df, ["doc_id", "unnamed"], ["row.text"]).select(
        "row.*"
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of over 50 words or at least 400 bytes, and drop documents left blank as a result.

    ``n_chars`` is recomputed for modified text. All other documents, including null and empty ones, are unchanged.
    """
    spans_df = with_repeated_passages(_wrap_rows(docs))
    cleaned_df = spans_df.select(
        "row", F.expr("size(spans) > 0 AS changed"), text_without_spans().alias("text")
    )
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    output_row = F.when(F.col("changed"), updated_row).otherwise(F.col("row"))
    return (
        cleaned_df.filter(r"NOT changed OR text RLIKE '\\S'")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    return (
        with_leaks(_wrap_rows(docs), read_table(spark, sf_dir, "benchmark"))
        .filter("size(leaks) = 0")
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and sequence position. Null text is packed as empty."""
    pieces_df = explode_pieces(
        pack_documents(docs, resolve_tokenizer_path(TOKENIZER), END_OF_DOCUMENT)
    )
    return pieces_df.withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the original columns in ``row`` so operators cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
