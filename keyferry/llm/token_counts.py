"""Token totals for a changing corpus, maintained incrementally from signed deltas.

A ledger stores signed entries per document and tokenizer version. Each batch retracts the existing entries for its
documents and appends their new counts. The same entries are aggregated by source, language and tokenizer version
to update the totals. The entries, totals and batch id are committed atomically.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyferry.llm.frames import broadcast_model, map_texts
from keyferry.llm.tokens import SLICE_BYTES, Encoder
from keyferry.operators.ordered import first_per_group
from keyferry.storage.scratch import Workspace
from keyferry.storage.store import Dataset, Store

DIMENSIONS = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_bytes", "n_tokens")


def _sum_deltas(entries: DataFrame) -> DataFrame:
    """Sum the measures grouped by all other columns, dropping groups where every measure nets to zero."""
    keys = [name for name in entries.columns if name not in MEASURES]
    sums = entries.groupBy(keys).agg(*(F.sum(name).alias(name) for name in MEASURES))
    return sums.filter(" OR ".join(f"{name} != 0" for name in MEASURES))


_COUNTS_SCHEMA = "source string, lang string, tokenizer string, n_docs bigint, n_bytes bigint, n_tokens bigint"
_LEDGER = Dataset("ledger", f"doc_id bigint, {_COUNTS_SCHEMA}", fold=_sum_deltas)
_TOTALS = Dataset("totals", _COUNTS_SCHEMA, fold=_sum_deltas)


class TokenCounts:
    """Incrementally maintained token totals, stored in a single directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._store = Store(spark, path)

    def commit(
        self, batch_id: str, changes: DataFrame, tokenizer_paths: Sequence[str]
    ) -> bool:
        """Apply a batch atomically. Return False without making changes if ``batch_id`` is already committed.

        ``changes`` has ``doc_id``, ``source``, ``lang``, ``text`` and the boolean ``deleted``. A non-deleted row
        upserts its document, fully replacing any previous state, and is counted with each tokenizer.
        Deleting an unknown document is a no-op. Rows are deduplicated by id, preferring a delete and then the
        longest text. Rows with a null id are ignored, since they could never be updated. Null text is treated
        as empty, and a null source or language forms its own group. Other columns are ignored.

        Raises ``ConflictError`` if another writer commits concurrently; the batch can then be retried.
        """
        if not tokenizer_paths:
            raise ValueError("name at least one tokenizer")
        transaction = self._store.begin()
        committed_ids = self._store.notes.get("batches", [])
        if batch_id in committed_ids:
            return False
        with Workspace(self._store.spark) as work, transaction:
            transaction.note("batches", [*committed_ids, batch_id])
            doc_counts = work.keep(_count_document_tokens(changes, tokenizer_paths))
            additions = doc_counts.filter("NOT deleted").selectExpr(
                "*", "1L AS n_docs", "inline(counts)"
            )
            retractions = self._held_for(doc_counts).withColumns(
                {name: -F.col(name) for name in MEASURES}
            )
            entries = transaction.append(
                _LEDGER,
                _sum_deltas(retractions.union(additions.select(retractions.columns))),
            )
            transaction.append(_TOTALS, _sum_deltas(entries.drop("doc_id")))
        for dataset in (_LEDGER, _TOTALS):
            self._store.consolidate(dataset)
        return True

    def totals(self) -> DataFrame:
        """Return document, byte and token counts by source, language and tokenizer version, without scanning documents."""
        self._store.refresh()
        return self._store.folded(_TOTALS)

    def rollups(self) -> DataFrame:
        """Return the totals with rollups per tokenizer version; ``all_sources`` and ``all_langs`` flag rollup rows."""
        grouping_sets = [
            ["tokenizer", *dims]
            for dims in (["source", "lang"], ["source"], ["lang"], [])
        ]
        return (
            self.totals()
            .groupingSets(grouping_sets, *DIMENSIONS)
            .agg(
                (F.grouping("source") == 1).alias("all_sources"),
                (F.grouping("lang") == 1).alias("all_langs"),
                *(F.sum(name).alias(name) for name in MEASURES),
            )
        )

    def _held_for(self, docs: DataFrame) -> DataFrame:
        """Return the ledger entries for ``docs``. The id range is pushed down, so a batch of new ids skips old files."""
        min_id, max_id = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
        in_range = self._store.read(_LEDGER).filter(
            F.col("doc_id").between(F.lit(min_id), F.lit(max_id))
        )
        return in_range.join(docs, "doc_id", "left_semi")


def _count_document_tokens(
    changes: DataFrame, tokenizer_paths: Sequence[str]
) -> DataFrame:
    """Return one row of counts per document in the batch. Tokens are counted map-side, so text is never shuffled."""
    encoders = {encoder.version: encoder for encoder in map(Encoder, tokenizer_paths)}
    counts = [
        F.struct(
            F.lit(version).alias("tokenizer"),
            _token_count(changes.sparkSession, encoder).alias("n_tokens"),
        )
        for version, encoder in encoders.items()
    ]
    doc_counts = changes.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint"),
        F.col("source").cast("string"),
        F.col("lang").cast("string"),
        F.coalesce("deleted", F.lit(False)).alias("deleted"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.array(*counts).alias("counts"),
    )
    return first_per_group(
        doc_counts,
        ["doc_id"],
        ["deleted DESC", "n_bytes DESC", "counts", "source", "lang"],
    )


def _token_count(spark: SparkSession, encoder: Encoder) -> Column:
    broadcast_encoder = broadcast_model(spark, encoder)

    def count_tokens(texts: pa.BinaryArray) -> pa.Array:
        return broadcast_encoder.value.encode(texts).value_lengths().cast(pa.int64())

    return map_texts(count_tokens, "bigint", F.make_valid_utf8("text"), SLICE_BYTES)
