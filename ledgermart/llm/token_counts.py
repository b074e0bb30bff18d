"""Exact token statistics from a histogram of encoded lengths.

The corpus is encoded once. Its histogram has at most about sqrt(2 * tokens) rows, and suffix sums
over it give totals, quantiles and the cost of any context limit without rescanning the texts.
"""

from collections.abc import Sequence
from decimal import Decimal

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    when,
)

from ledgermart.llm.batches import map_text
from ledgermart.llm.encoding import ENCODING_SLICE_BYTES, ID_TYPE, make_shared_encoder
from ledgermart.relational.frames import literal_rows
from ledgermart.sinks.scratch import materialize

_LENGTHS_PER_BLOCK = 4096


def length_histogram(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Build a histogram with one row per distinct token length in the `text` column.

    - length, documents, tokens: document and token counts for exactly this length.
    - documents_at_least, tokens_at_least: the same counts for this length and above.
    - quantile: the fraction of documents with at most this length.
    - truncated_tokens: the tokens remaining if every document is truncated to this length.
    - total_documents, total_tokens: corpus-wide totals.

    Duplicate rows are counted, and a null text has length 0. Other columns are ignored. Empty
    input produces an empty result.
    """
    encode = make_shared_encoder(docs.sparkSession, tokenizer_path)

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pc.divide(pc.binary_length(encode(texts)), ID_TYPE.itemsize).cast(
            pa.int64()
        )

    length = col("length")
    counts = materialize(
        docs.select(
            map_text("text", count_tokens, "bigint", ENCODING_SLICE_BYTES).alias(
                "length"
            )
        )
        .groupBy("length")
        .agg(count("*").alias("documents"), F.sum(length).alias("tokens"))
    )
    total_docs, total_tokens = (
        lit(total).cast("bigint")
        for total in counts.agg(F.sum("documents"), F.sum("tokens")).first()
    )
    longer_doc_count = col("documents_at_least") - col("documents")
    shorter_doc_tokens = total_tokens - col("tokens_at_least")
    return _with_suffix_sums(counts, "documents", "tokens").select(
        "*",
        ((total_docs - longer_doc_count) / total_docs).alias("quantile"),
        (shorter_doc_tokens + length * col("documents_at_least")).alias(
            "truncated_tokens"
        ),
        total_docs.alias("total_documents"),
        total_tokens.alias("total_tokens"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return (share, length) rows: the minimum length covering at least that share of documents."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("shares lie between 0 and 1")
    decimal_probabilities = array(*(lit(Decimal(str(p))) for p in probabilities))
    cumulative_docs = (
        col("total_documents") - col("documents_at_least") + col("documents")
    )
    return (
        histogram.withColumn("share", explode(decimal_probabilities))
        .filter(cumulative_docs >= col("share") * col("total_documents"))
        .groupBy(col("share").cast("double").alias("share"))
        .agg(F.min("length").alias("length"))
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return (context_limit, cut_documents, lost_tokens, kept_tokens) for each truncation limit."""
    limit = col("context_limit")
    limit_rows = literal_rows(
        histogram.sparkSession, "context_limit bigint", [(n,) for n in limits]
    )
    histogram_by_limit = histogram.withColumn(
        "context_limit", explode(array(*map(lit, limits)))
    )
    longer_doc_count, longer_doc_tokens = (
        F.max(when(col("length") > limit, col(suffix_sum)).otherwise(0))
        for suffix_sum in ("documents_at_least", "tokens_at_least")
    )
    lost_tokens = longer_doc_tokens - limit * longer_doc_count
    return (
        histogram_by_limit.unionByName(limit_rows, allowMissingColumns=True)
        .groupBy("context_limit")
        .agg(
            longer_doc_count.alias("cut_documents"),
            lost_tokens.alias("lost_tokens"),
            (coalesce(F.max("total_tokens"), lit(0)) - lost_tokens).alias(
                "kept_tokens"
            ),
        )
    )


def _with_suffix_sums(counts: DataFrame, *columns: str) -> DataFrame:
    """Add suffix sums: a descending running total per length block plus all higher block totals."""
    blocked_counts = counts.withColumn(
        "block", floor(col("length") / _LENGTHS_PER_BLOCK)
    )
    global_window = Window.orderBy(desc("block"))
    block_window = Window.partitionBy("block").orderBy(desc("length"))
    block_offsets = blocked_counts.groupBy("block").agg(
        *(
            (F.sum(F.sum(c)).over(global_window) - F.sum(c)).alias(f"{c}_above")
            for c in columns
        )
    )
    suffix_sums = (
        (F.sum(c).over(block_window) + col(f"{c}_above")).alias(f"{c}_at_least")
        for c in columns
    )
    return blocked_counts.join(block_offsets, "block").select(
        *counts.columns, *suffix_sums
    )
