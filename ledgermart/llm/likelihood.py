"""Language-model scoring of documents by marginal probability over a subword lattice.

Subword pieces never cross whitespace, so a document's probability is the product over its words and
its end token, and each distinct word's lattice is evaluated only once. Scores for the most frequent
words are sent to every task in a bounded lookup table. The remaining words are joined, and are too
rare to cause join skew.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from ledgermart.llm.arrays import to_list_array, to_struct_array
from ledgermart.llm.batches import MEGABYTE, map_text, sanitize_text, split_batches
from ledgermart.llm.lattice import END_WORD, PieceModel
from ledgermart.sinks.scratch import materialize

# Additive smoothing constant for the word-count baseline.
SMOOTHING = 0.1

# Size limits for the lookup table that is sent to every task.
MAX_COMMON_WORDS = 500_000
MAX_COMMON_WORD_BYTES = 48

# Weight of the vocabulary's original scores, as an equivalent number of training pieces.
_PRIOR_COUNT = 10_000.0
_WORD_SLICE_BYTES = 8 * MEGABYTE
_LATTICE_SLICE_BYTES = MEGABYTE // 4

_SUM_COLUMNS = {"n_known": "bigint", "base_score": "double", "score": "double"}


def score_documents(
    docs: DataFrame,
    is_training: Column,
    vocabulary: PieceModel,
    adaptation_passes: int = 2,
    max_common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Score each (doc_id, text) row with a subword model and a word-count baseline.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score and score.

    Tokens are the words split on ASCII whitespace, with A-Z lowercased, plus one end token; null or
    empty text has only the end token. `score` is the log10 of their probability marginalized over
    all segmentations. Piece weights start from the vocabulary, and each of the `adaptation_passes`
    re-estimates them from all rows matching `is_training`; the set of pieces never changes.

    `base_score` is the log10 probability under word counts alone, with `SMOOTHING`. `train_tokens`
    is the total number of training tokens, and `n_known` counts the row's tokens seen in training.

    Every row is counted and returned, including duplicates and regardless of its id. Without
    training rows, the vocabulary's weights are unchanged. Other columns are ignored, and empty
    input produces empty output.
    """
    word_counts = count_words(docs, is_training)
    train_counts = word_counts.filter(col("trained") > 0)
    num_tokens, num_types = train_counts.agg(
        coalesce(F.sum("trained"), lit(0)), count("*")
    ).first()
    model = vocabulary
    for _ in range(adaptation_passes):
        model = vocabulary.adapted(
            _compute_expected_counts(train_counts, model), _PRIOR_COUNT
        )

    def score_words(words: pa.Array) -> pa.Array:
        return pa.array(model.log10_probabilities(words))

    base_probability = (col("trained") + SMOOTHING) / (
        num_tokens + SMOOTHING * (num_types + 1)
    )
    word_scores = materialize(
        word_counts.select(
            "word",
            "seen",
            (col("trained") > 0).cast("bigint").alias("n_known"),
            log10(base_probability).alias("base_score"),
            map_text("word", score_words, "double", _LATTICE_SLICE_BYTES).alias(
                "score"
            ),
        )
    )
    train_tokens = lit(num_tokens).cast("bigint").alias("train_tokens")
    return _sum_token_scores(docs, word_scores, max_common_words).select(
        "doc_id", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def count_words(docs: DataFrame, is_training: Column) -> DataFrame:
    """Return (word, seen, trained): each token's count in all rows and in the training rows."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _WORD_SLICE_BYTES):
            row_indices, tokens = _tokenize(batch["text"])
            tokens = tokens.dictionary_encode()
            word_ids, num_words = tokens.indices.to_numpy(), len(tokens.dictionary)
            train_mask = batch["training"].to_numpy(zero_copy_only=False)[row_indices]
            counts, train_counts = (
                np.bincount(ids, minlength=num_words)
                for ids in (word_ids, word_ids[train_mask])
            )
            yield pa.record_batch(
                [tokens.dictionary, counts, train_counts], ["word", "seen", "trained"]
            )

    return materialize(
        docs.select(
            sanitize_text("text").alias("text"),
            is_training.eqNullSafe(True).alias("training"),
        )
        .mapInArrow(count_partition, "word string, seen bigint, trained bigint")
        .groupBy("word")
        .agg(F.sum("seen").alias("seen"), F.sum("trained").alias("trained"))
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return (row indices, tokens), with all words first and then one end token per text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    is_nonempty = pc.not_equal(word_lists.flatten(), "")
    row_indices = pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy()
    tokens = pa.concat_arrays(
        [word_lists.flatten().filter(is_nonempty), pa.repeat(END_WORD, len(texts))]
    )
    return np.append(row_indices, np.arange(len(texts))), tokens


def _compute_expected_counts(train_counts: DataFrame, model: PieceModel) -> np.ndarray:
    """Return the expected count of each piece over all training words."""
    num_pieces = len(model.log_probabilities)

    def accumulate_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_pieces)
        for batch in split_batches(batches, "word", _LATTICE_SLICE_BYTES):
            counts += model.expected_uses(batch["word"], batch["trained"].to_numpy())
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts != 0]], ["piece", "uses"]
        )

    partial_counts = train_counts.select("word", "trained").mapInArrow(
        accumulate_counts, "piece bigint, uses double"
    )
    piece_ids, counts = partial_counts.groupBy("piece").sum("uses").toArrow().columns
    return np.bincount(piece_ids.to_numpy(), counts.to_numpy(), num_pieces)


def _select_common_words(word_scores: DataFrame, max_words: int) -> pa.Table:
    """Collect up to `max_words` of the most frequent short words, in whole frequency buckets."""
    short_words = word_scores.filter(octet_length("word") <= MAX_COMMON_WORD_BYTES)
    bucket = floor(4 * log2("seen"))
    bucket_counts = sorted(short_words.groupBy(bucket).count().collect(), reverse=True)
    num_included = np.searchsorted(
        np.cumsum([size for _, size in bucket_counts]), max_words, "right"
    )
    max_excluded_bucket = (
        bucket_counts[num_included][0] if num_included < len(bucket_counts) else -1
    )
    return (
        short_words.filter(bucket > max_excluded_bucket)
        .drop("seen")
        .toArrow()
        .combine_chunks()
    )


def _sum_token_scores(
    docs: DataFrame, word_scores: DataFrame, max_common_words: int
) -> DataFrame:
    """Return doc_id, n_tokens and the `_SUM_COLUMNS` summed over each row's tokens."""
    common_words = _select_common_words(word_scores, max_common_words)

    def look_up_scores(texts: pa.Array) -> pa.Array:
        row_indices, tokens = _tokenize(texts)
        word_indices = (
            pc.index_in(tokens, common_words["word"].cast(pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        rare_indices = np.flatnonzero(word_indices < 0)
        rare_indices = rare_indices[
            np.argsort(row_indices[rare_indices], kind="stable")
        ]
        values = {
            name: np.append(common_words[name].to_numpy(), 0) for name in _SUM_COLUMNS
        }
        return to_struct_array(
            n_tokens=np.bincount(row_indices),
            **{
                n: np.bincount(row_indices, v[word_indices]).astype(v.dtype)
                for n, v in values.items()
            },
            rare=to_list_array(
                row_indices[rare_indices], tokens.take(rare_indices), len(texts)
            ),
        )

    sum_fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in _SUM_COLUMNS.items()
    )
    lookup_result = map_text(
        "text",
        look_up_scores,
        f"struct<n_tokens: bigint, {sum_fields}, rare: array<string>>",
        _WORD_SLICE_BYTES,
    )
    common_sums = docs.select("doc_id", lookup_result.alias("found")).select(
        "doc_id", "found.*"
    )
    common_sums = materialize(
        common_sums.withColumn("row", monotonically_increasing_id())
    )
    rare_sums = (
        common_sums.select("row", explode("rare").alias("word"))
        .join(word_scores, "word")
        .groupBy("row")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMNS))
    )
    totals = (
        (col(name) + coalesce(f"rare_{name}", lit(0))).alias(name)
        for name in _SUM_COLUMNS
    )
    return (
        common_sums.drop("rare")
        .join(rare_sums, "row", "left")
        .select("doc_id", "n_tokens", *totals)
    )
