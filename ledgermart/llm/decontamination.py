"""Benchmark decontamination: detect exact and near-duplicate benchmark items in documents.

The benchmark is indexed (see `edit_index`) and the index is shipped to the executors, so documents
are never shuffled. A benchmark too large for one index is sharded, with one pass per shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, length, lit, pmod, size, xxhash64

from ledgermart.llm.arrays import to_list_array, to_struct_array
from ledgermart.llm.batches import MEGABYTE, map_text, sanitize_text
from ledgermart.llm.edit_index import EditIndex, WordSequences
from ledgermart.llm.text import Characters, Spans
from ledgermart.relational.frames import union_all
from ledgermart.sinks.scratch import materialize

_LEAKS_TYPE = (
    "array<struct<item_id: bigint, item_words: int, edits: int, start: int, end: int>>"
)


@dataclass(frozen=True)
class MatchConfig:
    """Match threshold, target recall and shard size for benchmark matching.

    A document span matches an item if their word-level edit distance is at most `edit_rate` times
    the item's word count. Exact matches are always found. For fuzzy matches, the number of hash
    tables is calibrated to reach `recall` at the maximum allowed edit distance.
    `shard_characters` is the approximate number of benchmark characters per index.
    """

    edit_rate: float = 0.2
    recall: float = 0.95
    shard_characters: int = 2_000_000

    def __post_init__(self):
        if not (0 <= self.edit_rate < 0.5 and 0 < self.recall < 1):
            raise ValueError(
                "the edit rate must be in [0, 0.5) and the recall in (0, 1)"
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return (doc_id, item_id, item_words, edits, start, end) for each item found in a document.

    `docs` has (doc_id, text) and `benchmark` has (item_id, text). Matching ignores case, whitespace
    and punctuation. The closest match is reported as character offsets [start, end), with ties
    broken by earliest position.

    Null texts and texts without words never match; there is no other minimum item length. Duplicate
    documents produce duplicate rows, benchmark items are deduplicated, and null ids are preserved.
    Other columns are ignored. The result is empty if either input is empty.
    """
    return union_all(
        docs.select("doc_id", inline(leaks))
        for leaks in _build_shard_leak_columns(benchmark, config)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows with no `find_leaks` match, preserving all columns and duplicate rows."""
    for shard, leaks in enumerate(_build_shard_leak_columns(benchmark, config)):
        # Materialize between shards so that a task holds only one index in memory.
        docs = (materialize(docs) if shard else docs).filter(size(leaks) == 0)
    return docs


def _build_shard_leak_columns(
    benchmark: DataFrame, config: MatchConfig
) -> Iterator[Column]:
    items_df = benchmark.select(
        col("item_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    (total_chars,) = items_df.agg(F.sum(length("text") + 1)).first()
    num_shards = math.ceil((total_chars or 1) / config.shard_characters)
    for shard in range(num_shards):
        shard_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        ).distinct()
        sorted_items = shard_df.toArrow().sort_by(
            [("item_id", "ascending"), ("text", "ascending")]
        )
        yield _build_leak_column(
            *(column.combine_chunks() for column in sorted_items.columns), config
        )


def _build_leak_column(
    item_ids: pa.Array, item_texts: pa.Array, config: MatchConfig
) -> Column:
    _, item_sequences = _hash_words(Characters.lowered(item_texts))
    index = EditIndex(item_sequences, config.edit_rate, config.recall)

    def search_batch(texts: pa.Array) -> pa.Array:
        characters = Characters.lowered(texts)
        words, sequences = _hash_words(characters)
        text_indices, item_indices, edits, start_words, end_words = index.search(
            sequences
        ).T
        leaks = to_struct_array(
            item_id=item_ids.take(item_indices),
            item_words=index.lengths[item_indices].astype(np.int32),
            edits=edits.astype(np.int32),
            start=(words.starts[start_words] - characters.starts[text_indices]).astype(
                np.int32
            ),
            end=(words.ends[end_words - 1] - characters.starts[text_indices]).astype(
                np.int32
            ),
        )
        return to_list_array(text_indices, leaks, len(texts))

    return map_text("text", search_batch, _LEAKS_TYPE, MEGABYTE // 2)


def _hash_words(characters: Characters) -> tuple[Spans, WordSequences]:
    words = characters.words()
    return words, WordSequences(
        characters.hashes(words.starts, words.ends), words.offsets
    )
