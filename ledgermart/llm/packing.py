"""Pack documents into fixed-size training sequences, splitting only those that exceed the capacity.

`encode_pieces` tokenizes documents into pieces of token ids, `pack_pieces` assigns each piece a
sequence and offset, and `assemble_sequences` concatenates the ids of each sequence. Only the length
histogram is collected to the driver to plan the packing (see `packing_plan`); pieces are assigned
to slots by their rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    least,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from ledgermart.llm.arrays import lengths_to_segment_ids, concat_ranges
from ledgermart.llm.batches import sanitize_text, split_batches
from ledgermart.llm.encoding import (
    ENCODING_SLICE_BYTES,
    ID_TYPE,
    ids_to_binary,
    make_shared_encoder,
)
from ledgermart.llm.packing_plan import Pattern, plan_sequences
from ledgermart.sinks.scratch import materialize

SEQUENCE_TOKENS = 4096
END_ID = 1

# Pieces of each length are ranked in blocks of about BLOCK_PIECES rows. Blocks grow larger once
# their number reaches MAX_BLOCKS.
BLOCK_PIECES = 256
MAX_BLOCKS = 100_000

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def encode_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each document, append `end_id` and split it into pieces of up to `capacity` tokens.

    Returns doc_id, piece, start, length and ids.

    `ids` holds little-endian unsigned 32-bit integers. Null or empty text encodes to just `end_id`.
    Duplicate rows produce duplicate pieces, and a null doc_id stays null. Other columns are ignored.
    """
    encode = make_shared_encoder(docs.sparkSession, tokenizer_path)
    end_id_bytes = np.array([end_id], ID_TYPE).tobytes()

    def encode_and_split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", ENCODING_SLICE_BYTES):
            ids = pc.binary_join_element_wise(encode(batch["text"]), end_id_bytes, b"")
            token_counts = (
                pc.binary_length(ids).to_numpy().astype(np.int64) // ID_TYPE.itemsize
            )
            piece_counts = -(-token_counts // capacity)
            row_indices = lengths_to_segment_ids(piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            lengths = np.minimum(
                token_counts[row_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": ids_to_binary(ids.buffers()[2], lengths),
                }
            )

    texts = docs.select(
        col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(encode_and_split, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, block_pieces: int = BLOCK_PIECES
) -> DataFrame:
    """Add sequence_id and offset to rows with doc_id, piece and a length from 1 to `capacity`.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Pieces of equal length are
    assigned by a hash of (doc_id, piece), so the result does not depend on the partitioning;
    duplicate rows each get their own slot. Other columns are preserved, and empty input produces
    empty output.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    histogram = dict(
        pieces.groupBy(coalesce("length", lit(0))).count().take(capacity + 1)
    )
    length_counts = _create_broadcast_table(
        pieces.sparkSession, list(histogram.items()), ("length", "pieces")
    )
    slots = _create_broadcast_table(
        pieces.sparkSession,
        _build_slots(plan_sequences(histogram, capacity)),
        _SLOT_COLUMNS,
    )

    piece_hash = xxhash64("row.doc_id", "row.piece")
    length = col("length")
    num_blocks = least(ceil(col("pieces") / block_pieces), lit(MAX_BLOCKS))
    bucketed = (
        pieces.select(struct("*").alias("row"), length)
        .join(length_counts, "length")
        .withColumn("block", pmod(piece_hash, num_blocks))
    )
    running_count = F.sum(F.count("*")).over(
        Window.partitionBy("length").orderBy("block")
    )
    block_offsets = bucketed.groupBy("length", "block").agg(
        (running_count - F.count("*")).alias("earlier")
    )
    block_window = Window.partitionBy("length", "block").orderBy(
        piece_hash, "row.doc_id", "row.piece"
    )
    rank = col("earlier") + row_number().over(block_window) - 1
    ranked = bucketed.join(block_offsets, ["length", "block"]).select(
        "row", length, rank.alias("rank")
    )

    slot_index = col("rank") - col("first_rank")
    sequence_id = col("first_sequence") + call_function(
        "div", slot_index, col("copies")
    )
    offset = col("first_offset") + slot_index % col("copies") * length
    return (
        ranked.join(slots, "length")
        .filter((slot_index >= 0) & (col("rank") < col("end_rank")))
        .select("row.*", sequence_id.alias("sequence_id"), offset.alias("offset"))
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's pieces and return (sequence_id, ids, doc_ids, offsets).

    `offsets` gives each document's start position. An aggregation group holds at most one
    sequence's worth of tokens.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _build_slots(plan: Mapping[Pattern, int]) -> list[tuple[int, ...]]:
    """Return the rank range assigned to each (pattern, length), at `copies` pieces per sequence."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for pattern, count in plan.items():
        offset = 0
        for length, run in groupby(pattern):
            copies = len(list(run))
            first_rank = next_rank[length]
            next_rank[length] += count * copies
            rows.append(
                (length, first_rank, next_rank[length], copies, sequence_id, offset)
            )
            offset += copies * length
        sequence_id += count
    return rows


def _create_broadcast_table(
    spark: SparkSession, rows: Sequence[tuple[int, ...]], column_names: Sequence[str]
) -> DataFrame:
    """Create a DataFrame of integers with a broadcast hint.

    The row count is bounded in terms of the sequence capacity, regardless of corpus size.
    """
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T.copy()
    return broadcast(spark.createDataFrame(pa.table(list(columns), list(column_names))))
