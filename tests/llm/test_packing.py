"""Test packing plans against known optima and check that packed sequences round-trip exactly."""

import math
import zlib
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest

from ledgermart.llm import queries
from ledgermart.llm.encoding import ID_TYPE, get_tokenizer_path
from ledgermart.llm.packing import assemble_sequences, encode_pieces, pack_pieces
from ledgermart.llm.packing_plan import solve_knapsack, plan_sequences
from tests.brute_force import group_rows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    make_documents_df,
    generate_words,
    reference_token_ids,
)
from tests.support import to_records, get_sample_folder


def count_planned_sequences(histogram: dict[int, int], capacity: int) -> int:
    plan = plan_sequences(histogram, capacity)
    packed_counts = Counter()
    for pattern, count in plan.items():
        assert sum(pattern) <= capacity
        for length in pattern:
            packed_counts[length] += count
    assert packed_counts == histogram
    return sum(plan.values())


def test_knapsack_pricing_matches_brute_force():
    rng = np.random.default_rng(1)
    candidates = np.array(list(product(range(11), repeat=4)))
    for _ in range(30):
        sizes = rng.integers(3, 30, 4)
        prices = rng.random(4) * rng.integers(0, 3, 4)
        item_counts = solve_knapsack(sizes, prices, 31)
        assert item_counts @ sizes <= 31
        assert item_counts @ prices == pytest.approx(
            (candidates[candidates @ sizes <= 31] @ prices).max()
        )


def test_plan_is_optimal_on_best_fit_decreasing_worst_case():
    scale = 10**9
    histogram = {2058: 6 * scale, 1044: 6 * scale, 1034: 6 * scale, 1004: 12 * scale}
    assert count_planned_sequences(histogram, 4096) == 9 * scale


@pytest.mark.parametrize("count", [1, 300, 200_000])
def test_typical_lengths_pack_close_to_the_lower_bound(count):
    lengths = (
        np.random.default_rng(2).lognormal(6.4, 1, count).astype(int).clip(1, 4096)
    )
    lower_bound = math.ceil(lengths.sum() / 4096)
    assert (
        count_planned_sequences(Counter(lengths.tolist()), 4096)
        <= 1.001 * lower_bound + 1
    )


def test_small_histograms_are_covered_exactly():
    rng = Random(3)
    for _ in range(60):
        lengths = rng.sample(range(1, 21), rng.randrange(8))
        count_planned_sequences(
            {length: rng.choice([1, 7, 500]) for length in lengths}, 20
        )
    assert count_planned_sequences({1: 10_000}, 4096) == 3
    with pytest.raises(ValueError, match="between 1 and 20"):
        plan_sequences({21: 1}, 20)


def test_documents_round_trip_through_packed_sequences(spread_out):
    rng = Random(4)
    texts = [" ".join(generate_words(rng, rng.randrange(60))) for _ in range(80)]
    texts += EDGE_CASE_TEXTS + ["hot"] * 90
    docs_df = make_documents_df(spread_out, texts)
    tokenizer_path = get_tokenizer_path(queries.PACKING_TOKENIZER)
    pieces_df = encode_pieces(
        docs_df.union(docs_df.filter("doc_id = 0")), tokenizer_path, capacity=64
    )
    packed_df = pack_pieces(pieces_df, capacity=64, block_pieces=8)
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in to_records(assemble_sequences(packed_df))
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == 64 * ID_TYPE.itemsize

    def unpack_piece(row: dict) -> tuple:
        ids = np.frombuffer(sequences[row["sequence_id"]], ID_TYPE)[row["offset"] :]
        return row["doc_id"], row["piece"], row["start"], ids[: row["length"]].tolist()

    encoded = reference_token_ids(queries.PACKING_TOKENIZER, texts)
    tokenized_docs = [(doc_id, [*ids, 1]) for doc_id, ids in enumerate(encoded)]
    assert sorted(map(unpack_piece, to_records(packed_df))) == sorted(
        (doc_id, start // 64, start, ids[start : start + 64])
        for doc_id, ids in [*tokenized_docs, tokenized_docs[0]]
        for start in range(0, len(ids), 64)
    )


def test_sample_packs_into_fewest_sequences_without_gaps(spark):
    folder = get_sample_folder("sf0.001")
    texts = read_column_by_id(folder, "documents", "text")
    tokenized_docs = dict(
        zip(texts, reference_token_ids(queries.PACKING_TOKENIZER, texts.values()))
    )
    rows = to_records(queries.packed_pieces(spark, folder))
    for row in rows:
        ids = np.array([*tokenized_docs[row["doc_id"]], 1], ID_TYPE)[row["start"] :][
            :4096
        ]
        assert (row["length"], row["ids_crc32"]) == (
            len(ids),
            zlib.crc32(ids.tobytes()),
        )
    sequences = group_rows(rows, "sequence_id").values()
    assert len(sequences) == math.ceil(
        sum(len(ids) + 1 for ids in tokenized_docs.values()) / 4096
    )
    for sequence in sequences:
        offsets, lengths = zip(
            *sorted((row["offset"], row["length"]) for row in sequence)
        )
        assert list(offsets) == [0, *np.cumsum(lengths)[:-1]] and sum(lengths) <= 4096
