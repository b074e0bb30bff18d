"""Tests for benchmark leak detection against a brute-force edit distance over whole documents."""

from random import Random

import numpy as np
import pytest

from ledgermart.llm import queries
from ledgermart.llm.arrays import hash_integers, lengths_to_offsets
from ledgermart.llm.decontamination import MatchConfig, drop_contaminated, find_leaks
from ledgermart.llm.edit_index import EditIndex, WordSequences
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import make_df, read_input_rows, get_sample_folder, to_sorted_tuples


def min_edit_distance(item: list, text: list) -> int:
    row = [0] * (len(text) + 1)
    for item_word in item:
        prev_row, row = row, [row[0] + 1]
        for i, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (item_word != text_word),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row)


def make_strings(sequences: list[list[int]]) -> WordSequences:
    return WordSequences(
        hash_integers(np.concatenate(sequences)) | 1,
        lengths_to_offsets(np.array(list(map(len, sequences)))),
    )


@pytest.mark.parametrize(
    "rate, least_recall", [(0, 1), (0.1, 0.99), (0.2, 0.95), (0.3, 0.9)]
)
def test_search_meets_recall_target_with_exact_edit_distances(rate, least_recall):
    rng = Random(1)

    def sample_words(count: int) -> list[int]:
        return [int(rng.paretovariate(0.25)) % 10**6 for _ in range(count)]

    items = [sample_words(length) for length in [*range(8, 70)] * 3 + [130, 300]]
    texts = []
    for item in items:
        edited = list(item)
        for pos in sorted(
            rng.sample(range(len(item)), int(rate * len(item))), reverse=True
        ):
            edited[pos : pos + 1] = rng.choice(
                [[], sample_words(1), [*sample_words(1), edited[pos]]]
            )
        texts.append(
            sample_words(rng.choice([0, 40]))
            + edited
            + sample_words(rng.choice([0, 40]))
        )
    matches = (
        EditIndex(make_strings(items), 0.2, 0.95)
        .search(make_strings(texts))[:, :3]
        .tolist()
    )
    for text, item, edits in matches:
        assert (
            edits
            == min_edit_distance(items[item], texts[text])
            <= len(items[item]) // 5
        )
    expected_ids = [
        n
        for n, item in enumerate(items)
        if min_edit_distance(item, texts[n]) <= len(item) // 5
    ]
    assert sum(text == item for text, item, _ in matches) >= least_recall * len(
        expected_ids
    )


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(shard_characters=200)])
def test_finds_leaks_among_edge_case_rows(spark, matching):
    rng = Random(2)
    item = generate_words(rng, 20)
    filler = " ".join(generate_words(rng, 40_000))
    uppercased = ",\n".join(item).upper()
    edited = " ".join([*item[:5], "other", *item[7:]])
    contaminated = [
        f"{filler} 🙂 {uppercased}.",
        f"so {edited} and {edited}",
        "Nameless one!",
    ]
    docs = make_documents_df(
        spark,
        [*contaminated, " ".join(item[:15]), " ".join(item[15:]), *EDGE_CASE_TEXTS],
    )
    docs = docs.union(docs.filter("doc_id = 1"))
    items = [(7, " ".join(item))] * 2 + [(8, None), (9, "..."), (None, "nameless one")]
    benchmark = with_conflicting_columns(
        make_df(spark, "item_id bigint, text string", items)
    )

    leaks = to_sorted_tuples(find_leaks(docs, benchmark, matching))
    assert [
        (*leak, contaminated[leak[0]][start:end]) for *leak, start, end in leaks
    ] == [
        (0, 7, 20, 0, uppercased),
        *[(1, 7, 20, 2, edited)] * 2,
        (2, None, 2, 0, "Nameless one"),
    ]
    assert to_sorted_tuples(
        drop_contaminated(docs, benchmark, matching)
    ) == to_sorted_tuples(docs.filter("doc_id > 2"))
    assert find_leaks(docs, benchmark.limit(0), matching).isEmpty()


def test_sample_data_leaks_equal_verbatim_matches(spark):
    folder = get_sample_folder("sf0.01")
    docs = read_input_rows(folder, "documents")
    items = read_input_rows(folder, "benchmark")
    verbatim = [
        (d["doc_id"], i["item_id"])
        for d in docs
        for i in items
        if i["text"] in d["text"]
    ]
    assert verbatim
    assert to_sorted_tuples(
        queries.benchmark_leaks(spark, folder), "doc_id", "item_id"
    ) == sorted(verbatim)
