"""Test lattice likelihoods against brute-force segmentation and word-count scores against SQL."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from ledgermart.llm import queries
from ledgermart.llm.definitions import WORD_COUNT_SCORES
from ledgermart.llm.lattice import END_WORD, PieceModel
from ledgermart.llm.likelihood import score_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    make_documents_df,
    is_held_out,
    write_tables,
)
from tests.support import (
    assert_matches_reference,
    make_df,
    to_records,
    get_sample_folder,
    to_sorted_tuples,
)

WEIGHTS = {" ": 4, "a": 6, "b": 3, " a": 5, "ab": 2, "bab": 1, " aba": 2, "éa": 2}
MODEL = PieceModel.of({piece: math.log(weight) for piece, weight in WEIGHTS.items()})
PIECES = {"": 1, f" {END_WORD}": 1, **WEIGHTS}


def enumerate_segmentations(text: str) -> Iterator[list[str]]:
    """Yield every segmentation, using "" for each byte of an out-of-vocabulary character."""
    if not text:
        yield []
    for end in range(1, len(text) + 1):
        if text[:end] in PIECES or end == 1:
            head = (
                [text[:end]] if text[:end] in PIECES else [""] * len(text[0].encode())
            )
            yield from (head + rest for rest in enumerate_segmentations(text[end:]))


def chance(pieces: list[str]) -> float:
    total = sum(PIECES.values())
    return math.prod(PIECES[piece] / total / (1 if piece else 256) for piece in pieces)


def marginal_probability(word: str) -> float:
    return sum(map(chance, enumerate_segmentations(f" {word}")))


def test_forward_backward_sums_over_all_segmentations():
    rng = Random(1)
    words = [
        "".join(rng.choices("aabbé🙂", k=rng.randint(1, 9))) for _ in range(80)
    ] + [END_WORD]
    expected = [math.log10(marginal_probability(word)) for word in words]
    assert MODEL.log10_probabilities(pa.array(words)) == pytest.approx(expected)

    expected_counts = Counter()
    for frequency, word in enumerate(words):
        for pieces in enumerate_segmentations(f" {word}"):
            for piece in pieces:
                expected_counts[piece] += (
                    frequency * chance(pieces) / marginal_probability(word)
                )
    actual_counts = MODEL.expected_uses(pa.array(words), np.arange(len(words)))
    assert actual_counts == pytest.approx([expected_counts[piece] for piece in PIECES])
    log_prob_gains = (
        MODEL.adapted(actual_counts, 1).log10_probabilities(pa.array(words)) - expected
    )
    assert log_prob_gains @ np.arange(len(words)) > 0


@pytest.mark.parametrize("max_common_words, passes", [(0, 0), (2, 1)])
def test_row_score_is_sum_of_word_log_probabilities(
    spread_out, max_common_words, passes
):
    rows = [
        (1, "ABA\tbab  a"),
        (1, "ABA\tbab  a"),
        (2, None),
        (3, " É\u00a0a b"),
        (None, "a a"),
    ]
    docs_df = make_df(spread_out, "doc_id bigint, text string", rows)
    null_predicate = lit(None).cast("boolean")
    scores_df = score_documents(
        docs_df, null_predicate, MODEL, passes, max_common_words
    )
    expected = []
    for doc_id, text in rows[-1:] + rows[:-1]:
        tokens = [*re.findall("[^ \t]+", (text or "").replace("ABA", "aba")), END_WORD]
        score = sum(math.log10(marginal_probability(token)) for token in tokens)
        expected.append((doc_id, len(tokens), 0, 0, 0, pytest.approx(score)))
    assert to_sorted_tuples(scores_df) == expected


def test_counts_match_sql_and_reversed_text_scores_lower(spark, tmp_path):
    texts = [
        *read_column_by_id(get_sample_folder("sf0.001"), "documents", "text").values(),
        *EDGE_CASE_TEXTS,
    ]
    original_id, reversed_id = [doc_id for doc_id in range(200) if is_held_out(doc_id)][
        :2
    ]
    texts[reversed_id] = texts[original_id][::-1]
    docs_df = make_documents_df(spark, texts)
    actual = queries.document_likelihoods(
        spark, write_tables(tmp_path, documents=docs_df)
    ).toArrow()

    connection = duckdb.connect()
    held_out_flags = list(map(is_held_out, range(len(texts)), [10] * len(texts)))
    connection.register(
        "documents",
        pa.table(
            {"doc_id": range(len(texts)), "text": texts, "held_out": held_out_flags}
        ),
    )
    expected = connection.sql(WORD_COUNT_SCORES).to_arrow_table()
    assert_matches_reference(actual.drop("score"), expected)
    scores = {row["doc_id"]: row["score"] for row in to_records(actual)}
    assert all(-math.inf < score < 0 for score in scores.values())
    assert scores[reversed_id] < 1.3 * scores[original_id]
