"""Test language identification with brute-force decoding, synthetic text and held-out documents."""

from itertools import pairwise, product
from random import Random
from string import ascii_lowercase

import numpy as np
import pytest

from ledgermart.llm import queries
from ledgermart.llm.languages import (
    viterbi_decode,
    fit_language_model,
    filter_by_language_score,
    filter_by_language_share,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    make_documents_df,
    is_held_out,
    generate_words,
    with_conflicting_columns,
)
from tests.support import make_df, to_records, get_sample_folder, to_sorted_tuples

ALPHABETS = {"soft": "aeilmnors", "hard": "aektpzugb", "east": "абвгдеклм"}


def generate_passage(rng: Random, lang: str, num_words: int) -> str:
    return " ".join(generate_words(rng, num_words, ALPHABETS[lang]))


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [
        (generate_passage(rng, lang, 200), lang) for lang in ["soft", *ALPHABETS] * 10
    ]
    rows += [(None, "soft"), ("unlabelled", None), ("123", "digits")]
    return fit_language_model(
        with_conflicting_columns(make_df(spark, "text string, lang string", rows))
    )


def identify_languages(spark, model, texts: list) -> list[dict]:
    predictions_df = make_documents_df(spark, texts).select(
        "doc_id", model.identify("text").alias("found")
    )
    return [
        row["found"]
        for row in sorted(to_records(predictions_df), key=lambda row: row["doc_id"])
    ]


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 6, 1, 6, 5, 0])
    scores = rng.normal(size=(3, lengths.sum()))
    expected = []
    for sequence_scores in np.split(scores, lengths.cumsum()[:-1], axis=1):
        path_scores = {
            path: sum(sequence_scores[label, i] for i, label in enumerate(path))
            - 0.7 * sum(a != b for a, b in pairwise(path))
            for path in product(range(3), repeat=sequence_scores.shape[1])
        }
        expected += max(path_scores, key=path_scores.get)
    assert viterbi_decode(scores, lengths, 0.7).tolist() == expected


def test_segments_mixed_text_into_language_spans(spark, model):
    rng = Random(2)
    parts = [
        (lang, generate_passage(rng, lang, num_words))
        for lang, num_words in zip(ALPHABETS, (20, 60, 1))
    ]
    mixed_text = " – ".join(text for _, text in parts)
    noisy_text = (
        f"{generate_passage(rng, 'soft', 9)} zug {generate_passage(rng, 'soft', 9)}"
    )
    mixed_result, noisy_result = identify_languages(
        spark, model, [mixed_text, noisy_text]
    )
    assert [
        (span["lang"], mixed_text[span["start"] : span["end"]])
        for span in mixed_result["spans"]
    ] == parts
    letter_counts = [len(text.replace(" ", "")) for _, text in parts]
    assert (mixed_result["lang"], mixed_result["score"]) == (
        "hard",
        pytest.approx(letter_counts[1] / sum(letter_counts)),
    )
    assert noisy_result["spans"] == [
        {"start": 0, "end": len(noisy_text), "lang": "soft"}
    ]


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "\u0301", "ελληνικά"]
    predictions = identify_languages(spark, model, texts)
    for text, row in zip(texts, predictions):
        if any(map(str.isalpha, text or "")):
            assert row["lang"] in ALPHABETS and 0 <= row["score"] <= 1
        else:
            assert row == {"lang": "und", "score": 0, "spans": []}
    assert (predictions[-1]["lang"], predictions[-1]["score"]) == ("soft", 0)


def test_score_filter_keeps_high_confidence_rows_in_target_languages(spark, model):
    rng = Random(3)
    mixed_text = " ".join(generate_passage(rng, lang, 30) for lang in ALPHABETS)
    docs_df = make_documents_df(
        spark,
        [
            generate_passage(rng, "soft", 9),
            generate_passage(rng, "east", 9),
            mixed_text,
            None,
        ],
    )
    assert to_sorted_tuples(filter_by_language_score(docs_df, model), "doc_id") == [
        (0,),
        (1,),
    ]
    filtered_df = filter_by_language_score(
        docs_df.union(docs_df), model, languages=["east"]
    )
    assert to_sorted_tuples(filtered_df, "doc_id", "score") == [(1, "extra")] * 2


def test_share_filter_keeps_multilingual_text_and_drops_noise(spark, model):
    rng = Random(4)
    mixed_text = " ".join(generate_passage(rng, lang, 30) for lang in ALPHABETS)
    noise = " ".join(generate_words(rng, 50, ascii_lowercase))
    docs_df = make_documents_df(
        spark, [mixed_text, noise, None, "", "12 34", "\u0301", "ελληνικά"]
    )
    assert (
        to_sorted_tuples(
            filter_by_language_share(docs_df.union(docs_df), model), "doc_id", "score"
        )
        == [(0, "extra")] * 2
    )
    assert to_sorted_tuples(
        filter_by_language_share(docs_df, model, languages=["soft", "east"]), "doc_id"
    ) == [(0,)]
    assert filter_by_language_share(docs_df, model, languages=["east"]).isEmpty()
    assert identify_languages(spark, model, [noise])[0]["score"] < 0.01
    shares = to_sorted_tuples(
        make_documents_df(spark, EDGE_CASE_TEXTS).select(
            model.share_in("text", ALPHABETS)
        )
    )
    assert all(0 <= share <= 1 for (share,) in shares)


def test_language_accuracy_on_held_out_documents(spark):
    folder = get_sample_folder("sf0.01")
    labels = read_column_by_id(folder, "documents", "lang")
    rows = to_records(queries.document_languages(spark, folder))
    assert {row["doc_id"]: row["held_out"] for row in rows} == {
        doc_id: is_held_out(doc_id) for doc_id in labels
    }
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert np.mean(is_correct) > 0.98
