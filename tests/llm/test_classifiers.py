"""Tests for the quality and toxicity classifiers on held-out and synthetic examples."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from ledgermart.llm import queries
from ledgermart.llm.examples import sample_labelled_texts
from ledgermart.llm.quality import (
    FEATURES,
    fit_additive_model,
    fit_quality,
    keep_good,
    extract_text_features,
)
from ledgermart.llm.toxicity import drop_toxic, fit_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    make_documents_df,
    is_held_out,
    generate_words,
    write_tables,
)
from tests.support import make_df, get_sample_folder, to_sorted_tuples
from tests.tolerances import area_under_roc


def score_texts(spark, model, texts: list) -> list[float]:
    return [
        row[1]
        for row in to_sorted_tuples(
            make_documents_df(spark, texts).select("doc_id", model.score("text"))
        )
    ]


@pytest.mark.parametrize(
    "query, label, threshold, least_area",
    [
        (queries.quality_scores, "quality", 0.3, 0.97),
        (queries.toxicity_scores, "toxic", 0.5, 0.85),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, tmp_path, query, label, threshold, least_area
):
    folder = get_sample_folder("sf0.01")
    true_labels = read_column_by_id(folder, "labels", label)
    rows = to_sorted_tuples(query(spark, folder))
    assert [row[0] for row in rows] == sorted(
        read_column_by_id(folder, "documents", "text")
    )
    for doc_id, held_out, score, prediction in rows:
        assert (held_out, prediction) == (is_held_out(doc_id), score >= threshold)
    eval_rows = [
        (score, prediction, true_labels[n])
        for n, held_out, score, prediction in rows
        if held_out and n in true_labels
    ]
    scores, predicted, expected = zip(*eval_rows)
    assert area_under_roc(scores, list(map(bool, expected))) >= least_area
    assert np.mean(np.equal(predicted, expected)) >= 0.94

    docs, labels = (
        queries.read_table(spark, folder, name) for name in ("documents", "labels")
    )
    flipped = when(queries.held_out(), 1 - col(label)).otherwise(col(label))
    docs = docs.select("doc_id", "text")
    labels = labels.withColumn(label, flipped)
    assert (
        to_sorted_tuples(
            query(spark, write_tables(tmp_path, documents=docs, labels=labels))
        )
        == rows
    )


@pytest.mark.parametrize(
    "fit, label", [(fit_quality, "quality"), (fit_toxicity, "toxic")]
)
def test_fits_and_scores_edge_case_texts(spark, fit, label):
    label_rows = [(n, n % 2) for n in range(len(EDGE_CASE_TEXTS))] + [
        (None, 1),
        (2, None),
        (3, 1),
    ]
    docs = make_documents_df(spark, EDGE_CASE_TEXTS)
    labels = make_df(spark, f"doc_id bigint, {label} int", label_rows)
    scores = score_texts(spark, fit(docs.union(docs), labels), EDGE_CASE_TEXTS)
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1]
    filter_docs = keep_good if fit is fit_quality else drop_toxic
    assert to_sorted_tuples(
        filter_docs(docs, fit(docs, labels.limit(0)))
    ) == to_sorted_tuples(docs)


def test_training_sample_is_bounded_and_deduplicated_by_id(spark):
    docs = make_documents_df(spark, [None, *"bcdefgh"])
    label_rows = [(0, 0), (0, 1), (1, None), *((n, 0) for n in range(2, 8))]
    labels = make_df(spark, "doc_id bigint, toxic int", label_rows)
    assert to_sorted_tuples(
        sample_labelled_texts(docs.union(docs), labels, "toxic", 99)
    )[:2] == [
        (0, True, ""),
        (2, False, "c"),
    ]
    assert sample_labelled_texts(docs, labels, "toxic", 3).count() == 3


def test_text_features_match_hand_computed_values():
    rows = extract_text_features(pa.array(["before", "Go go 12.\nGo go 12.\n$", ""]))
    features = dict(zip(FEATURES, rows[1]))
    assert {name: value for name, value in features.items() if value} == pytest.approx(
        {
            "words": 6,
            "word_length": 2,
            "short_word_share": 1,
            "letter_share": 8 / 21,
            "capital_share": 2 / 8,
            "digit_share": 4 / 21,
            "space_share": 6 / 21,
            "punctuation_share": 2 / 21,
            "symbol_share": 1 / 21,
            "words_per_line": 2,
            "closed_line_share": 2 / 3,
            "repeated_line_share": 1 / 3,
            "repeated_word_share": 3 / 6,
            "top_word_share": 1 / 6,
            "repeated_trigram_share": 1 / 4,
            "top_trigram_share": 1 / 4,
        }
    )
    assert not rows[2].any()


def test_pairwise_term_learns_feature_interaction():
    features = np.random.default_rng(1).random((4000, 4))
    labels = (features[:, 1] > 0.5) != (features[:, 3] > 0.5)
    baseline, pairwise = (
        fit_additive_model(features[:3000], labels[:3000], 40, num_pairs)
        for num_pairs in (0, 1)
    )
    correct = [
        (model.probabilities(features) > 0.5) == labels
        for model in (baseline, pairwise)
    ]
    assert correct[0][3000:].mean() < 0.6 and correct[1][3000:].mean() > 0.95
    assert (1, 3) in pairwise.tables


def test_counterfactual_augmentation_reduces_identity_bias_and_still_flags_abuse(spark):
    # Deliberately biased synthetic data: two identity terms appear only in abusive sentences.
    rng = Random(1)
    filler_words = generate_words(rng, 40)

    def make_sentence(*words: str) -> str:
        return (
            " ".join(
                [*rng.sample(filler_words, 4), *words, *rng.sample(filler_words, 3)]
            )
            + "."
        )

    abusive = [
        make_sentence(rng.choice(["muslim", "gay"]), f"{n % 8}insult")
        for n in range(160)
    ]
    harmless = [
        make_sentence(rng.choice(["christian", "straight", "quiet"]))
        for _ in range(400)
    ]
    label_rows = [
        (n, int(n < len(abusive))) for n in range(len(abusive) + len(harmless))
    ]
    docs = make_documents_df(spark, abusive + harmless)
    labels = make_df(spark, "doc_id int, toxic int", label_rows)
    neutral = [make_sentence("Muslim"), make_sentence("gay")]
    embedded_abuse = " ".join(harmless * 20) + make_sentence(
        "christian", "1insult", "2insult"
    )

    biased_scores = score_texts(
        spark, fit_toxicity(docs, labels, counterfactual_weight=0), neutral
    )
    *neutral_scores, abuse_score = score_texts(
        spark, fit_toxicity(docs, labels), [*neutral, embedded_abuse]
    )
    assert min(biased_scores) > 0.5
    assert max(neutral_scores) < 0.1
    assert abuse_score > 0.9


def test_distinguishes_repeated_stem_from_single_occurrence(spark):
    # Synthetic data: a text is toxic if it has more than one word starting with "zyxw".
    rng = Random(1)

    def make_text(stem_count: int) -> str:
        return " ".join(
            [
                *generate_words(rng, 30),
                *(f"zyxw{suffix}" for suffix in generate_words(rng, stem_count)),
            ]
        )

    train_counts = [3] * 40 + [1] * 60 + [0] * 200
    label_rows = [(n, int(count > 1)) for n, count in enumerate(train_counts)]
    labels = make_df(spark, "doc_id int, toxic int", label_rows)
    model = fit_toxicity(make_documents_df(spark, map(make_text, train_counts)), labels)
    test_counts = [0, 1, 3, 50] * 10
    scores = score_texts(spark, model, list(map(make_text, test_counts)))
    assert [score >= 0.5 for score in scores] == [count > 1 for count in test_counts]
