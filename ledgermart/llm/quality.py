"""A quality classifier: a generalised additive model with pairwise interactions.

Each text feature is discretised into bins. Cyclic gradient boosting of shallow trees builds one
lookup table per feature, then one for each feature pair that best explains the residuals. A text's
log odds are the sum of one entry from each table, so scores can be interpreted term by term.
See Lou, Caruana, Gehrke and Hooker, "Accurate intelligible models with pairwise interactions".
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from ledgermart.llm.arrays import ngram_hashes, sigmoid, count_segment_hashes
from ledgermart.llm.batches import map_text
from ledgermart.llm.examples import MAX_EXAMPLES, sample_labelled_texts
from ledgermart.llm.text import (
    CAPITAL,
    DIGIT,
    IDEOGRAPH,
    LETTER,
    PUNCTUATION,
    SPACE,
    SYMBOL,
    Characters,
)

FEATURES = (
    "words",
    "word_length",
    "short_word_share",
    "long_word_share",
    "letter_share",
    "capital_share",
    "digit_share",
    "space_share",
    "punctuation_share",
    "symbol_share",
    "words_per_line",
    "closed_line_share",
    "repeated_line_share",
    "repeated_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "top_trigram_share",
)

_BINS = 48
_TREE_DEPTH = 2
_LEARNING_RATE = 0.05
_LEAF_REGULARIZATION = 1.0

Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveModel:
    """Per-feature bin edges and a log-odds lookup table for each feature and selected pair."""

    edges: np.ndarray
    intercept: float
    tables: dict[Term, np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of the feature matrix."""
        bins = _bin_features(self.edges, features)
        logits = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            logits += table[tuple(bins[list(term)])]
        return sigmoid(logits)

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality. Null is treated as empty."""
        return map_text(
            text,
            lambda texts: pa.array(self.probabilities(extract_text_features(texts))),
            "double",
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    cycles: int = 40,
    pairs: int = 8,
) -> AdditiveModel:
    """Train on up to `max_examples` (doc_id, text) rows joined to (doc_id, quality) labels.

    Features are extracted on the executors, so texts are not collected to the driver. Null labels
    are dropped and examples are deduplicated by id. With no examples, every text scores 0.5.
    Other columns are ignored.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(extract_text_features(texts)), pa.list_(pa.float64()))

    examples = (
        sample_labelled_texts(docs, labels, "quality", max_examples)
        .select(
            "doc_id",
            "positive",
            map_text("text", extract_features, "array<double>").alias("features"),
        )
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(
        feature_matrix, examples["positive"].to_numpy(), cycles, pairs
    )


def keep_good(
    docs: DataFrame, model: AdditiveModel, threshold: float = 0.3
) -> DataFrame:
    """Keep rows whose `text` scores at least `threshold`, preserving all columns and duplicates."""
    return docs.filter(model.score("text") >= threshold)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Compute the `FEATURES` of each text. Ratios with a zero denominator are 0."""
    characters = Characters(texts)
    num_texts = len(texts)
    words = characters.words()
    lines = characters.lines()
    text_lengths = characters.ends - characters.starts
    text_ids = words.owners

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return safe_divide(np.bincount(text_ids, values, num_texts), words.counts)

    def duplicate_ratios(
        segment_ids: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's duplicate ratio, overall and for its most frequent value alone."""
        segment_ids, _, counts = count_segment_hashes(segment_ids, hashes)
        max_duplicates = np.zeros(num_texts, np.int64)
        total = np.bincount(segment_ids, counts, num_texts)
        np.maximum.at(max_duplicates, segment_ids, counts - 1)
        return safe_divide(
            np.bincount(segment_ids, counts - 1, num_texts), total
        ), safe_divide(max_duplicates, total)

    num_classes = IDEOGRAPH + 1
    flat_indices = (
        np.repeat(np.arange(num_texts) * num_classes, text_lengths + 1)
        + characters.kinds[1:]
    )
    class_counts = (
        np.bincount(flat_indices, minlength=num_texts * num_classes)
        .reshape(num_texts, num_classes)
        .T
    )
    class_counts[SPACE] -= 1
    letter_counts = class_counts[LETTER:].sum(axis=0)
    word_lengths = words.ends - words.starts
    word_hashes = characters.hashes(words.starts, words.ends)
    in_same_text = text_ids[:-2] == text_ids[2:]
    ends_with_punctuation = characters.kinds[lines.ends - 1] == PUNCTUATION
    return np.column_stack(
        [
            words.counts,
            mean_over_words(word_lengths),
            mean_over_words(word_lengths <= 3),
            mean_over_words(word_lengths >= 15),
            safe_divide(letter_counts, text_lengths),
            safe_divide(class_counts[CAPITAL], letter_counts),
            *safe_divide(
                class_counts[[DIGIT, SPACE, PUNCTUATION, SYMBOL]], text_lengths
            ),
            safe_divide(words.counts, lines.counts),
            safe_divide(
                np.bincount(lines.owners, ends_with_punctuation, num_texts),
                lines.counts,
            ),
            duplicate_ratios(lines.owners, characters.hashes(lines.starts, lines.ends))[
                0
            ],
            *duplicate_ratios(text_ids, word_hashes),
            *duplicate_ratios(
                text_ids[2:][in_same_text], ngram_hashes(word_hashes, 3)[in_same_text]
            ),
        ]
    )


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, cycles: int, pairs: int
) -> AdditiveModel:
    """Boost the main effects for `cycles` rounds, then the top `pairs` interactions by gain."""
    edges = np.array([_compute_bin_edges(column) for column in features.T])
    bins = _bin_features(edges, features)
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    logits = np.full(len(labels), intercept)

    def fit_tree(term: Term) -> tuple[np.ndarray, np.ndarray, float]:
        """Fit one tree and return each example's cell index, the value per cell and the gain."""
        shape = (_BINS,) * len(term)
        cell_indices = np.ravel_multi_index(bins[list(term)], shape)
        predicted = sigmoid(logits)
        gradient, curvature = (
            np.bincount(cell_indices, values, _BINS ** len(term)).reshape(shape)
            for values in (labels - predicted, predicted * (1 - predicted))
        )
        values = (_fit_interval_tree if len(term) == 1 else _fit_quadrant_tree)(
            gradient, curvature
        )
        return cell_indices, values, float((values * gradient).sum())

    def boost(terms: Sequence[Term]) -> dict[Term, np.ndarray]:
        tables = {term: np.zeros((_BINS,) * len(term)) for term in terms}
        for term in [*terms] * cycles:
            cell_indices, values, _ = fit_tree(term)
            tables[term] += _LEARNING_RATE * values
            logits[:] += _LEARNING_RATE * values.ravel()[cell_indices]
        return tables

    main_effects = boost([(feature,) for feature in range(len(edges))])
    ranked_pairs = sorted(
        combinations(range(len(edges)), 2), key=lambda pair: -fit_tree(pair)[2]
    )
    return AdditiveModel(edges, intercept, main_effects | boost(ranked_pairs[:pairs]))


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Place bin edges at quantiles and in the widest gaps, midway between observed values."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = np.append((distinct[1:] + distinct[:-1]) / 2, np.inf)
    widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[: _BINS // 8]
    ranks = np.linspace(0, len(values), _BINS + 1 - len(widest_gaps))[1:-1]
    return np.sort(
        midpoints[np.append(np.searchsorted(np.cumsum(counts), ranks), widest_gaps)]
    )


def _bin_features(edges: np.ndarray, features: np.ndarray) -> np.ndarray:
    return np.array(
        [np.searchsorted(*args) for args in zip(edges, features.T, strict=True)]
    )


def _fit_interval_tree(
    gradient: np.ndarray, curvature: np.ndarray, depth: int = _TREE_DEPTH
) -> np.ndarray:
    """Fit a single-feature tree with greedy splits and return the Newton step for each bin."""
    if depth == 0 or len(gradient) == 1:
        return np.full(
            len(gradient), gradient.sum() / (curvature.sum() + _LEAF_REGULARIZATION)
        )
    gains = (
        _split_sums(gradient) ** 2 / (_split_sums(curvature) + _LEAF_REGULARIZATION)
    ).sum(axis=0)
    split = gains.argmax() + 1
    child_slices = (slice(None, split), slice(split, None))
    return np.concatenate(
        [_fit_interval_tree(gradient[s], curvature[s], depth - 1) for s in child_slices]
    )


def _fit_quadrant_tree(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split on each of two features; return the Newton step per cell."""
    gradient_sums = _quadrant_sums(gradient)
    curvature_sums = _quadrant_sums(curvature) + _LEAF_REGULARIZATION
    gains = (gradient_sums**2 / curvature_sums).sum(axis=(0, 1))
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    sides = ((np.arange(_BINS) > split).astype(int) for split in (row, column))
    return (gradient_sums / curvature_sums)[..., row, column][np.ix_(*sides)]


def _split_sums(values: np.ndarray) -> np.ndarray:
    """Return the left and right sums for every split point along the last axis."""
    prefix_sums = values.cumsum(axis=-1)
    return np.stack([prefix_sums, prefix_sums[..., -1:] - prefix_sums])[..., :-1]


def _quadrant_sums(values: np.ndarray) -> np.ndarray:
    """Return quadrant sums indexed by (row side, column side, row split, column split)."""
    return _split_sums(_split_sums(values).swapaxes(-1, -2)).swapaxes(-1, -2)
