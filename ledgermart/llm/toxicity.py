"""A toxicity classifier with a counterfactual penalty to reduce identity-term bias.

The model is a sparse logistic regression over the words and word stems of a text. Repeated terms
contribute more, which distinguishes abuse from a harmless word that happens to share its stem.
Weights are non-negative, so abuse cannot be hidden in a long harmless text.

In every labelled sentence with an identity term, the term is swapped for another in its category,
and the squared change in log odds is added to the loss. See Garg et al., "Counterfactual fairness
in text classification through robustness".
"""

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, log

from ledgermart.llm.arrays import (
    to_list_array,
    hash_integers,
    truncate_hashes,
    sigmoid,
    to_struct_array,
    count_segment_hashes,
)
from ledgermart.llm.batches import map_text, split_batches
from ledgermart.llm.examples import MAX_EXAMPLES, sample_labelled_texts
from ledgermart.llm.text import Characters
from ledgermart.sinks.scratch import materialize, scratch_scope

# Neutral identity terms by category. Terms in the same row are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "straight",
        "gay",
        "lesbian",
        "bisexual",
        "heterosexual",
        "homosexual",
        "transgender",
    ),
    ("man", "woman", "boy", "girl"),
    ("men", "women", "boys", "girls"),
    ("male", "female", "nonbinary"),
    ("black", "white", "asian", "african", "european", "arab", "hispanic", "latino"),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "nigerian",
        "german",
        "turkish",
        "russian",
    ),
    ("immigrants", "refugees", "citizens", "locals"),
    ("young", "elderly", "disabled", "deaf", "blind", "autistic"),
)

_STEM_LENGTHS = (3, 4, 5, 6)
_SENTENCE_END = r"[.!?\n]+"
_WORD = r"[\p{L}\p{M}\p{N}]+"

# A term's strength is its log-scaled count in a text, with the count capped at this value.
_SATURATION_COUNT = 3
_TERM_FEATURES_TYPE = "array<struct<term: int, strength: float>>"

# A candidate term must be at least this many times as common in toxic as in non-toxic examples.
_MIN_LIFT = 2.0
_L1_PENALTY = 0.2
_L2_PENALTY = 0.2
_MAX_SWEEPS = 60


@dataclass(frozen=True)
class ToxicityModel:
    """Hashes of the selected words and stems, with their log-odds weights."""

    terms: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null and empty texts score lowest."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            text_ids, term_ids, strengths = _match_terms(texts, self.terms)
            weighted_sums = np.bincount(
                text_ids, self.weights[term_ids] * strengths, len(texts)
            )
            return pa.array(sigmoid(self.intercept + weighted_sums))

        return map_text(text, predict_proba, "double")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = 2000,
    counterfactual_weight: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Train on up to `max_examples` (doc_id, text) rows joined to (doc_id, toxic) labels.

    Spark selects the `max_terms` most predictive terms and aggregates the counterfactual penalty;
    the driver collects each example's strengths for those terms rather than its text. Null labels
    are dropped and examples are deduplicated by id. With no toxic examples, no text scores as
    toxic. Other columns are ignored.
    """
    with scratch_scope(docs.sparkSession):
        examples = materialize(
            sample_labelled_texts(docs, labels, "toxic", max_examples)
        )
        terms = _select_predictive_terms(examples, max_terms)
        penalty = counterfactual_weight * _build_swap_penalty(
            examples, terms, identity_terms
        )
        features_col = map_text(
            "text",
            lambda texts: _build_term_features(texts, terms),
            _TERM_FEATURES_TYPE,
        )
        _, is_toxic, features = (
            examples.select("doc_id", "positive", features_col)
            .toArrow()
            .sort_by("doc_id")
            .columns
        )
    term_columns = _group_by_term(features.combine_chunks(), len(terms))
    weights, intercept = _fit_coordinate_descent(
        term_columns, is_toxic.to_numpy(), penalty
    )
    return ToxicityModel(terms[weights > 0], weights[weights > 0], intercept)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose `text` scores below `threshold`, preserving all columns and duplicates."""
    return docs.filter(model.score("text") < threshold)


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every lowercased word and each of its stems."""
    characters = Characters.lowered(texts)
    words = characters.words()
    text_ids = [words.owners]
    hashes = [hash_integers(characters.hashes(words.starts, words.ends))]
    for stem_length in _STEM_LENGTHS:
        word_indices = np.flatnonzero(words.ends - words.starts >= stem_length)
        starts = words.starts[word_indices]
        text_ids.append(text_ids[0][word_indices])
        hashes.append(characters.hashes(starts, starts + stem_length))
    return np.concatenate(text_ids), np.concatenate(hashes)


def _match_terms(
    texts: pa.Array, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text index, term index, strength) arrays of matches, sorted by text and term."""
    text_ids, hashes = _extract_terms(texts)
    term_ids = (
        pc.index_in(pa.array(truncate_hashes(hashes)), pa.array(terms))
        .fill_null(-1)
        .to_numpy()
    )
    packed_keys, counts = np.unique(
        text_ids[term_ids >= 0] << 32 | term_ids[term_ids >= 0], return_counts=True
    )
    return *np.divmod(packed_keys, 1 << 32), np.log2(
        1 + np.minimum(counts, _SATURATION_COUNT)
    )


def _build_term_features(texts: pa.Array, terms: np.ndarray) -> pa.Array:
    """Return each text's `_match_terms` results as an Arrow array of `_TERM_FEATURES_TYPE`."""
    text_ids, term_ids, strengths = _match_terms(texts, terms)
    entries = to_struct_array(
        term=term_ids.astype(np.int32), strength=strengths.astype(np.float32)
    )
    return to_list_array(text_ids, entries, len(texts))


def _group_by_term(
    features: pa.Array, num_terms: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Convert `_build_term_features` output to one sparse (rows, strengths) column per term."""
    term_ids, strengths = (field.to_numpy() for field in features.flatten().flatten())
    order = np.argsort(term_ids, kind="stable")
    ends = np.bincount(term_ids, minlength=num_terms).cumsum()
    rows = pc.list_parent_indices(features).to_numpy()
    return list(zip(np.split(rows[order], ends), np.split(strengths[order], ends)))[:-1]


def _select_predictive_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Return the hashes of up to `max_terms` terms that are most predictive of toxicity."""

    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            text_ids, terms, _ = count_segment_hashes(*_extract_terms(batch["text"]))
            is_toxic = batch["positive"].to_numpy(zero_copy_only=False)[text_ids]
            distinct, doc_counts = np.unique(terms, return_counts=True)
            toxic_counts = np.bincount(
                np.searchsorted(distinct, terms[is_toxic]), minlength=len(distinct)
            )
            yield pa.record_batch(
                [distinct, toxic_counts, doc_counts - toxic_counts],
                ["term", "toxic", "clean"],
            )

    num_toxic, num_clean = examples.agg(
        count_if("positive"), count_if(~col("positive"))
    ).first()
    # Smooth both rates by the weight of one example so that rare terms do not get an inflated lift.
    prior = 1 / (num_toxic + num_clean + 1)
    lift = (F.sum("toxic") / max(num_toxic, 1) + prior) / (
        F.sum("clean") / max(num_clean, 1) + prior
    )
    top_terms = (
        examples.mapInArrow(
            count_doc_frequencies, "term bigint, toxic bigint, clean bigint"
        )
        .groupBy("term")
        .agg(lift.alias("lift"), (F.sum("toxic") * log(lift) ** 2).alias("evidence"))
        .filter(col("lift") >= _MIN_LIFT)
        .orderBy(desc("evidence"), "term")
        .limit(max_terms)
    )
    return np.array([row.term for row in top_terms.collect()], np.int64)


def _build_swap_penalty(
    examples: DataFrame, terms: np.ndarray, identity_terms: Sequence[Sequence[str]]
) -> np.ndarray:
    """Build the matrix Q such that w'Qw sums the squared log-odds changes over all swaps."""
    categories = [
        sorted({term.lower() for term in category}) for category in identity_terms
    ]
    replacements = {
        term: [t for t in category if t != term]
        for category in categories
        if category[1:]
        for term in category
    }

    def sum_outer_products(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = Counter()
        counterfactuals = (
            _generate_counterfactuals(batch["text"], replacements)
            for batch in split_batches(batches, "text")
        )
        for batch in split_batches(counterfactuals, "sentence"):
            features = (
                _build_term_features(column, terms).to_pylist()
                for column in batch.columns
            )
            for original, swapped in zip(*features, strict=True):
                delta = Counter({entry["term"]: entry["strength"] for entry in swapped})
                delta.subtract({entry["term"]: entry["strength"] for entry in original})
                for i, j in product(filter(delta.get, delta), repeat=2):
                    sums[i, j] += delta[i] * delta[j]
        indices = np.array(list(sums), np.int64).reshape(-1, 2).T.copy()
        values = np.array(list(sums.values()), np.float64)
        yield pa.record_batch([*indices, values], ["one", "other", "value"])

    penalty_entries = (
        examples.select("text")
        .mapInArrow(sum_outer_products, "one bigint, other bigint, value double")
        .groupBy("one", "other")
        .sum("value")
    )
    penalty = np.zeros((len(terms), len(terms)), np.float32)
    for i, j, value in penalty_entries.collect():
        penalty[i, j] = value
    return penalty


def _generate_counterfactuals(
    texts: pa.Array, replacements: dict[str, list[str]]
) -> pa.RecordBatch:
    """Return a (sentence, twin) row per identity term in a sentence; `twin` swaps that term."""
    sentences = pc.split_pattern_regex(pc.utf8_lower(texts), _SENTENCE_END).flatten()
    has_identity_term = pc.match_substring_regex(
        sentences, "|".join(map(regex.escape, replacements))
    )
    originals, counterfactuals = [], []
    for sentence in sentences.filter(has_identity_term).to_pylist():
        words = regex.findall(_WORD, sentence)
        for term in sorted(replacements.keys() & words):
            replacement = replacements[term][
                zlib.crc32(sentence.encode()) % len(replacements[term])
            ]
            originals.append(" ".join(words))
            counterfactuals.append(
                " ".join(replacement if word == term else word for word in words)
            )
    columns = [pa.array(column, pa.string()) for column in (originals, counterfactuals)]
    return pa.record_batch(columns, ["sentence", "twin"])


def _fit_coordinate_descent(
    term_columns: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    penalty: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit the weights and intercept by coordinate descent on the output of `_group_by_term`."""
    weights = np.zeros(len(term_columns))
    weighted_sums = np.zeros(len(labels))
    intercept = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 2))
    for sweep in range(_MAX_SWEEPS):
        # Zero weights rarely become nonzero, so most sweeps only update the active set.
        for term_id in (
            np.flatnonzero(weights) if sweep % 10 else range(len(term_columns))
        ):
            rows, strengths = term_columns[term_id]
            predicted = sigmoid(intercept + weighted_sums[rows])
            gradient = (predicted - labels[rows]) @ strengths + penalty[
                term_id
            ] @ weights
            gradient += _L1_PENALTY + _L2_PENALTY * weights[term_id]
            curvature = (predicted * (1 - predicted)) @ strengths**2
            curvature += penalty[term_id, term_id] + _L2_PENALTY
            step = max(min(-gradient / curvature, 1), -1, -weights[term_id])
            weights[term_id] += step
            weighted_sums[rows] += step * strengths
        # Add three pseudo-examples with no terms, one of them toxic, to keep the intercept finite.
        predicted = sigmoid(intercept + np.append(weighted_sums, [0, 0, 0]))
        step = (labels.sum() + 1 - predicted.sum()) / (predicted @ (1 - predicted))
        intercept += np.clip(step, -1, 1)
    return weights, float(intercept)
