"""Span-level language identification for mixed-language text.

A word's script determines its candidate languages. Candidates are scored by naive Bayes over
character trigrams and the whole word, and Viterbi decoding with a language switch penalty assigns
a language to each word. Spans that fit their language no better than chance, such as base64 data,
do not count toward any language.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc, lit

from ledgermart.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    sigmoid,
    to_struct_array,
)
from ledgermart.llm.batches import MEGABYTE, map_text, sanitize_text, split_batches
from ledgermart.llm.text import LETTER, MARK, Characters, CodePointTable
from ledgermart.sinks.scratch import materialize

UNDETERMINED = "und"

# Unicode scripts that the model distinguishes; all others share one category.
SCRIPTS = (
    "Latin Greek Cyrillic Armenian Hebrew Arabic Devanagari Bengali Gurmukhi Gujarati Oriya Tamil "
    "Telugu Kannada Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Hangul Ethiopic Khmer "
    "Hiragana Katakana Han"
).split()

# Limits the model size, which is half a megabyte per language.
MAX_LANGUAGES = 256

# Penalty for switching language between adjacent words, in nats.
SWITCH_PENALTY = 12.0

RESULT_TYPE = "struct<lang: string, score: double, spans: array<struct<start: int, end: int, lang: string>>>"

# Feature vector layout per language: hashed trigram counts, hashed word counts, script counts.
_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
_FEATURES = 2 * _BUCKETS + len(SCRIPTS) + 1
_TRIGRAM_MULTIPLIER = np.uint32(0x9E3779B1)

_MIN_SCRIPT_SHARE = 0.01
_POOLED_SHARE = 0.1
_EXCLUDED_SCORE = -1e4

# Floor on a trigram's odds versus random text, so a name or typo cannot mark a span as noise.
_MIN_ODDS = 0.1

# Upper bound on a slice's text size multiplied by the number of languages.
_SCORING_BYTES = 4 * MEGABYTE


class _Features:
    """Features of a batch of texts: word spans, trigram and word hash buckets, and word scripts."""

    def __init__(self, texts: pa.Array, scripts: CodePointTable):
        self.characters = characters = Characters.lowered(texts)
        self.words = words = characters.words(MARK)
        self.lengths = words.ends - words.starts
        is_word_char = characters.kinds >= MARK
        letters = characters.codes * is_word_char
        trigrams = letters[:-2] * _TRIGRAM_MULTIPLIER
        for next_letters in (letters[1:-1], letters[2:]):
            trigrams += next_letters
            trigrams *= _TRIGRAM_MULTIPLIER
        self.trigrams = (trigrams[is_word_char[1:-1]] >> (32 - _BUCKET_BITS)).astype(
            np.intp
        )
        hashes = characters.hashes(words.starts, words.ends)
        self.whole_words = (hashes >> (64 - _BUCKET_BITS)).astype(np.intp)
        self.scripts = scripts[characters.codes[words.starts]].astype(np.intp)


@dataclass(frozen=True)
class _LanguageSpans:
    """Single-language spans, each with its text index, first and last word index, and label.

    `posteriors` has shape (languages, spans). `shares` is each span's fraction of its text's
    letters, not crediting unknown scripts, weighted by the probability that the span is not noise.
    """

    owners: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    labels: np.ndarray
    posteriors: np.ndarray
    shares: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Trigram and word log probabilities and scripts per language, by descending word count."""

    languages: tuple[str, ...]
    trigram_scores: np.ndarray
    word_scores: np.ndarray
    written_in: np.ndarray
    scripts: CodePointTable

    def identify(
        self, text: Column | str, switch_penalty: float = SWITCH_PENALTY
    ) -> Column:
        """Identify the language of the full text, returning a (lang, score, spans) struct column.

        `spans` are character ranges [start, end) covering consecutive words in the same language.
        `score` is the fraction of letters in spans of `lang`, weighted by each span's label
        probability. `lang` is the highest-scoring language; ties go to the one with the most
        training words. Random letters and unknown scripts do not count toward any language.

        Returns "und" with score 0 and no spans if the text is null or has no letters, or if the
        model is untrained.
        """
        return map_text(
            text,
            lambda texts: self._label(texts, switch_penalty),
            RESULT_TYPE,
            self._slice_bytes,
        )

    def share_in(
        self,
        text: Column | str,
        languages: Collection[str],
        switch_penalty: float = SWITCH_PENALTY,
    ) -> Column:
        """Return the fraction (0 to 1) of the full text's letters in spans of any of `languages`.

        Uses the same spans as `identify`. Texts that it labels "und" have a share of 0.
        """
        language_mask = np.array([lang in languages for lang in self.languages])

        def compute_shares(texts: pa.Array) -> pa.Array:
            spans = self._stretches(_Features(texts, self.scripts), switch_penalty)
            weighted_shares = spans.shares * spans.posteriors[language_mask].sum(axis=0)
            return pa.array(
                np.minimum(np.bincount(spans.owners, weighted_shares, len(texts)), 1.0)
            )

        return map_text(text, compute_shares, "double", self._slice_bytes)

    @property
    def is_trained(self) -> bool:
        """Whether the training data contained at least one word."""
        return bool(self.written_in.any())

    @property
    def _slice_bytes(self) -> int:
        return min(MEGABYTE // 2, _SCORING_BYTES // len(self.languages))

    def _label(self, texts: pa.Array, switch_penalty: float) -> pa.Array:
        features = _Features(texts, self.scripts)
        num_texts = len(texts)
        spans = self._stretches(features, switch_penalty)
        confidence = spans.posteriors[spans.labels, np.arange(len(spans.labels))]
        language_shares = np.zeros((num_texts, len(self.languages)))
        np.add.at(
            language_shares, (spans.owners, spans.labels), spans.shares * confidence
        )

        label_names = pa.array([*self.languages, UNDETERMINED])
        has_spans = np.bincount(spans.owners, minlength=num_texts) > 0
        text_starts = features.characters.starts[spans.owners]
        span_structs = to_struct_array(
            start=(features.words.starts[spans.firsts] - text_starts).astype(np.int32),
            end=(features.words.ends[spans.lasts] - text_starts).astype(np.int32),
            lang=label_names.take(spans.labels),
        )
        return to_struct_array(
            lang=label_names.take(
                np.where(has_spans, language_shares.argmax(axis=1), len(self.languages))
            ),
            score=np.minimum(language_shares.max(axis=1), 1),
            spans=to_list_array(spans.owners, span_structs, num_texts),
        )

    def _stretches(self, features: _Features, switch_penalty: float) -> _LanguageSpans:
        """Return the language spans on the Viterbi path of each text that contains a letter."""
        characters = features.characters
        words = features.words
        scores, is_known_script = self._word_scores(features)
        path = viterbi_decode(scores, words.counts, switch_penalty)
        text_indices = words.owners
        first_words = np.flatnonzero(
            np.diff(text_indices * len(self.languages) + path, prepend=-1)
        )
        last_words = np.append(first_words, len(path))[1:] - 1

        log_likelihoods = np.add.reduceat(scores, first_words, axis=1, dtype=np.float64)
        posteriors = np.exp(
            log_likelihoods - np.logaddexp.reduce(log_likelihoods, axis=0)
        )
        letter_counts = np.add.reduceat(features.lengths * is_known_script, first_words)
        shares = (
            letter_counts
            / np.bincount(text_indices, features.lengths)[text_indices[first_words]]
        )
        shares *= self._not_random(features, path, first_words)

        has_letter = np.maximum.reduceat(characters.kinds, characters.starts) >= LETTER
        is_valid = has_letter[text_indices[first_words]] & self.is_trained
        fields = (
            text_indices[first_words],
            first_words,
            last_words,
            path[first_words],
            posteriors,
            shares,
        )
        return _LanguageSpans(*(field[..., is_valid] for field in fields))

    def _not_random(
        self, features: _Features, path: np.ndarray, first_words: np.ndarray
    ) -> np.ndarray:
        """Return the probability that each span's trigrams come from its language, not noise."""
        log_probs = self.trigram_scores[
            np.repeat(path, features.lengths), features.trigrams
        ]
        log_odds = np.maximum(log_probs + np.log(_BUCKETS), np.log(_MIN_ODDS))
        return sigmoid(
            np.add.reduceat(log_odds, lengths_to_offsets(features.lengths)[first_words])
            / 3
        )

    def _word_scores(self, features: _Features) -> tuple[np.ndarray, np.ndarray]:
        """Return a (languages, words) score matrix and a mask of words with a known script."""
        word_offsets = lengths_to_offsets(features.lengths)[:-1]
        scores = np.full(
            (len(self.languages), len(word_offsets)), _EXCLUDED_SCORE, np.float32
        )
        script_mask = np.bincount(features.scripts, minlength=len(SCRIPTS) + 1) > 0
        for lang_index in np.flatnonzero(self.written_in[:, script_mask].any(axis=1)):
            trigram_log_probs = np.add.reduceat(
                self.trigram_scores[lang_index][features.trigrams], word_offsets
            )
            # Each letter appears in three trigrams, so divide by 3 to avoid overcounting.
            lang_scores = (
                trigram_log_probs / 3
                + self.word_scores[lang_index][features.whole_words]
            )
            np.copyto(
                scores[lang_index],
                lang_scores,
                where=self.written_in[lang_index][features.scripts],
            )
        is_known_script = self.written_in.any(axis=0)[features.scripts]
        scores *= is_known_script
        return scores, is_known_script


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model on feature counts from (text, lang) rows, skipping rows where either is null.

    Duplicate rows are counted each time. Counts are pre-aggregated within each task, so the
    shuffle is unaffected by language skew.
    """
    scripts = _script_table()

    def count_partition_features(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for lang, counts in _count_features(batches, scripts).items():
            feature_ids = np.flatnonzero(counts)
            columns = [
                pa.repeat(lang, len(feature_ids)),
                feature_ids.astype(np.int32),
                counts[feature_ids],
            ]
            yield pa.record_batch(columns, ["lang", "feature", "count"])

    feature_counts_df = materialize(
        docs.select("lang", "text")
        .dropna()
        .select("lang", sanitize_text("text").alias("text"))
        .mapInArrow(count_partition_features, "lang string, feature int, count bigint")
        .groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
    )
    word_counts_df = (
        feature_counts_df.filter(col("feature") >= 2 * _BUCKETS)
        .groupBy("lang")
        .sum("count")
    )
    ranked_rows = word_counts_df.orderBy(desc("sum(count)"), "lang").take(
        MAX_LANGUAGES + 1
    )
    if len(ranked_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = [row.lang for row in ranked_rows] or [UNDETERMINED]
    lang_index = array_position(lit(languages), col("lang")) - 1
    sparse_counts = feature_counts_df.select(
        lang_index.cast("smallint"), "feature", "count"
    ).toArrow()
    counts = np.zeros((len(languages), _FEATURES), np.float32)
    counts[sparse_counts[0].to_numpy(), sparse_counts[1].to_numpy()] = sparse_counts[
        2
    ].to_numpy()

    trigram_freqs, word_freqs, script_freqs = map(
        _normalize_counts, np.split(counts, [_BUCKETS, 2 * _BUCKETS], axis=1)
    )
    uses_script = script_freqs >= _MIN_SCRIPT_SHARE
    return LanguageModel(
        tuple(languages),
        _smooth(trigram_freqs),
        _smooth(word_freqs),
        uses_script,
        scripts,
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows whose `text` is identified as one of `languages` with at least `min_score`.

    `languages` defaults to all of the model's languages. Texts that are null or have no letters are
    dropped. All columns and duplicate rows are preserved.
    """
    prediction = model.identify("text")
    target_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    return docs.filter(
        prediction["lang"].isin(sorted(target_languages))
        & (prediction["score"] >= min_score)
    )


def filter_by_language_share(
    docs: DataFrame,
    model: LanguageModel,
    min_share: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows where `languages` (default: all) together cover at least `min_share` of `text`.

    Unlike `filter_by_language_score`, this keeps texts that mix target languages with no dominant
    one. Texts that are null or have no letters are dropped. All columns and duplicate rows are
    preserved.
    """
    if not 0 < min_share <= 1:
        raise ValueError("the share must be above 0 and at most 1")
    target_languages = model.languages if languages is None else languages
    return docs.filter(model.share_in("text", target_languages) >= min_share)


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return each word's Viterbi label, given (labels, words) scores and word counts per text.

    Words are arranged in time-major order, longest text first, so that each step is vectorized
    across all texts.
    """
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    positions = concat_ranges(0, lengths)
    step_offsets = lengths_to_offsets(np.bincount(positions))
    columns = step_offsets[positions] + np.repeat(ranks, lengths)
    path_scores = np.empty(scores.shape)
    path_scores[:, columns] = scores
    for (prev_start, start), (_, end) in pairwise(pairwise(step_offsets.tolist())):
        prev_scores = path_scores[:, prev_start : prev_start + end - start]
        path_scores[:, start:end] += np.maximum(
            prev_scores, np.maximum.reduce(prev_scores) - switch_penalty
        )

    path = path_scores.argmax(axis=0)
    all_columns = np.arange(path_scores.shape[1])
    keeps_label = path_scores >= path_scores.max(axis=0) - switch_penalty
    labels = np.arange(len(scores), dtype=np.uint8)[:, None]
    backpointers = np.where(keeps_label, labels, path.astype(np.uint8))
    for (end, start), (_, prev_start) in pairwise(
        pairwise(step_offsets[::-1].tolist())
    ):
        prev_step = slice(prev_start, prev_start + end - start)
        path[prev_step] = backpointers[path[start:end], all_columns[prev_step]]
    return path[columns]


@cache
def _script_table() -> CodePointTable:
    return CodePointTable([rf"\p{{Script={name}}}" for name in SCRIPTS])


def _count_features(
    batches: Iterable[pa.RecordBatch], scripts: CodePointTable
) -> dict[str, np.ndarray]:
    counts_by_lang = defaultdict(lambda: np.zeros(_FEATURES, np.int64))
    for batch in batches:
        labels = batch["lang"].dictionary_encode()
        for lang_index, lang in enumerate(labels.dictionary.to_pylist()):
            trigram_counts, word_counts, script_counts = np.split(
                counts_by_lang[lang], [_BUCKETS, 2 * _BUCKETS]
            )
            for chunk in split_batches(
                [batch.filter(labels.indices.to_numpy() == lang_index)], "text"
            ):
                features = _Features(chunk["text"], scripts)
                trigram_counts += np.bincount(
                    features.trigrams, minlength=len(trigram_counts)
                )
                word_counts += np.bincount(
                    features.whole_words, minlength=len(word_counts)
                )
                script_counts += np.bincount(
                    features.scripts, minlength=len(script_counts)
                )
    return counts_by_lang


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _smooth(freqs: np.ndarray) -> np.ndarray:
    """Return log frequencies, smoothed toward the mean to avoid penalizing low-resource languages."""
    return np.log(
        (1 - _POOLED_SHARE) * freqs + _POOLED_SHARE * freqs.mean(axis=0) + 1e-9
    )
