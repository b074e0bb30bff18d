"""An index for finding passages in texts within a bounded word-level edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, "Streaming algorithms for embedding and
computing edit distance in the low distance regime") is a random walk over a sequence: each step
emits the current word, and a random bit derived from the step and word decides whether to advance.
Walks over similar sequences resynchronize after an edit, so their outputs are close in Hamming
distance. Sampling a few output positions across many walks gives a locality-sensitive hash (LSH);
see Zhang and Zhang, "EmbedJoin".

Words are represented as nonzero 64-bit hashes, with 0 reserved for padding.
"""

from dataclasses import dataclass

import numpy as np

from ledgermart.llm.arrays import (
    chunk_slices,
    ngram_hashes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

# Longer passages are split evenly. If a passage is within the edit rate, so is one of its parts.
MAX_WINDOW_WORDS = 64

# Maximum window length of each size class. Windows in the same class share random walks.
_SIZE_CLASS_LIMITS = (1, 2, 4, 7, 12, 19, 29, 43, MAX_WINDOW_WORDS)
_SAMPLES_PER_WALK = 3
_SAMPLE_SPACING = 4
_WALK_COUNTS = (8, 16, 32, 48, 64, 96, 128, 192, 256, 384, 512, 1024, 2048, 4096)
_CALIBRATION_TRIALS = 500
_WORK_CELLS = 1 << 19


@dataclass(frozen=True)
class WordSequences:
    """Sequences of word hashes, stored as a ragged array."""

    words: np.ndarray
    offsets: np.ndarray

    def windows(
        self, seq_indices: np.ndarray, starts: np.ndarray, width: int
    ) -> np.ndarray:
        """Return a row of `width` words from each start, zero-padded outside its sequence."""
        positions = starts[:, None] + np.arange(width)
        in_bounds = (positions >= self.offsets[seq_indices, None]) & (
            positions < self.offsets[seq_indices + 1, None]
        )
        return self.words.take(positions, mode="clip") * in_bounds


@dataclass(frozen=True)
class Walks:
    """CGK random walks: a random multiplier per step (`coins`) and the steps to hash (`samples`)."""

    coins: np.ndarray
    samples: np.ndarray

    @classmethod
    def draw(
        cls, num_walks: int, min_length: int, max_length: int, rng: np.random.Generator
    ) -> "Walks":
        """Generate walks for sequences in this length range. A walk averages two steps per word."""
        num_steps = 2 * max_length
        candidate_steps = np.arange(0, num_steps, _SAMPLE_SPACING)
        samples = rng.permuted(np.tile(candidate_steps, (num_walks, 1)), axis=1)[
            :, :_SAMPLES_PER_WALK
        ]
        # The first walk never samples past the end of a sequence, so exact matches always collide.
        samples[0] = np.linspace(0, min_length - 1, samples.shape[1])
        multipliers = rng.integers(0, 1 << 64, (num_steps, num_walks), np.uint64) | 1
        return cls(multipliers.view(np.int64), samples.T)

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return the LSH key for each window and walk, or 0 if a sampled position is padding."""
        num_steps, num_walks = self.coins.shape
        keys = np.empty((len(windows), num_walks), np.int64)
        walk_indices = np.arange(num_walks)
        for batch in chunk_slices(len(windows), _WORK_CELLS // self.coins.size):
            padded = np.pad(windows[batch], ((0, 0), (0, 1))).view(np.int64)
            pointers = np.tile(
                np.arange(0, padded.size, padded.shape[1]), (num_walks, 1)
            )
            embedded = np.empty((num_steps, *pointers.shape), np.int64)
            for step_output, multipliers in zip(embedded, self.coins, strict=True):
                padded.take(pointers, out=step_output, mode="clip")
                pointers += step_output * multipliers[:, None] < 0
            sampled = embedded[self.samples, walk_indices]
            hashes = (sampled * self.coins[self.samples, walk_indices, None]).sum(
                axis=0
            )
            keys[batch] = (hashes * sampled.all(axis=0)).T
        return keys


class _SizeClass:
    """LSH tables for passage parts of similar length."""

    def __init__(self, parts: WordSequences, edit_rate: float, recall: float):
        lengths = np.diff(parts.offsets)
        max_edits = allowed_edits(lengths, edit_rate)
        self.width = int((lengths + max_edits).max())
        self.walks = _calibrate_walks(np.unique(lengths), self.width, edit_rate, recall)
        padded_parts = parts.windows(
            np.arange(len(lengths)), parts.offsets[:-1], self.width
        )
        keys = self.walks.keys(padded_parts)
        part_indices, walk_indices = np.nonzero(keys)
        order = np.argsort(keys[part_indices, walk_indices])
        self.keys = keys[part_indices, walk_indices][order]
        self.holders = part_indices[order].astype(np.int32)

        # Count filter: an edit changes at most n n-grams, so a match shares at least `needed`.
        min_shared = {
            n: int((lengths - n + 1 - n * max_edits).min()) for n in (3, 2, 1)
        }
        self.gram_words, self.needed = next(
            (n, count) for n, count in min_shared.items() if count > 0
        )
        self.gram_bits = max(20, (32 * len(parts.words)).bit_length())
        self.grams = np.zeros(1 << self.gram_bits, bool)
        self.grams[self._gram_slots(parts.words)] = True

    def collisions(
        self, texts: WordSequences
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (text, start, part) arrays for windows that share an LSH key with a part."""
        text_indices, starts = self._possible_windows(texts)
        packed_pairs = [np.empty(0, np.int64)]
        for batch in chunk_slices(len(starts), _WORK_CELLS // self.walks.coins.size):
            keys = self.walks.keys(
                texts.windows(text_indices[batch], starts[batch], self.width)
            )
            key_starts = np.searchsorted(self.keys, keys)
            hits = np.nonzero(self.keys.take(key_starts, mode="clip") == keys)
            counts = np.searchsorted(self.keys, keys[hits], "right") - key_starts[hits]
            window_indices = np.repeat(hits[0] + batch.start, counts)
            packed_pairs.append(
                np.unique(
                    window_indices << 32
                    | self.holders[concat_ranges(key_starts[hits], counts)]
                )
            )
        window_indices, part_indices = np.divmod(np.concatenate(packed_pairs), 1 << 32)
        return text_indices[window_indices], starts[window_indices], part_indices

    def _gram_slots(self, words: np.ndarray) -> np.ndarray:
        return (ngram_hashes(words, self.gram_words) >> (64 - self.gram_bits)).view(
            np.int64
        )

    def _possible_windows(self, texts: WordSequences) -> tuple[np.ndarray, np.ndarray]:
        """Return (text, start) arrays for candidate windows that pass the n-gram count filter."""
        hits = np.flatnonzero(self.grams[self._gram_slots(texts.words)])
        ends = hits[self.needed - 1 :] + self.gram_words
        max_starts = hits[: len(ends)]
        text_indices = np.searchsorted(texts.offsets, max_starts, "right") - 1
        after_previous_hit = np.append(0, max_starts + 1)[:-1]
        min_starts = np.maximum.reduce(
            [ends - self.width, after_previous_hit, texts.offsets[text_indices]]
        )
        counts = np.maximum(max_starts - min_starts + 1, 0) * (
            ends <= texts.offsets[text_indices + 1]
        )
        return np.repeat(text_indices, counts), concat_ranges(min_starts, counts)


class EditIndex:
    """An LSH index of passages that finds matches within `edit_rate` with probability `recall`."""

    def __init__(self, passages: WordSequences, edit_rate: float, recall: float):
        self.passages = passages
        self.edit_rate = edit_rate
        self.lengths = np.diff(passages.offsets)
        num_parts = -(-self.lengths // MAX_WINDOW_WORDS)
        passage_ids = lengths_to_segment_ids(num_parts)
        part_numbers = concat_ranges(0, num_parts)
        starts, ends = (
            n * self.lengths[passage_ids] // num_parts[passage_ids]
            for n in (part_numbers, part_numbers + 1)
        )
        size_classes = np.searchsorted(_SIZE_CLASS_LIMITS, ends - starts)
        self._classes = []
        for class_mask in (
            size_classes == class_id for class_id in np.unique(size_classes)
        ):
            lengths = (ends - starts)[class_mask]
            words = passages.words[
                concat_ranges(
                    (passages.offsets[passage_ids] + starts)[class_mask], lengths
                )
            ]
            tables = _SizeClass(
                WordSequences(words, lengths_to_offsets(lengths)), edit_rate, recall
            )
            self._classes.append((tables, passage_ids[class_mask], starts[class_mask]))

    def search(self, texts: WordSequences) -> np.ndarray:
        """Return the best match for each text and passage pair.

        The result is sorted rows of (text, passage, edits, start word, end word). LSH collisions
        are bucketed into passage-length candidate spans, each verified by exact edit distance.
        """
        candidates = [np.empty((0, 3), np.int64)]
        for tables, passage_by_part, start_by_part in self._classes:
            text_indices, starts, part_indices = tables.collisions(texts)
            passage_ids = passage_by_part[part_indices]
            span_starts = starts - start_by_part[part_indices]
            span_starts -= (span_starts - texts.offsets[text_indices]) % self.lengths[
                passage_ids
            ]
            candidates.append(np.column_stack([text_indices, passage_ids, span_starts]))
        candidates = np.unique(np.concatenate(candidates), axis=0)

        matches = [np.empty((0, 5), np.int64)]
        lengths = self.lengths[candidates[:, 1]]
        for length in np.unique(lengths).tolist():
            length_group = candidates[lengths == length]
            for batch in chunk_slices(len(length_group), _WORK_CELLS // (4 * length)):
                matches.append(self._verify(texts, length_group[batch], length))
        matches = np.unique(np.concatenate(matches), axis=0)
        return matches[np.diff(matches[:, :2], axis=0, prepend=-1).any(axis=1)]

    def _verify(
        self, texts: WordSequences, candidates: np.ndarray, length: int
    ) -> np.ndarray:
        text_indices, passage_ids, span_starts = candidates.T
        max_edits = int(allowed_edits(length, self.edit_rate))
        region_starts = span_starts - 2 * max_edits
        regions = texts.windows(text_indices, region_starts, 2 * length + 4 * max_edits)
        patterns = self.passages.windows(
            passage_ids, self.passages.offsets[passage_ids], length
        )
        edits, starts, ends = find_best_alignments(patterns, regions)
        starts = np.maximum(region_starts + starts, texts.offsets[text_indices])
        ends = np.minimum(region_starts + ends, texts.offsets[text_indices + 1])
        return np.column_stack([text_indices, passage_ids, edits, starts, ends])[
            edits <= max_edits
        ]


def allowed_edits(lengths: np.ndarray | int, edit_rate: float) -> np.ndarray:
    """Return the maximum edit distance that counts as a match for each passage length."""
    return np.floor(lengths * edit_rate + 1e-9).astype(np.int64)


def find_best_alignments(
    patterns: np.ndarray, regions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (edits, start, end) of each pattern's minimum edit distance span within its region.

    Each dynamic programming cell packs cost and span start into one integer, so a single minimum
    selects both.
    """
    edit_cost = regions.shape[1] + 1
    insertion_costs = np.arange(edit_cost) * edit_cost
    dp = np.tile(np.arange(edit_cost), (len(regions), 1))
    for word in patterns.T:
        substitution_costs = dp[:, :-1] + edit_cost * (regions != word[:, None])
        dp += edit_cost
        np.minimum(dp[:, 1:], substitution_costs, out=dp[:, 1:])
        dp = np.minimum.accumulate(dp - insertion_costs, axis=1) + insertion_costs
    return *np.divmod(dp.min(axis=1), edit_cost), dp.argmin(axis=1)


def _calibrate_walks(
    lengths: np.ndarray, width: int, edit_rate: float, recall: float
) -> Walks:
    """Return the fewest walks that reach `recall` on random copies at the maximum edit distance."""
    rng = np.random.default_rng(width)
    originals = np.zeros((_CALIBRATION_TRIALS, width), np.uint64)
    copies = rng.integers(1, 1 << 64, (_CALIBRATION_TRIALS, width), np.uint64)
    for original, copy, length in zip(
        originals, copies, np.resize(lengths, _CALIBRATION_TRIALS), strict=True
    ):
        original[:length] = rng.integers(1, 1 << 64, length, np.uint64)
        words = original[:length].tolist()
        edit_positions = rng.choice(
            length, allowed_edits(length, edit_rate), replace=False
        )
        for position in np.sort(edit_positions)[::-1]:
            num_deleted, num_inserted = ((1, 1), (1, 0), (0, 1))[rng.integers(3)]
            words[position : position + num_deleted] = copy[
                position : position + num_inserted
            ].tolist()
        copy[: len(words)] = np.array(words, np.uint64)
    for num_walks in _WALK_COUNTS:
        walks = Walks.draw(num_walks, int(lengths.min()), int(lengths.max()), rng)
        keys = walks.keys(originals)
        if ((keys == walks.keys(copies)) & (keys != 0)).any(axis=1).mean() >= recall:
            return walks
    raise ValueError(
        f"{num_walks} walks do not reach a recall of {recall} at this edit rate"
    )
