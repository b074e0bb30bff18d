"""Weighted word shingles, ProbMinHash signatures and exact probability Jaccard similarity.

For weights x and y, the probability Jaccard similarity is the sum, over the shingles i common to
both texts, of 1 / sum_j max(x_j / x_i, y_j / y_i). When no shingle repeats, it equals the standard
Jaccard similarity. See Moulton and Jiang, "Maximally consistent sampling and the Jaccard index of
probability distributions", and Ertl, "ProbMinHash".
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgermart.llm.arrays import (
    GOLDEN_RATIO_64,
    chunk_slices,
    ngram_hashes,
    to_list_array,
    hash_integers,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    to_struct_array,
    count_segment_hashes,
)
from ledgermart.llm.text import Characters

BAG_TYPE = "struct<shingles: array<bigint>, weights: array<int>>"

_MATRIX_CELLS = 1 << 19
_FLOAT32_TOLERANCE = 1e-3


@dataclass(frozen=True)
class Bags:
    """The sorted, distinct shingles of each text in a batch, weighted by occurrence count."""

    offsets: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, shingle_size: int) -> "Bags":
        """Build one bag per text from shingles of `shingle_size` lowercased words.

        A text with fewer words yields one shingle of those words. If it has no words, the whole
        text is hashed as one shingle.
        """
        characters = Characters.lowered(texts)
        words = characters.words()
        padded_offsets = lengths_to_offsets(np.maximum(words.counts, shingle_size))
        word_hashes = np.zeros(padded_offsets[-1], np.uint64)
        word_hashes[padded_offsets[:-1]] = characters.hashes(
            characters.starts, characters.ends
        )
        word_hashes[concat_ranges(padded_offsets[:-1], words.counts)] = (
            characters.hashes(words.starts, words.ends)
        )
        shingle_counts = np.diff(padded_offsets) - shingle_size + 1
        ngrams = ngram_hashes(word_hashes, shingle_size)[
            concat_ranges(padded_offsets[:-1], shingle_counts)
        ]
        bag_ids, shingles, weights = count_segment_hashes(
            lengths_to_segment_ids(shingle_counts), ngrams
        )
        return cls(
            np.searchsorted(bag_ids, np.arange(len(texts) + 1)), shingles, weights
        )

    @classmethod
    def from_arrow(cls, bags: pa.Array) -> "Bags":
        """Build bags from an Arrow array of `BAG_TYPE`."""
        shingles, weights = bags.flatten()
        offsets = lengths_to_offsets(pc.list_value_length(shingles).to_numpy())
        return cls(offsets, shingles.flatten().to_numpy(), weights.flatten().to_numpy())

    def to_arrow(self) -> pa.Array:
        """Convert the bags to an Arrow array of `BAG_TYPE`."""
        return to_struct_array(
            shingles=to_list_array(self.owners, self.shingles, len(self)),
            weights=to_list_array(
                self.owners, self.weights.astype(np.int32), len(self)
            ),
        )

    @property
    def owners(self) -> np.ndarray:
        """The index of the bag that contains each shingle."""
        return lengths_to_segment_ids(np.diff(self.offsets))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        bag_slice = slice(self.offsets[index], self.offsets[index + 1])
        return self.shingles[bag_slice], self.weights[bag_slice]


def minhash_signatures(bags: Bags, num_slots: int) -> np.ndarray:
    """Compute a ProbMinHash signature of `num_slots` shingle hashes for each bag.

    The probability that two bags collide in a slot equals their probability Jaccard similarity.
    Each shingle drives a Poisson process, seeded by its hash with its weight as the rate, and each
    arrival is assigned to a random slot. A slot stores the shingle with the earliest arrival. A
    shingle is pruned once its time passes the latest slot time in its bag, since it can no longer
    update any slot.
    """
    min_arrivals = np.full(len(bags) * num_slots, np.inf)
    signatures = np.zeros(len(bags) * num_slots, np.uint64)
    bag_ids = bags.owners
    seeds = hash_integers(bags.shingles)
    rates = bags.weights
    last_arrivals, num_draws = np.zeros(len(seeds)), 0
    while len(seeds):
        draw_indices = np.arange(
            num_draws, num_draws + max(num_draws // 2, 1), dtype=np.uint64
        )
        random_bits = hash_integers(seeds + GOLDEN_RATIO_64 * draw_indices[:, None])
        wait_times = -np.log(((random_bits >> 32).view(np.int64) + 0.5) / 2**32) / rates
        arrivals = last_arrivals + (
            wait_times.cumsum(axis=0) if len(draw_indices) > 1 else wait_times
        )
        slots = bag_ids * num_slots + (
            (random_bits & 0xFFFFFFFF) * num_slots >> 32
        ).view(np.int64)
        np.minimum.at(min_arrivals, slots.ravel(), arrivals.ravel())
        min_indices = np.flatnonzero(arrivals == min_arrivals[slots])
        signatures[slots.ravel()[min_indices]] = seeds[min_indices % len(seeds)]
        active = np.flatnonzero(
            arrivals[-1] < min_arrivals.reshape(-1, num_slots).max(axis=1)[bag_ids]
        )
        bag_ids = bag_ids[active]
        seeds = seeds[active]
        rates = rates[active]
        last_arrivals = arrivals[-1][active]
        num_draws = num_draws + len(draw_indices)
    return signatures.reshape(-1, num_slots)


def band_keys(bags: Bags, num_bands: int, band_size: int) -> np.ndarray:
    """Hash each band of each bag's signature to an LSH key. Different bands do not share keys."""
    num_slots = num_bands * band_size
    slot_hashes = minhash_signatures(bags, num_slots) * (
        hash_integers(np.arange(num_slots)) | 1
    )
    return slot_hashes.reshape(-1, num_bands, band_size).sum(axis=2).view(np.int64)


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Compute the exact probability Jaccard similarity of two bags.

    Sorting by x / y reduces each inner sum to two cumulative sums.
    """
    (left_shingles, left_weights), (right_shingles, right_weights) = left, right
    right_indices = np.searchsorted(right_shingles, left_shingles) % len(right_shingles)
    is_common = right_shingles[right_indices] == left_shingles
    x = left_weights[is_common]
    y = right_weights[right_indices[is_common]]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    left_sums = (left_weights.sum() - x.cumsum()) / x
    right_sums = (right_weights.sum() - y.sum() + y.cumsum()) / y
    return float(np.sum(1 / (left_sums + right_sums)))


def similarity_upper_bounds(left: Bags, right: Bags) -> np.ndarray:
    """Compute a similarity upper bound for each (left, right) bag pair. Not valid for self-pairs.

    If common shingles make up fractions s and t of two bags' weights, their similarity is at most
    1 / (1/s + 1/t - 1), with equality when no shingle repeats. Matrix products give the fractions.
    """
    distinct, bag_counts = np.unique(left.shingles, return_counts=True)
    common_shingles = distinct[
        bag_counts > 1 if left is right else np.isin(distinct, right.shingles)
    ]
    left_overlap, right_overlap = np.zeros((2, len(left), len(right)), np.float32)
    left_coo = _common_shingle_shares(common_shingles, left)
    right_coo = _common_shingle_shares(common_shingles, right)
    for chunk in chunk_slices(
        len(common_shingles), _MATRIX_CELLS // max(len(left), len(right))
    ):
        x = _to_dense_matrix(*left_coo, len(left), chunk)
        y = _to_dense_matrix(*right_coo, len(right), chunk)
        left_overlap += x @ np.sign(y).T
        right_overlap += np.sign(x) @ y.T
    product = left_overlap * right_overlap
    return (
        product / np.maximum(left_overlap + right_overlap - product, 1e-30)
        + _FLOAT32_TOLERANCE
    )


def _common_shingle_shares(
    common_shingles: np.ndarray, bags: Bags
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return COO arrays (bag index, `common_shingles` index, normalised weight) for the matches."""
    bag_ids = bags.owners
    normalised_weights = bags.weights / np.bincount(bag_ids, bags.weights)[bag_ids]
    shingle_indices = np.searchsorted(common_shingles, bags.shingles)
    is_common = np.append(common_shingles, -1)[shingle_indices] == bags.shingles
    return bag_ids[is_common], shingle_indices[is_common], normalised_weights[is_common]


def _to_dense_matrix(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    num_rows: int,
    column_slice: slice,
) -> np.ndarray:
    matrix = np.zeros((num_rows, column_slice.stop - column_slice.start), np.float32)
    in_slice = (columns >= column_slice.start) & (columns < column_slice.stop)
    matrix[rows[in_slice], columns[in_slice] - column_slice.start] = values[in_slice]
    return matrix
