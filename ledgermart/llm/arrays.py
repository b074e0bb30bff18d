"""Hashing and ragged-array operations on NumPy arrays.

A ragged array is a flat array split into segments. Its `offsets` hold each segment's start index,
followed by the total length; its `segment_ids` map each element to its segment.
"""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_SHORT_HASH_BITS = 48
MAX_COUNT_SEGMENTS = 1 << (63 - _SHORT_HASH_BITS)


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed, collision-free uint64 values using SplitMix64."""
    values = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every full sliding window of `ngram_size` consecutive values."""
    count = max(len(hashes) - ngram_size + 1, 0)
    ngrams = hashes[:count].copy()
    for shift in range(1, ngram_size):
        ngrams *= GOLDEN_RATIO_64
        ngrams += hashes[shift : shift + count]
    return ngrams


def truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the top 48 bits of each hash as a signed integer."""
    return (hashes >> (64 - _SHORT_HASH_BITS)).view(np.int64)


def count_segment_hashes(
    segment_ids: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (segment ID, truncated hash) pairs and their counts."""
    keys, counts = np.unique(
        (segment_ids << _SHORT_HASH_BITS) | truncate_hashes(hashes), return_counts=True
    )
    return keys >> _SHORT_HASH_BITS, keys & ((1 << _SHORT_HASH_BITS) - 1), counts


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to one segment ID per element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges [start, start + length)."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def chunk_slices(count: int, chunk_size: int) -> list[slice]:
    """Split `count` elements into non-empty slices of at most `chunk_size` elements."""
    chunk_size = max(chunk_size, 1)
    return [
        slice(start, min(start + chunk_size, count))
        for start in range(0, count, chunk_size)
    ]


def to_list_array(
    segment_ids: np.ndarray, values: pa.Array | np.ndarray, num_segments: int
) -> pa.Array:
    """Group values into `num_segments` Arrow lists. Values must be sorted by segment ID."""
    offsets = np.searchsorted(segment_ids, np.arange(num_segments + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
