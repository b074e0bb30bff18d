"""Vectorised word splitting and hashing for a batch of texts stored as one code point array."""

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from ledgermart.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_integers,
    lengths_to_offsets,
    lengths_to_segment_ids,
)

_INVERSE_GOLDEN_RATIO_64 = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


class CodePointTable:
    """Maps a code point to the 1-based index of the last matching pattern, or 0 if none match."""

    def __init__(self, patterns: Sequence[str]):
        code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
        all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
        class_ids = np.zeros(len(code_points), np.uint8)
        for class_id, pattern in enumerate(patterns, 1):
            for match in regex.finditer(f"{pattern}+", all_chars):
                class_ids[match.start() : match.end()] = class_id
        self._range_starts = np.flatnonzero(np.diff(class_ids, prepend=-1))
        self._numbers = class_ids[self._range_starts]

    def __getitem__(self, code_points: np.ndarray) -> np.ndarray:
        lookup_range = np.arange(code_points.max(initial=0) + 1)
        return self._numbers[
            np.searchsorted(self._range_starts, lookup_range, "right") - 1
        ].take(code_points)


# Character classes. Values >= DIGIT are word characters, and values >= LETTER are letters.
SYMBOL, SPACE, PUNCTUATION, DIGIT, MARK, LETTER, CAPITAL, IDEOGRAPH = range(8)
CHAR_CLASSES = CodePointTable(
    (
        r"\p{White_Space}",
        r"[.,;:!?]",
        r"\p{N}",
        r"\p{M}",
        r"\p{L}",
        r"\p{Lu}",
        r"(?V1)[\p{L}&&[\p{Han}\p{Hiragana}\p{Katakana}]]",
    )
)


@dataclass(frozen=True)
class Spans:
    """Half-open [start, end) ranges into `Characters`, grouped by text as a ragged array."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return lengths_to_segment_ids(self.counts)


class Characters:
    """Concatenated texts, with a separator before each text and after the last."""

    def __init__(self, texts: pa.Array, separator: str = "\n"):
        strings = texts.to_numpy(zero_copy_only=False)
        joined = separator.join(["", *strings, ""])
        self.codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        self.kinds = CHAR_CLASSES[self.codes]
        separator_offsets = lengths_to_offsets(
            np.fromiter(map(len, strings), np.int64, len(strings)) + 1
        )
        self.starts = separator_offsets[:-1] + 1
        self.ends = separator_offsets[1:]
        self._sums = self._inverse_powers = None

    @classmethod
    def lowered(cls, texts: pa.Array) -> "Characters":
        """Build from the lowercased texts, preserving character offsets."""
        return cls(pc.utf8_lower(texts))

    def words(self, min_char_class: int = DIGIT) -> Spans:
        """Return runs of letters, marks and digits. Each Chinese or Japanese character is a word."""
        is_word_char = self.kinds >= min_char_class
        is_joinable = is_word_char & (self.kinds != IDEOGRAPH)
        is_boundary = ~(is_joinable[:-1] & is_joinable[1:])
        starts, ends = (
            np.flatnonzero(mask & is_boundary) + 1
            for mask in (is_word_char[1:], is_word_char[:-1])
        )
        return self._spans(starts, ends)

    def lines(self) -> Spans:
        """Return the spans of non-empty lines."""
        newlines = np.flatnonzero(self.codes == ord("\n"))
        is_non_empty = np.diff(newlines) > 1
        return self._spans(newlines[:-1][is_non_empty] + 1, newlines[1:][is_non_empty])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a nonzero 64-bit polynomial hash of each span, using cached prefix sums."""
        if self._sums is None:
            powers = np.full(len(self.codes), GOLDEN_RATIO_64).cumprod()
            powers *= self.codes + 1
            self._sums = powers.cumsum(out=powers)
            self._inverse_powers = np.full(
                len(self.codes), _INVERSE_GOLDEN_RATIO_64
            ).cumprod()
        span_sums = self._sums[ends - 1] - self._sums[starts - 1]
        return hash_integers(span_sums * self._inverse_powers[starts]) | 1

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(
            starts, ends, np.append(np.searchsorted(starts, self.starts), len(starts))
        )
