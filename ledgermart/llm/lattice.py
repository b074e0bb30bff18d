"""A unigram model over subword pieces, marginalized over all segmentations of a word.

Each word is prefixed with a space. Its lattice has a node at each character boundary and an edge
for each matching piece. The forward algorithm sums over all paths in log space. See Kudo,
"Subword regularization".
"""

from dataclasses import dataclass, replace
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from ledgermart.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from ledgermart.llm.text import Characters

# End-of-text sentinel. Words never contain whitespace, so it cannot collide with a real word.
END_WORD = "\n"

# Piece 0 is the byte fallback, used to encode out-of-vocabulary characters.
_BYTE = 0
_WORD_START = "▁"
_CODE_BITS = 21
_UTF8_STARTS = (0, 0x80, 0x800, 0x10000)


@dataclass(frozen=True)
class _LatticeEdges:
    """Lattice edges for a batch of words, grouped into steps by end position within the word."""

    words: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray
    uses: np.ndarray
    weights: np.ndarray
    steps: list[slice]
    node_offsets: np.ndarray

    def forward(self) -> np.ndarray:
        """Return the log probability of all paths from the start of the word to each node."""
        return self._sweep(
            self.node_offsets[:-1], self.sources, self.targets, self.steps
        )

    def backward(self) -> np.ndarray:
        """Return the log probability of all paths from each node to the end of the word."""
        return self._sweep(
            self.node_offsets[1:] - 1, self.targets, self.sources, self.steps[::-1]
        )

    def _sweep(
        self,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: list[slice],
    ) -> np.ndarray:
        log_probs = np.full(self.node_offsets[-1], -np.inf)
        log_probs[start_nodes] = 0
        for step in steps:
            np.logaddexp.at(
                log_probs, targets[step], log_probs[sources[step]] + self.weights[step]
            )
        return log_probs


@dataclass(frozen=True)
class PieceModel:
    """Natural log probabilities of subword pieces, with a trie for matching them.

    `transitions[n]` packs the parent state and code point that lead to trie state n + 1.
    `completes[n]` is the id of the piece ending at that state, or -1 if there is none.
    """

    log_probabilities: np.ndarray
    transitions: pd.Index
    completes: np.ndarray

    @classmethod
    def of(cls, scores: dict[str, float]) -> "PieceModel":
        """Build a normalized model from piece log weights. A leading space marks a word start.

        Byte fallback and end-of-text pieces are added with the weight of the rarest piece.
        """
        pieces = ["", f" {END_WORD}", *scores]
        weights = np.array([min(scores.values())] * 2 + list(scores.values()))
        transitions, piece_id_by_state = {}, {}
        for piece_id, piece in enumerate(pieces):
            state = 0
            for character in piece:
                state = transitions.setdefault(
                    state << _CODE_BITS | ord(character), len(transitions) + 1
                )
            piece_id_by_state[state] = piece_id
        return cls(
            weights - np.logaddexp.reduce(weights),
            pd.Index(list(transitions), np.int64),
            np.array(
                [piece_id_by_state.get(state, -1) for state in transitions.values()]
            ),
        )

    def log10_probabilities(self, words: pa.Array) -> np.ndarray:
        """Return the marginal log10 probability of each word."""
        edges = self._edges(words)
        return edges.forward()[edges.node_offsets[1:] - 1] / np.log(10)

    def expected_uses(self, words: pa.Array, word_counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighted by `word_counts`."""
        edges = self._edges(words)
        forward = edges.forward()
        backward = edges.backward()
        edge_log_probs = (
            forward[edges.sources] + edges.weights + backward[edges.targets]
        )
        posteriors = np.exp(edge_log_probs - backward[edges.node_offsets[edges.words]])
        expected_counts = posteriors * edges.uses * word_counts[edges.words]
        return np.bincount(edges.pieces, expected_counts, len(self.log_probabilities))

    def adapted(self, piece_counts: np.ndarray, prior_weight: float) -> "PieceModel":
        """Return a copy fitted to `piece_counts` plus `prior_weight` pseudocounts from this model."""
        weights = piece_counts + prior_weight * np.exp(self.log_probabilities)
        return replace(self, log_probabilities=np.log(weights / weights.sum()))

    def _edges(self, words: pa.Array) -> _LatticeEdges:
        characters = Characters(words, separator=" ")
        word_lengths = characters.ends - characters.starts + 1
        word_indices = lengths_to_segment_ids(word_lengths)
        positions = concat_ranges(0, word_lengths)
        starts, lengths, piece_ids = self._matches(
            characters.codes, characters.ends[word_indices]
        )
        end_positions = positions[starts] + lengths
        order = np.argsort(
            end_positions.astype(np.min_scalar_type(word_lengths.max(initial=0))),
            kind="stable",
        )
        starts = starts[order]
        lengths = lengths[order]
        piece_ids = piece_ids[order]

        is_byte = piece_ids == _BYTE
        piece_counts = np.ones(len(piece_ids), np.int8)
        piece_counts[is_byte] = np.searchsorted(
            _UTF8_STARTS, characters.codes[starts[is_byte]], "right"
        )
        sources = starts + word_indices[starts]
        return _LatticeEdges(
            words=word_indices[starts],
            sources=sources,
            targets=sources + lengths,
            pieces=piece_ids,
            uses=piece_counts,
            weights=piece_counts
            * (self.log_probabilities[piece_ids] - is_byte * np.log(256)),
            steps=[
                slice(*bounds)
                for bounds in pairwise(
                    lengths_to_offsets(np.bincount(end_positions)).tolist()
                )
            ],
            node_offsets=lengths_to_offsets(word_lengths + 1),
        )

    def _matches(
        self, code_points: np.ndarray, word_ends: np.ndarray
    ) -> list[np.ndarray]:
        """Return (start, length, piece id) of all matches, using a vectorized trie traversal."""
        starts = np.arange(len(word_ends))
        states = np.zeros(len(word_ends), np.int64)
        matches = []
        for length in count(1):
            transition_ids = self.transitions.get_indexer(
                states << _CODE_BITS | code_points[starts + length - 1]
            )
            piece_ids = np.where(transition_ids < 0, -1, self.completes[transition_ids])
            if length == 1:
                piece_ids[piece_ids < 0] = _BYTE
            matched = np.flatnonzero(piece_ids >= 0)
            matches.append(
                (starts[matched], np.full(len(matched), length), piece_ids[matched])
            )
            active = np.flatnonzero(
                (transition_ids >= 0) & (starts + length < word_ends[starts])
            )
            if not len(active):
                break
            starts = starts[active]
            states = transition_ids[active] + 1
        return [np.concatenate(column) for column in zip(*matches, strict=True)]


def load_vocabulary(path: str) -> PieceModel:
    """Load pieces and scores from a SentencePiece model file.

    Unigram scores are already log probabilities. BPE scores are integers that only rank the pieces,
    so the piece at rank n is assigned weight 1 / n, following Zipf's law.
    """
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    piece_ids = [
        n
        for n in range(processor.get_piece_size())
        if not any(check(n) for check in special_checks)
    ]
    scores = np.array(processor.get_score(piece_ids))
    if np.array_equal(scores, np.rint(scores)):
        scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
    pieces = (
        piece.replace(_WORD_START, " ") for piece in processor.id_to_piece(piece_ids)
    )
    return PieceModel.of(dict(zip(pieces, scores.tolist(), strict=True)))
