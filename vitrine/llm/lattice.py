"""Batched subword segmentation lattices, marginalized with the forward algorithm."""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from vitrine.llm.piece_model import SPACE_MARKER

_CODE_POINTS = 0x110000

# These limit the memory used by a single forward or backward pass.
_WORDS_PER_LATTICE = 8192
_LANGUAGES_PER_PASS = 16

# An out-of-vocabulary character maps to a fallback piece for its 128-code-point range, which indicates its script.
_RANGE_BITS = 7
_RANGES = 1024


class Lattice(NamedTuple):
    """Segmentation lattice whose nodes are character boundaries. Word `w` spans nodes `firsts[w]` to `lasts[w]`.

    Edge `e` represents piece `pieces[e]` from node `sources[e]` to node `targets[e]` of word `words[e]`.
    """

    firsts: np.ndarray
    lasts: np.ndarray
    words: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray

    def _sweep(
        self,
        log_weights: np.ndarray,
        roots: np.ndarray,
        from_nodes: np.ndarray,
        to_nodes: np.ndarray,
    ) -> np.ndarray:
        """Compute the log of the total path weight from a word's root to each node, vectorized across words."""
        totals = np.full((self.lasts[-1] + 1, *log_weights.shape[1:]), -np.inf)
        totals[roots] = 0.0
        depths = np.abs(from_nodes - roots[self.words])
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        for edges in np.split(order, np.flatnonzero(np.diff(depths[order])) + 1):
            next_nodes = to_nodes[edges]
            path_scores = totals.take(from_nodes[edges], axis=0) + log_weights.take(
                edges, axis=0
            )
            totals[next_nodes] = np.logaddexp(
                totals.take(next_nodes, axis=0), path_scores
            )
        return totals

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Compute (words, languages) log-likelihoods from (pieces, languages) log probabilities."""
        groups = np.array_split(
            log_probabilities,
            math.ceil(log_probabilities.shape[1] / _LANGUAGES_PER_PASS),
            axis=1,
        )
        forward_scores = (
            self._sweep(
                group.take(self.pieces, axis=0), self.firsts, self.sources, self.targets
            )
            for group in groups
        )
        return np.hstack([totals[self.lasts] for totals in forward_scores])

    def edge_posteriors(self, log_weights: np.ndarray) -> np.ndarray:
        """Compute each edge's posterior probability by forward-backward, given one log weight per edge."""
        forward = self._sweep(log_weights, self.firsts, self.sources, self.targets)
        backward = self._sweep(log_weights, self.lasts, self.targets, self.sources)
        return np.exp(
            forward[self.sources]
            + log_weights
            + backward[self.targets]
            - forward[self.lasts][self.words]
        )


class Vocabulary:
    """A trie of subword pieces, with lookups vectorized across all positions of all words."""

    def __init__(self, pieces: Sequence[str]):
        piece_to_id = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        prefixes = sorted(
            {piece[:length] for piece in pieces for length in range(1, len(piece) + 1)}
        )
        nodes = {"": -1} | {prefix: node for node, prefix in enumerate(prefixes)}
        self._steps = pd.Index(
            [nodes[prefix[:-1]] * _CODE_POINTS + ord(prefix[-1]) for prefix in prefixes]
        )
        self._piece_at = np.array(
            [piece_to_id.get(prefix, -1) for prefix in prefixes] + [-1]
        )
        self._n_listed = len(pieces)
        self.size = len(pieces) + _RANGES

    def lattices(self, words: pa.Array) -> Iterator[tuple[slice, Lattice]]:
        """Yield a slice and lattice for each consecutive block of words, prefixing each word with `SPACE_MARKER`."""
        for start in range(0, len(words), _WORDS_PER_LATTICE):
            block = slice(start, start + _WORDS_PER_LATTICE)
            yield block, self._lattice(words[block].to_numpy(zero_copy_only=False))

    def _lattice(self, words: Sequence[str]) -> Lattice:
        text = SPACE_MARKER + f" {SPACE_MARKER}".join(words) + " "
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
        is_word_end = code_points == ord(" ")
        word_ends = np.flatnonzero(is_word_end)
        starts = np.flatnonzero(~is_word_end)

        edges = []
        nodes, length = np.full(len(starts), -1), 1
        while len(starts):
            nodes = self._steps.get_indexer(
                nodes * _CODE_POINTS + code_points[starts + length - 1]
            )
            pieces = self._piece_at[nodes]
            if length == 1:
                pieces = np.where(
                    pieces < 0,
                    self._n_listed + (code_points[starts] >> _RANGE_BITS) % _RANGES,
                    pieces,
                )
            sources = starts[pieces >= 0]
            edges.append((sources, sources + length, pieces[pieces >= 0]))
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            length = length + 1

        sources, targets, pieces = map(np.concatenate, zip(*edges))
        return Lattice(
            np.append(0, word_ends[:-1] + 1),
            word_ends,
            np.cumsum(is_word_end)[sources],
            sources,
            targets,
            pieces,
        )
