"""Word probabilities marginalised over all segmentations into subword pieces.

Words are split into independent spans at every byte boundary that no piece crosses, and spans of
similar length are processed as one vectorised batch. As a result, URLs, encoded data and scripts
without spaces cost about the same per byte as ordinary words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from shelfproof.llm.batches import RaggedArray, find_run_bounds, iter_row_slices

# Words are encoded with a leading space and contain no other whitespace, so a newline can safely
# mark the end of a text.
END_MARKER = b"\n"

_BYTES_PER_BATCH = 1 << 18
# Approximate fixed overhead of one forward step, measured in probability additions.
_STEP_COST = 500
_ZIPF_SHIFT = 10


class Vocabulary:
    """A unigram model over subword pieces, stored as bytes in a trie.

    Attributes:
        log_probabilities: natural log-probabilities, in the same order as `pieces`.
    """

    def __init__(self, weights: Mapping[bytes, float]):
        """`weights` need not be normalised. Missing single-byte pieces get the minimum weight."""
        min_weight = min(weights.values())
        weights = {bytes([byte]): min_weight for byte in range(256)} | dict(weights)
        self.pieces = list(weights)
        self.log_probabilities = np.log(
            np.array(list(weights.values())) / sum(weights.values())
        )

        nodes = {b"": 0}
        for piece in self.pieces:
            for length in range(1, len(piece) + 1):
                nodes.setdefault(piece[:length], len(nodes))
        edges = np.array(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in nodes if prefix]
        )
        self._edges = np.sort(edges)
        self._children = np.argsort(edges) + 1
        # Sentinel ids: `_impossible` (p = 0) means no piece matches; `_certain` (p = 1) is padding.
        self._impossible = len(weights)
        self._certain = len(weights) + 1
        self._weights = np.append(self.log_probabilities, [-np.inf, 0])
        self._piece_at = np.full(
            len(nodes), self._impossible, np.min_scalar_type(self._certain)
        )
        self._piece_at[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> Vocabulary:
        """Load the pieces and scores of a SentencePiece model.

        Unigram scores are log-probabilities and are used directly. BPE scores are integers that
        only rank the pieces, so they are converted to weights using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=model_file)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        piece_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array([model.get_score(i) for i in piece_ids])
        ranks = np.argsort(np.argsort(-scores, stable=True))
        weights = (
            1 / (ranks + _ZIPF_SHIFT) if (scores % 1 == 0).all() else np.exp(scores)
        )
        pieces = (model.id_to_piece(i).replace("▁", " ").encode() for i in piece_ids)
        return cls(dict(zip(pieces, weights.tolist())))

    def reweighted(self, counts: np.ndarray, prior_weight: float) -> Vocabulary:
        """Re-estimate from `counts`, smoothed with `prior_weight` pseudo-counts from this model."""
        weights = counts + prior_weight * np.exp(self.log_probabilities)
        return Vocabulary(dict(zip(self.pieces, weights.tolist())))

    def log_marginals(self, tokens: pa.Array) -> np.ndarray:
        """Return the natural log-probability of each token. A token is a word or `END_MARKER`."""
        marginals = np.zeros(len(tokens))
        for token_indices, arcs in self._lattices(tokens):
            np.add.at(marginals, token_indices, self._forward(arcs)[-1])
        return marginals

    def expected_counts(self, tokens: pa.Array, token_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece under the posterior over segmentations."""
        counts = np.zeros(len(self.pieces))
        for token_indices, arcs in self._lattices(tokens):
            forward = self._forward(arcs)
            backward = self._forward(_reverse_arcs(arcs))[::-1]
            for length in range(1, arcs.shape[1] + 1):
                last_byte, span = np.nonzero(arcs[:, -length] < self._impossible)
                piece_ids = arcs[last_byte, -length, span]
                context_log_probs = (
                    forward[last_byte + 1 - length, span]
                    + backward[last_byte + 1, span]
                )
                posteriors = np.exp(
                    context_log_probs
                    - forward[-1, span]
                    + self._weights.take(piece_ids)
                )
                np.add.at(
                    counts, piece_ids, posteriors * token_counts[token_indices[span]]
                )
        return counts

    @cached_property
    def _child_at(self) -> np.ndarray:
        """The trie's (node, byte) lookup table, 0 for no child. Built lazily where it is used."""
        table = np.zeros(
            len(self._piece_at) << 8, np.min_scalar_type(len(self._piece_at))
        )
        table[self._edges] = self._children
        return table

    def _lattices(self, tokens: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield token indices and arcs (byte, length, span) per batch of similar-length spans."""
        space_prefixed = pc.binary_join_element_wise(b"", tokens, b" ")
        data, bounds = RaggedArray.of_bytes(
            pc.if_else(pc.equal(tokens, END_MARKER), tokens, space_prefixed)
        )
        for row_slice in iter_row_slices(bounds, _BYTES_PER_BATCH):
            batch_bounds = bounds[row_slice.start : row_slice.stop + 1]
            words = RaggedArray(
                data[batch_bounds[0] : batch_bounds[-1]], batch_bounds - batch_bounds[0]
            )
            arcs, match_lengths = self._arcs(words)
            positions = np.arange(len(match_lengths))
            ends = (
                np.flatnonzero(
                    np.maximum.accumulate(positions + match_lengths) == positions + 1
                )
                + 1
            )
            sizes = np.diff(ends, prepend=0)
            starts = ends - sizes
            max_piece_lens = np.maximum.reduceat(match_lengths, starts)
            token_indices = (
                row_slice.start + np.searchsorted(words.bounds, starts, "right") - 1
            )
            for spans in _group_by_size(sizes):
                offsets = np.arange(sizes[spans].max())[:, None]
                padded = np.where(offsets < sizes[spans], starts[spans] + offsets, -1)
                yield token_indices[spans], arcs[-max_piece_lens[spans].max() :].take(
                    padded, 1
                ).swapaxes(0, 1)

    def _arcs(self, words: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return piece ids by end byte (longest first) and the longest match length by start byte.

        The piece id array has one extra column for padding.
        """
        data, arcs_by_length = words.values, []
        has_next = np.ones(len(data), bool)
        has_next[words.bounds[1:] - 1] = False
        match_lengths = np.ones(len(data), np.int32)
        ends = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        while len(ends):
            nodes = self._child_at.take(nodes << 8 | data.take(ends))
            piece_ids = self._piece_at.take(nodes)
            match_lengths[ends[piece_ids != self._impossible] - len(arcs_by_length)] = (
                len(arcs_by_length) + 1
            )
            arcs_by_length.append(
                np.full(len(data) + 1, self._impossible, piece_ids.dtype)
            )
            arcs_by_length[-1][ends] = piece_ids
            active = (nodes > 0) & has_next.take(ends)
            ends = ends[active] + 1
            nodes = nodes[active].astype(np.int64)
        arcs_by_length[0][-1] = self._certain
        return np.stack(arcs_by_length[::-1]), match_lengths

    def _forward(self, arcs: np.ndarray) -> np.ndarray:
        """Compute the log-probability of every prefix of every span, including the empty prefix.

        A small batch of long spans uses a blocked scan, vectorised across blocks. The first pass
        computes each block's transfer matrix from every position where a piece can enter it.
        Chaining those matrices gives each block's true initial state for the second pass.
        """
        n_bytes, max_piece_len, n_spans = arcs.shape
        state = np.zeros((max_piece_len, n_spans))
        if n_bytes < 4 * max_piece_len**2 or n_spans * max_piece_len**2 > _STEP_COST:
            return self._advance(state, arcs)[max_piece_len - 1 :]

        block_size = math.isqrt(n_bytes - 1) + 1
        blocks = np.pad(
            arcs,
            [(0, -n_bytes % block_size), (0, 0), (0, 0)],
            constant_values=self._certain,
        )
        blocks = blocks.reshape(-1, block_size, max_piece_len, n_spans).transpose(
            1, 2, 0, 3
        )
        transfer_matrices = np.empty((max_piece_len, *blocks.shape[1:]))
        for position, entry_state in enumerate(
            np.where(np.eye(max_piece_len), 0, -np.inf)
        ):
            transfer_matrices[position] = self._advance(
                entry_state[:, None, None], blocks
            )[-max_piece_len:]
        initial_states = np.empty(blocks.shape[1:])
        for block in range(initial_states.shape[1]):
            initial_states[:, block] = state
            state = np.logaddexp.reduce(state[:, None] + transfer_matrices[:, :, block])
        forward = (
            self._advance(initial_states, blocks)[max_piece_len:]
            .swapaxes(0, 1)
            .reshape(-1, n_spans)
        )
        return np.vstack([np.zeros(n_spans), forward[:n_bytes]])

    def _advance(self, state: np.ndarray, arcs: np.ndarray) -> np.ndarray:
        """Run the forward recurrence byte by byte from `state`, the latest prefix log-probabilities."""
        max_piece_len = len(state)
        forward = np.empty((max_piece_len + len(arcs), *arcs.shape[2:]))
        forward[:max_piece_len] = state
        for position, piece_ids in enumerate(arcs):
            path_scores = forward[
                position : position + max_piece_len
            ] + self._weights.take(piece_ids)
            forward[position + max_piece_len] = np.logaddexp.reduce(path_scores)
        return forward


def _group_by_size(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Group indices into buckets whose sizes differ by less than a factor of 1.5."""
    buckets = (np.log(sizes) / math.log(1.5)).astype(np.uint8)
    order = np.argsort(buckets, stable=True)
    return (
        order[start:end] for start, end in pairwise(find_run_bounds(buckets[order]))
    )


def _reverse_arcs(arcs: np.ndarray) -> np.ndarray:
    """Return the arcs of the reversed spans, for the backward pass."""
    lengths = range(arcs.shape[1], 0, -1)
    return np.stack(
        [np.roll(arcs[::-1, -length], length - 1, axis=0) for length in lengths], axis=1
    )
