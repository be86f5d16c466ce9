"""A linear-chain conditional random field (CRF) with batched training and decoding.

Sequences are concatenated: `features` has one row of feature indices per token, and `bounds` holds
the sequence offsets. Tag 0 is the background tag, which also serves as the start and end state.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np

from shelfproof.llm.batches import find_run_bounds
from shelfproof.llm.optimize import minimize

_TOKENS_PER_BATCH = 8192


class LinearChainCRF(NamedTuple):
    """Emission weights (feature by tag) and transition weights (tag by next tag)."""

    emissions: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        total = self.emissions.take(features[:, 0], axis=0)
        for column in features.T[1:]:
            total += self.emissions.take(column, axis=0)
        return total

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the most probable tags, splitting sequences at tokens that must be background."""
        candidates = self._doubtful(features)
        tags = np.zeros(len(features), np.int64)
        sequence_ids = np.searchsorted(bounds, candidates, "right")
        segment_bounds = find_run_bounds(
            candidates - np.arange(len(candidates)) + sequence_ids
        )
        tags[candidates] = viterbi(
            self.scores(features[candidates]), self.transitions, segment_bounds
        )
        return tags

    def _doubtful(self, features: np.ndarray) -> np.ndarray:
        """Return the indices of tokens that could have a non-background tag on the best path.

        Pruning the rest is lossless: a tagged span must outscore the background on the same tokens.
        Summing each token's best tag and transition gives an upper bound on that margin, and prefix
        sums give the highest bound over all spans containing each token.
        """
        if len(self.transitions) == 1:
            return np.empty(0, np.int64)
        transition_margins = self.transitions - self.transitions[0, 0]
        gains = np.zeros(len(features) + 1)
        for start in range(0, len(features), _TOKENS_PER_BATCH):
            scores = self.scores(features[start : start + _TOKENS_PER_BATCH]).T.copy()
            best_scores = (scores[1:] + transition_margins.max(axis=0)[1:, None]).max(
                axis=0
            )
            gains[start + 1 : start + 1 + _TOKENS_PER_BATCH] = best_scores - scores[0]
        prefix_sums = np.cumsum(gains)
        max_gains = np.maximum.accumulate(prefix_sums[:0:-1])[
            ::-1
        ] - np.minimum.accumulate(prefix_sums[:-1])
        return np.flatnonzero(max_gains + transition_margins[1:, 0].max() >= 0)


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Decode non-empty sequences, vectorised across sequences. Ties go to the lower tag."""
    steps = _batch_by_timestep(bounds)
    best_scores = scores.copy()
    best_scores[bounds[:-1]] += transitions[0]
    backpointers = np.zeros(scores.shape, np.uint8)
    for tokens in steps:
        path_scores = best_scores[tokens - 1, None, :] + transitions.T
        backpointers[tokens] = path_scores.argmax(axis=2)
        best_scores[tokens] += path_scores.max(axis=2)
    tags = np.zeros(len(scores), np.int64)
    last_tokens = bounds[1:] - 1
    tags[last_tokens] = (best_scores[last_tokens] + transitions[:, 0]).argmax(axis=1)
    for tokens in reversed(steps):
        tags[tokens - 1] = backpointers[tokens, tags[tokens]]
    return tags


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    bounds: np.ndarray,
    shape: tuple[int, int],
    ridge: float,
    iterations: int,
) -> LinearChainCRF:
    """Fit a CRF by L2-regularised maximum likelihood. `shape` is (n_features, n_tags)."""
    loss_fn = partial(chain_loss, features, tags, np.unique(bounds), shape[1], ridge)
    weights = minimize(loss_fn, np.zeros(sum(shape) * shape[1]), iterations)
    return _unpack_weights(weights.astype(np.float32), shape[1])


def chain_loss(
    features: np.ndarray,
    tags: np.ndarray,
    bounds: np.ndarray,
    n_tags: int,
    ridge: float,
    weights: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Compute the regularised negative log-likelihood and gradient by scaled forward-backward."""
    model = _unpack_weights(weights, n_tags)
    steps = _batch_by_timestep(bounds)
    scores = model.scores(features)
    first_tokens = bounds[:-1]
    last_tokens = bounds[1:] - 1
    scores -= scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(model.transitions)

    prev_forward = np.zeros_like(scores)
    forward = np.zeros_like(scores)
    scale = np.ones((len(tags), 1))
    prev_forward[first_tokens, 0] = 1
    for step, tokens in enumerate([first_tokens, *steps]):
        if step:
            prev_forward[tokens] = forward[tokens - 1]
        unscaled = prev_forward[tokens] @ exp_transitions * exp_scores[tokens]
        scale[tokens] = unscaled.sum(axis=1, keepdims=True)
        forward[tokens] = unscaled / scale[tokens]
    end_scale = forward[last_tokens] @ exp_transitions[:, :1]
    backward = np.zeros_like(scores)
    backward[last_tokens] = exp_transitions[:, 0] / end_scale
    for tokens in reversed(steps):
        backward[tokens - 1] = (
            exp_scores[tokens] * backward[tokens] / scale[tokens] @ exp_transitions.T
        )

    prev_tags = np.roll(tags, 1)
    prev_tags[first_tokens] = 0
    observed = np.zeros_like(exp_transitions)
    np.add.at(observed, (prev_tags, tags), 1)
    np.add.at(observed, (tags[last_tokens], 0), 1)
    residuals = forward * backward
    expected = prev_forward.T @ (exp_scores * backward / scale) * exp_transitions
    expected[:, 0] += residuals[last_tokens].sum(axis=0)
    residuals[np.arange(len(tags)), tags] -= 1
    emission_grad = [
        sum(
            np.bincount(column, tag_residuals, len(model.emissions))
            for column in features.T
        )
        for tag_residuals in np.ascontiguousarray(residuals.T)
    ]
    gold_score = (
        scores[np.arange(len(tags)), tags].sum() + (observed * model.transitions).sum()
    )
    loss = (
        np.log(scale).sum()
        + np.log(end_scale).sum()
        - gold_score
        + ridge * (weights @ weights) / 2
    )
    gradient = np.vstack([np.transpose(emission_grad), expected - observed])
    return loss, gradient.ravel() + ridge * weights


def _unpack_weights(weights: np.ndarray, n_tags: int) -> LinearChainCRF:
    matrix = weights.reshape(-1, n_tags)
    return LinearChainCRF(matrix[:-n_tags], matrix[-n_tags:])


def _batch_by_timestep(bounds: np.ndarray) -> list[np.ndarray]:
    """Group token indices by timestep, from each sequence's second token, in bounded batches."""
    steps, tokens, ends = [], bounds[:-1], bounds[1:]
    while (has_next := tokens + 1 < ends).any():
        tokens, ends = tokens[has_next] + 1, ends[has_next]
        steps += [
            tokens[i : i + _TOKENS_PER_BATCH]
            for i in range(0, len(tokens), _TOKENS_PER_BATCH)
        ]
    return steps
