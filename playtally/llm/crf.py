"""A linear-chain conditional random field over categorical features.

A sequence of n tokens is represented as an integer array with n columns. Each row holds one feature index per token.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_TRAINING_CHAIN_LENGTH = 64
_DECODE_BLOCK_TOKENS = 192


@dataclass(frozen=True)
class Crf:
    """CRF parameters: emission scores in `weights[feature, tag]` and transition scores in `transitions[tag, next]`."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score of each tag at each token."""
        return sum(self.weights.take(row, axis=0) for row in features)


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    shape: tuple[int, int],
    steps: int = 60,
    l2: float = 0.3,
) -> Crf:
    """Maximise the L2-regularised log-likelihood of `tags` with RMSProp. `shape` is (n_features, n_tags).

    The tokens are split into equal-length chains so that forward-backward can be vectorised across them.
    """
    n_tokens = len(tags) - len(tags) % _TRAINING_CHAIN_LENGTH
    features, observed = features[:, :n_tokens], np.eye(shape[1])[tags[:n_tokens]]
    chains = observed.reshape(-1, _TRAINING_CHAIN_LENGTH, shape[1])
    observed_transitions = np.einsum("cti,ctj->ij", chains[:, :-1], chains[:, 1:])

    parameters = np.zeros((sum(shape), shape[1]))
    model = Crf(parameters[: shape[0]], parameters[shape[0] :])
    squared_grads = np.ones_like(parameters)
    for _ in range(steps):
        marginals, expected_transitions = forward_backward(
            model.scores(features).reshape(chains.shape), model.transitions
        )
        residuals = np.ascontiguousarray(
            (observed - marginals.reshape(observed.shape)).T
        )
        weight_grad = np.stack(
            [
                sum(np.bincount(row, residual, shape[0]) for row in features)
                for residual in residuals
            ],
            axis=1,
        )
        gradient = (
            np.vstack([weight_grad, observed_transitions - expected_transitions])
            - l2 * parameters
        )
        squared_grads = 0.9 * squared_grads + gradient**2
        parameters += 0.4 * gradient / np.sqrt(squared_grads)
    return model


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal tag probabilities and expected transition counts for `scores[chain, token, tag]`."""
    emissions = np.exp(scores - scores.max(axis=2, keepdims=True)).swapaxes(0, 1)
    exp_transitions = np.exp(transitions)
    forward = emissions.copy()
    backward = emissions.copy()
    for token in range(1, len(emissions)):
        forward[token] *= _normalise(forward[token - 1]) @ exp_transitions
        backward[-1 - token] *= _normalise(backward[-token]) @ exp_transitions.T
    alpha, beta = forward[:-1], backward[1:]
    beta = beta / ((alpha @ exp_transitions) * beta).sum(axis=2, keepdims=True)
    marginals = np.concatenate(
        [alpha * (beta @ exp_transitions.T), _normalise(forward[-1:])]
    )
    return marginals.swapaxes(0, 1), exp_transitions * np.tensordot(
        alpha, beta, axes=([0, 1], [0, 1])
    )


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tag sequence for `scores[token, tag]`, assuming tag 0 precedes the first token.

    The tokens are split into blocks, which are decoded together for every possible preceding tag. The same recurrence
    is then applied across blocks to select the boundary tags, so the result matches token-by-token decoding exactly.
    """
    n_tags = len(transitions)
    n_padding = -len(scores) % _DECODE_BLOCK_TOKENS
    padding = np.tile(np.where(np.arange(n_tags), -np.inf, 0), (n_padding, 1))
    emissions = (
        np.vstack([padding, scores])
        .reshape(-1, _DECODE_BLOCK_TOKENS, n_tags)
        .transpose(1, 2, 0)
        .copy()
    )

    # Indexed as trellis[token, tag preceding the block, tag, block]
    trellis = np.empty((_DECODE_BLOCK_TOKENS, n_tags, *emissions.shape[1:]))
    trellis[0] = transitions[:, :, None] + emissions[0]
    for token in range(1, _DECODE_BLOCK_TOKENS):
        trellis[token] = (trellis[token - 1, :, :, None] + transitions[:, :, None]).max(
            axis=1
        ) + emissions[token]

    path_scores = np.where(np.arange(n_tags), -np.inf, 0)
    backpointers = []
    for block_scores in trellis[-1].transpose(2, 0, 1):
        candidate_scores = path_scores[:, None] + block_scores
        path_scores = candidate_scores.max(axis=0)
        backpointers.append(candidate_scores.argmax(axis=0))
    boundary_tags = [path_scores.argmax()]
    for backpointer in reversed(backpointers):
        boundary_tags.append(backpointer[boundary_tags[-1]])
    boundary_tags = np.array(boundary_tags[::-1])
    blocks = np.arange(len(backpointers))

    path = np.empty((_DECODE_BLOCK_TOKENS, len(blocks)), np.intp)
    path[-1] = boundary_tags[1:]
    for token in reversed(range(_DECODE_BLOCK_TOKENS - 1)):
        path[token] = (
            trellis[token, boundary_tags[:-1], :, blocks]
            + transitions.T[path[token + 1]]
        ).argmax(axis=1)
    return path.T.ravel()[n_padding:]


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
