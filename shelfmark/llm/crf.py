"""A linear-chain conditional random field with two labels, 0 and 1 (Lafferty et al., 2001)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from shelfmark.llm.arrays import concat_ranges


@dataclass(frozen=True)
class LinearChainCRF:
    """Binary CRF that scores ``features @ weights`` per label 1 and ``transitions[a, b]`` per ``a``-to-``b`` step."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence using Viterbi decoding. Ties resolve to label 1."""
        (t00, t01), (t10, t11) = self.transitions.tolist()
        emissions = (features @ self.weights).tolist()
        labels = []
        for start, end in pairwise(offsets.tolist()):
            if start == end:
                continue
            score0 = 0.0
            score1 = emissions[start]
            backpointers = []
            for emission in emissions[start + 1 : end]:
                backpointers.append(
                    (score1 + t10 >= score0 + t00, score1 + t11 >= score0 + t01)
                )
                score0, score1 = (
                    max(score0 + t00, score1 + t10),
                    max(score0 + t01, score1 + t11) + emission,
                )
            path = [score1 >= score0]
            for backpointer in reversed(backpointers):
                path.append(backpointer[path[-1]])
            labels += reversed(path)
        return np.array(labels, bool)

    def expected_counts(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute each element's marginal for label 1 and the expected transition counts, using forward-backward."""
        positions = concat_ranges(0, np.diff(offsets))
        timesteps = np.split(
            np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))[:-1]
        )[1:]
        unary = _normalize_pairs(
            np.column_stack(
                [
                    np.ones(len(positions)),
                    np.exp((features @ self.weights).clip(-50, 50)),
                ]
            )
        )
        exp_trans = np.exp(self.transitions)
        forward = unary.copy()
        backward = np.ones_like(unary)
        counts = np.zeros((2, 2))
        for idx in timesteps:
            forward[idx] = _normalize_pairs((forward[idx - 1] @ exp_trans) * unary[idx])
        for idx in reversed(timesteps):
            weighted = unary[idx] * backward[idx]
            message = weighted @ exp_trans.T
            counts += exp_trans * (
                (
                    forward[idx - 1]
                    / (forward[idx - 1] * message).sum(1, keepdims=True)
                ).T
                @ weighted
            )
            backward[idx - 1] = _normalize_pairs(message)
        return _normalize_pairs(forward * backward)[:, 1], counts

    def refit(
        self,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        l2_reg: float = 1.0,
        n_steps: int = 150,
    ) -> LinearChainCRF:
        """Maximize the likelihood of the labels with Adam, under a Gaussian prior centered on this model.

        ``l2_reg`` is the prior's precision. A small training set changes the model little; an empty one is a no-op.
        """
        if not len(labels):
            return self
        successor_idx = np.flatnonzero(concat_ranges(0, np.diff(offsets)))
        observed = np.bincount(
            2 * labels[successor_idx - 1] + labels[successor_idx], minlength=4
        )
        prior = np.concatenate([self.weights, self.transitions.ravel()])
        model = self
        theta = prior
        first_moment = 0.0
        second_moment = 0.0
        for step in range(1, n_steps + 1):
            marginals, expected = model.expected_counts(features, offsets)
            grad = np.append(
                (labels - marginals) @ features, observed - expected.ravel()
            ) - l2_reg * (theta - prior)
            first_moment = 0.9 * first_moment + 0.1 * grad
            second_moment = 0.9 * second_moment + 0.1 * grad**2
            learning_rate = 0.3 * (1 - step / (n_steps + 1)) / np.sqrt(1 - 0.9**step)
            theta = theta + learning_rate * first_moment / (
                np.sqrt(second_moment) + 1e-8
            )
            model = LinearChainCRF(theta[:-4], theta[-4:].reshape(2, 2))
        return model


def _normalize_pairs(pairs: np.ndarray) -> np.ndarray:
    return pairs / (pairs[:, :1] + pairs[:, 1:])
