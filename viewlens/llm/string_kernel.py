"""A support vector machine using the gap-weighted subsequence kernel and Nyström landmarks.

Two strings are similar if they share character subsequences of length three (triples), with a decay
factor per skipped character. See Lodhi et al., "Text Classification using String Kernels"
(2002), and Williams and Seeger, "Using the Nyström Method to Speed Up Kernel Machines" (2001).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np

from viewlens.llm.words import Strings

DECAY = 0.6

_MAX_LETTERS = 125
_OTHER, _START, _END, _FIRST_LETTER = range(4)
_CELLS_PER_BATCH = 2**17
_L2_PENALTY = 0.01


class SubsequenceKernel:
    """Kernel between short strings and landmarks, normalised to 1 for identical strings.

    Start and end markers count as characters. To bound the number of triples, letters outside the
    125 most frequent in the landmarks share a single out-of-vocabulary symbol.
    """

    def __init__(self, landmarks: Strings):
        self._landmarks = landmarks
        letters, counts = np.unique(landmarks.points, return_counts=True)
        letters = letters[np.argsort(-counts, kind="stable")[:_MAX_LETTERS]]
        self._alphabet = _FIRST_LETTER + len(letters)
        self._symbols = np.full(letters.max(initial=0) + 2, _OTHER, np.intp)
        self._symbols[letters] = np.arange(_FIRST_LETTER, self._alphabet)

    def matrix(self, strings: Strings) -> np.ndarray:
        """Compute the kernel matrix, with one row per string and one column per landmark."""
        active_triples = np.flatnonzero(self.combination(np.ones(len(self._landmarks))))
        feature_index = np.full(self._alphabet**3, len(active_triples))
        feature_index[active_triples] = np.arange(len(active_triples))
        features = np.zeros((len(active_triples) + 1, len(self._landmarks)), np.float32)
        for rows, triples, weights, norms in self._expand(self._landmarks):
            np.add.at(
                features, (feature_index[triples], rows), weights[:, None] / norms
            )

        values = np.empty((len(strings), len(self._landmarks)), np.float32)
        for rows, triples, weights, norms in self._expand(strings):
            for row, feature_ids, norm in zip(rows, feature_index[triples.T], norms):
                values[row] = weights @ features[feature_ids] / norm
        return values

    def combination(self, coefficients: np.ndarray) -> np.ndarray:
        """Return a weighted sum of the landmark feature vectors, with one weight per triple."""
        table = np.zeros(self._alphabet**3)
        for rows, triples, weights, norms in self._expand(self._landmarks):
            np.add.at(table, triples, weights[:, None] * coefficients[rows] / norms)
        return table.astype(np.float32)

    def against(self, combination: np.ndarray, strings: Strings) -> np.ndarray:
        """Compute ``matrix(strings) @ coefficients`` at the cost of a single landmark."""
        values = np.empty(len(strings), np.float32)
        for rows, triples, weights, norms in self._expand(strings):
            values[rows] = weights @ combination.take(triples) / norms
        return values

    def _expand(self, strings: Strings) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield row indices, triples, gap weights and norms for batches of equal-length strings."""
        lengths = np.diff(strings.offsets)
        symbols = self._symbols.take(strings.points, mode="clip")
        for length in np.flatnonzero(np.bincount(lengths)):
            (first, second, third), weights = _weighted_index_triples(length + 2)
            bucket = np.flatnonzero(lengths == length)
            for rows in np.array_split(
                bucket, len(bucket) * len(weights) // _CELLS_PER_BATCH + 1
            ):
                text = np.empty((length + 2, len(rows)), np.intp)
                text[0], text[-1] = _START, _END
                text[1:-1] = symbols[strings.offsets[rows] + np.arange(length)[:, None]]
                triples = (text * self._alphabet**2)[first]
                triples += (text * self._alphabet)[second]
                triples += text[third]
                yield rows, triples, weights, _kernel_norms(text.astype(np.uint8))


@dataclass(frozen=True)
class KernelSVM:
    """A fitted kernel SVM. A positive margin predicts the positive class."""

    kernel: SubsequenceKernel
    combination: np.ndarray
    bias: float

    def margins(self, strings: Strings) -> np.ndarray:
        return self.kernel.against(self.combination, strings) + self.bias


def fit_kernel_svm(examples: dict[str, float], landmarks: list[str]) -> KernelSVM:
    """Fit an SVM in the span of the landmarks.

    The sign of each value in ``examples`` is the class label; its magnitude is the sample weight.
    """
    kernel = SubsequenceKernel(Strings.of(landmarks))
    eigvals, eigvecs = np.linalg.eigh(
        kernel.matrix(Strings.of(landmarks)).astype(np.float64)
    )
    whitening = eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])
    features = kernel.matrix(Strings.of(list(examples))) @ whitening.astype(np.float32)
    signed_weights = np.array(list(examples.values()), np.float32)
    coef = _fit_linear_svm(features, np.sign(signed_weights), np.abs(signed_weights))
    return KernelSVM(kernel, kernel.combination(whitening @ coef[:-1]), float(coef[-1]))


def _fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Minimise the squared hinge loss by Newton's method. The last coefficient is the bias."""
    features = np.column_stack([features, np.ones(len(features), np.float32)])
    coef = np.zeros(features.shape[1], np.float32)

    def loss(coef: np.ndarray) -> float:
        return (
            weights @ np.maximum(1 - labels * (features @ coef), 0) ** 2
            + _L2_PENALTY * coef @ coef
        )

    while True:
        support = labels * (features @ coef) < 1
        scaled = features[support] * np.sqrt(weights[support, None])
        hessian = scaled.T @ scaled + _L2_PENALTY * np.eye(len(coef))
        target = np.linalg.solve(
            hessian, (weights * labels * support) @ features
        ).astype(np.float32)
        next_coef = min(
            (coef + (target - coef) / 2**halvings for halvings in range(8)), key=loss
        )
        if loss(next_coef) >= (1 - 1e-3) * loss(coef):
            return next_coef
        coef = next_coef


@cache
def _weighted_index_triples(length: int) -> tuple[np.ndarray, np.ndarray]:
    indices = np.array(list(combinations(range(length), 3))).T.copy()
    return indices, (DECAY ** (indices[2] - indices[0] - 2)).astype(np.float32)


def _kernel_norms(text: np.ndarray) -> np.ndarray:
    """Compute ``sqrt(K(x, x))`` for each column using the standard kernel recurrence."""
    length = len(text)
    distance = np.subtract.outer(np.arange(length), np.arange(length))
    decay = np.tril(DECAY ** (distance - 1.0), -1).astype(np.float32)
    scores = matches = (text[:, None] == text).astype(np.float32)
    for _ in range(2):
        scores = matches * (
            decay @ (decay @ scores.reshape(length, -1)).reshape(matches.shape)
        )
    return np.sqrt(scores.sum(axis=(0, 1)))
