"""Forward-backward inference in a linear-chain conditional random field.

See Lafferty et al., "Conditional Random Fields" (2001). A batch's sequences are concatenated and
split into chunks processed in lockstep, so long texts take no more vectorized steps than short ones.
"""

import numpy as np

_CHUNK_SIZE = 48
_SETTLED = 1e-5
_MIN_SCORE = -30.0


class Posterior:
    """Posterior distribution over label sequences, given per-position emission scores."""

    def __init__(
        self, scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
    ):
        self._is_edge = np.zeros(len(scores) + 1, bool)
        self._is_edge[offsets] = True
        self._moves = np.exp(transitions - transitions.max()).astype(np.float32)
        scores = np.ascontiguousarray(scores.T, np.float32)
        self._potentials = np.exp(np.maximum(scores - scores.max(axis=0), _MIN_SCORE))
        self._forward = _forward_messages(
            self._potentials, self._is_edge[:-1], self._moves
        )
        reversed_messages = _forward_messages(
            self._potentials[:, ::-1], self._is_edge[:0:-1], self._moves.T
        )
        self._backward = reversed_messages[:, ::-1]

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        joint = self._forward * self._potentials * self._backward
        return (joint / joint.sum(axis=0)).T

    def transition_counts(self) -> np.ndarray:
        """Return the expected count of each label-to-label transition."""
        forward = (self._forward * self._potentials)[:, :-1].astype(np.float64)
        backward = (self._backward * self._potentials)[:, 1:].astype(np.float64)
        weights = ~self._is_edge[1:-1] / (self._moves.T @ forward * backward).sum(
            axis=0
        )
        return (forward * weights) @ backward.T * self._moves


def _forward_messages(
    potentials: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute the forward message into each position from the earlier positions in its sequence.

    Each chunk starts from a uniform message and is recomputed until the previous chunk's output
    converges. The initial message's influence decays quickly, so two passes are usually enough.
    """
    num_labels, length = potentials.shape
    padding = -length % _CHUNK_SIZE
    potentials = np.pad(potentials, ((0, 0), (0, padding)), constant_values=1)
    potentials = (
        potentials.reshape(num_labels, -1, _CHUNK_SIZE).transpose(2, 0, 1).copy()
    )
    is_start = (
        np.pad(is_start, (0, padding), constant_values=True)
        .reshape(-1, _CHUNK_SIZE)
        .T.copy()
    )

    num_chunks = potentials.shape[2]
    messages = np.empty_like(potentials)
    incoming = np.ones((num_labels, num_chunks + 1), np.float32)
    stale_chunks = np.arange(num_chunks)
    while len(stale_chunks):
        message = incoming[:, stale_chunks]
        for step in range(_CHUNK_SIZE):
            message[:, np.flatnonzero(is_start[step].take(stale_chunks))] = 1
            messages[step][:, stale_chunks] = message
            message = transitions.T @ (
                message * potentials[step].take(stale_chunks, axis=1)
            )
            message /= message.sum(axis=0)
        next_chunks = stale_chunks + 1
        changed = (np.abs(message - incoming[:, next_chunks]) > _SETTLED * message).any(
            axis=0
        )
        incoming[:, next_chunks] = message
        stale_chunks = next_chunks[changed & (next_chunks < num_chunks)]
    return messages.transpose(1, 2, 0).reshape(num_labels, -1)[:, :length]
