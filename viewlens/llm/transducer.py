"""Run a deterministic transducer over all chunks of its input at once.

A chunk's entry state depends on the preceding chunks, so each chunk is first reduced to a map from
entry state to exit state. Map composition is associative, so a prefix scan computes the actual
entry states in a logarithmic number of steps. See Ladner and Fischer, "Parallel Prefix
Computation" (1980), and Mytkowicz et al., "Data-Parallel Finite-State Machines" (2014).
"""

import numpy as np

CHUNK_SYMBOLS = 120


class Transducer:
    """A finite-state transducer starting in state 0. Both tables are indexed by [state, symbol]."""

    def __init__(self, next_state: np.ndarray, output: np.ndarray):
        self._next_state = next_state
        self._output = output
        self._maps, self._next_map = _reachable_maps(next_state)

    def run(self, symbols: np.ndarray) -> np.ndarray:
        """Return the transition output for each input symbol."""
        padded = np.pad(symbols, (0, -len(symbols) % CHUNK_SYMBOLS))
        steps = np.ascontiguousarray(padded.reshape(-1, CHUNK_SYMBOLS).T)
        alphabet_size = self._next_state.shape[1]

        chunk_maps = np.zeros(steps.shape[1], np.intp)
        for step in steps:
            chunk_maps = self._next_map.take(chunk_maps * alphabet_size + step)

        states = np.zeros_like(chunk_maps)
        states[1:] = compose_prefixes(self._maps[chunk_maps])[:-1, 0]

        outputs = np.empty(steps.shape, self._output.dtype)
        for i, step in enumerate(steps):
            transitions = states * alphabet_size + step
            outputs[i] = self._output.take(transitions)
            states = self._next_state.take(transitions)
        return outputs.T.ravel()[: len(symbols)]


def compose_prefixes(maps: np.ndarray) -> np.ndarray:
    """Compute an inclusive prefix scan where row ``i`` composes state maps 0 to ``i`` in order."""
    composed, stride = maps.copy(), 1
    while stride < len(maps):
        composed[stride:] = np.take_along_axis(
            composed[stride:], composed[:-stride], axis=1
        )
        stride *= 2
    return composed


def _reachable_maps(next_state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all reachable state maps and the per-symbol transition table between them.

    This lets a chunk track every possible entry state with a single lookup per symbol.
    """
    maps = [tuple(range(len(next_state)))]
    map_ids, successors = {maps[0]: 0}, []
    for state_map in maps:
        next_maps = [tuple(column) for column in next_state[list(state_map)].T.tolist()]
        for next_map in next_maps:
            if map_ids.setdefault(next_map, len(maps)) == len(maps):
                maps.append(next_map)
        successors.append([map_ids[next_map] for next_map in next_maps])
    return np.array(maps), np.array(successors)
