"""Collinear chaining of seeds shared by two texts, and seed-and-extend alignment along a chain.

See Abouelhoda and Ohlebusch, "Chaining Algorithms for Multiple Genome Comparison" (2005), and Zhang
et al., "A Greedy Algorithm for Aligning DNA Sequences" (2000). Positions are word offsets. An
anchor is the pair of start positions of the same seed in the text and in its source.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence
from itertools import pairwise
from typing import NamedTuple

Anchor = tuple[int, int]

# Penalty per word skipped in either text. A matched word scores 1.
GAP_COST = 0.15
# (diagonal shift, text words consumed) for an insertion, a substitution and a deletion.
_EDIT_STEPS = ((-1, 1), (0, 1), (1, 0))
_LOOKAHEAD_EDITS = 6
_MAX_BRIDGED_WORDS = 12


class Alignment(NamedTuple):
    """A pair of aligned word ranges and an upper bound on their edit distance."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def length(self) -> int:
        return self.end - self.start


class MaxFenwickTree:
    """A Fenwick tree for prefix maximum queries. Updates can only increase values."""

    def __init__(self, size: int, min_value):
        self._tree = [min_value] * (size + 1)

    def raise_to(self, index: int, value) -> None:
        index += 1
        while index < len(self._tree):
            self._tree[index] = max(self._tree[index], value)
            index += index & -index

    def before(self, stop: int):
        """Return the maximum of the first ``stop`` values."""
        max_value = self._tree[0]
        while stop:
            max_value = max(max_value, self._tree[stop])
            stop -= stop & -stop
        return max_value


def chain_anchors(
    anchors: Iterable[Anchor], seed_words: int, spacing: int
) -> list[list[Anchor]]:
    """Group anchors into collinear chains, with the highest-scoring chain first.

    Anchors on the same diagonal at most ``spacing`` words apart are merged into one match.
    """
    matches: list[list[Anchor]] = []
    for pos, source_pos in sorted(
        anchors, key=lambda anchor: (anchor[1] - anchor[0], anchor[0])
    ):
        last = matches[-1][-1] if matches else None
        if last and source_pos - last[1] == pos - last[0] <= max(spacing, seed_words):
            matches[-1].append((pos, source_pos))
        else:
            matches.append([(pos, source_pos)])
    if len(matches) == 1:
        return matches

    lengths = [match[-1][0] - match[0][0] + seed_words for match in matches]
    scores, predecessors = score_chains(
        [(*match[0], n) for match, n in zip(matches, lengths)]
    )
    chains, visited = [], [False] * len(matches)
    for last in sorted(range(len(matches)), key=lambda i: -scores[i]):
        chain = []
        while last >= 0 and not visited[last]:
            chain += reversed(matches[last])
            visited[last], last = True, predecessors[last]
        if chain:
            chains.append(chain[::-1])
    return chains


def score_chains(
    matches: Sequence[tuple[int, int, int]],
) -> tuple[list[float], list[int]]:
    """Score the best chain ending at each (start, source start, length) match.

    Also returns each match's predecessor index in that chain, or -1. A sweep over the text inserts
    each match into the tree once it ends, keyed by its end in the source. The gap cost separates
    into one term per match, so finding the best predecessor is a prefix maximum query.
    """
    source_ends = sorted({source_pos + length for _, source_pos, length in matches})
    tree = MaxFenwickTree(len(source_ends), (float("-inf"), -1))
    events = [(pos, True, i) for i, (pos, _, _) in enumerate(matches)]
    events += [(pos + length, False, i) for i, (pos, _, length) in enumerate(matches)]
    scores = [0.0] * len(matches)
    predecessors = [-1] * len(matches)
    for event_pos, is_start, i in sorted(events):
        _, source_pos, length = matches[i]
        if is_start:
            value, candidate = tree.before(bisect_right(source_ends, source_pos))
            prefix_score = value - GAP_COST * (event_pos + source_pos)
            scores[i] = length + max(prefix_score, 0)
            predecessors[i] = candidate if prefix_score > 0 else -1
        else:
            value = scores[i] + GAP_COST * (event_pos + source_pos + length)
            tree.raise_to(bisect_left(source_ends, source_pos + length), (value, i))
    return scores, predecessors


def align_chain(
    text: Sequence,
    source: Sequence,
    chain: Iterable[Anchor],
    min_words: int,
    min_identity: float,
) -> list[Alignment]:
    """Extend a chain's anchors into alignments of at least ``min_words`` words.

    Each anchor is extended in both directions while it meets ``min_identity``. Adjacent alignments
    are then merged across short gaps if the result still meets that threshold.
    """
    max_error_rate = 1 - min_identity + 1e-9
    alignments: list[Alignment] = []
    diagonal = None
    for pos, source_pos in chain:
        last = alignments[-1] if alignments else Alignment(0, 0, 0, 0, 0)
        min_start = last.end if last.length >= min_words else 0
        if pos < min_start or (pos < last.end and source_pos - pos == diagonal):
            continue
        diagonal = source_pos - pos
        extended = _extend_anchor(
            text, source, (pos, source_pos), min_start, max_error_rate
        )
        if alignments and (merged := _merge_alignments(last, extended, max_error_rate)):
            alignments[-1] = merged
        else:
            alignments.append(extended)
    return [alignment for alignment in alignments if alignment.length >= min_words]


def _extend_anchor(
    text: Sequence,
    source: Sequence,
    anchor: Anchor,
    min_start: int,
    max_error_rate: float,
) -> Alignment:
    """Extend an anchor in both directions, going back no further than ``min_start`` in the text."""
    pos, source_pos = anchor
    left_limits = (pos - min_start, source_pos)
    right_limits = (len(text) - pos, len(source) - source_pos)
    left, source_left, left_edits = _extend_one_direction(
        text, source, (pos - 1, source_pos - 1), -1, left_limits, max_error_rate
    )
    right, source_right, right_edits = _extend_one_direction(
        text, source, anchor, 1, right_limits, max_error_rate
    )
    source_range = source_pos - source_left, source_pos + source_right
    return Alignment(pos - left, pos + right, *source_range, left_edits + right_edits)


def _merge_alignments(
    first: Alignment, second: Alignment, max_error_rate: float
) -> Alignment | None:
    gap = second.start - first.end
    source_gap = second.source_start - first.source_end
    cost = max(gap, source_gap, abs(gap - source_gap))
    edits = first.edits + cost + second.edits
    merged = Alignment(
        first.start, second.end, first.source_start, second.source_end, edits
    )
    is_small_gap = gap <= _MAX_BRIDGED_WORDS and cost <= min(
        first.length, second.length
    )
    is_longer = merged.length > max(first.length, second.length)
    return (
        merged
        if is_small_gap and is_longer and edits <= max_error_rate * merged.length
        else None
    )


def _extend_one_direction(
    text: Sequence,
    source: Sequence,
    start: Anchor,
    step: int,
    limits: Anchor,
    max_error_rate: float,
) -> tuple[int, int, int]:
    """Extend an alignment in one direction and return (text words, source words, edits).

    The wavefront holds the furthest offset reachable on each diagonal with the pending edits. Edits
    are accepted once enough matching words follow. Extension stops when too many remain pending.
    """
    (pos, source_pos), (text_limit, source_limit) = start, limits
    best = (0, 0, 0)
    pending_edits = 0
    wavefront = {0: 0}
    while wavefront and pending_edits <= _LOOKAHEAD_EDITS:
        best_advance, best_diagonal = -1, 0
        for diagonal, offset in wavefront.items():
            stop = min(text_limit, source_limit - diagonal)
            source_base = source_pos + step * diagonal
            while (
                offset < stop
                and text[pos + step * offset] == source[source_base + step * offset]
            ):
                offset += 1
            wavefront[diagonal] = offset
            if (
                advance := min(offset - best[0], offset + diagonal - best[1])
            ) > best_advance:
                best_advance, best_diagonal = advance, diagonal
        if pending_edits <= max_error_rate * best_advance:
            best = (
                wavefront[best_diagonal],
                wavefront[best_diagonal] + best_diagonal,
                best[2] + pending_edits,
            )
            pending_edits = 0
            wavefront = {best_diagonal: wavefront[best_diagonal]}
            # Without a shared bigram, at least half of the following words would be edits.
            if 2 * max_error_rate < 1 and _lookahead_bigrams(
                text, pos, step, best[0], text_limit
            ).isdisjoint(
                _lookahead_bigrams(source, source_pos, step, best[1], source_limit)
            ):
                break

        next_wavefront: dict[int, int] = {}
        for diagonal, offset in wavefront.items():
            for shift, consumed in _EDIT_STEPS:
                next_diagonal = diagonal + shift
                next_offset = offset + consumed
                if (
                    next_wavefront.get(next_diagonal, -1)
                    < next_offset
                    <= min(text_limit, source_limit - next_diagonal)
                ):
                    next_wavefront[next_diagonal] = next_offset
        pending_edits = pending_edits + 1
        wavefront = next_wavefront
    return best


def _lookahead_bigrams(
    text: Sequence, pos: int, step: int, offset: int, limit: int
) -> set[tuple]:
    """Return the word bigrams in a lookahead window sized for alternating edits and matches."""
    window = range(offset, min(offset + 2 * _LOOKAHEAD_EDITS + 1, limit))
    return set(pairwise([text[pos + step * n] for n in window]))
