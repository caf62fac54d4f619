"""Find similar users within keyword groups, locally in a single task.

Small groups are compared pairwise. In a large group, members are compared only with the two that
have the smallest sets, and the group is then split recursively by the next shared keyword. No user
with a match is missed: a similar pair either stays together until its group is small, or shares no
further keywords, in which case each user is also similar to the smallest other member.

The search stops for a member once it has a match, and groups with no unmatched members are pruned.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SMALL_SUBGROUP = 24
_BATCH_SIZE = 2**17
_FINGERPRINT_BITS = 256


def is_similar(overlap, size_sum, threshold: Fraction):
    """Check whether Jaccard similarity meets the threshold, for integer columns or arrays."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.repeat(starts + lengths - np.cumsum(lengths), lengths) + np.arange(
        lengths.sum()
    )


def _batch_slices(costs: np.ndarray) -> Iterator[slice]:
    starts, _ = _find_runs((np.cumsum(costs) - costs) // _BATCH_SIZE)
    return (slice(*bounds) for bounds in pairwise([*starts, len(costs)]))


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(np.diff(values, prepend=-1))
    return starts, np.diff(starts, append=len(values))


class GroupSearch:
    """Similarity search over complete shards of keyword groups.

    Each member has its set ``size`` and, in ``later``, the suffix that follows the group's keyword.
    """

    def __init__(self, members: pa.Table, threshold: Fraction, limit: int):
        self.members = members.sort_by(
            [(name, "ascending") for name in ("group", "size", "lot")]
        )
        self.threshold, self.limit = threshold, limit
        suffixes = self.members["later"].combine_chunks()
        self.sizes = self.members["size"].to_numpy()
        self.keywords = suffixes.flatten().to_numpy()
        self.lengths = suffixes.value_lengths().to_numpy().astype(np.int64)
        self.ends = np.cumsum(self.lengths)
        self.ranks = pc.rank(self.members["user_id"]).to_numpy()
        self.codes = np.unique(self.keywords, return_inverse=True)[1]
        self.owners = np.repeat(np.arange(len(suffixes)), self.lengths)
        self.held = np.sort(self.owners << 32 | self.codes)
        self.fingerprints = np.zeros(
            (_FINGERPRINT_BITS // 64, len(suffixes)), np.uint64
        )
        word, bit = np.divmod(
            self.keywords.view(np.uint64) >> 32 & _FINGERPRINT_BITS - 1, 64
        )
        np.bitwise_or.at(self.fingerprints, (word, self.owners), 1 << bit)
        self.looking = np.ones(len(suffixes), bool)

    def partners(self, max_pairwise_size: int) -> pa.Table:
        """Return similar pairs. ``shared`` counts their overlap from the group's keyword onward."""
        groups = np.unique(self.members["group"].to_numpy(), return_inverse=True)[1]
        matches = self._search(
            groups, np.arange(len(groups)), self.lengths, 1, max_pairwise_size
        )
        rows, match_rows, overlap = np.hstack([np.zeros((3, 0), np.int64), *matches])
        user_ids = self.members["user_id"]
        size_sums = self.sizes[rows] + self.sizes[match_rows]
        names = ["user_id", "similar_user_id", "shared", "sizes"]
        return pa.table(
            [user_ids.take(rows), user_ids.take(match_rows), overlap, size_sums], names
        )

    def _search(
        self,
        groups: np.ndarray,
        rows: np.ndarray,
        remaining: np.ndarray,
        overlap: int,
        max_pairwise_size: int,
    ) -> Iterator[np.ndarray]:
        """Yield batches of matches, recursively splitting large groups.

        A group's members share ``overlap`` keywords, and each has ``remaining`` more after those.
        """
        starts, counts = _find_runs(groups)
        size_sums = self.sizes[rows] + np.repeat(self.sizes[rows[starts]], counts)
        can_match = is_similar(
            overlap + remaining, size_sums, self.threshold
        ) & np.repeat(counts > 1, counts)
        rows = rows[can_match]
        remaining = remaining[can_match]
        starts, counts = _find_runs(groups[can_match])
        groups = np.repeat(np.arange(len(counts)), counts)

        pair_counts = (
            np.where(counts > max_pairwise_size, np.minimum(counts, 2), counts)[groups]
            * self.looking[rows]
        )
        for batch in _batch_slices(pair_counts):
            lengths = pair_counts[batch] * self.looking[rows[batch]]
            a = np.repeat(np.arange(batch.start, batch.stop), lengths)
            b = _concat_ranges(starts[groups[batch]], lengths)
            yield self._best(
                rows[a], rows[b], overlap + np.minimum(remaining[a], remaining[b])
            )

        large_groups = np.flatnonzero(counts > max_pairwise_size)
        for batch in _batch_slices(np.add.reduceat(remaining, starts)[large_groups]):
            indices = _concat_ranges(
                starts[large_groups[batch]], counts[large_groups[batch]]
            )
            indices = indices[
                np.isin(groups[indices], groups[indices[self.looking[rows[indices]]]])
            ]
            offsets = _concat_ranges(
                self.ends[rows[indices]] - remaining[indices], remaining[indices]
            )
            subgroups = (
                np.repeat(groups[indices], remaining[indices]) << 32
                | self.codes[offsets]
            )
            order = np.argsort(subgroups, kind="stable")
            if overlap == 1:
                order = order[self._is_in_share(offsets[order])]
            subgroup_rows = self.owners[offsets[order]]
            subgroup_remaining = self.ends[subgroup_rows] - offsets[order] - 1
            yield from self._search(
                subgroups[order],
                subgroup_rows,
                subgroup_remaining,
                overlap + 1,
                min(max_pairwise_size, _SMALL_SUBGROUP),
            )

    def _is_in_share(self, offsets: np.ndarray) -> np.ndarray:
        rows = self.owners[offsets]
        shard, num_shards = (
            self.members[name].to_numpy()[rows] for name in ("share", "shares")
        )
        return self.keywords[offsets] % num_shards == shard

    def _best(
        self, a: np.ndarray, b: np.ndarray, max_overlap: np.ndarray
    ) -> np.ndarray:
        """Return the top matches in ``b`` for each ``a``, and mark those with any as matched.

        Fingerprints prune candidates: each differing bit implies at least one unshared keyword.
        """
        can_match = (a != b) & is_similar(
            max_overlap, self.sizes[a] + self.sizes[b], self.threshold
        )
        a, b = a[can_match], b[can_match]
        matching_bound = self.lengths[a] + self.lengths[b]
        for bits in self.fingerprints:
            matching_bound -= np.bitwise_count(bits[a] ^ bits[b])
        can_match = is_similar(
            1 + matching_bound // 2, self.sizes[a] + self.sizes[b], self.threshold
        )
        a, b = a[can_match], b[can_match]

        overlap = np.ones(len(a), np.int64)
        size_sums = self.sizes[a] + self.sizes[b]
        for batch in _batch_slices(self.lengths[a]):
            lengths = self.lengths[a[batch]]
            pairs = np.repeat(np.arange(batch.start, batch.stop), lengths)
            probe_keys = (
                b[pairs] << 32
                | self.codes[_concat_ranges(self.ends[a[batch]] - lengths, lengths)]
            )
            is_shared = (
                self.held.take(np.searchsorted(self.held, probe_keys), mode="clip")
                == probe_keys
            )
            np.add.at(overlap, pairs[is_shared], 1)
        order = np.lexsort((self.ranks[b], -overlap / size_sums, a))
        order = order[is_similar(overlap, size_sums, self.threshold)[order]]
        starts, counts = _find_runs(a[order])
        self.looking[a[order]] = False
        return np.array([a, b, overlap])[
            :, order[_concat_ranges(starts, np.minimum(counts, self.limit))]
        ]
