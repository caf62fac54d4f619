"""Find candidate start positions for matches within copied passages, without shuffling any text.

The corpus is stored as blocks of word hashes. Each word emits a lookup key to a bucket and gets a
one-byte result: how long a run ending at that word may be shared with an earlier document, and with
a later one. Results preserve key order, so neither keys nor results carry a document or position.

Between two edits, a passage is a run of words shared by both documents. The lookup results thus
give a lower bound on the edits around a position. This bound prunes most matches of common words
but never a true passage.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    monotonically_increasing_id,
    percentile_approx,
    sort_array,
    struct,
)

from viewlens.llm import arrays, words
from viewlens.llm.batches import Columns, map_batches, map_groups, map_partitions
from viewlens.operators.joins import broadcast_if_small
from viewlens.operators.partitions import get_shuffle_partitions
from viewlens.storage.workspace import materialize, drop_scratch_tables

# Key layout, from high to low bits: the seed's stem, its first word, and the preceding word (0 if
# there is none). A single sort therefore groups identical runs of three different lengths.
BEFORE_BITS = 24
_FIRST_WORD_BITS = 16
_KEY_SHIFTS = (_FIRST_WORD_BITS + BEFORE_BITS, BEFORE_BITS, 0)
# A lookup result packs the counts of runs in earlier and later documents, and a match-start flag.
_EARLIER, _LATER, _BEGINS = 1, 4, 16

_BLOCK_SCHEMA = "n_words long, documents binary, hashes binary, cuts binary"
# A document's rank is the quantile index of its id, used as a one-byte approximation of the id.
_DOCUMENT_DTYPE = np.dtype(
    [("id", "i8"), ("edition", "i4"), ("words", "i4"), ("rank", "u1")]
)
_NUM_RANKS = 256
_KEY_SCHEMA = "bucket int, block long, keys binary, ranks binary"
_MATCH_START_SCHEMA = (
    "block long, place int, id long, key long, may_copy boolean, may_be_copied boolean"
)
_KEY_BYTES = 9
_BUCKET_WORDS = 2**19
_WAVE_BYTES_PER_WORD = 3
_SMALLEST_WAVE_BYTES = 2**26


@dataclass(frozen=True)
class MatchBounds:
    """Lower bounds on the overlap between a passage and its source, for any placement of edits."""

    min_words: int
    min_identity: float

    @cached_property
    def sure_words(self) -> int:
        """Guaranteed unedited run length: ``e`` edits leave at most ``e + 1`` runs of words."""
        return max(min(n // (self.edits(n) + 1) for n in self._lengths()), 1)

    @cached_property
    def stem_words(self) -> int:
        """Length of the stem, the seed suffix used for bucketing. Under three words causes skew."""
        return self.sure_words - (self.sure_words > 3)

    @cached_property
    def sure_pairs(self) -> int:
        """Minimum number of shared word bigrams. Each edit breaks at most two."""
        return max(min(n - 1 - 2 * self.edits(n) for n in self._lengths()), 0)

    @cached_property
    def sure_score(self) -> int:
        """Minimum alignment score: the word count minus two per edit."""
        return min(
            n - 2 * self.edits(n) for n in range(self.min_words, 2 * self.margin + 1)
        )

    @cached_property
    def margin(self) -> int:
        """Number of words the shortest passage can span on either side of a match start."""
        return self.min_words + self.edits(self.min_words)

    def edits(self, length: int) -> int:
        """Return the maximum number of edits allowed in a passage of ``length`` words."""
        return int((1 - self.min_identity + 1e-9) * length)

    def _lengths(self) -> range:
        """Return the passage lengths that need to be checked.

        Any longer passage contains a span of one of these lengths with no higher edit density.
        """
        return range(self.min_words, 2 * self.min_words)


class WordBlock:
    """A deserialised block of ``documents`` in one ``hashes`` array, each padded with zeros."""

    def __init__(self, bounds: MatchBounds, batch: pa.RecordBatch, row: int):
        self.bounds = bounds
        self.number = batch["block"][row].as_py()
        self.documents = np.frombuffer(batch["documents"][row].as_py(), _DOCUMENT_DTYPE)
        offsets = (
            arrays.lengths_to_offsets(self.documents["words"] + bounds.margin)
            + bounds.margin
        )
        self.firsts = offsets[:-1]
        places = arrays.concat_ranges(self.firsts, self.documents["words"])
        hash_buffer = pa.decompress(
            batch["hashes"][row].as_buffer(), 4 * len(places), "zstd"
        )
        self.hashes = np.zeros(offsets[-1], np.uint32)
        self.hashes[places] = np.frombuffer(hash_buffer, np.uint32)
        cut_starts, cut_lengths = np.frombuffer(
            batch["cuts"][row].as_py(), np.int64
        ).reshape(2, -1)
        self._cuts = places[cut_starts], cut_lengths

    def rows_at(self, places: np.ndarray) -> np.ndarray:
        """Return the index of the document containing each position."""
        return np.searchsorted(self.firsts, places, "right") - 1

    def cut_words(self, places: np.ndarray) -> np.ndarray:
        """Count the consecutive words already removed, starting at each position."""
        is_retained = np.ones(len(self.hashes), bool)
        is_retained[arrays.concat_ranges(*self._cuts)] = False
        retained_idx = np.flatnonzero(is_retained)
        return retained_idx[np.searchsorted(retained_idx, places)] - places

    def stem_ends(self, buckets: int, wanted: range) -> tuple[np.ndarray, np.ndarray]:
        """Return stem end positions and bucket ids for the ``wanted`` buckets, sorted by bucket."""
        end_offset = self.bounds.stem_words - 1
        ends = arrays.concat_ranges(
            self.firsts + end_offset, self.documents["words"] - end_offset
        )
        bucket_ids = ((self._stems[ends] & 0xFFFFFFFF) * buckets >> 32).astype(
            np.min_scalar_type(buckets)
        )
        selected = np.flatnonzero(
            (bucket_ids >= wanted.start) & (bucket_ids < wanted.stop)
        )
        selected = selected[np.argsort(bucket_ids[selected], kind="stable")]
        return ends[selected], bucket_ids[selected]

    def keys(self, ends: np.ndarray) -> np.ndarray:
        """Build the lookup keys for the seeds ending at the given positions."""
        first_hash = self.hashes[ends - self.bounds.sure_words + 1].astype(np.uint64)
        prev_hash = self.hashes[ends - self.bounds.sure_words]
        return (
            self._stems[ends] >> _KEY_SHIFTS[0] << _KEY_SHIFTS[0]
            | first_hash >> (32 - _FIRST_WORD_BITS) << BEFORE_BITS
            | np.maximum(prev_hash >> (32 - BEFORE_BITS), prev_hash > 0)
        )

    @cached_property
    def _stems(self) -> np.ndarray:
        stem_hashes = np.zeros(len(self.hashes), np.uint64)
        for lag, weight in enumerate(arrays.mix(np.arange(self.bounds.stem_words)) | 1):
            stem_hashes[lag:] += self.hashes[: len(stem_hashes) - lag] * weight
        return stem_hashes


def build_word_blocks(
    texts: DataFrame, removed_spans: DataFrame, bounds: MatchBounds
) -> DataFrame:
    """Pack texts and their ``removed_spans`` into a scratch table of numbered blocks."""
    quantiles = texts.agg(
        percentile_approx("id", [n / _NUM_RANKS for n in range(1, _NUM_RANKS)])
    )
    pack = partial(_pack_block, bounds, np.array(quantiles.first()[0] or [], np.int64))
    join_keys = ["id", "edition"]
    cuts = removed_spans.groupBy(join_keys).agg(
        collect_list(struct("at", "words")).alias("cuts")
    )
    texts = texts.join(
        broadcast_if_small(cuts, removed_spans.select(join_keys)), join_keys, "left"
    )
    texts = texts.withColumn("cuts", coalesce("cuts", array()))
    blocks = map_batches(texts, _BLOCK_SCHEMA, pack).filter("n_words > 0")
    return materialize(blocks.withColumn("block", monotonically_increasing_id()))


def map_blocks(
    blocks: DataFrame, schema: str, func: Callable[[pa.RecordBatch, int], Columns]
) -> DataFrame:
    """Apply ``func(batch, row)`` to every block, producing rows with the given ``schema``."""
    return map_partitions(
        blocks,
        schema,
        lambda batches: (
            func(batch, row) for batch in batches for row in range(len(batch))
        ),
    )


def wave_count(shuffled_bytes: int, n_words: int) -> int:
    """Return how many sequential waves a shuffle needs for each to stay smaller than the text."""
    return max(
        ceil(
            shuffled_bytes / max(n_words * _WAVE_BYTES_PER_WORD, _SMALLEST_WAVE_BYTES)
        ),
        1,
    )


def find_match_starts(
    blocks: DataFrame, n_words: int, bounds: MatchBounds
) -> DataFrame:
    """Return a scratch table of candidate match start positions in passages and their sources."""
    n_waves = wave_count(n_words * _KEY_BYTES, n_words)
    wave_size = max(
        ceil(n_words / n_waves / _BUCKET_WORDS),
        4 * get_shuffle_partitions(blocks.sparkSession),
    )
    n_buckets, wave_results = n_waves * wave_size, []

    for start in range(0, n_buckets, wave_size):
        emit_keys = partial(
            _emit_bucket_keys, bounds, n_buckets, range(start, start + wave_size)
        )
        keys = map_blocks(blocks, _KEY_SCHEMA, emit_keys)
        schema = "block long, bucket int, answers binary"
        wave_results.append(
            materialize(map_groups(keys, ["bucket"], schema, _lookup_keys))
        )

    sorted_results = sort_array(collect_list(struct("bucket", "answers")))["answers"]
    n_partitions = get_shuffle_partitions(blocks.sparkSession)
    by_block = (
        reduce(DataFrame.union, wave_results)
        .repartition(n_partitions, "block")
        .groupBy("block")
    )
    joined = blocks.join(
        by_block.agg(sorted_results.alias("answers")).hint("merge"), "block"
    )
    starts = materialize(
        map_blocks(
            joined,
            _MATCH_START_SCHEMA,
            partial(_find_candidate_starts, bounds, n_buckets),
        )
    )
    drop_scratch_tables(*wave_results)
    return starts


def _pack_block(
    bounds: MatchBounds, borders: np.ndarray, batch: pa.RecordBatch
) -> Columns:
    tokens = words.split_on_whitespace(batch["text"])
    lengths = np.diff(tokens.offsets)
    lengths *= (lengths > bounds.sure_pairs) & (lengths >= bounds.sure_words)
    hashes = tokens.hashes[arrays.concat_ranges(tokens.offsets[:-1], lengths)].astype(
        np.uint32
    )
    ids = batch["id"].to_numpy()
    fields = [ids, batch["edition"].to_numpy(), lengths, np.searchsorted(borders, ids)]
    rows = batch["cuts"].value_parent_indices().to_numpy()
    cut_starts, cut_lengths = (
        field.to_numpy() for field in batch["cuts"].flatten().flatten()
    )
    cuts = np.array(
        [arrays.lengths_to_offsets(lengths)[rows] + cut_starts, cut_lengths], np.int64
    )
    return {
        "n_words": [len(hashes)],
        "documents": [
            np.rec.fromarrays(fields, _DOCUMENT_DTYPE)[lengths > 0].tobytes()
        ],
        "hashes": [pa.compress(np.maximum(hashes, 1).tobytes(), "zstd", asbytes=True)],
        "cuts": [cuts[:, lengths[rows] > 0].tobytes()],
    }


def _emit_bucket_keys(
    bounds: MatchBounds, buckets: int, wanted: range, batch: pa.RecordBatch, row: int
) -> Columns:
    """Emit a block's lookup keys and their document ranks for each bucket in ``wanted``."""
    block = WordBlock(bounds, batch, row)
    ends, bucket_ids = block.stem_ends(buckets, wanted)
    offsets = arrays.run_offsets(bucket_ids)
    ranks = np.repeat(block.documents["rank"], block.documents["words"] + bounds.margin)
    return {
        "bucket": bucket_ids[offsets[:-1]].astype(np.int32),
        "block": np.full(len(offsets) - 1, block.number),
        "keys": arrays.to_binary_array(block.keys(ends), offsets),
        "ranks": arrays.to_binary_array(ranks[ends], offsets),
    }


def _lookup_keys(batch: pa.RecordBatch, buckets: np.ndarray) -> Columns:
    keys = arrays.flatten_bytes(batch["keys"])[0].view(np.uint64)
    ranks, offsets = arrays.flatten_bytes(batch["ranks"])
    bucket_results = [
        _lookup_bucket_keys(keys[a:b], ranks[a:b])
        for a, b in pairwise(offsets[buckets])
    ]
    results = arrays.to_binary_array(np.concatenate(bucket_results), offsets)
    return {"block": batch["block"], "bucket": batch["bucket"], "answers": results}


def _lookup_bucket_keys(keys: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Compute the lookup result for each key in a bucket.

    Another occurrence with the same rank counts as both earlier and later.
    """
    results = np.zeros(len(keys), np.uint8)
    order = np.argsort(keys)
    keys = keys[order]
    for shift in _KEY_SHIFTS:
        counts = np.diff(arrays.run_offsets(keys >> shift))
        duplicate_idx = np.flatnonzero(np.repeat(counts > 1, counts))
        keys = keys[duplicate_idx]
        order = order[duplicate_idx]
        counts = counts[counts > 1]
        key_ranks = ranks[order]
        group_starts = arrays.lengths_to_offsets(counts)[:-1]
        increments = np.zeros(len(keys), np.uint8)
        for direction, reducer in ((_EARLIER, np.minimum), (_LATER, np.maximum)):
            is_extreme = key_ranks == np.repeat(
                reducer.reduceat(key_ranks, group_starts), counts
            )
            is_tied = np.add.reduceat(is_extreme, group_starts, dtype=np.int64) > 1
            increments += (~is_extreme | np.repeat(is_tied, counts)) * np.uint8(
                direction
            )
        if shift == BEFORE_BITS:
            min_keys = keys[group_starts]
            max_keys = keys[group_starts + counts - 1]
            can_start = (min_keys != max_keys) | (min_keys % 2**BEFORE_BITS == 0)
            increments += np.repeat(can_start, counts) * np.uint8(_BEGINS)
        results[order] += increments
    return results


def _find_candidate_starts(
    bounds: MatchBounds, buckets: int, batch: pa.RecordBatch, row: int
) -> Columns:
    block = WordBlock(bounds, batch, row)
    results = np.zeros(len(block.hashes), np.uint8)
    ends, _ = block.stem_ends(buckets, range(buckets))
    results[ends] = arrays.flatten_bytes(batch["answers"][row].values)[0]
    starts = np.flatnonzero(results >= _BEGINS) - bounds.sure_words + 1
    starts = starts[block.hashes[starts] != 0]
    seed_results = results[starts + bounds.sure_words - 1]

    left_runs, right_runs = _longest_shared_runs(block, results // _EARLIER & 3)
    may_copy = (seed_results // _EARLIER & 3 > 1) & (
        right_runs[starts] > block.cut_words(starts)
    )
    may_copy[may_copy] = _can_reach_min_length(
        bounds, left_runs, right_runs, starts[may_copy], _max_copy_extents
    )
    left_runs, right_runs = _longest_shared_runs(block, results // _LATER & 3)
    may_be_copied = seed_results // _LATER & 3 > 1
    sources = starts[may_be_copied]
    may_be_copied[may_be_copied] = _can_reach_min_length(
        bounds, left_runs, right_runs, sources, _max_source_extents
    )

    is_candidate = may_copy | may_be_copied
    starts = starts[is_candidate]
    return {
        "block": np.full(len(starts), block.number),
        "place": starts,
        "id": block.documents["id"][block.rows_at(starts)],
        "key": block.keys(starts + bounds.sure_words - 1).view(np.int64),
        "may_copy": may_copy[is_candidate],
        "may_be_copied": may_be_copied[is_candidate],
    }


def _longest_shared_runs(
    block: WordBlock, run_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return upper bounds on the length of shared runs ending and starting at each position."""
    bounds = block.bounds
    places = np.arange(len(run_counts))
    max_lengths = [
        bounds.stem_words - 1,
        bounds.sure_words - 1,
        bounds.sure_words,
        len(places),
    ]
    starts = np.maximum.accumulate(
        places + 1 - np.take(max_lengths, run_counts) * (block.hashes != 0)
    )
    stops = np.cumsum(np.bincount(starts, minlength=len(places))[: len(places)])
    return np.minimum(places + 1 - starts, bounds.margin), np.minimum(
        stops - places, bounds.margin
    )


def _can_reach_min_length(
    bounds: MatchBounds,
    left_runs: np.ndarray,
    right_runs: np.ndarray,
    places: np.ndarray,
    get_extents: Callable[[np.ndarray, np.ndarray, int, int], np.ndarray],
) -> np.ndarray:
    """Check whether shared runs separated by edits can form a full passage at each position."""
    allowed_edits = [bounds.edits(length) for length in range(2 * bounds.margin + 1)]
    max_edits = allowed_edits[-1]
    tails, _ = get_extents(right_runs, places, max_edits, bounds.margin)
    _, heads = get_extents(
        left_runs[::-1], len(left_runs) - places, max_edits, bounds.margin
    )
    min_lengths = np.maximum(
        np.searchsorted(allowed_edits, np.arange(max_edits + 1)), bounds.min_words
    )
    min_lengths = min_lengths.astype(tails.dtype)[:, None]
    is_feasible = np.zeros(len(places), bool)
    for edits, head in enumerate(heads):
        is_feasible |= (
            head + tails[: max_edits + 1 - edits] >= min_lengths[edits:]
        ).any(axis=0)
    return is_feasible


def _max_copy_extents(
    runs: np.ndarray, places: np.ndarray, most_edits: int, margin: int
) -> np.ndarray:
    """Return the maximum number of words a match can span from each position.

    The result holds two matrices, for spans starting with a shared run and with an edit. Row ``e``
    of each gives the extents with ``e`` edits.
    """
    stops = np.arange(len(runs)) + runs
    extents = np.zeros(
        (2, most_edits + 1, len(places)), np.min_scalar_type(2 * margin + 1)
    )
    frontier = np.array([stops[places], places])
    for edits in range(most_edits + 1):
        extents[:, edits] = np.minimum(frontier - places, margin)
        frontier = stops.take(frontier + 1, mode="clip")
    return extents


def _max_source_extents(
    runs: np.ndarray, places: np.ndarray, most_edits: int, margin: int
) -> np.ndarray:
    """Return the maximum length of any copy of the source words starting at each position.

    The result has the same layout as ``_max_copy_extents``. Insertions consume no source words.
    """
    stops = np.arange(len(runs)) + runs
    runs = runs.astype(np.min_scalar_type(2 * margin + 1))
    extents = np.zeros((2, most_edits + 1, len(places)), runs.dtype)
    run_extent = runs
    edit_extent = np.zeros_like(runs)
    limit = np.full_like(runs, margin)
    for edits in range(most_edits + 1):
        extents[:, edits] = run_extent.take(places), edit_extent.take(places)
        edit_extent = np.append(run_extent[1:], run_extent[-1:])
        edit_extent = np.minimum(np.maximum(edit_extent, run_extent) + 1, limit)
        run_extent = np.minimum(runs + edit_extent.take(stops, mode="clip"), limit)
    return extents
