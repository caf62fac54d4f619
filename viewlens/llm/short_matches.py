"""Find near-duplicate passages that share only short exact matches with any earlier document.

A match is a run of words shared by two documents that cannot be extended to the left. Every passage
contains a match of ``sure_words`` words, so every n-gram of that length is a seed. Each match that
includes a word not yet cut is checked against any earlier occurrence of its seed.
``find_match_starts`` prunes positions with too little overlap with the corpus, and count filters
prune matches whose contexts share too few words or bigrams. The remaining candidates are extended
using exact edit distance.

Count filtering is quadratic in a seed's remaining occurrences, so it is split into tiles of bounded
size. Context windows take far more space than the text they come from, so tiles are processed in
enough waves to keep each wave smaller than the corpus. All waves read the same excerpt table, which
avoids reshuffling the corpus for each one.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    max_by,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from viewlens.llm import arrays
from viewlens.llm.batches import Columns, map_groups, map_partitions
from viewlens.llm.match_starts import (
    BEFORE_BITS,
    WordBlock,
    MatchBounds,
    map_blocks,
    find_match_starts,
    wave_count,
    build_word_blocks,
)
from viewlens.operators.joins import join_salted
from viewlens.operators.partitions import get_shuffle_partitions
from viewlens.storage.workspace import (
    materialize,
    materialize_with_cleanup,
    drop_scratch_tables,
)

_TILE_KEYS = ["seed", "low", "high"]
_MEMBER_COLUMNS = ["place", "seed", "share", "partners", "is_usual", "may_copy"]
_START_DTYPE = np.dtype(
    [(name, "i8") for name in ("seed", "id")]
    + [
        (name, "i4")
        for name in ("place", "share", "partners", "edition", "at", "cut_words")
    ]
    + [(name, "?") for name in ("is_usual", "may_copy")]
)
_EXCERPTS_SCHEMA = "n_contexts long, starts binary, hashes binary"
_CONTEXTS_SCHEMA = (
    "seed long, low int, high int, share int, is_usual boolean, may_copy boolean, "
    "id long, edition int, at int, cut_words int, context binary"
)
_SPANS_SCHEMA = "id long, edition int, at int, words int, source_id long"
_SHARE_HOLDERS = 4096
_CONTEXT_BATCH_SIZE = 2048
_SOURCE_BATCH_SIZE = 256
_SCORE_BATCH_SIZE = 2**16
_NUM_BIGRAM_CODES = 8191
_WORD_CODE_BITS = 11

# Parallel arrays of row indices: candidate duplicates and their sources.
_Pairs = tuple[np.ndarray, np.ndarray]


def align_short_matches(
    texts: DataFrame, cut_spans: DataFrame, bounds: MatchBounds
) -> DataFrame:
    """Return duplicate spans (``at``, ``words``, ``source_id``) that add to ``cut_spans``.

    ``cut_spans`` must include all exact repeats of ``min_words`` words. All tables identify a
    document by ``id`` and ``edition``. Spans from the same passage may overlap.
    """
    blocks = build_word_blocks(texts, cut_spans, bounds)
    n_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    starts = materialize_with_cleanup(
        lambda: _with_seed_counts(find_match_starts(blocks, n_words, bounds))
    )
    by_block = _shares(starts).repartition(
        get_shuffle_partitions(texts.sparkSession), "block"
    )
    members = by_block.groupBy("block").agg(
        collect_list(struct(*_MEMBER_COLUMNS)).alias("members")
    )
    matched_blocks = blocks.join(members.hint("merge"), "block")
    excerpts = materialize(
        map_blocks(matched_blocks, _EXCERPTS_SCHEMA, partial(_extract_excerpt, bounds))
    )
    drop_scratch_tables(blocks, starts)

    n_contexts = excerpts.agg(F.sum("n_contexts")).first()[0] or 0
    waves = wave_count(n_contexts * 2 * bounds.margin * np.uint32().nbytes, n_words)
    align, spans = partial(_align_tiles, bounds), []
    for wave in range(waves):
        tiles = map_partitions(
            excerpts, _CONTEXTS_SCHEMA, partial(_iter_contexts, bounds, wave, waves)
        )
        spans.append(
            materialize(
                map_groups(
                    tiles, _TILE_KEYS, _SPANS_SCHEMA, align, ["id", "edition", "at"]
                )
            )
        )
    drop_scratch_tables(excerpts)
    return reduce(DataFrame.union, spans)


def _with_seed_counts(starts: DataFrame) -> DataFrame:
    """Keep starts with a possible match, adding their ``seed`` and its frequency (``holders``).

    ``is_usual`` marks occurrences that follow the seed's most frequent preceding word. Two such
    occurrences also match one word earlier, so they cannot start a match with each other.
    """
    seed = shiftright("key", BEFORE_BITS)
    has_prev_word = col("key") % 2**BEFORE_BITS != 0
    key_stats = starts.groupBy("key").agg(
        count("*").alias("holders"),
        F.min(when(col("may_be_copied"), col("id"))).alias("first_source"),
        F.max(when(col("may_copy"), col("id"))).alias("last_copy"),
    )
    mode_count = F.max(when(has_prev_word, col("holders")))
    seeds = key_stats.groupBy(seed.alias("seed")).agg(
        F.sum("holders").alias("holders"),
        zeroifnull(mode_count).alias("usual_holders"),
        max_by("key", when(has_prev_word, col("holders"))).alias("usual_key"),
        F.min("first_source").alias("first_source"),
        F.max("last_copy").alias("last_copy"),
    )
    seeds = materialize(
        seeds.where("first_source < last_copy AND usual_holders < holders")
    )
    return (
        join_salted(
            starts.withColumn("seed", seed),
            seeds,
            ["seed"],
            "holders",
            ["block", "place"],
        )
        .where("(may_copy AND id > first_source) OR (may_be_copied AND id < last_copy)")
        .withColumn("is_usual", col("key").eqNullSafe(col("usual_key")))
        .select(
            "block", "place", "seed", "holders", "usual_holders", "is_usual", "may_copy"
        )
    )


def _shares(starts: DataFrame) -> DataFrame:
    """Hash each start into a bucket (``share``). It can match the first ``partners`` buckets."""
    n_usual = when(col("holders") > _SHARE_HOLDERS, col("usual_holders")).otherwise(0)
    n_usual_buckets = ceil(n_usual / _SHARE_HOLDERS)
    n_buckets = ceil((col("holders") - n_usual) / _SHARE_HOLDERS)
    is_isolated = col("is_usual") & (n_usual > 0)
    salt = xxhash64("block", "place")
    bucket = when(is_isolated, n_buckets + pmod(salt, n_usual_buckets)).otherwise(
        pmod(salt, n_buckets)
    )
    n_partners = when(is_isolated, n_buckets).otherwise(n_buckets + n_usual_buckets)
    return starts.withColumns({"share": bucket, "partners": n_partners})


def _extract_excerpt(bounds: MatchBounds, batch: pa.RecordBatch, row: int) -> Columns:
    """Extract a block's match starts, their cut word counts, and the surrounding word hashes."""
    block = WordBlock(bounds, batch, row)
    margin = bounds.margin
    starts = np.zeros(len(batch["members"][row]), _START_DTYPE)
    for name, values in zip(_MEMBER_COLUMNS, batch["members"][row].values.flatten()):
        starts[name] = values.to_numpy(zero_copy_only=False)
    starts = starts.take(np.argsort(starts["place"]))
    positions = starts["place"].copy()
    rows = block.rows_at(positions)
    starts["id"], starts["edition"] = (
        block.documents[name][rows] for name in ("id", "edition")
    )
    starts["at"], starts["cut_words"] = positions - block.firsts[rows], block.cut_words(
        positions
    )

    new_words = np.minimum(np.diff(positions, prepend=-margin), 2 * margin)
    starts["place"] = np.cumsum(new_words) - margin
    return {
        "n_contexts": [starts["partners"].sum()],
        "starts": [starts.tobytes()],
        "hashes": [
            block.hashes[
                arrays.concat_ranges(positions + margin - new_words, new_words)
            ].tobytes()
        ],
    }


def _iter_contexts(
    bounds: MatchBounds, wave: int, waves: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each match start with its zero-padded context window, once per tile in this wave."""
    for excerpt in (row for batch in batches for row in batch.to_pylist()):
        starts = np.frombuffer(excerpt["starts"], _START_DTYPE)
        hashes = np.frombuffer(excerpt["hashes"], np.uint32)
        windows = np.lib.stride_tricks.sliding_window_view(hashes, 2 * bounds.margin)
        rows = arrays.owners(arrays.lengths_to_offsets(starts["partners"]))
        bucket = starts["share"][rows]
        partner = arrays.concat_ranges(0, starts["partners"]).astype(np.int32)
        low = np.minimum(bucket, partner)
        high = np.maximum(bucket, partner)
        tile_hashes = arrays.mix(
            arrays.mix(starts["seed"][rows] + low) ^ high.astype(np.uint64)
        )
        wave_indices = np.flatnonzero(tile_hashes % waves == wave)
        for offset in range(0, len(wave_indices), _CONTEXT_BATCH_SIZE):
            chunk = wave_indices[offset : offset + _CONTEXT_BATCH_SIZE]
            chunk_starts = starts.take(rows[chunk])
            columns = {name: chunk_starts[name].copy() for name in _START_DTYPE.names}
            context = arrays.rows_to_binary_array(
                windows[columns["place"] - bounds.margin]
            )
            yield columns | {"low": low[chunk], "high": high[chunk], "context": context}


def _align_tiles(
    bounds: MatchBounds, batch: pa.RecordBatch, tiles: np.ndarray
) -> Columns:
    """Return the combined span and minimum source id of the passages through each match start."""
    ids = batch["id"].to_numpy()
    contexts = (
        arrays.flatten_bytes(batch["context"])[0]
        .view(np.uint32)
        .reshape(len(batch), -1)
    )
    source_ids = ids.copy()
    heads, tails = np.zeros((2, len(batch)), np.int64)
    candidates = _iter_candidate_pairs(
        bounds, batch, tiles, contexts, tails, source_ids
    )
    for rows, sources in _batch_pairs(candidates):
        pairs, head, tail = _align_from_center(
            bounds, contexts[rows], contexts[sources]
        )
        rows, sources = rows[pairs], sources[pairs]
        np.maximum.at(heads, rows, head)
        np.maximum.at(tails, rows, tail)
        np.minimum.at(source_ids, rows, ids[sources])
    rows = np.flatnonzero(tails)
    return {
        "id": ids[rows],
        "edition": batch["edition"].take(rows),
        "at": batch["at"].to_numpy()[rows] - heads[rows],
        "words": heads[rows] + tails[rows],
        "source_id": source_ids[rows],
    }


def _iter_candidate_pairs(
    bounds: MatchBounds,
    batch: pa.RecordBatch,
    tiles: np.ndarray,
    contexts: np.ndarray,
    tails: np.ndarray,
    source_ids: np.ndarray,
) -> Iterator[_Pairs]:
    """Yield each tile's (row, earlier source) pairs that start a match and share enough context.

    The caller updates ``tails`` and ``source_ids`` during iteration. After a tile's first batch of
    sources, a row that already has an earlier source is paired only if the match extends further.
    """
    ids = batch["id"].to_numpy()
    tile = arrays.owners(tiles)
    low = batch["low"].to_numpy()
    bucket = 2 * tile + (batch["share"].to_numpy() != low)
    partner_bucket = bucket ^ (batch["high"].to_numpy() != low)
    is_usual = batch["is_usual"].to_numpy(zero_copy_only=False)
    cut_words = batch["cut_words"].to_numpy()
    prev_word = contexts[:, bounds.margin - 1]
    is_word = contexts != 0
    n_ahead = is_word[:, bounds.margin :][:, : bounds.min_words].sum(axis=1)
    n_ahead *= (is_word.sum(axis=1) >= bounds.min_words) & (ids > ids[tiles[tile]])
    n_ahead *= batch["may_copy"].to_numpy(zero_copy_only=False)
    context_codes = batch["context"].dictionary_encode().indices.to_numpy()
    distinct_rows = np.flatnonzero(~pd.Index(tile << 32 | context_codes).duplicated())

    for source_is_usual in (False, True):
        source_rows = distinct_rows[is_usual[distinct_rows] == source_is_usual]
        for offset in range(0, len(source_rows), _SOURCE_BATCH_SIZE):
            sources = source_rows[offset : offset + _SOURCE_BATCH_SIZE]
            in_seen_tile = tile == (
                tile[source_rows[offset - _SOURCE_BATCH_SIZE]] if offset else -1
            )
            covered = np.maximum(
                cut_words, tails * (in_seen_tile & (source_ids <= ids[sources[0]]))
            )
            rows = np.arange(sources[0] + 1, tiles[tile[sources[-1]] + 1])
            rows = rows[
                (covered[rows] < n_ahead[rows]) & ~(is_usual[rows] & source_is_usual)
            ]
            rows = rows[np.isin(partner_bucket[rows], bucket[sources])]
            if not len(rows):
                continue
            row, source = _filter_by_word_overlap(bounds, contexts, rows, sources)
            valid = (partner_bucket[row] == bucket[source]) & (ids[row] > ids[source])
            valid &= (prev_word[row] != prev_word[source]) | (prev_word[row] == 0)
            row, source = _filter_by_bigram_overlap(
                bounds, contexts, row[valid], source[valid]
            )
            yield from _filter_uncovered_pairs(
                contexts[:, bounds.margin :], covered, row, source
            )


def _filter_uncovered_pairs(
    right_contexts: np.ndarray,
    covered: np.ndarray,
    rows: np.ndarray,
    sources: np.ndarray,
) -> Iterator[_Pairs]:
    """Yield bounded batches of pairs whose match extends past the words already covered."""
    for offset in range(0, len(rows), _CONTEXT_BATCH_SIZE):
        row, source = (
            side[offset : offset + _CONTEXT_BATCH_SIZE] for side in (rows, sources)
        )
        text = right_contexts[row]
        differs = (text != right_contexts[source]) | (text == 0)
        extends = (
            np.where(differs.any(axis=1), differs.argmax(axis=1), text.shape[1])
            > covered[row]
        )
        yield row[extends], source[extends]


def _batch_pairs(parts: Iterable[_Pairs]) -> Iterator[_Pairs]:
    """Coalesce small batches, since aligning a few pairs costs as much as a few hundred."""
    buffer = np.zeros((2, 0), np.int64)
    for part in parts:
        buffer = np.hstack([buffer, part])
        if 2 * buffer.shape[1] >= _CONTEXT_BATCH_SIZE:
            yield tuple(buffer)
            buffer = buffer[:, :0]
    if buffer.size:
        yield tuple(buffer)


def _filter_by_word_overlap(
    bounds: MatchBounds, contexts: np.ndarray, rows: np.ndarray, sources: np.ndarray
) -> _Pairs:
    """Filter the cross product of rows and sources to pairs with enough word overlap.

    A word missing from the source is an edit and scores -1; any other word scores 1. On each side
    of the center, the furthest maximum score bounds both a passage's extent and its score. This
    avoids computing edit distances between the many occurrences of a slightly too short line.
    """
    # Pack score and length into one integer, score first, so that ties go to the longer span.
    radix = 2 * bounds.margin + 1
    n_codes = 2**_WORD_CODE_BITS
    deltas = np.full(
        (2 * n_codes, len(sources)), 1 - radix, np.min_scalar_type(-radix * radix)
    )
    hit_indices = (
        _word_codes(contexts[sources]) * len(sources) + np.arange(len(sources))[:, None]
    )
    deltas.ravel()[hit_indices.ravel()] = 1 + radix
    deltas[[0, n_codes]] = 1 - radix

    masks = []
    for chunk in np.array_split(
        rows, len(rows) * len(sources) // _SCORE_BATCH_SIZE + 1
    ):
        head_codes, tail_codes = np.split(_word_codes(contexts[chunk]).T, 2)
        best, zeros = np.zeros((2, 2 * len(chunk), len(sources)), deltas.dtype)
        for codes in np.hstack([head_codes, tail_codes[::-1]]):
            best += deltas.take(codes, axis=0)
            np.maximum(best, zeros, out=best)
        totals = (best[: len(chunk)] + best[len(chunk) :]).ravel()
        scores = totals // radix
        masks.append(
            (scores >= bounds.sure_score)
            & (totals - scores * radix >= bounds.min_words)
        )
    row, source = np.divmod(np.flatnonzero(np.concatenate(masks)), len(sources))
    return rows[row], sources[source]


def _word_codes(contexts: np.ndarray) -> np.ndarray:
    """Encode each word with its side of the center. Each side's lowest code marks padding."""
    codes = np.maximum(contexts & 2**_WORD_CODE_BITS - 1, contexts != 0)
    codes[:, contexts.shape[1] // 2 :] += 2**_WORD_CODE_BITS
    return codes


def _filter_by_bigram_overlap(
    bounds: MatchBounds, contexts: np.ndarray, rows: np.ndarray, sources: np.ndarray
) -> _Pairs:
    """Drop pairs that share too few bigrams, unless aligning them directly is cheaper."""
    (row_idx, unique_rows), (source_idx, unique_sources) = pd.factorize(
        rows
    ), pd.factorize(sources)
    if len(rows) <= 4 * (len(unique_rows) + len(unique_sources)):
        return rows, sources
    has_bigram = np.zeros((_NUM_BIGRAM_CODES + 1, len(unique_sources)), np.uint8)
    has_bigram[
        _bigram_codes(contexts[unique_sources]), np.arange(len(unique_sources))[:, None]
    ] = 1
    has_bigram[_NUM_BIGRAM_CODES] = 0
    overlap = np.zeros(
        (len(unique_rows), len(unique_sources)), np.min_scalar_type(contexts.shape[1])
    )
    for column in _bigram_codes(contexts[unique_rows]).T:
        overlap += has_bigram.take(column, axis=0)
    valid = overlap[row_idx, source_idx] >= bounds.sure_pairs
    return rows[valid], sources[valid]


def _bigram_codes(contexts: np.ndarray) -> np.ndarray:
    """Hash each bigram to a code, assigning a new code to each repeated occurrence."""
    hashes = contexts[:, :-1] * np.uint32(0x9E3779B1) + contexts[:, 1:] | 1
    hashes[(contexts[:, :-1] == 0) | (contexts[:, 1:] == 0)] = 0
    hashes.sort(axis=1)
    hashes = hashes.T.copy()
    codes = (hashes % _NUM_BIGRAM_CODES).astype(np.uint16)
    for i in range(1, len(codes)):
        repeats = np.flatnonzero(hashes[i] == hashes[i - 1])
        codes[i, repeats] = (codes[i - 1, repeats] + 1) % _NUM_BIGRAM_CODES
    codes[hashes == 0] = _NUM_BIGRAM_CODES
    return codes.T.copy()


def _align_from_center(
    bounds: MatchBounds, text: np.ndarray, source: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find context pairs with a matching passage through the center.

    Returns the pair indices, head lengths (words before the center) and tail lengths (words from
    the center onward).
    """
    margin = bounds.margin
    text, source = text.T.copy(), source.T.copy()
    head_edits = _prefix_edit_distances(
        text[margin - 1 :: -1], source[margin - 1 :: -1]
    )
    tail_edits = _prefix_edit_distances(text[margin:], source[margin:])
    lengths = np.arange(margin + 1, dtype=head_edits.dtype)[:, None]
    valid_start = _is_valid_end(head_edits, text[margin - 1 :: -1])
    valid_end = _is_valid_end(tail_edits, text[margin:])
    max_lengths = (valid_start * lengths).max(axis=0) + (valid_end * lengths).max(
        axis=0
    )
    pairs = np.flatnonzero(max_lengths >= bounds.min_words)

    max_edits = np.array(
        [bounds.edits(n) for n in range(2 * margin + 1)], lengths.dtype
    )[:, None]
    head_edits = head_edits[:, pairs]
    tail_edits = tail_edits[:, pairs]
    valid_start = valid_start[:, pairs]
    valid_end = valid_end[:, pairs]
    heads, tails = np.zeros((2, len(pairs)), np.int64)
    for head in np.flatnonzero(valid_start.any(axis=1)):
        valid = head_edits[head] + tail_edits <= max_edits[head : head + margin + 1]
        valid &= valid_end & valid_start[head] & (lengths + head >= bounds.min_words)
        tail = (valid * lengths).max(axis=0)
        heads[tail > 0], tails = head, np.maximum(tails, tail)
    return pairs[tails > 0], heads[tails > 0], tails[tails > 0]


def _prefix_edit_distances(text: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Return the minimum edit distance from each text prefix to any prefix of its source.

    Row ``n`` holds the result for the first ``n`` words of each column. The DP table is filled by
    antidiagonals, whose cells are independent of each other.
    """
    size = len(text)
    lengths = np.arange(size + 1, dtype=np.min_scalar_type(-2 * size - 1))
    min_edits = np.repeat(lengths[:, None], text.shape[1], axis=1)
    prev2 = min_edits.copy()
    prev = min_edits.copy()
    curr = min_edits.copy()
    prev[0] = 1
    for diagonal in range(2, 2 * size + 1):
        low = max(diagonal - size, 1)
        high = min(diagonal, size + 1)
        cells = slice(low, high)
        above = slice(low - 1, high - 1)
        differs = text[above] != source[diagonal - high : diagonal - low][::-1]
        indel_cost = np.minimum(prev[above], prev[cells])
        indel_cost += 1
        np.minimum(indel_cost, prev2[above] + differs.view(np.int8), out=curr[cells])
        np.minimum(min_edits[cells], curr[cells], out=min_edits[cells])
        curr[0] = diagonal
        prev2, prev, curr = prev, curr, prev2
    return min_edits


def _is_valid_end(edits: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Mark the end positions where no suffix of the passage has an edit rate above 50%.

    Otherwise, a chance word match would extend the cut span over the unrelated words before it.
    """
    valid_end = np.ones(edits.shape, bool)
    best_score = np.zeros_like(edits[0])
    for length in range(1, len(edits)):
        score = length - 2 * edits[length]
        valid_end[length] = (score >= best_score) & (text[length - 1] != 0)
        best_score = np.maximum(best_score, score)
    return valid_end
