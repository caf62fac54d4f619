"""Near-duplicate detection using a chosen-path similarity join on word shingle sets.

See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each set gets
a signature of 128 MinHash tokens. A run starts with all sets in one bucket, samples a few signature
positions, and recursively splits the bucket by the tokens at those positions. Small buckets are
compared by brute force on sketches. Runs are added until the target recall is reached.

Sets with similar sketches form candidate groups, and all pairs within a group are then verified
against the actual shingles. Only candidate texts are shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    to_json,
    xxhash64,
)

from viewlens.llm import arrays, links, words
from viewlens.llm.batches import (
    Columns,
    split_batch,
    map_batches,
    temp_column_name,
    sanitize_text,
)
from viewlens.operators.components import connected_components
from viewlens.operators.joins import (
    broadcast_if_small,
    join_salted,
    with_group_aggregates,
)
from viewlens.operators.partitions import get_shuffle_partitions
from viewlens.operators.ranking import first_per_group
from viewlens.storage.workspace import materialize

NUM_MINHASHES = 128
MAX_DEPTH = 6
MAX_BRUTE_FORCE_SETS = 64
TASK_SKETCHES = 16_384
PART_SETS = 512
SHINGLES_PER_PART = 500_000

_HASH_MULTIPLIERS = arrays.mix(np.arange(NUM_MINHASHES)) | np.uint64(1)
_MAX_CELLS_PER_CHUNK = 2**22
_SIGNATURE_SCHEMA = (
    "id long, edition long, content binary, shingles long, tokens binary, sketch binary"
)


@dataclass(frozen=True)
class SearchPlan:
    """The number of ``runs`` and the minimum matching sketch tokens for a candidate pair."""

    threshold: float
    runs: int
    min_agreement: int

    @classmethod
    def reaching(cls, recall: float, threshold: float) -> "SearchPlan":
        """Return the cheapest plan that finds a pair at the threshold with probability ``recall``."""
        if not (0 < recall < 1 and 0.5 <= threshold <= 1):
            raise ValueError(
                "recall must lie between 0 and 1, and threshold from 0.5 to 1"
            )
        agreement_pmf = [
            math.comb(NUM_MINHASHES, k)
            * threshold**k
            * (1 - threshold) ** (NUM_MINHASHES - k)
            for k in range(NUM_MINHASHES + 1)
        ]
        min_agreement = sum(
            cdf <= (1 - recall) / 4 for cdf in accumulate(agreement_pmf)
        )

        # Each bucket samples one or two positions. A pair shares a child bucket for each match.
        agreement, hit_prob = np.arange(NUM_MINHASHES + 1) / NUM_MINHASHES, 1.0
        for _ in range(MAX_DEPTH):
            miss_prob = 1 - agreement * hit_prob
            hit_prob = 1 - miss_prob * (1 - (1 / threshold - 1) * (1 - miss_prob))
        hit_prob[:min_agreement] = 0
        runs = next(
            n
            for n in count(1)
            if np.dot(agreement_pmf, (1 - hit_prob) ** n) <= 1 - recall
        )
        return cls(threshold, runs, min_agreement)


def cluster_by_jaccard(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.99999,
) -> DataFrame:
    """Cluster documents by linking pairs with a shingle Jaccard similarity of at least ``threshold``.

    Returns one row per input row, with ``doc_id``, ``class_id`` (smallest id in the cluster),
    ``n_links`` (number of directly linked rows) and ``kept`` (whether it is the cluster's first
    document). There are no false positives, and each true link is found with probability at least
    ``recall``.

    Text is split on whitespace and lowercased. Text shorter than a shingle counts as one shingle.
    Null or blank text never matches. Duplicate rows are linked like any other copies. ``class_id``
    is null only if the cluster has no non-null id. Only ``doc_id`` and ``text`` are read.
    """
    return _assign_clusters(documents, shingle_words, threshold, recall).select(
        col("id").alias("doc_id"),
        col("leader").alias("class_id"),
        "n_links",
        col("is_leader").alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.99999,
) -> DataFrame:
    """Keep the row with the smallest id in each ``cluster_by_jaccard`` cluster, unchanged.

    Rows with the same id and text are deduplicated. Rows with null or blank text are always kept.
    """
    linked_df = _assign_clusters(documents, shingle_words, threshold, recall).filter(
        "n_links > 0"
    )
    key_col = temp_column_name()
    keep_col = temp_column_name()
    flags_df = linked_df.groupBy(
        struct("id", "edition").alias(key_col), col("is_leader").alias(keep_col)
    )
    flags_df = materialize(
        flags_df.count().filter(f"NOT {keep_col} OR count > 1").drop("count")
    )

    flagged_df = documents.withColumn(key_col, _document_key()).join(
        broadcast_if_small(flags_df), key_col, "left"
    )
    unique_df = flagged_df.filter(col(keep_col).isNull()).drop(key_col, keep_col)
    if flags_df.filter(col(keep_col)).isEmpty():
        return unique_df
    duplicates_df = flagged_df.filter(col(keep_col)).select(
        key_col, struct("*").alias("row")
    )
    deduplicated_df = first_per_group(duplicates_df, [key_col], [to_json("row")])
    return unique_df.union(deduplicated_df.select("row.*").drop(key_col, keep_col))


def _document_key() -> Column:
    text_hash = xxhash64(sanitize_text("text")).alias("edition")
    return struct(col("doc_id").cast("long").alias("id"), text_hash)


def _assign_clusters(
    documents: DataFrame, shingle_words: int, threshold: float, recall: float
) -> DataFrame:
    plan = SearchPlan.reaching(recall, threshold)
    texts_df = documents.select(
        _document_key().alias("identity"), sanitize_text("text").alias("text")
    )
    signature_func = partial(_compute_signatures, shingle_words)
    signatures_df = materialize(
        map_batches(
            texts_df.select("identity.*", "text"), _SIGNATURE_SCHEMA, signature_func
        )
    )
    sets_df = links.deduplicate_by_content(
        signatures_df, "shingles", "tokens", "sketch"
    )

    buckets_df = _build_bounded_buckets(sets_df, plan).join(
        sets_df.select("node", "copies", "sketch"), "node"
    )
    num_parts = ceil(col("sets") / _sketches_per_part(sets_df))
    search_func = partial(_search, plan)
    pairs_df = links.compare_in_tiles(
        buckets_df, "path", search_func, links.node_partition_id(num_parts), num_parts
    )

    candidates_df = texts_df.join(
        broadcast_if_small(_candidate_groups(sets_df, pairs_df)), "identity"
    )
    verified_df = links.compare_in_tiles(
        candidates_df.drop("identity").dropDuplicates(["node"]),
        "component",
        partial(_verify_candidates, shingle_words, threshold),
        links.node_partition_id(col("parts")),
        col("parts"),
    )
    return links.with_clusters(signatures_df, sets_df, verified_df)


def _sketches_per_part(sets_df: DataFrame) -> int:
    """Choose a part size near the average sets per shuffle partition, capped to fit in one task."""
    sets_per_partition = sets_df.count() // get_shuffle_partitions(sets_df.sparkSession)
    return min(max(sets_per_partition, TASK_SKETCHES // 16), TASK_SKETCHES)


def _compute_signatures(shingle_words: int, batch: pa.RecordBatch) -> Columns:
    """Compute each text's MinHash tokens, a sketch of their low bytes, and a shingle fingerprint."""
    shingles, offsets = words.shingles(batch["text"], shingle_words)
    minhashes = np.empty((len(batch), NUM_MINHASHES), np.uint32)
    for position, multiplier in enumerate(_HASH_MULTIPLIERS):
        minhashes[:, position] = arrays.reduce_segments(
            np.minimum, shingles * multiplier, offsets, 0
        )
    shingle_hashes = shingles, arrays.mix(shingles)
    checksums = [
        arrays.reduce_segments(np.add, hashes, offsets, 0) for hashes in shingle_hashes
    ]
    rows_with_words = pa.array(np.arange(len(batch)), mask=np.diff(offsets) == 0)
    return {
        "id": batch["id"],
        "edition": batch["edition"],
        "content": arrays.rows_to_binary_array(np.column_stack(checksums)).take(
            rows_with_words
        ),
        "shingles": np.diff(offsets),
        "tokens": arrays.rows_to_binary_array(minhashes),
        "sketch": arrays.rows_to_binary_array(minhashes.astype(np.uint8)),
    }


def _build_bounded_buckets(sets_df: DataFrame, plan: SearchPlan) -> DataFrame:
    """Split the buckets of all runs in parallel until each fits in a single task.

    A bucket that a split fails to halve consists of near-duplicates and is tiled instead.
    """
    tokens_df = sets_df.select("node", "tokens")
    root_paths = explode(sequence(lit(1), lit(plan.runs))).alias("path")
    pending_df = tokens_df.select("*", root_paths, lit(None).cast("long").alias("sets"))
    result_df = None
    for depth in range(1, MAX_DEPTH + 1):
        members_df = _split_buckets(pending_df, plan)
        sizes_df = materialize(_bucket_sizes(members_df, may_split=depth < MAX_DEPTH))
        members_df = join_salted(
            members_df.drop("sets"), sizes_df, ["path"], "sets", ["node"]
        )
        leaves_df = (
            members_df.filter("NOT goes_on")
            .drop("goes_on")
            .withColumn("depth", lit(depth))
        )
        result_df = leaves_df if result_df is None else result_df.union(leaves_df)
        if sizes_df.filter("goes_on").isEmpty():
            break
        pending_df = materialize(members_df.filter("goes_on").drop("goes_on")).join(
            tokens_df, "node"
        )
    return result_df


def _bucket_sizes(members_df: DataFrame, may_split: bool) -> DataFrame:
    """Return each non-singleton bucket's size (``sets``) and whether to split it again (``goes_on``)."""
    sizes_df = members_df.groupBy("path").agg(
        F.count("*").alias("sets"), F.max("sets").alias("before")
    )
    has_halved = col("before").isNull() | (2 * col("sets") <= col("before"))
    should_split = (col("sets") > TASK_SKETCHES) & has_halved & may_split
    return sizes_df.select("path", "sets", should_split.alias("goes_on")).filter(
        "sets > 1"
    )


def _split_buckets(members_df: DataFrame, plan: SearchPlan) -> DataFrame:
    """Split each bucket by MinHash token, sampling 1 / threshold positions on average."""
    has_two_branches = (
        pmod(xxhash64("path"), lit(2**20)) < (1 / plan.threshold - 1) * 2**20
    )
    branched_df = members_df.withColumn(
        "branch", explode(sequence(lit(0), has_two_branches.cast("int")))
    )
    position = pmod(xxhash64("path", "branch"), lit(NUM_MINHASHES)).cast("int")
    path = xxhash64("path", "branch", substring("tokens", 4 * position + 1, 4))
    return branched_df.select("node", "sets", path.alias("path"))


def _search(
    plan: SearchPlan, tile: pa.RecordBatch, *_sides: np.ndarray
) -> Iterator[tuple]:
    """Continue a bucket's search in one task, yielding enough pairs to connect similar sketches."""
    sketches = arrays.flatten_bytes(tile["sketch"])[0].reshape(-1, NUM_MINHASHES)

    def are_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        match_counts = (sketches[left, None] == sketches[right]).sum(
            axis=2, dtype=np.uint8
        )
        return match_counts >= plan.min_agreement

    rng = None
    buckets = [(np.arange(len(tile)), tile["depth"][0].as_py())]
    while buckets:
        members, depth = buckets.pop()
        matches_first = are_similar(members[:1], members)[0]
        yield np.full(matches_first.sum() - 1, members[0]), members[matches_first][1:]
        unmatched = members[~matches_first]
        if len(unmatched) <= MAX_BRUTE_FORCE_SETS or depth == MAX_DEPTH:
            chunk_size = _MAX_CELLS_PER_CHUNK // (len(members) * NUM_MINHASHES) + 1
            for chunk in (
                unmatched[i : i + chunk_size]
                for i in range(0, len(unmatched), chunk_size)
            ):
                is_similar = are_similar(chunk, members) & (chunk[:, None] != members)
                yield links.unique_pairs(chunk, members, is_similar, is_one_part=False)
            continue
        rng = rng or np.random.default_rng(abs(tile["path"][0].as_py()))
        for position in rng.integers(
            NUM_MINHASHES, size=int(1 / plan.threshold + rng.random())
        ):
            sorted_members = members[
                np.argsort(sketches[members, position], kind="stable")
            ]
            bounds = pairwise(arrays.run_offsets(sketches[sorted_members, position]))
            buckets += [
                (sorted_members[start:end], depth + 1)
                for start, end in bounds
                if end - start > 1
            ]


def _candidate_groups(sets_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Return each candidate set with its connected component and that component's part count."""
    components_df = connected_components(pairs_df, "node", "root")
    members_df = components_df.union(
        components_df.select("component", "component").distinct()
    )
    members_df = materialize(
        sets_df.select("node", "copies", "first", "shingles").join(members_df, "node")
    )
    load = greatest(col("shingles"), lit(SHINGLES_PER_PART // PART_SETS))
    groups_df = with_group_aggregates(
        members_df, "component", "node", load=(F.sum, load)
    )
    num_parts = ceil(col("load") / SHINGLES_PER_PART).alias("parts")
    join_key = struct("first.id", "first.edition").alias("identity")
    return materialize(
        groups_df.select(join_key, "node", "copies", "component", num_parts)
    )


def _verify_candidates(
    shingle_words: int,
    threshold: float,
    tile: pa.RecordBatch,
    left: np.ndarray,
    right: np.ndarray,
) -> Iterator[tuple]:
    """Verify pairs by exact Jaccard similarity, counting overlaps with incidence matrix products."""
    postings, doc_freqs = _build_shingle_index(tile, shingle_words)
    set_sizes = np.bincount(postings)

    postings = postings[np.repeat(doc_freqs > 1, doc_freqs)]
    offsets = arrays.lengths_to_offsets(doc_freqs[doc_freqs > 1])
    overlaps = np.zeros((len(left), len(right)))
    chunk_size = _MAX_CELLS_PER_CHUNK // len(tile)
    for start in range(0, len(offsets) - 1, chunk_size):
        chunk_offsets = offsets[start : start + chunk_size + 1]
        incidence = np.zeros((len(tile), len(chunk_offsets) - 1), np.float32)
        incidence[
            postings[chunk_offsets[0] : chunk_offsets[-1]], arrays.owners(chunk_offsets)
        ] = 1
        overlaps += incidence[left] @ incidence[right].T
    is_similar = (
        overlaps / (set_sizes[left, None] + set_sizes[right] - overlaps) >= threshold
    )
    yield links.unique_pairs(left, right, is_similar, is_one_part=left[0] == right[0])


def _build_shingle_index(
    tile: pa.RecordBatch, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build an inverted index: row indices grouped by shingle, and the row count for each shingle.

    Tokenizing uses many times the text's size in memory, so it is done one batch at a time.
    """
    hashes, offsets = zip(
        *(words.shingles(chunk["text"], shingle_words) for chunk in split_batch(tile))
    )
    shingles = np.concatenate(hashes)
    counts = np.concatenate(list(map(np.diff, offsets)))
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    postings = np.repeat(np.arange(len(tile)), counts)[order]
    unique_indices = arrays.run_offsets(shingles, postings)[:-1]
    return postings[unique_indices], np.diff(
        arrays.run_offsets(shingles[unique_indices])
    )
