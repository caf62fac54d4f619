"""Remove passages that are exact or near duplicates of text in an earlier document.

The first pass finds close matches. Its seeds are minimizers over the hashes of short word n-grams.
Every occurrence of a seed is joined to its first occurrence in the corpus, so the cost of a passage
is linear in its number of copies. The anchors between a document and each of its sources are
chained, then aligned word by word. Only a window of the source is shuffled with each chain.

The documents in which a passage's seeds first occur may each contain only a fragment of it. So in
regions with dense shared seeds but no alignment, all n-grams of the minimum passage length are
joined as well. This guarantees that no such n-gram remains intact in two documents. New n-grams
formed by the words on either side of a removed passage are not rechecked.

The second pass, in ``short_matches``, processes all remaining words. Its seeds are short and dense
enough that every passage contains one, and it checks every earlier document containing a seed, not
just the first.
"""

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    greatest,
    inline,
    isnotnull,
    lit,
    min_by,
    nullif,
    struct,
    substring,
    when,
    zeroifnull,
    zip_with,
)

from viewlens.llm import arrays, words
from viewlens.llm.batches import (
    Columns,
    map_batches,
    temp_column_name,
    sanitize_text,
    with_computed_columns,
)
from viewlens.llm.chaining import Anchor, align_chain, chain_anchors
from viewlens.llm.match_starts import MatchBounds, map_blocks
from viewlens.llm.seed_sources import (
    SEED_BLOCK_SCHEMA,
    unpack_anchors,
    pack_seed_block,
    with_sources,
)
from viewlens.llm.short_matches import align_short_matches
from viewlens.operators.joins import broadcast_if_small, join_salted
from viewlens.storage.workspace import materialize, materialize_with_cleanup

_DOCUMENT = ["id", "edition"]
_SOURCE = ["source_id", "source_edition"]
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_NULL_ID_SENTINEL = 2**63 - 1
_SEED_SCHEMA = "id long, edition int, at int, seed long, is_first boolean"
_CANDIDATE_SCHEMA = (
    "id long, edition int, stretches array<array<int>>, "
    "chains array<struct<source_id:long,source_edition:int,at:array<int>,source_at:array<int>>>"
)
_EXTENT_FIELDS = "source_id long, words int, char_start int, char_end int"
_SPAN_SCHEMA = f"{_SEED_SCHEMA}, {_EXTENT_FIELDS}"


@dataclass(frozen=True)
class PassageConfig:
    """Match thresholds and seeding parameters for passage deduplication.

    A passage has at least ``min_words`` words, of which a fraction ``min_identity`` must match
    without edits. It cannot start or end with a segment that is more than half edits.

    The first pass selects one n-gram of ``seed_words`` words from each window of ``seed_spacing``
    consecutive n-grams. Second-pass seeds depend only on ``min_words`` and ``min_identity``.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 8
    seed_spacing: int = 12

    def __post_init__(self):
        if self.seed_words + self.seed_spacing - 1 > self.min_words:
            raise ValueError(
                "a passage must be long enough to be sure of holding a seed"
            )


def find_passages(
    documents: DataFrame, rules: PassageConfig = PassageConfig()
) -> DataFrame:
    """Find the passages in each document that also occur in a document with a smaller id.

    Returns ``doc_id``, ``first_word``, ``n_words``, the character range from ``char_start`` to
    ``char_end`` (exclusive), and the smallest ``source_id`` found. Adjacent or overlapping passages
    are merged.

    Text is split on whitespace and lowercased. Null, empty and short texts yield no passages, and
    repeats within a document are ignored. Rows with the same id are not compared with each other.
    Null ids sort last. Only ``doc_id`` and ``text`` are read.
    """
    passages = _find_duplicate_spans(documents, rules)
    doc_id = nullif("id", lit(_NULL_ID_SENTINEL)).alias("doc_id")
    return passages.select(doc_id, *passages.drop(*_DOCUMENT).columns)


def remove_passages(
    documents: DataFrame,
    rules: PassageConfig = PassageConfig(),
    report: str | None = None,
) -> DataFrame:
    """Remove the passages found by ``find_passages``, and their trailing whitespace, from ``text``.

    All rows are returned. The earliest document keeps its passage, and a full duplicate is left
    with blank text. Other texts, including nulls, and all other columns are unchanged. If
    ``report`` is set, that column is added or replaced with a struct of the removed ``passages``
    and ``is_source``, which is true if the row is the source of any removed passage.
    """
    passages = _find_duplicate_spans(documents, rules)
    key_col = temp_column_name()
    spans_col = temp_column_name()
    passage = struct(*passages.drop(*_DOCUMENT).columns)
    spans_by_doc = passages.groupBy(struct(*_DOCUMENT).alias(key_col))
    spans_by_doc = broadcast_if_small(
        spans_by_doc.agg(array_sort(collect_list(passage)).alias(spans_col)), passages
    )
    result = documents.withColumn(key_col, _document_key()).join(
        spans_by_doc, key_col, "left"
    )
    result = result.withColumn("text", _remove_spans(col(spans_col)))
    if report:
        source_col = temp_column_name()
        sources = broadcast_if_small(
            passages.select(col("source_id").alias(source_col)).distinct()
        )
        removed_passages = coalesce(spans_col, array()).alias("passages")
        result = (
            result.join(sources, col(key_col)["id"] == col(source_col), "left")
            .withColumn(
                report,
                struct(removed_passages, isnotnull(source_col).alias("is_source")),
            )
            .drop(source_col)
        )
    return result.drop(key_col, spans_col)


def _remove_spans(passages: Column) -> Column:
    text = sanitize_text("text")
    starts = concat(array(lit(0)), passages["char_end"])
    ends = array_append(passages["char_start"], F.length(text))
    segments = zip_with(
        starts, ends, lambda start, end: substring(text, start + 1, end - start)
    )
    return when(passages.isNull(), col("text")).otherwise(array_join(segments, ""))


def _document_key() -> Column:
    doc_id = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL))
    return struct(doc_id.alias("id"), F.hash(sanitize_text("text")).alias("edition"))


def _find_duplicate_spans(documents: DataFrame, rules: PassageConfig) -> DataFrame:
    texts = documents.select(
        _document_key().alias("identity"), sanitize_text("text").alias("text")
    )
    texts = texts.select("identity.*", "text")
    bounds = MatchBounds(rules.min_words, rules.min_identity)
    with _eager_shuffle_cleanup(documents.sparkSession):
        close_matches = materialize_with_cleanup(
            partial(_find_near_duplicate_spans, texts, rules)
        )
        close_matches = close_matches.withColumnsRenamed(
            {"first_word": "at", "n_words": "words"}
        )
        short_matches = align_short_matches(texts, close_matches, bounds)
        return materialize(
            _merge_spans(
                close_matches.unionByName(_with_char_offsets(texts, short_matches))
            )
        )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files after each query instead of at a later garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def _find_near_duplicate_spans(texts: DataFrame, rules: PassageConfig) -> DataFrame:
    candidates = materialize_with_cleanup(partial(_find_candidates, texts, rules))
    candidate_docs = _lookup_texts(texts, candidates.select(*_DOCUMENT)).join(
        candidates.drop("chains"), _DOCUMENT
    )
    candidate_docs = candidate_docs.join(
        _chains_with_sources(texts, candidates, rules), _DOCUMENT, "left"
    )
    spans = materialize(
        map_batches(candidate_docs, _SPAN_SCHEMA, partial(_align_batch, rules))
    )

    aligned = spans.where("seed IS NULL")
    exact_matches = _find_anchors(
        spans.where("seed IS NOT NULL").drop("source_id")
    ).where("source_id != id")
    return _merge_spans(aligned.unionByName(exact_matches.select(*aligned.columns)))


def _find_candidates(texts: DataFrame, rules: PassageConfig) -> DataFrame:
    blocks = with_sources(
        map_batches(texts, SEED_BLOCK_SCHEMA, partial(_select_seeds, rules))
    )
    return map_blocks(
        blocks, _CANDIDATE_SCHEMA, partial(_build_chains, rules)
    ).dropDuplicates(_DOCUMENT)


def _with_char_offsets(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``char_start`` and ``char_end`` to word spans."""

    def compute_offsets(batch: pa.RecordBatch) -> Columns:
        tokens = words.split_on_whitespace(batch["text"])
        rows = batch["spans"].value_parent_indices().to_numpy()
        starts, lengths, source_ids = (
            field.to_numpy() for field in batch["spans"].flatten().flatten()
        )
        columns = {name: batch[name].take(rows) for name in _DOCUMENT}
        columns |= {"at": starts, "words": lengths, "source_id": source_ids}
        return columns | _char_offset_columns(
            tokens, tokens.offsets[rows] + starts, lengths
        )

    span = struct("at", "words", "source_id")
    spans_by_doc = spans.groupBy(*_DOCUMENT).agg(collect_set(span).alias("spans"))
    matched_docs = _lookup_texts(texts, spans_by_doc.select(*_DOCUMENT)).join(
        spans_by_doc, _DOCUMENT
    )
    return map_batches(
        matched_docs, f"id long, edition int, at int, {_EXTENT_FIELDS}", compute_offsets
    )


def _select_seeds(rules: PassageConfig, batch: pa.RecordBatch) -> Columns:
    tokens = words.split_on_whitespace(batch["text"])
    starts = np.arange(max(tokens.offsets[-1] - rules.seed_words + 1, 0))
    hashes = tokens.run_hashes(starts, rules.seed_words)

    minimizers = hashes >> 32 << 32 | starts.view(np.uint64)
    for _ in range(rules.seed_spacing - 1):
        minimizers = np.minimum(minimizers[:-1], minimizers[1:])
    window_counts = np.maximum(
        np.diff(tokens.offsets) - rules.seed_words - rules.seed_spacing + 2, 0
    )
    seed_starts = (
        minimizers[arrays.concat_ranges(tokens.offsets[:-1], window_counts)]
        & 0xFFFFFFFF
    ).view(np.int64)
    seed_starts = seed_starts[arrays.run_offsets(seed_starts)[:-1]]
    rows = np.searchsorted(tokens.offsets, seed_starts, "right") - 1
    ids, editions = (batch[name].to_numpy()[rows] for name in _DOCUMENT)
    return pack_seed_block(
        hashes[seed_starts], ids, editions, seed_starts - tokens.offsets[rows]
    )


def _seed_columns(
    batch: pa.RecordBatch, tokens: words.Words, starts: np.ndarray, seeds: np.ndarray
) -> dict:
    rows = np.searchsorted(tokens.offsets, starts, "right") - 1
    return {
        "id": batch["id"].take(rows),
        "edition": batch["edition"].take(rows),
        "at": starts - tokens.offsets[rows],
        "seed": seeds.view(np.int64),
        "is_first": ~pd.Index(seeds ^ arrays.mix(rows)).duplicated(),
    }


def _find_anchors(seeds: DataFrame) -> DataFrame:
    """For seeds shared by multiple documents, join each later occurrence to the first."""
    first_occurrence_id = when(col("is_first"), col("id"))
    sources = seeds.groupBy("seed").agg(
        F.min("id").alias("source_id"),
        min_by("edition", first_occurrence_id).alias("source_edition"),
        min_by("at", first_occurrence_id).alias("source_at"),
        F.max("id").alias("last_id"),
        count("*").alias("occurrences"),
    )
    sources = materialize(sources.where("source_id != last_id").drop("last_id"))
    joined = join_salted(seeds, sources, ["seed"], "occurrences", ["id", "at"])
    return joined.where("id != source_id OR at != source_at")


def _build_chains(rules: PassageConfig, batch: pa.RecordBatch, block: int) -> Columns:
    """Return each document's ranges of dense anchors and its anchor chains for close matches.

    Shorter chains are left to the second pass, which finds all their seeds again.
    """
    seeds, sources = unpack_anchors(batch, block)
    anchors = np.column_stack(
        [seeds["at"], sources["id"], sources["edition"], sources["at"]]
    )
    # Consecutive duplicate rows share a key, so only a reset in word position marks the boundary.
    position_resets = np.cumsum(np.diff(seeds["at"], prepend=0) <= 0)
    offsets = arrays.run_offsets(seeds["id"], seeds["edition"], position_resets)
    documents = seeds[offsets[:-1]]
    seed_words = rules.seed_words
    spacing = rules.seed_spacing
    rows, ranges, chains = [], [], []
    for row, doc_id in enumerate(documents["id"].tolist()):
        doc_anchors = anchors[offsets[row] : offsets[row + 1]].tolist()
        positions, anchors_by_source = {
            anchor[0] for anchor in doc_anchors
        }, defaultdict(list)
        for pos, source_id, source_edition, source_pos in doc_anchors:
            if source_id == doc_id:
                positions.add(source_pos)
            else:
                anchors_by_source[source_id, source_edition].append((pos, source_pos))
        doc_ranges, dense_positions = _find_candidate_ranges(sorted(positions), rules)
        candidate_chains = [
            (*source_key, *zip(*chain))
            for source_key, source_anchors in anchors_by_source.items()
            for chain in chain_anchors(
                _collapse_repeated_anchors(source_anchors, spacing), seed_words, spacing
            )
            if 3 * (chain[-1][0] + seed_words - chain[0][0]) >= rules.min_words
            or any(pos in dense_positions for pos, _ in chain)
        ]
        if doc_ranges or candidate_chains:
            rows.append(row)
            ranges.append(doc_ranges)
            chains.append(candidate_chains)
    keys = {name: documents[name][rows] for name in _DOCUMENT}
    return keys | {"stretches": ranges, "chains": chains}


def _collapse_repeated_anchors(anchors: list[Anchor], spacing: int) -> list[Anchor]:
    """Keep only the first and last anchor of a repeating seed, as in "la la la".

    Each intermediate anchor would form its own chain. Repetitive text produces a candidate range in
    both documents, so the exact n-gram join still finds it.
    """
    collapsed: list[Anchor] = []
    prev_is_repeat = False
    for pos, source_pos in sorted(anchors, key=lambda anchor: anchor[::-1]):
        is_repeat = (
            bool(collapsed)
            and collapsed[-1][1] == source_pos
            and pos - collapsed[-1][0] <= spacing
        )
        if is_repeat and prev_is_repeat:
            collapsed.pop()
        collapsed.append((pos, source_pos))
        prev_is_repeat = is_repeat
    return collapsed


def _find_candidate_ranges(
    positions: list[int], rules: PassageConfig
) -> tuple[list[list[int]], set[int]]:
    """Return the word ranges where an exact match can start, and their supporting anchors."""
    breaks = [
        i
        for i in range(1, len(positions))
        if positions[i] - positions[i - 1] > rules.seed_spacing
    ]
    ranges, dense_positions = [], set()
    for first, stop in pairwise([0, *breaks, len(positions)]):
        start = max(positions[first] - rules.seed_spacing + 1, 0)
        end = (
            positions[stop - 1]
            + rules.seed_words
            + rules.seed_spacing
            - rules.min_words
        )
        if start < end:
            ranges.append([start, end])
            dense_positions.update(positions[first:stop])
    return ranges, dense_positions


def _lookup_texts(texts: DataFrame, doc_keys: DataFrame) -> DataFrame:
    return texts.join(broadcast_if_small(doc_keys), _DOCUMENT).dropDuplicates(_DOCUMENT)


def _chains_with_sources(
    texts: DataFrame, candidates: DataFrame, rules: PassageConfig
) -> DataFrame:
    """Return each document's chains with the source word hashes they span, padded on both sides."""
    chains = candidates.select(*_DOCUMENT, inline("chains"))
    source_counts = materialize(
        chains.groupBy(*_SOURCE).count().toDF(*_DOCUMENT, "uses")
    )

    def hash_words(values: pa.Array) -> Columns:
        tokens = words.split_on_whitespace(values)
        return {
            "words": arrays.to_binary_array(
                tokens.hashes.astype(np.uint32), tokens.offsets
            )
        }

    sources = with_computed_columns(
        _lookup_texts(texts, source_counts), col("text"), "words binary", hash_words
    )
    sources = materialize(
        sources.drop("text").withColumnsRenamed(dict(zip(_DOCUMENT, _SOURCE)))
    )
    start = greatest(array_min("source_at") - rules.min_words, lit(0))
    length = array_max("source_at") + rules.min_words - start
    window = substring("words", 4 * start + 1, 4 * length).alias("window")
    chain = struct("source_id", "at", "source_at", start.alias("window_start"), window)
    joined = join_salted(chains, sources, _SOURCE, "uses", ["id"])
    return joined.groupBy(*_DOCUMENT).agg(collect_list(chain).alias("chains"))


def _align_batch(rules: PassageConfig, batch: pa.RecordBatch) -> Columns:
    """Return unaligned n-grams with their hashes and aligned passages with their source ids."""
    tokens = words.split_on_whitespace(batch["text"])
    aligned = np.array(
        list(_aligned_spans(tokens, batch["chains"], rules)), np.int64
    ).reshape(-1, 3)
    run_starts = _unaligned_run_starts(tokens, batch["stretches"], aligned, rules)
    unaligned = np.column_stack(
        [
            run_starts,
            np.full_like(run_starts, rules.min_words),
            np.zeros_like(run_starts),
        ]
    )
    starts, lengths, source_ids = np.vstack([unaligned, aligned]).T
    is_aligned = np.arange(len(starts)) >= len(run_starts)

    seeds = tokens.run_hashes(starts, lengths)
    return _seed_columns(batch, tokens, starts, seeds) | {
        "seed": pa.array(seeds.view(np.int64), mask=is_aligned),
        "source_id": pa.array(source_ids, mask=~is_aligned),
        "words": lengths,
        **_char_offset_columns(tokens, starts, lengths),
    }


def _char_offset_columns(
    tokens: words.Words, starts: np.ndarray, lengths: np.ndarray
) -> dict:
    rows = np.searchsorted(tokens.offsets, starts, "right") - 1
    next_word_offsets = np.append(tokens.starts, tokens.text_offsets[-1])[
        starts + lengths
    ]
    return {
        "char_start": tokens.starts[starts] - tokens.text_offsets[rows],
        "char_end": np.minimum(next_word_offsets, tokens.text_offsets[rows + 1])
        - tokens.text_offsets[rows],
    }


def _aligned_spans(
    tokens: words.Words, chains: pa.Array, rules: PassageConfig
) -> Iterator[tuple]:
    """Yield the batch-relative word offset, length and source id of each aligned span."""
    hashes = tokens.hashes.astype(np.uint32)
    for (start, end), doc_chains in zip(pairwise(tokens.offsets), chains.to_pylist()):
        doc_hashes = hashes[start:end].tolist()
        for chain in doc_chains or []:
            source_hashes = np.frombuffer(chain["window"], np.uint32).tolist()
            anchors = zip(
                chain["at"], (pos - chain["window_start"] for pos in chain["source_at"])
            )
            for passage in align_chain(
                doc_hashes, source_hashes, anchors, rules.min_words, rules.min_identity
            ):
                yield start + passage.start, passage.length, chain["source_id"]


def _unaligned_run_starts(
    tokens: words.Words, ranges: pa.Array, aligned: np.ndarray, rules: PassageConfig
) -> np.ndarray:
    """Return the offsets of n-grams that start in a candidate range and are not fully aligned."""
    is_candidate = np.zeros(tokens.offsets[-1], bool)
    is_unaligned = np.ones(tokens.offsets[-1], bool)
    for (start, end), doc_ranges in zip(pairwise(tokens.offsets), ranges.to_pylist()):
        doc_mask = is_candidate[start : max(start, end - rules.min_words + 1)]
        for first, stop in doc_ranges:
            doc_mask[first:stop] = True
    is_unaligned[arrays.concat_ranges(aligned[:, 0], aligned[:, 1])] = False
    run_starts = np.flatnonzero(is_candidate)
    unaligned_before = arrays.lengths_to_offsets(is_unaligned)
    return run_starts[
        unaligned_before[run_starts + rules.min_words] > unaligned_before[run_starts]
    ]


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans within each document."""
    spans = spans.withColumn("end", col("at") + col("words"))
    doc_window = Window.partitionBy(*_DOCUMENT).orderBy("at", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn("opens", (col("at") > prev_max_end).cast("int"))
    merged = spans.withColumn("passage", zeroifnull(F.sum("opens").over(doc_window)))
    return (
        merged.groupBy(*_DOCUMENT, "passage")
        .agg(
            F.min("at").alias("first_word"),
            (F.max("end") - F.min("at")).alias("n_words"),
            F.min("char_start").alias("char_start"),
            F.max("char_end").alias("char_end"),
            F.min("source_id").alias("source_id"),
        )
        .drop("passage")
    )
