"""Join every occurrence of a seed to its first occurrence in the corpus.

Most seeds occur only once, and one row per seed would cost more than selecting the seeds does, so
they are shuffled as packed binary arrays. Each block of texts hash-partitions its seeds into
buckets, which return the first occurrence of every seed shared by multiple documents. A block emits
a seed only for its lowest and highest document id, so a seed present in every document does not
skew its bucket.
"""

from functools import partial
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, monotonically_increasing_id

from viewlens.llm import arrays
from viewlens.llm.batches import Columns, map_groups
from viewlens.llm.match_starts import map_blocks
from viewlens.operators.partitions import get_shuffle_partitions
from viewlens.storage.workspace import materialize

SEED_BLOCK_SCHEMA = "n_seeds long, seeds binary"
_OCCURRENCE_DTYPE = np.dtype(
    [("seed", "u8"), ("id", "i8"), ("edition", "i4"), ("at", "i4")]
)
_SEEDS_PER_BUCKET = 2**18


def pack_seed_block(
    seeds: np.ndarray, ids: np.ndarray, editions: np.ndarray, positions: np.ndarray
) -> Columns:
    """Pack the seeds of complete texts, in word order, into one ``SEED_BLOCK_SCHEMA`` row."""
    packed = np.rec.fromarrays([seeds, ids, editions, positions], _OCCURRENCE_DTYPE)
    return {"n_seeds": [len(packed)], "seeds": [packed.tobytes()]}


def with_sources(blocks: DataFrame) -> DataFrame:
    """Return the blocks containing seeds shared across documents, with those seeds' ``sources``."""
    blocks = materialize(
        blocks.where("n_seeds > 0").withColumn("block", monotonically_increasing_id())
    )
    n_seeds = blocks.agg(F.sum("n_seeds")).first()[0] or 0
    n_partitions = get_shuffle_partitions(blocks.sparkSession)
    emit_seeds = partial(
        _emit_bucket_seeds, max(ceil(n_seeds / _SEEDS_PER_BUCKET), 4 * n_partitions)
    )
    bucketed_seeds = map_blocks(
        blocks, "bucket long, block long, seeds binary", emit_seeds
    )
    sources = map_groups(
        bucketed_seeds, ["bucket"], "block long, sources binary", _resolve_sources
    )
    grouped = sources.repartition(n_partitions, "block").groupBy("block")
    sources_by_block = grouped.agg(collect_list("sources").alias("sources"))
    return blocks.join(sources_by_block.hint("merge"), "block")


def unpack_anchors(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's later occurrences of shared seeds, and the first occurrence of each.

    Both are structured arrays with ``id``, ``edition`` and ``at`` fields.
    """
    seeds = np.frombuffer(batch["seeds"][row].as_py(), _OCCURRENCE_DTYPE)
    sources = arrays.flatten_bytes(batch["sources"][row].values)[0].view(
        _OCCURRENCE_DTYPE
    )
    shared_seeds, first_idx = np.unique(sources["seed"], return_index=True)
    match_idx = pd.Index(shared_seeds).get_indexer(seeds["seed"])
    seeds = seeds[match_idx >= 0]
    sources = sources.take(first_idx[match_idx[match_idx >= 0]])
    is_later = (seeds["id"] != sources["id"]) | (seeds["at"] != sources["at"])
    return seeds[is_later], sources[is_later]


def _emit_bucket_seeds(buckets: int, batch: pa.RecordBatch, row: int) -> Columns:
    seeds = np.frombuffer(batch["seeds"][row].as_py(), _OCCURRENCE_DTYPE)
    _, min_idx, max_idx = _min_max_occurrences(seeds)
    emit_idx = np.append(min_idx, max_idx[max_idx != min_idx])
    bucket_ids = (seeds["seed"][emit_idx] % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    offsets = arrays.run_offsets(bucket_ids[order])
    return {
        "bucket": bucket_ids[order[offsets[:-1]]].astype(np.int64),
        "block": np.full(len(offsets) - 1, batch["block"][row].as_py()),
        "seeds": _pack_seeds(seeds.take(emit_idx[order]), offsets),
    }


def _resolve_sources(batch: pa.RecordBatch, _buckets: np.ndarray) -> Columns:
    data, offsets = arrays.flatten_bytes(batch["seeds"])
    seeds = data.view(_OCCURRENCE_DTYPE)
    codes, min_idx, max_idx = _min_max_occurrences(seeds)
    is_shared = (min_idx != max_idx)[codes]
    offsets = arrays.lengths_to_offsets(is_shared)[
        offsets // _OCCURRENCE_DTYPE.itemsize
    ]
    sources = _pack_seeds(seeds.take(min_idx[codes[is_shared]]), offsets)
    rows = np.flatnonzero(np.diff(offsets))
    return {"block": batch["block"].take(rows), "sources": sources.take(rows)}


def _min_max_occurrences(
    seeds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factorize the seeds and find each one's first index for its min and max document id."""
    codes, unique_seeds = pd.factorize(seeds["seed"])
    ids = seeds["id"].copy()
    min_max_idx = np.full((2, len(unique_seeds)), len(seeds))
    extreme_ids = np.empty(len(unique_seeds), ids.dtype)
    extreme_ids[codes] = ids
    for first_idx, reducer in zip(min_max_idx, (np.minimum, np.maximum)):
        reducer.at(extreme_ids, codes, ids)
        match_idx = np.flatnonzero(ids == extreme_ids[codes])
        np.minimum.at(first_idx, codes[match_idx], match_idx)
    return codes, *min_max_idx


def _pack_seeds(seeds: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return arrays.to_binary_array(seeds.view(np.uint8), offsets * seeds.itemsize)
