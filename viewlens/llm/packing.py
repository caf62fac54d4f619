"""Pack documents into training sequences by concatenating tokens and splitting at a fixed length.

The first pass tokenizes each partition and records every document's offset within it. A prefix sum
over the partition totals then gives global offsets, and the second pass splits documents at sequence
boundaries. Tokens are never shuffled. Ids are stored as little-endian unsigned 32-bit integers.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    spark_partition_id,
    struct,
    transform,
)

from viewlens.llm import arrays, byte_bpe
from viewlens.llm.batches import Columns, map_batches, map_partitions, sanitize_text
from viewlens.operators.joins import broadcast_if_small
from viewlens.storage.workspace import materialize

_TOKEN_ID_BYTES = 4
_TOKENIZED_SCHEMA = "doc_id long, doc_tokens long, local_start long, ids binary"
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


def pack_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int, sequence_length: int = 1024
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each and pack them into fixed-length sequences.

    Returns one row per document piece: ``doc_id``, its ``start`` and ``length`` within the
    document's ``doc_tokens`` tokens, its target ``sequence_id`` and ``offset``, and its token
    ``ids``. Documents are packed in table order, and only the last sequence can be incomplete.

    A null or empty text produces only ``end_id``, and a long text spans multiple sequences. Each
    row is a separate document, even if its id is null or duplicated. Only ``doc_id`` and ``text``
    are read. Empty input produces no rows.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    definition = byte_bpe.read_tokenizer_json(tokenizer_path)
    texts = documents.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    tokenized = map_partitions(
        texts, _TOKENIZED_SCHEMA, partial(_tokenize, definition, end_id)
    )
    # Materialise so that both passes see the same partitions even if an executor is lost.
    tokenized = materialize(tokenized.withColumn("block", spark_partition_id()))

    totals = materialize(
        tokenized.groupBy("block").agg(F.sum("doc_tokens").alias("tokens"))
    )
    prefix_sum = F.sum("tokens").over(Window.orderBy("block")) - col("tokens")
    block_starts = broadcast_if_small(
        totals.select("block", prefix_sum.alias("block_start")), totals
    )

    with_offsets = tokenized.join(block_starts, "block").select(
        "doc_id", (col("block_start") + col("local_start")).alias("global_start"), "ids"
    )
    return map_batches(
        with_offsets,
        _PIECE_SCHEMA,
        partial(_split_at_sequence_boundaries, sequence_length),
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 1024
) -> DataFrame:
    """Return one row per sequence with its ``n_tokens``, padded ``ids`` and piece ``boundaries``.

    The boundaries are needed during training to mask attention across documents.
    """
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(pad_id.to_bytes(_TOKEN_ID_BYTES, "little"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(token_ids, _TOKEN_ID_BYTES * sequence_length, padding).alias("ids"),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("boundaries"),
    )


def _tokenize(
    definition: str, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    batch_offset = 0
    for batch in batches:
        token_ids, offsets = byte_bpe.loaded(definition).ids(batch["text"])
        token_ids = np.insert(token_ids.astype("<u4"), offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        yield {
            "doc_id": batch["doc_id"],
            "doc_tokens": np.diff(offsets),
            "local_start": batch_offset + offsets[:-1],
            "ids": arrays.to_binary_array(token_ids, offsets),
        }
        batch_offset += len(token_ids)


def _split_at_sequence_boundaries(window: int, batch: pa.RecordBatch) -> Columns:
    data, offsets = arrays.flatten_bytes(batch["ids"])
    doc_starts = batch["global_start"].to_numpy()
    doc_tokens = np.diff(offsets) // _TOKEN_ID_BYTES
    doc_ends = doc_starts + doc_tokens
    n_pieces = (doc_ends - 1) // window - doc_starts // window + 1
    doc_idx = arrays.owners(arrays.lengths_to_offsets(n_pieces))
    sequence_ids = arrays.concat_ranges(doc_starts // window, n_pieces)
    piece_starts = np.maximum(doc_starts[doc_idx], sequence_ids * window)
    lengths = np.minimum(doc_ends[doc_idx], (sequence_ids + 1) * window) - piece_starts
    return {
        "doc_id": batch["doc_id"].take(doc_idx),
        "start": piece_starts - doc_starts[doc_idx],
        "length": lengths,
        "doc_tokens": doc_tokens[doc_idx],
        "sequence_id": sequence_ids,
        "offset": piece_starts % window,
        "ids": arrays.to_binary_array(
            data, arrays.lengths_to_offsets(lengths * _TOKEN_ID_BYTES)
        ),
    }
