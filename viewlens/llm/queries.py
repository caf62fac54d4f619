"""Queries that apply the corpus operators to full tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    element_at,
    floor,
    greatest,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    when,
    zeroifnull,
)

from viewlens.llm import language_id, tables, toxicity
from viewlens.llm.batches import sanitize_text
from viewlens.llm.jaccard_join import cluster_by_jaccard
from viewlens.llm.packing import pack_documents
from viewlens.llm.passages import remove_passages
from viewlens.llm.range_join import cosine_components
from viewlens.llm.sentence_pieces import round_trip_pieces
from viewlens.llm.sharding import write_shards
from viewlens.llm.token_counts import count_tokens
from viewlens.llm.top_k import top_k_inner_products
from viewlens.llm.vocabularies import get_tokenizer_path
from viewlens.operators.joins import broadcast_if_small
from viewlens.storage.workspace import resolve_output_folder

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
EOD_TOKEN_ID = 0
SEQUENCE_LENGTH = 1024


def is_held_out() -> Column:
    """Flag documents in the 25% holdout split, which is excluded from all model training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def fit_language_model(spark: SparkSession, data_dir: str) -> language_id.LanguageModel:
    """Fit the language identification model on the training split."""
    return language_id.train_language_model(
        _filter_training_rows(tables.documents(spark, data_dir))
    )


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the labels in the training split.

    A document with multiple labels is treated as toxic if any of them is toxic.
    """
    labels = _filter_training_rows(tables.labels(spark, data_dir)).select(
        "doc_id", "toxic"
    )
    doc_labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = tables.documents(spark, data_dir).select("doc_id", "text")
    return toxicity.train_toxicity_model(
        texts.join(broadcast_if_small(doc_labels, labels), "doc_id")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main language, its share of words and the language switch count."""
    documents = tables.documents(spark, data_dir)
    model = fit_language_model(spark, data_dir)
    switches = greatest(size("lang_spans") - 1, lit(0)).alias("switches")
    predictions = language_id.identify_languages(documents, model)
    return predictions.select("doc_id", is_held_out(), "lang_pred", "score", switches)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it meets the rejection threshold."""
    documents = tables.documents(spark, data_dir)
    model = fit_toxicity_model(spark, data_dir)
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    scored = toxicity.score_toxicity(documents, model)
    return scored.select("doc_id", is_held_out(), "score", predicted)


def best_inner_products(
    spark: SparkSession, data_dir: str, k: int = 5, query_stride: int = 50
) -> DataFrame:
    """Return the top ``k`` other vectors by inner product for each query vector.

    Query vectors are those whose id is a multiple of ``query_stride``. Components are first
    quantized by scaling by 256 and rounding down, which makes the scores exact integers.
    """

    def quantize(component: Column) -> Column:
        scaled = 256 * component.cast("double")
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    quantized = transform("embedding", quantize).alias("embedding")
    vectors = tables.embeddings(spark, data_dir).select("vec_id", quantized)
    return top_k_inner_products(
        vectors.filter(col("vec_id") % query_stride == 0), vectors, k
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component at cosine similarity >= 0.9."""
    return cosine_components(tables.embeddings(spark, data_dir), threshold=0.9)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's links and cluster at Jaccard similarity 0.8 on 5-word shingles."""
    return cluster_by_jaccard(
        tables.documents(spark, data_dir), shingle_words=5, threshold=0.8
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also occur in an earlier document.

    ``shares_passage`` is true for both the document a passage was removed from and its source.
    """
    deduplicated = remove_passages(tables.documents(spark, data_dir), report="report")
    passages = col("report.passages")
    removed_words = aggregate(passages["n_words"], lit(0), lambda total, n: total + n)
    return deduplicated.select(
        "doc_id",
        ((size(passages) > 0) | col("report.is_source")).alias("shares_passage"),
        size(passages).alias("removed_passages"),
        removed_words.alias("removed_words"),
        passages,
        "text",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position and checksum of each document piece in the packed training sequences."""
    pieces = pack_documents(
        tables.documents(spark, data_dir),
        get_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir),
        EOD_TOKEN_ID,
        SEQUENCE_LENGTH,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def piece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece ids and decoded text.

    ``spanned_bytes`` is the number of source text bytes covered by the token offsets.
    """
    model_path = get_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    spanned_bytes = element_at("byte_offsets", -1) - element_at("byte_offsets", 1)
    return round_trip_pieces(tables.documents(spark, data_dir), model_path).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        spanned_bytes.cast("long").alias("spanned_bytes"),
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``limit`` tokens."""
    documents = tables.documents(spark, data_dir)
    return count_tokens(
        documents, get_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    ).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


def document_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_shards: int = 16,
) -> DataFrame:
    """Write all documents to shards of nearly equal byte size and return a manifest.

    ``slot`` is a document's position in its shard. ``grown_shard`` is null: shard assignment
    depends on byte sizes, not just the id, so the assignment after adding a shard is not known
    in advance.
    """
    documents = tables.documents(spark, data_dir)
    return write_shards(
        documents, resolve_output_folder(spark, output_dir, "shards"), n_shards
    ).select(
        "doc_id",
        "size",
        crc32(sanitize_text("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def _filter_training_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("doc_id").isNotNull() & ~is_held_out())
