"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage.
``sf_dir`` is the directory of corpus tables used to train the two classifiers. All stages except
the last preserve their input columns. Every stage returns an empty DataFrame for empty input.
"""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from viewlens.llm import queries, tables
from viewlens.llm.batches import temp_column_name
from viewlens.llm.jaccard_join import drop_near_duplicates
from viewlens.llm.language_id import filter_by_language_share
from viewlens.llm.packing import pack_documents
from viewlens.llm.passages import remove_passages
from viewlens.llm.toxicity import drop_toxic
from viewlens.llm.vocabularies import get_tokenizer_path
from viewlens.storage.workspace import materialize_with_cleanup, drop_scratch_tables


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. Keep null and empty texts, and keep all rows if there are no labels."""
    return drop_toxic(docs, queries.fit_toxicity_model(spark, sf_dir))


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters, or where no language covers at least half of the words.

    The ``lang`` column is neither read nor modified. If the model has no languages, keep all rows.
    """
    return filter_by_language_share(docs, queries.fit_language_model(spark, sf_dir))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id from each cluster of exact and near duplicates.

    Repeated rows are also deduplicated. Null and blank texts are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a lower id, and update ``n_chars``.

    Documents left blank by the removal are dropped. Those with no removed passages are unchanged.
    """
    report_col = temp_column_name()
    deduped_df = remove_passages(docs, report=report_col)
    is_changed = size(col(report_col)["passages"]) > 0
    if "n_chars" in docs.columns:
        n_chars = when(is_changed, length("text")).otherwise(col("n_chars"))
        deduped_df = deduped_df.withColumn("n_chars", n_chars)
    return deduped_df.filter(~is_changed | col("text").rlike(r"(?U)\S")).drop(
        report_col
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning pieces with their token ids and sequence positions.

    Every row is packed; a row with no text yields only the end-of-document token.
    """
    tokenizer_path = get_tokenizer_path(queries.BYTE_BPE_FILE)
    return pack_documents(
        docs, tokenizer_path, queries.EOD_TOKEN_ID, queries.SEQUENCE_LENGTH
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("language_id", filter_language),
    ("near_duplicates", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents.

    Each stage's output is materialized to Parquet and deleted once the next output is written.
    """
    docs = tables.documents(spark, sf_dir)
    previous_outputs = []
    for _, stage in STAGES:
        docs = materialize_with_cleanup(partial(stage, spark, docs, sf_dir))
        drop_scratch_tables(*previous_outputs)
        previous_outputs = [docs]
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description="Clean, deduplicate and pack a corpus.")
    parser.add_argument("data", help="folder of documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    builder = SparkSession.builder.appName("corpus pipeline").config(
        "spark.ui.enabled", "false"
    )
    run(builder.getOrCreate(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
