"""Readers for the corpus tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from viewlens.storage.files import join_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents, including the language reported by their source."""
    return spark.read.parquet(join_path(data_dir, "documents.parquet"))


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table, which has one vector per item."""
    return spark.read.parquet(join_path(data_dir, "embeddings.parquet"))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually annotated binary labels (0 or 1) for a subset of the documents."""
    return spark.read.parquet(join_path(data_dir, "labels.parquet"))
