"""Readers for the archived tables.

Each reader uses the ``StoredTable`` named ``<table>`` written by the ingestion job, falling back to
a Parquet file or folder named ``<table>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession

from viewlens import schemas
from viewlens.sinks.tables import StoredTable
from viewlens.storage.files import join_path


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an archived table using its declared schema."""
    schema = schemas.ARCHIVE[table_name]
    table = StoredTable(spark, join_path(data_dir, table_name))
    if table.exists():
        return table.read().select(*schema.names)
    return spark.read.schema(schema).parquet(
        join_path(data_dir, f"{table_name}.parquet")
    )


def content_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read parsed viewing records with their source file date."""
    return read(spark, data_dir, "content_log")


def content_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read late-arriving inserts, updates and deletes for viewing days that were already loaded."""
    return read(spark, data_dir, "content_late")


def content_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the daily viewing files."""
    return read(spark, data_dir, "content_lines")


def search_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read search box events with their source folder date."""
    return read(spark, data_dir, "search_log")


def keyword_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained keyword-to-genre mapping."""
    return read(spark, data_dir, "keyword_category")


def label_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the label sheets returned by annotators."""
    return read(spark, data_dir, "label_lines")


def user_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full history of links between search accounts and contracts."""
    return read(spark, data_dir, "user_contracts")
