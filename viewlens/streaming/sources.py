"""Streaming file sources for the landing folders. ``files_per_batch`` limits micro-batch size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from viewlens import schemas
from viewlens.sources import daily

# By default Spark ignores files more than a week older than the newest file it has seen.
# Raise maxFileAge so that late files that retain their modification time are not skipped.
_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.options(**_OPTIONS)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def viewing_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream (file_name, line) rows from viewing files arriving in ``folder``."""
    reader = _create_stream_reader(spark, files_per_batch).options(**daily.TEXT_OPTIONS)
    return daily.with_file_name(reader.text(str(folder)))


def viewing_log(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream parsed viewing records from Parquet files arriving in ``folder``."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(schemas.CONTENT_LOG)
        .parquet(str(folder))
    )


def search_log(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream search events from Parquet files arriving in ``yyyymmdd`` subfolders of ``folder``."""
    reader = _create_stream_reader(spark, files_per_batch).options(
        **daily.SEARCH_OPTIONS
    )
    events_df = daily.with_folder_date(
        reader.schema(schemas.SEARCH_FILE).parquet(str(folder))
    )
    return events_df.filter(col("folder_date").isNotNull())
