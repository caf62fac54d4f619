"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewlens.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_intermediate_folders: ContextVar[list[str]] = ContextVar("made_on_the_way")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, where all tasks share the same disk."""
    return re.fullmatch(r"local(\[.*\])?", spark.conf.get("spark.master")) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return this library's subfolder of the session's shared checkpoint folder.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if not is_local_mode(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="viewlens-"))
        folder = spark.sparkContext.getCheckpointDir()
    return files.join_path(folder, "viewlens")


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return ``output`` if given, otherwise a unique path for the job in the shared folder."""
    return output or files.join_path(
        get_shared_folder(spark), f"{job_name}-{uuid4().hex}"
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame via Arrow to avoid starting Python workers on the executors."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table in the shared folder and read it back.

    This truncates the lineage and survives executor loss. It also gives downstream joins accurate
    size statistics and enables column pruning. The table persists until it is dropped or the
    application exits.
    """
    spark = rows.sparkSession
    folder = files.make_temporary_folder(spark, get_shared_folder(spark))
    _intermediate_folders.get([]).append(folder)
    rows.write.mode("append").parquet(folder)
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    _scratch_folders[materialized_df] = folder
    return materialized_df


def materialize_with_cleanup(build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_fn`` and drop its intermediate scratch tables."""
    token = _intermediate_folders.set(folders := [])
    try:
        df = build_fn()
    finally:
        _intermediate_folders.reset(token)
    materialized_df = materialize(df)
    for folder in folders:
        files.remove_if_owned(materialized_df.sparkSession, folder)
    return materialized_df


def drop_scratch_tables(*dfs: DataFrame) -> None:
    """Drop scratch tables given the DataFrames ``materialize`` returned. Do not read them again."""
    for df in dfs:
        files.remove_if_owned(df.sparkSession, _scratch_folders.pop(df))


def replace_scratch_table(previous_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize the next iteration's state and drop the previous iteration's scratch table."""
    next_df = materialize(rows)
    drop_scratch_tables(previous_df)
    return next_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions within the context. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
