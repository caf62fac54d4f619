"""Run vectorized functions on size-limited Arrow batches inside Spark tasks.

Spark and the Python worker each hold several off-heap copies of every Arrow transfer. Transfers
are therefore capped session-wide at one batch, unless the session already configures a limit.
"""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewlens.llm import arrays
from viewlens.operators.partitions import get_shuffle_partitions
from viewlens.storage import files
from viewlens.storage.workspace import get_shared_folder

BATCH_BYTES = 2**20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# An Arrow batch includes the row that pushes it over the limit, so leave headroom for that row.
_ARROW_BATCH_BYTES = BATCH_BYTES * 15 // 16

# Output columns for one batch, keyed by name.
Columns = Mapping[str, pa.Array | np.ndarray | list]

_shipped_app_ids: set[str] = set()


def sanitize_text(column: str) -> Column:
    """Cast to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def temp_column_name() -> str:
    """Generate a column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    schema_ddl: str,
    func: Callable[[pa.Array], Columns],
) -> DataFrame:
    """Add the columns in ``schema_ddl``, computed from a non-null string or array column.

    Existing columns with the same names are replaced. Only ``input_col`` leaves the JVM.
    """
    schema, arrow_schema = _prepare_arrow_map(df.sparkSession, schema_ddl)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in arrays.batch_slices(
                arrays.lengths_to_offsets(_estimate_sizes(values)), BATCH_BYTES
            ):
                yield _to_record_batch(
                    func(values[chunk]), arrow_schema
                ).to_struct_array()
        _release_unused_memory()

    # Mark the UDF nondeterministic so a filter on an output column does not evaluate it twice.
    udf = arrow_udf(process_batches, schema).asNondeterministic()
    result_col = temp_column_name()
    return (
        df.withColumn(result_col, udf(input_col))
        .withColumns({name: col(result_col)[name] for name in schema.names})
        .drop(result_col)
    )


def filter_by_text(
    df: DataFrame, text_col: str, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Filter rows with a vectorized predicate on ``text_col``, leaving all columns unchanged."""
    mask_col = temp_column_name()
    flagged_df = with_computed_columns(
        df,
        sanitize_text(text_col),
        f"{mask_col} boolean",
        lambda t: {mask_col: predicate(t)},
    )
    return flagged_df.where(col(mask_col)).drop(mask_col)


def map_partitions(
    df: DataFrame,
    schema_ddl: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Apply ``func`` to each partition's batches in order, producing rows matching ``schema_ddl``."""
    schema, arrow_schema = _prepare_arrow_map(df.sparkSession, schema_ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(chunk for batch in batches for chunk in split_batch(batch)):
            yield _to_record_batch(columns, arrow_schema)
        _release_unused_memory()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, schema_ddl: str, func: Callable[[pa.RecordBatch], Columns]
) -> DataFrame:
    """Apply ``func`` to each batch, producing any number of rows matching ``schema_ddl``."""
    return map_partitions(df, schema_ddl, lambda batches: map(func, batches))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    schema_ddl: str,
    func: Callable[[pa.RecordBatch, np.ndarray], Columns],
    order: Sequence[str] = (),
) -> DataFrame:
    """Shuffle by integer ``keys`` and call ``func`` with batches of whole groups and their offsets.

    Small groups are batched into one call. The caller must ensure that no group is large.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _rebatch_by_group(batches, keys):
            yield func(batch, _group_offsets(batch, keys))

    partitioned_df = df.repartition(
        get_shuffle_partitions(df.sparkSession), xxhash64(*keys)
    )
    return map_partitions(
        partitioned_df.sortWithinPartitions(*keys, *order), schema_ddl, process_groups
    )


def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into chunks of at most ``BATCH_BYTES``. An oversized row gets its own chunk."""
    offsets = arrays.lengths_to_offsets(sum(map(_estimate_sizes, batch.columns)))
    return (batch[chunk] for chunk in arrays.batch_slices(offsets, BATCH_BYTES))


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it need not be installed there."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _shipped_app_ids:
        folder = files.make_temporary_folder(spark, get_shared_folder(spark))
        archive_path = files.join_path(folder, f"viewlens-{uuid4().hex}.zip")
        files.create_file(spark, archive_path, _build_package_archive())
        spark.sparkContext.addPyFile(archive_path)
        _shipped_app_ids.add(app_id)


@cache
def _build_package_archive() -> bytes:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def _prepare_arrow_map(
    spark: SparkSession, schema_ddl: str
) -> tuple[StructType, pa.Schema]:
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _ARROW_BATCH_BYTES)
    schema = StructType.fromDDL(schema_ddl)
    return schema, to_arrow_schema(schema)


def _release_unused_memory() -> None:
    """Release unused Arrow memory so reused Python workers do not stay at their peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([columns[name] for name in schema.names], schema=schema)


def _estimate_sizes(values: pa.Array) -> np.ndarray:
    """Estimate the size of each value in bytes."""
    if pa.types.is_list(values.type):
        return 4 * values.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    if values.type in (pa.string(), pa.large_string(), pa.binary(), pa.large_binary()):
        return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    return np.full(len(values), 8)


def _group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    return arrays.run_offsets(*[batch[key].to_numpy() for key in keys])


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no group spans two batches."""
    pending = []
    for batch in batches:
        last_group_start = _group_offsets(batch, keys)[-2]
        if last_group_start:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
