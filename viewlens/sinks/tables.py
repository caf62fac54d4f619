"""Versioned Parquet tables with atomic commits, so a failed job cannot leave a partial write.

Spark's overwrite mode deletes the old files before the new ones are committed, and it cannot write
to a folder that it is reading. Here each load is written to a new folder and committed by a small
version manifest that lists the table's folders::

    <table>/data/load=<id>/[<column>=<value>/]part-*.parquet
    <table>/versions/00000001.json

Readers see the previous version until the manifest exists. It also stores job metadata (``notes``),
such as the days loaded so far, keeping it consistent with the data. Concurrent writers are not
supported. Old loads are retained until a caller requests cleanup, and a run only deletes its own.
``superseded_folders`` lists the other folders that a retention policy can delete.
"""

import json
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, desc, lit
from pyspark.sql.types import StructType

from viewlens.operators.joins import broadcast_if_small
from viewlens.operators.ranking import first_per_group
from viewlens.storage import files


class StoredTable:
    """A versioned table supporting full overwrites and overwrites of date or numeric partitions.

    ``rebalance`` shuffles each load so that small partitions produce one file and large ones are
    split across tasks. Disable it when each load writes a single partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        rebalance: bool = True,
    ):
        self.spark = spark
        self.path = str(path)
        self.partition_by = partition_by
        self.rebalance = rebalance
        self._data = files.join_path(path, "data")

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return files.exists(self.spark, self._version_file(1))

    def create_if_absent(
        self, schema_ddl: str, metadata: Mapping | None = None
    ) -> None:
        """Create an empty table with the given DDL schema if it does not exist."""
        if not self.exists():
            files.make_folder(self.spark, self._data)
            self._commit(StructType.fromDDL(schema_ddl), {}, dict(metadata or {}))

    def notes(self) -> dict:
        """Return the metadata committed with the current version."""
        return self._current().get("notes", {})

    def folders(self) -> dict[str, str]:
        """Map each partition to its folder under ``data``. Unlisted folders are superseded."""
        return self._current().get("folders", {})

    def superseded_folders(self) -> list[str]:
        """List data folders unused by the current version. Assumes no write is in progress."""
        referenced, superseded = set(self.folders().values()), []
        for load in files.list_names(self.spark, self._data):
            if load in referenced:
                continue
            names = files.list_names(self.spark, files.join_path(self._data, load))
            partitions = {files.join_path(load, name) for name in names if "=" in name}
            superseded += (
                sorted(partitions - referenced) if partitions & referenced else [load]
            )
        return [files.join_path(self._data, folder) for folder in superseded]

    def remove_superseded(self) -> list[str]:
        """Delete superseded folders written by this run and return those left by earlier runs."""
        superseded = self.superseded_folders()
        return [
            folder
            for folder in superseded
            if not files.remove_if_owned(self.spark, folder)
        ]

    def sizes(self, partitions: Iterable[str]) -> list[int]:
        """Return the size in bytes of each given partition."""
        folders = self.folders()
        return [
            files.get_folder_size(self.spark, files.join_path(self._data, folders[p]))
            for p in partitions
        ]

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read a snapshot of all or the given partitions. Later loads do not affect the result."""
        manifest = self._current()
        if not manifest:
            raise FileNotFoundError(f"no table has been stored in {self.path}")
        folders = manifest["folders"]
        selected = (
            folders.keys()
            if partitions is None
            else folders.keys() & map(str, partitions)
        )
        schema = StructType.fromJson(manifest["schema"])
        reader = self.spark.read.schema(schema).option("basePath", self._data)
        paths = [
            files.join_path(self._data, folders[value]) for value in sorted(selected)
        ]
        return reader.parquet(*paths).to(schema)

    def overwrite(self, df: DataFrame, metadata: Mapping | None = None) -> None:
        """Overwrite all data and metadata."""
        self._commit(df.schema, self._write(df), dict(metadata or {}))

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable,
        metadata: Mapping | None = None,
        may_add: bool = False,
    ) -> None:
        """Overwrite the given partitions, clearing those absent from ``df``, and merge metadata.

        Rows in any other partition raise ``ValueError``, unless it is new and ``may_add`` is set.
        """
        replaced = set(map(str, partitions))
        written = self._write(df)
        unexpected = written.keys() - replaced
        if unexpected := unexpected & self.folders().keys() if may_add else unexpected:
            raise ValueError(
                f"rows lie outside the replaced partitions: {sorted(unexpected)}"
            )
        manifest = self._current()
        retained = {
            k: v for k, v in manifest.get("folders", {}).items() if k not in replaced
        }
        self._commit(
            df.schema,
            retained | written,
            manifest.get("notes", {}) | dict(metadata or {}),
        )

    def add_notes(self, metadata: Mapping) -> None:
        """Commit a new version that merges in ``metadata`` without changing the data."""
        manifest = self._current()
        schema = StructType.fromJson(manifest["schema"])
        self._commit(schema, manifest["folders"], manifest["notes"] | dict(metadata))

    def _write(self, df: DataFrame) -> dict[str, str]:
        folder = files.generate_unique_path(self._data, "load=v")
        load = folder.rpartition("/")[2]
        if self.partition_by is None:
            df.write.parquet(folder)
            return {"": load}
        output_df = df.hint("rebalance", self.partition_by) if self.rebalance else df
        output_df.write.partitionBy(self.partition_by).parquet(folder)
        prefix = f"{self.partition_by}="
        return {
            name.removeprefix(prefix): files.join_path(load, name)
            for name in files.list_names(self.spark, folder)
            if name.startswith(prefix)
        }

    def _version_file(self, version: int) -> str:
        return files.join_path(self.path, "versions", f"{version:08d}.json")

    def _last_version(self) -> int:
        """Binary search for the latest version, or 0. Streams create too many versions to list."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._version_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _current(self) -> dict:
        version = self._last_version()
        return (
            json.loads(files.read_text(self.spark, self._version_file(version)))
            if version
            else {}
        )

    def _commit(
        self, schema: StructType, folders: dict[str, str], metadata: dict
    ) -> None:
        manifest = {
            "schema": schema.toNullable().jsonValue(),
            "folders": folders,
            "notes": metadata,
        }
        path = self._version_file(self._last_version() + 1)
        files.create_text_file(self.spark, path, json.dumps(manifest))


def overwrite_table(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    table = StoredTable(df.sparkSession, path, partition_by)
    table.overwrite(df)
    return table.read()


class KeyedTable:
    """A merge-on-read table with one row per key, where each merge writes only the changed rows.

    Each merge is stored as a numbered change set, and reads return the latest row for each key.
    ``period`` is a date derived from the key. Change sets are partitioned by period, so merges and
    reads only open files for the periods involved.

    Once a period has ``compact_after`` change sets, the newest are compacted into one. An older set
    is included only if the newer ones total at least its size, which limits write amplification.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        period: Column | None = None,
        compact_after: int = 16,
    ):
        self.key = list(key)
        self.compact_after = compact_after
        self._period = lit("all") if period is None else period.cast("string")
        self._changes = StoredTable(
            spark, path, "change_set", rebalance=period is not None
        )

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._changes.exists()

    def create_if_absent(self, schema_ddl: str) -> None:
        """Create an empty table with the given DDL schema if it does not exist."""
        storage_ddl = (
            f"{schema_ddl}, is_deleted boolean, change_no int, change_set string"
        )
        self._changes.create_if_absent(storage_ddl, self._with_key(None))

    def notes(self) -> dict:
        """Return the committed metadata, including the key columns under 'key'."""
        return self._changes.notes()

    def periods_of(self, df: DataFrame) -> list[str]:
        """Return the distinct periods in ``df``."""
        return [row[0] for row in df.select(self._period).distinct().collect()]

    def read(
        self, matching: DataFrame | None = None, periods: Iterable | None = None
    ) -> DataFrame:
        """Read current rows, optionally filtered by ``periods`` and semi-joined to ``matching``."""
        change_sets = self._sets()
        selected = (
            list(change_sets.values())
            if periods is None
            else [change_sets[str(p)] for p in periods]
        )
        df = self._changes.read(name for names in selected for name in names)
        columns = df.drop("is_deleted", "change_no", "change_set").columns
        if matching is not None:
            df = df.join(broadcast_if_small(matching), matching.columns, "left_semi")
        if any(len(names) > 1 for names in selected):
            df = self._latest(df)
        return df.filter(~col("is_deleted")).select(*columns)

    def merge(self, df: DataFrame, metadata: Mapping | None = None) -> None:
        """Upsert ``df``, which must have unique keys.

        If it has an ``is_deleted`` column, keys where that is true are deleted instead.
        """
        self._add_sets(df, [], metadata)
        candidates = [
            names for names in self._sets().values() if len(names) >= self.compact_after
        ]
        if candidates:
            self._compact(candidates)

    def overwrite(self, df: DataFrame, metadata: Mapping | None = None) -> None:
        """Overwrite all data and metadata."""
        self._changes.overwrite(self._as_changes(df, 1), self._with_key(metadata))

    def _sets(self) -> dict[str, list[str]]:
        """Return the change set names for each period, oldest first."""
        change_sets = defaultdict(list)
        for name in sorted(self._changes.folders(), key=_parse_change_set_number):
            change_sets[unquote(name.partition("_")[2])].append(name)
        return change_sets

    def _compact(self, candidates: list[list[str]]) -> None:
        sets_to_compact, full_compaction_sets = [], []
        for names in candidates:
            sizes = self._changes.sizes(names)
            eligible_indexes = (
                i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
            )
            start_index = next(eligible_indexes, len(names) - 2)
            sets_to_compact += names[start_index:]
            full_compaction_sets += [] if start_index else names
        latest_df = self._latest(self._changes.read(sets_to_compact))
        is_obsolete_tombstone = col("is_deleted") & col("change_set").isin(
            full_compaction_sets
        )
        self._add_sets(latest_df.filter(~is_obsolete_tombstone), sets_to_compact, None)

    def _add_sets(
        self, df: DataFrame, replaced: list[str], metadata: Mapping | None
    ) -> None:
        change_no = (
            max(map(_parse_change_set_number, self._changes.folders()), default=0) + 1
        )
        changes_df = self._as_changes(df, change_no)
        self._changes.replace_partitions(
            changes_df, replaced, self._with_key(metadata), may_add=True
        )

    def _as_changes(self, df: DataFrame, change_no: int) -> DataFrame:
        is_deleted = col("is_deleted") if "is_deleted" in df.columns else lit(False)
        return df.withColumns(
            {
                "is_deleted": is_deleted.eqNullSafe(True),
                "change_no": lit(change_no),
                "change_set": concat(lit(f"{change_no}_"), self._period),
            }
        )

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        return first_per_group(changes_df, self.key, [desc("change_no")])

    def _with_key(self, metadata: Mapping | None) -> dict:
        return {**(metadata or {}), "key": self.key}


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of the ``StoredTable`` or ``KeyedTable`` at ``path``."""
    table = StoredTable(spark, path)
    key = table.notes().get("key")
    return KeyedTable(spark, path, key).read() if key else table.read()


def _parse_change_set_number(change_set: str) -> int:
    return int(change_set.partition("_")[0])
