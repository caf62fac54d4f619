"""Measure shuffle size in a local-mode Spark session by polling its shuffle files."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from pathlib import Path
from threading import Event
from typing import Any

from pyspark.sql import SparkSession

from tests.builders import session_settings

_LARGE_DATA_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def measure_shuffle_bytes(
    spark: SparkSession, action: Callable[[], Any]
) -> tuple[Any, int]:
    """Run an action with large-data planner settings and return its result and shuffle bytes."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]
    stop_event = Event()

    def get_file_sizes() -> dict[Path, int]:
        sizes = {}
        for path in (
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    def poll_shuffle_bytes(baseline: dict[Path, int]) -> int:
        seen = {}
        while not stop_event.wait(0.02):
            seen |= get_file_sizes()
        return sum(
            size
            for path, size in (seen | get_file_sizes()).items()
            if path not in baseline
        )

    with session_settings(spark, _LARGE_DATA_CONF), ThreadPoolExecutor(1) as pool:
        future = pool.submit(poll_shuffle_bytes, get_file_sizes())
        try:
            result = action()
        finally:
            stop_event.set()
        return result, future.result()
