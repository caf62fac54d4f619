"""Incremental loads for the viewing tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from viewlens.operators import viewing
from viewlens.periods import Period
from viewlens.sinks.tables import KeyedTable, StoredTable
from viewlens.storage.workspace import materialize


def load_daily_durations(
    log: DataFrame, path: str, period: Period | None = None
) -> DataFrame:
    """Load viewing time per contract, type and day, and return the stored table.

    If ``period`` is given, only its partitions are reloaded; any left without views are cleared.
    """
    table = StoredTable(log.sparkSession, path, partition_by="Date")
    daily_durations = viewing.daily_type_duration(viewing.extract_views(log))
    if period is None:
        table.overwrite(daily_durations)
    else:
        table.replace_partitions(
            daily_durations.filter(period.contains("Date")), period.days()
        )
    return table.read()


def merge_days_into_profile(batch: DataFrame, path: str) -> DataFrame:
    """Merge a batch of complete days of the viewing log into the stored profile and return it.

    All metrics are additive across days, so older logs are never reread. Loaded dates are committed
    atomically with their metrics: already loaded days are skipped, and an interrupted batch leaves
    no partial writes.
    """
    table = KeyedTable(batch.sparkSession, path, ["Contract"])
    loaded_days = set(table.notes().get("days", []))
    batch_days = [
        row.file_date for row in batch.select("file_date").distinct().collect()
    ]
    new_days = [day for day in batch_days if day.isoformat() not in loaded_days]
    if table.exists() and not new_days:
        return table.read()

    views = viewing.extract_views(batch.filter(col("file_date").isin(new_days)))
    metrics = viewing.watch_profile(views)
    if table.exists():
        metrics = materialize(metrics)
        existing_metrics = table.read(matching=metrics.select("Contract")).select(
            *metrics.columns
        )
        metrics = viewing.sum_metrics(metrics.union(existing_metrics))
    all_days = sorted(loaded_days.union(day.isoformat() for day in new_days))
    table.merge(viewing.label_profile(metrics), {"days": all_days})
    return table.read()
