"""Data quality audits that read the archived tables in ``data_dir``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.functions.times import parse_date_from_name
from viewlens.operators.viewing import diff_metrics, key_figures
from viewlens.periods import APRIL, SEARCH_PERIODS, Period
from viewlens.quality import deliveries, viewing_log
from viewlens.sources import tables


def viewing_reject_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count viewing records per day and validation outcome.

    ``outcome`` is the first match among 'no_source', 'null_contract', 'zero_contract',
    'unknown_app' and 'kept'. ``distinct_ids`` below ``row_count`` indicates duplicates. Durations
    that are null, negative or longer than a day are counted but do not cause rejection.
    """
    return viewing_log.record_outcomes(tables.content_log(spark, data_dir))


def viewing_repeat_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contracts whose metrics would change if viewing records were deduplicated.

    Profiles count every delivered row. This audit deduplicates on id and payload, keeping the
    earliest date. The ``old_`` columns hold the published metrics and the ``new_`` columns the
    deduplicated ones.
    """
    log = tables.content_log(spark, data_dir)
    deduplicated = log.groupBy("_id", "_source").agg(
        F.min("file_date").alias("file_date")
    )
    return diff_metrics(key_figures(log), key_figures(deduplicated)).drop("change")


def unknown_app_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report app codes with no content type and the viewing excluded from profiles as a result.

    Only records with a valid contract are counted. A recent ``first_date`` suggests a new app.
    ``suggested_type`` is set if the code matches a known one, ignoring case and surrounding spaces.
    """
    return viewing_log.unknown_apps(tables.content_log(spark, data_dir))


def content_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each viewing file's fields and types to detect schema drift before it breaks a load.

    Returns one row per file, top-level ``_source`` field and JSON type, treating integers and
    decimals as distinct types. ``share`` is relative to the file's parseable records.
    ``first_seen`` flags the first file, in name order, that has the field with that type.
    """
    return viewing_log.schema_drift(tables.content_lines(spark, data_dir))


def search_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, late and incomplete events in each daily search folder.

    Every delivery of an event id after the first is a duplicate. A row is late or future-dated if
    its UTC date is before or after the folder date. Rows missing a timestamp, user, keyword or
    known action are also counted, and one row can fail several checks.
    """
    return deliveries.audit_search_folders(tables.search_log(spark, data_dir))


def search_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report search event arrival delays per day, to help decide when a period can be closed.

    ``arrived_share`` is the cumulative share of the day's events received within ``delay_days``.
    Events whose timestamp is null, after the folder date or more than a week before it are reported
    under the folder date with a null delay.
    """
    return deliveries.arrival_delays(tables.search_log(spark, data_dir))
