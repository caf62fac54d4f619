"""ETL jobs that read the archived tables in ``data_dir``.

Each job writes under ``output``, which defaults to a new folder in the session's shared folder.
"""

from collections.abc import Sequence
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from viewlens.operators import viewing
from viewlens.periods import SEARCH_PERIODS, Period
from viewlens.plans import (
    genre_history,
    ingest,
    labelling,
    late_records,
    star_schema,
    viewing_loads,
)
from viewlens.search import households
from viewlens.sinks.tables import overwrite_table
from viewlens.sources import tables
from viewlens.storage.workspace import resolve_output_folder

RELOADED_WEEK = Period("reloaded", date(2022, 4, 10), date(2022, 4, 16))
HISTORY_BACKFILL_END = date(2022, 6, 26)


def _load_sources(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ...]:
    """Load the views, search events, keyword map and user-contract links."""
    return (
        viewing.extract_views(tables.content_log(spark, data_dir)),
        tables.search_log(spark, data_dir),
        tables.keyword_map(spark, data_dir),
        tables.user_contracts(spark, data_dir),
    )


def daily_type_duration_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    reload: Period = RELOADED_WEEK,
) -> DataFrame:
    """Run a full load of the daily fact table, then reload only the partitions in ``reload``.

    Returns the stored table: viewing time per contract, content type and day, partitioned by date.
    Reloads are idempotent as long as the log is unchanged.
    """
    path = resolve_output_folder(spark, output, "daily_type_duration")
    log = tables.content_log(spark, data_dir)
    viewing_loads.load_daily_durations(log, path)
    return viewing_loads.load_daily_durations(log, path, reload)


def viewing_profile_monthly(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one viewing profile per contract and calendar month, partitioned by month.

    Each profile is built like ``viewing_profile``, from that month's views alone. ``month`` is the
    first day of the month.
    """
    metrics = viewing.monthly_metrics(
        viewing.extract_views(tables.content_log(spark, data_dir))
    )
    path = resolve_output_folder(spark, output, "monthly_profile")
    return overwrite_table(viewing.label_profile(metrics), path, partition_by="month")


def late_viewing_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the viewing log, merge late-arriving records into it, and return the merged log.

    The latest delivery of a record replaces all rows with that id, possibly in a different date
    partition; a null ``_source`` deletes them. ``origin`` is 'log' for unchanged rows, otherwise
    'updated' or 'inserted'. Unchanged partitions are not rewritten.
    """
    path = resolve_output_folder(spark, output, "viewing_log")
    table = late_records.store_viewing_log(tables.content_log(spark, data_dir), path)
    late_records.merge_late_records(table, tables.content_late(spark, data_dir))
    return table.read().select("_id", "Date", "_source.*", "origin")


def viewing_profile_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply late records to the per-contract key metrics and return the changes.

    The metrics are seconds watched, favourite type and (type, day) pairs, each with an ``old_`` and
    a ``new_`` column. ``change`` is 'insert' for a contract with no previous views, 'delete' for
    one with no remaining views, and otherwise 'update'. Only changed rows are written.
    """
    return late_records.update_key_metrics(
        tables.content_log(spark, data_dir),
        tables.content_late(spark, data_dir),
        resolve_output_folder(spark, output, "key_figures"),
    )


def content_json_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw viewing lines into a typed table and a quarantine; return each line's status.

    Lines with status 'ok' go to ``records``, partitioned by date. All others go unchanged to
    ``quarantine`` as 'bad_name', 'blank', 'malformed', 'no_source' or 'bad_duration'. The job fails
    if the combined row count of the two tables does not match the input.
    """
    folder = resolve_output_folder(spark, output, "viewing_ingest")
    return ingest.ingest_viewing_lines(tables.content_lines(spark, data_dir), folder)


def contract_overview(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the customer dashboard table, with one row of viewing and search metrics per contract.

    Each search account is attributed to its most recently linked contract. A contract with only
    views or only searches gets zeros and a null favourite for the missing side. ``top_genre`` is
    the genre its accounts submitted most often.
    """
    overview = households.household_overview(*_load_sources(spark, data_dir))
    return overwrite_table(
        overview, resolve_output_folder(spark, output, "contract_overview")
    )


def dashboard_star_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load both logs into a star schema for BI tools and aggregate by week and favourite type.

    See ``viewlens.plans.star_schema`` for the tables. The summary joins the stored facts to all
    three dimensions. ``most_watch`` is null for searches not linked to a contract with views, and
    ``labelled_submits`` counts submits whose keyword has a genre.
    """
    folder = resolve_output_folder(spark, output, "star_schema")
    star_schema.load_star_schema(*_load_sources(spark, data_dir), folder)
    return star_schema.weekly_summary(spark, folder)


def user_genre_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    backfill_end: date = HISTORY_BACKFILL_END,
) -> DataFrame:
    """Backfill each user's top-genre history (SCD Type 2), then merge the later weeks.

    ``backfill_end`` must be a Sunday. Each row covers a span of weeks with the same top genre by
    submits, and is valid from its first Monday until the next span starts; ``valid_to`` is null for
    the current row. Weeks without searches neither close a span nor count towards ``weeks``.
    """
    path = resolve_output_folder(spark, output, "genre_history")
    events = tables.search_log(spark, data_dir)
    keyword_map = tables.keyword_map(spark, data_dir)
    genre_history.merge_weeks(events, keyword_map, path, through=backfill_end)
    return genre_history.merge_weeks(events, keyword_map, path)


def unmapped_keywords(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    periods: Sequence[Period] = SEARCH_PERIODS,
) -> DataFrame:
    """Export a labelling worklist of unmapped keywords, most searched first.

    Keywords are lower-cased, and ``searches`` counts events of any action. ``cumulative_share`` is
    the share of unmapped searches covered by labelling down to that rank. The worklist is written
    as CSV, then read back and returned.
    """
    return labelling.export_worklist(
        tables.search_log(spark, data_dir),
        tables.keyword_map(spark, data_dir),
        resolve_output_folder(spark, output, "worklist"),
        periods,
    )


def label_sheet_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate completed label sheets, record errors, and return each line's status and fields.

    Each line after the header is 'blank', 'malformed', 'no_keyword', 'no_category' or 'ok'. Invalid
    lines are written to ``rejected_lines``, and sheets with an unexpected header are listed in
    ``wrong_headers``.
    """
    folder = resolve_output_folder(spark, output, "label_sheets")
    parsed = labelling.ingest_sheets(tables.label_lines(spark, data_dir), folder)
    return parsed.select(
        "line_id", "file_name", "status", "entry_no", "keyword", "category"
    )


def keyword_map_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert completed label sheets into a deduplicated map with one genre per keyword.

    Keywords are normalized and genres trimmed. The latest label overrides earlier labels and the
    existing map. ``change`` is 'inserted', 'updated' or 'unchanged'. The updated map is also
    exported as CSV.
    """
    return labelling.upsert_sheets(
        tables.keyword_map(spark, data_dir),
        tables.label_lines(spark, data_dir),
        resolve_output_folder(spark, output, "keyword_map"),
    )


def search_labelling_round(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    periods: Sequence[Period] = SEARCH_PERIODS,
) -> DataFrame:
    """Export keywords for labelling, ingest the completed sheets, and publish the user trend.

    The job stops after the export and resumes once the sheets are available. Labels are merged into
    the map verbatim, and the latest one wins. Returns ``search_trend`` using the updated map.
    """
    folder = resolve_output_folder(spark, output, "labelling")
    events = tables.search_log(spark, data_dir)
    keyword_map = tables.keyword_map(spark, data_dir)
    labelling.run_labelling(events, keyword_map, folder, periods=periods)
    sheets = tables.label_lines(spark, data_dir)
    return labelling.run_labelling(events, keyword_map, folder, sheets, periods)
