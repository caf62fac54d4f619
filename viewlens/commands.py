"""CLI command handlers. Their docstrings are also used as the help text."""

import inspect
from argparse import Namespace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from viewlens import catalog
from viewlens.operators.flatten import collections_as_json, flatten_structs
from viewlens.periods import Period
from viewlens.plans import (
    archive,
    erasure,
    genre_history,
    ingest,
    jobs,
    labelling,
    late_records,
    viewing_loads,
    warehouse,
)
from viewlens.sinks.csv_files import write_csv
from viewlens.sinks.database import Database
from viewlens.sinks.tables import StoredTable, read_table
from viewlens.sources import tables
from viewlens.sources.csv_files import read_keyword_map, read_label_sheets
from viewlens.sources.daily import read_search_log, read_viewing_lines
from viewlens.storage.files import join_path
from viewlens.streaming import quits, search, sources, viewing

# Maps each stream name to its source reader and the function that starts its query.
STREAMS = {
    "content-ingest": (sources.viewing_lines, viewing.start_content_ingest),
    "viewing-profile": (sources.viewing_log, viewing.start_viewing_profile),
    "search-dedup": (sources.search_log, search.start_search_dedup),
    "hourly-top-keywords": (sources.search_log, search.start_hourly_top_keywords),
    "search-trend": (sources.search_log, search.start_search_trend),
    "unrecovered-quits": (sources.search_log, quits.start_unrecovered_quits),
}


def _database_from_args(args: Namespace) -> Database:
    lines = (
        Path(args.jdbc_options).read_text().splitlines() if args.jdbc_options else []
    )
    options = [
        line.split("=", 1) for line in lines if "=" in line and not line.startswith("#")
    ]
    return Database(
        args.jdbc_url, {name.strip(): value.strip() for name, value in options}
    )


def _parse_search_periods(args: Namespace) -> tuple[Period, Period]:
    return Period.parse("before", *args.before), Period.parse("after", *args.after)


def viewing_profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build one profile per contract from daily JSON viewing files; write to CSV and database."""
    return jobs.run_viewing_profile(
        spark,
        *args.days,
        args.input,
        args.output,
        _database_from_args(args),
        skip_missing_days=args.skip_missing_days,
        files=args.files,
        table=args.table or jobs.PROFILE_TABLE,
        threshold=args.threshold,
    ).profile


def keyword_popularity(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rank keywords from daily search folders; write to CSV and database."""
    return jobs.run_keyword_popularity(
        spark,
        args.input,
        _parse_search_periods(args),
        args.output,
        _database_from_args(args),
        files=args.files,
        table=args.table or jobs.POPULARITY_TABLE,
    )


def search_trend(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute user trends from daily search folders and the keyword map; write to the database."""
    return jobs.run_search_trend(
        spark,
        args.input,
        _parse_search_periods(args),
        args.map,
        _database_from_args(args),
        folded=args.folded,
        table=args.table or jobs.TREND_TABLE,
    )


def label_keywords(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Export keywords for labelling; with --sheets, import the labels and publish the trend."""
    periods = _parse_search_periods(args)
    events = read_search_log(spark, args.input, periods)
    sheets = read_label_sheets(spark, args.sheets) if args.sheets else None
    keyword_map = read_keyword_map(spark, args.map)
    return labelling.run_labelling(events, keyword_map, args.output, sheets, periods)


def archive_deliveries(spark: SparkSession, args: Namespace) -> DataFrame:
    """Archive daily viewing files and search folders; without date ranges, archive all days."""
    ranges = [
        days and [Period.parse("requested", *days)]
        for days in (args.days, args.search_days)
    ]
    return archive.archive_deliveries(
        spark, args.viewing, args.search, args.data, *ranges, args.map
    )


def erase_customers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Erase archived contracts and their search accounts; list the folders to delete manually."""
    result = erasure.erase_customers(args.data, spark.read.parquet(args.requests))
    if result.folders_to_delete:
        print(*result.folders_to_delete, sep="\n")
    return result.account


def publish_warehouse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh the warehouse tables from the archive and a CSV map; swap them into the database."""
    warehouse.publish_warehouse(
        tables.content_log(spark, args.data),
        tables.search_log(spark, args.data),
        args.map,
        args.output,
        _database_from_args(args),
        args.run_id,
        viewing_period=Period.parse("viewing", *args.days),
        search_periods=_parse_search_periods(args),
    )
    return warehouse.database_report(spark, _database_from_args(args))


def import_tables(spark: SparkSession, args: Namespace) -> None:
    """Import each <table>.parquet in a folder into the archive as a stored table."""
    archive.import_tables(spark, args.input, args.data)


def refresh_warehouse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the profile, popularity and trend tables from the archive, in a restartable run."""
    warehouse.refresh_warehouse(
        tables.content_log(spark, args.data),
        tables.search_log(spark, args.data),
        tables.keyword_map(spark, args.data),
        args.output,
        args.run_id,
        viewing_period=Period.parse("viewing", *args.days),
        search_periods=_parse_search_periods(args),
    )
    return warehouse.load_report(spark, args.output)


def update_profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a range of archived days into the stored profile."""
    batch_filter = Period.parse("batch", *args.days).contains("file_date")
    viewing_log = tables.content_log(spark, args.data)
    return viewing_loads.merge_days_into_profile(
        viewing_log.filter(batch_filter), args.output
    )


def load_daily_durations(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load viewing time per contract, type and day; with --days, overwrite only those days."""
    period = Period.parse("reloaded", *args.days) if args.days else None
    viewing_log = tables.content_log(spark, args.data)
    return viewing_loads.load_daily_durations(viewing_log, args.output, period)


def merge_late_records(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge late-arriving records into the viewing log, creating it from the archive if missing."""
    table = late_records.viewing_log_table(spark, args.output)
    if not table.exists():
        late_records.store_viewing_log(
            tables.content_log(spark, args.data), args.output
        )
    late_records.merge_late_records(
        table, tables.content_late(spark, args.late or args.data)
    )
    return table.read()


def update_genre_history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge missing weeks into the history of each user's top genre."""
    events = tables.search_log(spark, args.data)
    keyword_map = tables.keyword_map(spark, args.data)
    return genre_history.merge_weeks(events, keyword_map, args.output, args.through)


def upsert_map(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert returned label sheets into a cleaned map with one genre per keyword, and export it."""
    keyword_map = read_keyword_map(spark, args.map)
    sheets = read_label_sheets(spark, args.sheets)
    return labelling.upsert_sheets(keyword_map, sheets, args.output)


def ingest_viewing_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a range of daily JSON viewing files into a typed table, quarantining invalid records."""
    period = Period.parse("requested", *args.days)
    lines = read_viewing_lines(spark, args.input, [period], args.skip_missing_days)
    return ingest.ingest_viewing_lines(lines, args.output, period)


def compact_search_log(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact daily search folders into one deduplicated table, partitioned by event date."""
    return ingest.compact_search_log(spark, args.input, args.output)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming query that updates a table as files arrive in a folder."""
    read_source, start_query = STREAMS[args.name]
    inputs = [read_source(spark, args.input, args.files_per_batch)]
    if "keyword_map" in inspect.signature(start_query).parameters:
        if not args.map:
            raise SystemExit(f"the stream {args.name} needs --map")
        inputs.append(read_keyword_map(spark, args.map))
    start_query(*inputs, args.output, args.interval).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on the archive. With --output, write the result to <output>/result."""
    query_fn = catalog.queries()[args.name]
    try:
        settings = catalog.parse_settings(query_fn, args.set)
    except ValueError as error:
        raise SystemExit(str(error)) from error
    if "output" in inspect.signature(query_fn).parameters:
        settings["output"] = args.output
    df = query_fn(spark, args.data, **settings)
    if not args.output:
        return df
    df.write.mode("overwrite").parquet(join_path(args.output, "result"))
    return spark.read.parquet(join_path(args.output, "result"))


def export_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export a stored table's current rows to CSV in a new folder, to the database, or to both."""
    if bool(args.jdbc_url) != bool(args.table):
        raise SystemExit("--jdbc-url and --table go together")
    df = read_table(spark, args.stored)
    if args.output:
        write_csv(
            collections_as_json(flatten_structs(df)), args.output, files=args.files
        )
    if args.jdbc_url:
        _database_from_args(args).overwrite(df, args.table)
    return df


def superseded_folders(spark: SparkSession, args: Namespace) -> None:
    """List the folders that a stored table no longer uses. Run only when no load is in progress."""
    for folder in StoredTable(spark, args.stored).superseded_folders():
        print(folder)
