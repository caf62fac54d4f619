"""Export keywords for manual labelling and ingest the returned label sheets."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from viewlens.keywords.map_health import rank_unmapped_keywords
from viewlens.operators import label_sheets, search
from viewlens.operators.ranking import with_running_totals
from viewlens.periods import SEARCH_PERIODS, Period, in_periods
from viewlens.sinks.csv_files import write_csv
from viewlens.sinks.tables import KeyedTable, overwrite_table
from viewlens.sources.csv_files import read_csv
from viewlens.storage import files

log = logging.getLogger(__name__)


def export_worklist(
    events: DataFrame, keyword_map: DataFrame, folder: str, periods: Sequence[Period]
) -> DataFrame:
    """Write the periods' unmapped keywords to ``<folder>/unmapped_keywords`` and read them back."""
    worklist = rank_unmapped_keywords(
        events.filter(in_periods("folder_date", periods)), keyword_map
    )
    path = files.join_path(folder, "unmapped_keywords")
    write_csv(worklist, path, order=["rank"], mode="overwrite")
    return read_csv(events.sparkSession, path, worklist.schema)


def ingest_sheets(sheets: DataFrame, folder: str) -> DataFrame:
    """Parse sheet lines, writing errors to ``<folder>/rejected_lines`` and ``wrong_headers``."""
    parsed = label_sheets.parse_label_lines(sheets)
    overwrite_table(
        label_sheets.rejected_labels(parsed), files.join_path(folder, "rejected_lines")
    )
    report_path = files.join_path(folder, "wrong_headers")
    if invalid_count := overwrite_table(
        label_sheets.wrong_headers(sheets), report_path
    ).count():
        log.warning(
            "%d sheets have a wrong header; they are listed in %s",
            invalid_count,
            report_path,
        )
    return parsed


def clean_map(keyword_map: DataFrame) -> DataFrame:
    """Deduplicate by normalized keyword, keeping the minimum trimmed, non-empty ``category``."""
    entries = search.normalize_keyword_map(keyword_map).filter(
        "keyword <> '' AND category <> ''"
    )
    return search.keyword_genres(entries).withColumnRenamed("genre", "category")


def _export_map(entries: DataFrame, folder: str) -> None:
    """Write a keyword map to ``<folder>/keyword_map_csv`` in the trend job's input format."""
    numbered = with_running_totals(entries, [], ["keyword"], No=lit(1))
    path = files.join_path(folder, "keyword_map_csv")
    write_csv(
        numbered.select(*label_sheets.HEADER), path, order=["No"], mode="overwrite"
    )


def upsert_sheets(keyword_map: DataFrame, sheets: DataFrame, folder: str) -> DataFrame:
    """Upsert sheet labels into ``<folder>/keyword_map`` and return each entry with its change type.

    The table is initialized from the cleaned ``keyword_map``. After the merge it is exported to
    ``<folder>/keyword_map_csv``. Lines with no valid label go to ``<folder>/rejected_lines``.
    """
    table = KeyedTable(
        sheets.sparkSession, files.join_path(folder, "keyword_map"), ["keyword"]
    )
    if not table.exists():
        table.overwrite(clean_map(keyword_map))
    previous_map = table.read().withColumnRenamed("category", "previous_category")

    labels = label_sheets.repair_labels(label_sheets.parse_label_lines(sheets))
    overwrite_table(
        label_sheets.rejected_labels(labels), files.join_path(folder, "rejected_lines")
    )
    table.merge(label_sheets.latest_labels(labels))

    updated_map = table.read()
    _export_map(updated_map, folder)

    change_type = (
        when(col("previous_category").isNull(), "inserted")
        .when(col("category") != col("previous_category"), "updated")
        .otherwise("unchanged")
    )
    return updated_map.join(previous_map, "keyword", "left").withColumn(
        "change", change_type
    )


def _export_ranking_if_missing(
    events: DataFrame, folder: str, periods: Sequence[Period]
) -> None:
    """Export the ranking for labelling, unless a completed export of these periods exists."""
    spark = events.sparkSession
    marker_path = files.join_path(folder, "to_label.done")
    date_ranges = ", ".join(f"{period.first} to {period.last}" for period in periods)
    if not files.exists(spark, marker_path):
        ranking = search.popularity(events.filter(in_periods("folder_date", periods)))
        path = files.join_path(folder, "to_label")
        write_csv(ranking, path, order=search.popularity_order(), mode="overwrite")
        files.create_text_file(spark, marker_path, date_ranges)
    elif (exported_ranges := files.read_text(spark, marker_path)) != date_ranges:
        raise ValueError(
            f"{folder} holds the export of {exported_ranges}; use another folder for {date_ranges}"
        )


def run_labelling(
    events: DataFrame,
    keyword_map: DataFrame,
    folder: str,
    sheets: DataFrame | None = None,
    periods: Sequence[Period] = SEARCH_PERIODS,
) -> DataFrame | None:
    """Run the labelling workflow, from keyword export to publishing user trends.

    Without ``sheets``, exports the popularity ranking to ``<folder>/to_label`` and returns None.
    When rerun on the same folder with the returned sheets, it keeps the existing export, stores and
    exports the map with the labels exactly as typed, and publishes the trends.
    """
    _export_ranking_if_missing(events, folder, periods)
    if sheets is None:
        return None

    labels = label_sheets.latest_labels(ingest_sheets(sheets, folder))
    entries = search.keyword_genres(keyword_map).join(labels, "keyword", "full")
    updated_map = entries.select(
        "keyword", coalesce("category", "genre").alias("category")
    )
    stored_map = overwrite_table(updated_map, files.join_path(folder, "updated_map"))
    _export_map(stored_map, folder)
    trends = search.user_trends(events, stored_map, periods)
    return overwrite_table(trends, files.join_path(folder, "search_trend"))
