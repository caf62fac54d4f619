"""Aggregate search activity by contract and join it with viewing activity.

Searches are pre-aggregated by user and genre before the contract join, so neither a shared account
nor a contract with many accounts feeds its raw rows into a join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc_nulls_last, row_number

from viewlens.functions.content import is_customer, most_watch, total_seconds
from viewlens.operators import search
from viewlens.operators.ranking import first_per_group, leader
from viewlens.operators.viewing import type_totals


def current_contracts(links: DataFrame) -> DataFrame:
    """Return (user_id, Contract) for each user's latest customer link.

    Ties are broken by the smallest contract.
    """
    latest_first = [desc_nulls_last("linked_at"), "contract"]
    latest_links = first_per_group(
        links.filter(is_customer(col("contract"))), ["user_id"], latest_first
    )
    return latest_links.select("user_id", col("contract").alias("Contract"))


def _viewing_summary(views: DataFrame) -> DataFrame:
    return type_totals(views).select(
        "Contract", total_seconds().alias("seconds"), most_watch().alias("most_watch")
    )


def _genre_demand(submits: DataFrame, links: DataFrame) -> DataFrame:
    """Count submits and users per contract and genre.

    ``searchers`` counts each user in only one genre, so it can be summed across genres.
    """
    is_first_genre = (
        row_number().over(Window.partitionBy("user_id").orderBy("genre")) == 1
    )
    return (
        search.filter_signed_in(submits)
        .groupBy("user_id", "genre")
        .count()
        .withColumn("is_first_genre", is_first_genre)
        .join(current_contracts(links), "user_id")
        .groupBy("Contract", "genre")
        .agg(
            F.sum("count").alias("submits"),
            count("*").alias("users"),
            count_if("is_first_genre").alias("searchers"),
        )
    )


def household_overview(
    views: DataFrame, events: DataFrame, keyword_map: DataFrame, links: DataFrame
) -> DataFrame:
    """Return one row per contract with views or searches, with its top content type and genre."""
    submits = search.map_keywords(search.search_submits(events), keyword_map, "left")
    top_genre = leader("submits", "genre", among=col("genre").isNotNull())["genre"]
    search_summary = (
        _genre_demand(submits, links)
        .groupBy("Contract")
        .agg(
            F.sum("submits").alias("submits"),
            F.sum("searchers").alias("searchers"),
            top_genre.alias("top_genre"),
        )
    )
    overview = _viewing_summary(views).join(search_summary, "Contract", "full")
    return overview.fillna(0, ["seconds", "submits", "searchers"])


def genres_by_favourite_type(
    views: DataFrame, events: DataFrame, keyword_map: DataFrame, links: DataFrame
) -> DataFrame:
    """Aggregate search demand by genre and the contract's most watched content type."""
    submits = search.with_known_genre(search.search_submits(events), keyword_map)
    submits_per_type = F.sum("submits").over(Window.partitionBy("most_watch"))
    return (
        _genre_demand(submits, links)
        .join(_viewing_summary(views), "Contract")
        .groupBy("most_watch", "genre")
        .agg(F.sum("submits").alias("submits"), F.sum("users").alias("users"))
        .withColumn("share", col("submits") / submits_per_type)
    )
