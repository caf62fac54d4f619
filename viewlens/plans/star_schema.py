"""Star schema with viewing and search fact tables and conformed dimensions.

* ``dim_date``: Date, week, month, weekday; contiguous, as required by calendar measures.
* ``dim_contract``: contract_key, Contract and its viewing profile labels.
* ``dim_keyword``: keyword_key, the lower-cased keyword and its genre.
* ``fact_viewing``: Date, contract_key, Type, seconds.
* ``fact_search``: Date, contract_key (null without a linked account), keyword_key, submits.

Surrogate keys are stable across loads and dimensions are written before facts, so referential
integrity holds even if a load fails partway through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dayname,
    explode,
    isnull,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from viewlens.functions.times import month_start, week_start
from viewlens.operators import search, viewing
from viewlens.operators.joins import join_skewed
from viewlens.operators.ranking import with_running_totals
from viewlens.search.households import current_contracts
from viewlens.sinks.tables import StoredTable, overwrite_table
from viewlens.storage.files import join_path
from viewlens.storage.workspace import materialize
from viewlens.viewing.segments import SEGMENT_COLUMNS


def upsert_dimension(
    members: DataFrame, path: str, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Upsert dimension members (SCD Type 1) and return the full natural-to-surrogate key mapping.

    Existing members keep their surrogate key and have their attributes overwritten. New members get
    the next sequential keys. Members missing from the input are left unchanged.
    """
    table = StoredTable(members.sparkSession, path)
    if table.exists():
        existing = table.read()
    else:
        existing = members.select(lit(0).cast("long").alias(surrogate_key), "*").limit(
            0
        )
    max_key = existing.agg(zeroifnull(F.max(surrogate_key))).collect()[0][0]

    attributes = [column for column in members.columns if column != natural_key]
    source = members.select(natural_key, struct(*attributes).alias("_new"))
    target = existing.select(
        natural_key, surrogate_key, struct(*attributes).alias("_old")
    )
    merged = source.join(target, natural_key, "full").withColumn(
        "_now", coalesce("_new", "_old")
    )
    merged = materialize(merged.select(surrogate_key, natural_key, "_now.*"))
    numbered = with_running_totals(
        merged.filter(isnull(surrogate_key)), [], [natural_key], number=lit(1)
    )
    inserts = numbered.withColumn(surrogate_key, col("number") + max_key).select(
        *merged.columns
    )
    table.overwrite(inserts.union(merged.dropna(subset=[surrogate_key])))
    return table.read().select(natural_key, surrogate_key)


def _load_date_dimension(dates: DataFrame, path: str) -> None:
    """Extend the date dimension to cover every ``Date`` in ``dates``, without gaps."""
    table = StoredTable(dates.sparkSession, path)
    if table.exists():
        dates = dates.union(table.read().select("Date"))
    date_range = dates.agg(sequence(F.min("Date"), F.max("Date")).alias("days"))
    parts = {
        "week": week_start("Date"),
        "month": month_start("Date"),
        "weekday": dayname("Date"),
    }
    table.overwrite(date_range.select(explode("days").alias("Date")).withColumns(parts))


def _daily_submits(events: DataFrame, links: DataFrame) -> DataFrame:
    """Count submits per day, contract and lower-cased keyword."""
    submits = search.lowercase_keywords(search.search_submits(events))
    submits = submits.select("folder_date", "user_id", "keyword")
    return (
        join_skewed(submits, materialize(current_contracts(links)), "user_id", "left")
        .groupBy(col("folder_date").alias("Date"), "Contract", "keyword")
        .agg(count("*").alias("submits"))
    )


def load_star_schema(
    views: DataFrame,
    events: DataFrame,
    keyword_map: DataFrame,
    links: DataFrame,
    folder: str,
) -> None:
    """Update the three dimensions in ``folder`` and overwrite the two fact tables."""
    daily_views = materialize(viewing.daily_type_duration(views))
    daily_searches = materialize(_daily_submits(events, links))

    _load_date_dimension(
        daily_views.select("Date").union(daily_searches.select("Date")),
        join_path(folder, "dim_date"),
    )
    contracts = materialize(
        viewing.contract_profiles(daily_views)
        .select("Contract", *SEGMENT_COLUMNS)
        .join(daily_searches.select("Contract").dropna().distinct(), "Contract", "full")
    )
    contract_keys = upsert_dimension(
        contracts, join_path(folder, "dim_contract"), "Contract", "contract_key"
    )
    keywords = search.map_keywords(
        daily_searches.select("keyword").distinct(), keyword_map, "left"
    )
    keyword_keys = upsert_dimension(
        keywords, join_path(folder, "dim_keyword"), "keyword", "keyword_key"
    )

    fact_viewing = daily_views.join(contract_keys, "Contract").select(
        "Date", "contract_key", "Type", zeroifnull("TotalDuration").alias("seconds")
    )
    overwrite_table(
        fact_viewing, join_path(folder, "fact_viewing"), partition_by="Date"
    )
    with_keyword_keys = join_skewed(daily_searches, keyword_keys, "keyword")
    fact_search = join_skewed(
        with_keyword_keys, contract_keys, "Contract", "left"
    ).select("Date", "contract_key", "keyword_key", "submits")
    overwrite_table(fact_search, join_path(folder, "fact_search"), partition_by="Date")


def weekly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate viewing time and submits by week and favourite type from the stored star schema."""

    def read_table(table_name: str) -> DataFrame:
        return StoredTable(spark, join_path(folder, table_name)).read()

    genres = read_table("dim_keyword").select("keyword_key", "genre").dropna()
    searches = join_skewed(read_table("fact_search"), genres, "keyword_key", "left")
    labelled_submits = when(col("genre").isNotNull(), col("submits"))
    measures = ("seconds", "submits", "labelled_submits")
    sum_exprs = [zeroifnull(F.sum(name)).alias(name) for name in measures]
    return (
        searches.withColumn("labelled_submits", labelled_submits)
        .unionByName(read_table("fact_viewing"), allowMissingColumns=True)
        .groupBy("Date", "contract_key")
        .agg(*sum_exprs)
        .join(read_table("dim_contract"), "contract_key", "left")
        .groupBy("Date", "most_watch")
        .agg(*sum_exprs)
        .join(read_table("dim_date"), "Date")
        .groupBy("week", "most_watch")
        .agg(*sum_exprs)
    )
