"""Search demand and trends by genre and keyword."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    grouping,
    posexplode_outer,
    sequence,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from viewlens.operators import search
from viewlens.operators.joins import join_null_safe, with_grand_totals
from viewlens.operators.ranking import top_per_group
from viewlens.periods import Period
from viewlens.storage.workspace import materialize

BASELINE_WINDOW_DAYS = 7


def genre_demand(
    events: DataFrame, keyword_map: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Compute each genre's submits, users and share in two periods, and the growth between them."""
    first, second = period_names = [period.name.lower() for period in periods]
    user_counts = (
        search.with_known_genre(search.period_submits(events, periods), keyword_map)
        .groupBy("genre", "user_id")
        .agg(
            *[count_if(col("period") == p.name).alias(p.name.lower()) for p in periods]
        )
    )
    has_user = col("user_id").isNotNull()
    genre_counts = user_counts.groupBy("genre").agg(
        *[F.sum(name).alias(f"submits_{name}") for name in period_names],
        *[
            count_if(has_user & (col(name) > 0)).alias(f"users_{name}")
            for name in period_names
        ],
    )
    totals = {f"all_{name}": F.sum(f"submits_{name}") for name in period_names}
    return with_grand_totals(genre_counts, **totals).select(
        *genre_counts.columns,
        *[
            try_divide(f"submits_{name}", f"all_{name}").alias(f"share_{name}")
            for name in period_names
        ],
        try_divide(f"submits_{second}", f"submits_{first}").alias("growth"),
    )


def top_titles_by_genre(
    events: DataFrame,
    keyword_map: DataFrame,
    periods: Sequence[Period],
    limit: int = 10,
) -> DataFrame:
    """Return the top titles by submit count for each period and genre."""
    group_cols = ["period", "genre"]
    title_counts = materialize(
        search.with_known_genre(search.period_submits(events, periods), keyword_map)
        .groupBy(*group_cols, "keyword")
        .agg(count("*").alias("submits"), count_distinct("user_id").alias("users"))
    )
    totals = title_counts.groupBy(*group_cols).agg(
        F.sum("submits").alias("genre_submits")
    )
    share = col("submits") / col("genre_submits")
    return (
        top_per_group(title_counts, group_cols, [desc("submits"), "keyword"], limit)
        .join(totals, group_cols)
        .select(
            *group_cols,
            "rank",
            "keyword",
            "submits",
            "users",
            share.alias("genre_share"),
        )
    )


def plan_demand(events: DataFrame, keyword_map: DataFrame) -> DataFrame:
    """Compute each genre's share of submits per plan and its lift over the genre's overall share.

    The window functions run on the aggregated result, which has one row per plan and genre.
    """
    plans = posexplode_outer(array_distinct(array_compact("plans")))
    # Count each submit under its first plan only, to avoid double counting after the explode.
    total = F.sum("first_plan_submits")
    overall_share = total.over(Window.partitionBy("genre")) / total.over(
        Window.partitionBy()
    )
    share = col("submits") / F.sum("submits").over(Window.partitionBy("plan"))
    return (
        search.with_known_genre(search.search_submits(events), keyword_map)
        .select("genre", "user_id", plans.alias("plan_no", "plan"))
        .groupBy("plan", "genre")
        .agg(
            count("*").alias("submits"),
            count_distinct("user_id").alias("users"),
            count_if(zeroifnull("plan_no") == 0).alias("first_plan_submits"),
        )
        .withColumns({"share": share, "lift": share / overall_share})
        .drop("first_plan_submits")
    )


def _rank_counts(counts: DataFrame, count_col: str, rank_col: str) -> DataFrame:
    """Map each positive count to its descending rank; ties share a rank.

    The window runs over distinct counts, not keywords, so n submits yield at most sqrt(2n) rows.
    """
    window = Window.orderBy(desc(count_col)).rowsBetween(Window.unboundedPreceding, -1)
    histogram = counts.filter(col(count_col) > 0).groupBy(count_col).count()
    return histogram.select(
        count_col, (zeroifnull(F.sum("count").over(window)) + 1).alias(rank_col)
    )


def top_keyword_movers(
    events: DataFrame, periods: Sequence[Period], limit: int = 50
) -> DataFrame:
    """Return the top rising and falling lower-cased keywords, with their rank in both periods."""
    first, second = count_cols = [
        f"submits_{period.name.lower()}" for period in periods
    ]
    rank_cols = [f"place_{period.name.lower()}" for period in periods]
    counts = materialize(
        search.lowercase_keywords(search.period_submits(events, periods))
        .groupBy("keyword")
        .agg(
            *[
                count_if(col("period") == p.name).alias(c)
                for p, c in zip(periods, count_cols)
            ]
        )
    )
    changes = (
        counts.withColumn("change", col(second) - col(first))
        .filter("change <> 0")
        .withColumn("direction", when(col("change") > 0, "up").otherwise("down"))
    )
    top_movers = top_per_group(
        changes, ["direction"], [F.abs("change").desc(), "keyword"], limit
    )
    for count_col, rank_col in zip(count_cols, rank_cols):
        top_movers = top_movers.join(
            _rank_counts(counts, count_col, rank_col), count_col, "left"
        )
    return top_movers.select(
        "direction", "rank", "keyword", *count_cols, "change", *rank_cols
    )


def detect_daily_spikes(
    events: DataFrame, factor: int = 4, min_submits: int = 5, min_baseline_days: int = 3
) -> DataFrame:
    """Find days when a keyword's submits are at least ``factor`` times its trailing 7-day mean.

    The mean covers only days with delivered data, so a missing folder causes no false positives.
    """
    following_week = sequence(
        date_add("folder_date", 1), date_add("folder_date", BASELINE_WINDOW_DAYS)
    )
    baseline_days = (
        events.select("folder_date")
        .distinct()
        .select(explode(following_week).alias("folder_date"))
        .groupBy("folder_date")
        .agg(count("*").alias("base_days"))
        .filter(col("base_days") >= min_baseline_days)
    )
    baseline_window = (
        Window.partitionBy("keyword")
        .orderBy(unix_date("folder_date"))
        .rangeBetween(-BASELINE_WINDOW_DAYS, -1)
    )
    return (
        search.lowercase_keywords(search.search_submits(events))
        .groupBy("keyword", "folder_date")
        .agg(count("*").alias("submits"), count_distinct("user_id").alias("users"))
        .withColumn("base_submits", zeroifnull(F.sum("submits").over(baseline_window)))
        .filter(col("submits") >= min_submits)
        .join(baseline_days, "folder_date")
        .filter(col("submits") * col("base_days") >= factor * col("base_submits"))
        .withColumn("baseline", col("base_submits") / col("base_days"))
        .select("keyword", "folder_date", "submits", "users", "baseline")
    )


def abandonment_rates(events: DataFrame, min_searches: int = 20) -> DataFrame:
    """Compute keyword abandonment rates per platform and overall, with an all-keyword baseline."""
    is_eligible = (
        col("category").isin(search.ENTER, search.QUIT) & col("keyword").isNotNull()
    )
    platform_counts = (
        search.lowercase_keywords(events.filter(is_eligible))
        .groupBy("keyword", col("client.platform").alias("platform"))
        .agg(
            count("*").alias("searches"),
            count_if(search.is_action(search.QUIT)).alias("quits"),
        )
    )
    group_cols = ["keyword", "platform"]
    counts = platform_counts.groupingSets([group_cols, ["keyword"]], *group_cols).agg(
        grouping("platform").cast("boolean").alias("overall"),
        F.sum("searches").alias("searches"),
        F.sum("quits").alias("quits"),
    )
    join_keys = ["overall", "platform"]
    baseline = counts.groupBy(*join_keys).agg(
        (F.sum("quits") / F.sum("searches")).alias("usual_rate")
    )
    quit_rate = col("quits") / col("searches")
    return join_null_safe(
        counts.filter(col("searches") >= min_searches), baseline, join_keys
    ).select(
        "keyword",
        *join_keys,
        "searches",
        "quits",
        quit_rate.alias("quit_rate"),
        "usual_rate",
    )
