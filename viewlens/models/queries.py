"""Train and apply the models on the archived tables in ``data_dir``.

A model and its ``quality.json`` are saved to ``output``, which must not already contain a model, or
by default to a new folder under the session's shared folder.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from viewlens.keywords.matching import folded_labels, unlabelled_keywords
from viewlens.models import (
    forecast,
    genre_classifier,
    lapse,
    next_genre,
    recommendations,
    taste_clusters,
    topics,
)
from viewlens.models.artefacts import report_quality
from viewlens.operators.viewing import extract_views
from viewlens.periods import APRIL, JULY, SEARCH_PERIODS, Period
from viewlens.sinks.tables import overwrite_table
from viewlens.sources import tables
from viewlens.storage.files import join_path
from viewlens.storage.workspace import materialize, resolve_output_folder
from viewlens.viewing.audience import compute_daily_audience
from viewlens.viewing.habits import active_days


def viewer_taste_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster contracts into five audience segments by share of viewing time per content type.

    Only contracts with a positive duration are included. ``distance`` is the squared distance from
    a contract's shares to the centroid of its ``cluster``. The centroids are saved so that
    ``Centroids.load`` can be used to assign new contracts without retraining.
    """
    shares_df = materialize(
        taste_clusters.content_type_shares(
            extract_views(tables.content_log(spark, data_dir))
        )
    )
    assignments, centroids = taste_clusters.fit_clusters(shares_df)
    centroids.save(spark, resolve_output_folder(spark, output, "taste_clusters"))
    return assignments


def viewer_lapse_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = APRIL.last,
) -> DataFrame:
    """Predict each contract's probability of watching nothing in the week after ``cutoff``.

    Training and scoring use only the days up to ``cutoff``. Later days supply only the actual
    outcome, ``lapsed``, which is used to report ranking and calibration metrics.
    """
    folder = resolve_output_folder(spark, output, "lapse_model")
    days = materialize(active_days(extract_views(tables.content_log(spark, data_dir))))
    model = lapse.train(days, cutoff)
    model.save(spark, folder)
    predictions = lapse.predict(model, days, cutoff)
    report_quality(spark, folder, lapse.quality(predictions))
    return predictions


def daily_audience_forecast(
    spark: SparkSession, data_dir: str, history: Period = APRIL
) -> DataFrame:
    """Return forecast and actual audience per content type for the seven days after ``history``.

    Audience is the daily count of distinct contracts. ``forecast`` uses only the history;
    ``baseline`` is the historical mean, which a useful forecast has to beat.
    """
    audience = compute_daily_audience(
        extract_views(tables.content_log(spark, data_dir))
    )
    return forecast.forecast_audience(audience, history)


def keyword_genre_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict a genre from the text of every unlabelled or held-out keyword.

    Labelled keywords whose length is a multiple of five are held out of training. They are returned
    with their ``known_genre`` and used to report accuracy. ``confidence`` is between 0 and 1. The
    result is empty if there is no training data.
    """
    labels = materialize(folded_labels(tables.keyword_map(spark, data_dir)))
    training = labels.filter(~genre_classifier.is_held_out())
    held_out = labels.filter(genre_classifier.is_held_out())
    unlabelled = unlabelled_keywords(tables.search_log(spark, data_dir), labels).select(
        "keyword"
    )
    keywords = held_out.toDF("keyword", "known_genre").unionByName(unlabelled, True)
    if training.isEmpty():
        placeholder_cols = {"predicted_genre": lit(""), "confidence": lit(0.0)}
        return keywords.limit(0).withColumns(placeholder_cols)

    folder = resolve_output_folder(spark, output, "genre_classifier")
    model = genre_classifier.train(training)
    model.save(join_path(folder, "model"))
    report_quality(spark, folder, genre_classifier.quality(model, training, held_out))
    return genre_classifier.predict(model, keywords)


def next_genre_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    periods: Sequence[Period] = SEARCH_PERIODS,
) -> DataFrame:
    """Return the predicted and actual top genre in the later period for held-out users.

    Users are included if their top genre is known in both periods, and those whose id ends in 0 or
    5 are held out. Predictions use only searches from before the later period. Accuracy is reported
    alongside that of a baseline that repeats the previous genre.
    """
    folder = resolve_output_folder(spark, output, "next_genre_model")
    events = tables.search_log(spark, data_dir)
    keyword_map = tables.keyword_map(spark, data_dir)
    candidates = materialize(next_genre.candidates(events, keyword_map, periods))
    model = next_genre.train(candidates)
    model.save(spark, folder)
    predictions = next_genre.predict(model, candidates.filter(next_genre.is_held_out()))
    report_quality(spark, folder, next_genre.quality(predictions))
    genre_cols = [f"genre_{period.name.lower()}" for period in periods]
    return predictions.toDF("user_id", *genre_cols, "predicted_genre")


def keyword_recommendations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_day: date = JULY.first,
) -> DataFrame:
    """Recommend ten mapped titles per user, based on searches before ``first_day``.

    Only titles that another user has searched for, and this user has not, are recommended. The
    result is saved as a table. Recommendations that users later searched for are reported as hits,
    alongside the hits of a popularity baseline.
    """
    folder = resolve_output_folder(spark, output, "recommendations")
    events = tables.search_log(spark, data_dir)
    keyword_map = tables.keyword_map(spark, data_dir)
    is_history = col("folder_date") < first_day
    history, held_out = (
        materialize(
            recommendations.searched_titles(events.filter(condition), keyword_map)
        )
        for condition in (is_history, ~is_history)
    )
    rankings = recommendations.rank_titles(history)
    path = join_path(folder, "recommendations")
    recommended = overwrite_table(recommendations.recommend(history, rankings), path)
    baseline = recommendations.recommend_popular(history, rankings)
    metrics = {
        "hits": recommendations.hits(recommended, held_out),
        "popularity_hits": recommendations.hits(baseline, held_out),
    }
    report_quality(spark, folder, metrics)
    return recommended


def search_topic_discovery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign topics to unlabelled keywords and flag topics that may be new genres.

    ``theme`` lists the most representative words of the keyword's ``topic``, and ``closest_genre``
    is the most common genre among the topic's labelled titles. ``map_coverage`` is the fraction of
    the topic's submits that have a label; ``suggests_new_genre`` is true when that is far below the
    overall coverage. A keyword whose words no other user searched for has no topic.
    """
    searches = topics.normalized_searches(tables.search_log(spark, data_dir))
    labels = materialize(folded_labels(tables.keyword_map(spark, data_dir)))
    model = topics.train(topics.unlabelled_user_terms(searches, labels))
    overwrite_table(
        model.counts,
        join_path(resolve_output_folder(spark, output, "search_topics"), "model"),
    )
    keywords = searches.groupBy("keyword").agg(F.sum("submits").alias("submits"))
    return topics.assign_themes(model, keywords, labels)
