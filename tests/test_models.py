"""Test that models beat their baselines on held-out data, avoid leakage and handle edge cases."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, lit

from tests.builders import (
    april,
    row_multiset,
    entries,
    make_event,
    make_df,
    july,
    read_tables,
    view,
    write_tables,
)
from tests.comparison import fetch_sql_rows
from tests.shuffle_files import measure_shuffle_bytes
from viewlens.functions.content import CONTENT_TYPES
from viewlens.keywords.matching import folded_labels
from viewlens.models import genre_classifier, lapse, queries, taste_clusters, topics
from viewlens.models.artefacts import load_json
from viewlens.models.logistic import LogisticModel
from viewlens.operators.search import normalized_keyword_counts
from viewlens.operators.viewing import extract_views
from viewlens.sources import tables
from viewlens.viewing.habits import active_days


def altered(folder, tmp_path, table_name, transform):
    """Copy the tables, applying ``transform`` to each row of one table (None drops the row)."""
    rows = read_tables(folder)
    rows[table_name] = list(filter(None, map(transform, rows[table_name])))
    return write_tables(tmp_path / "altered", **rows)


def without_may(row):
    return row if row["file_date"] <= april(30) else None


def test_taste_clusters_are_compact_and_saved_centroids_reproduce_assignments(
    spark, data_dir, tmp_path
):
    seconds = defaultdict(lambda: np.zeros(5))
    sql = "SELECT Contract, Type, TotalDuration FROM views WHERE TotalDuration > 0"
    for contract, content_type, duration in fetch_sql_rows(sql, data_dir):
        seconds[contract][CONTENT_TYPES.index(content_type)] += duration
    members = queries.viewer_taste_clusters(spark, data_dir, str(tmp_path)).collect()
    assert sorted(row.Contract for row in members) == sorted(seconds)

    shares = np.array(
        [seconds[row.Contract] / seconds[row.Contract].sum() for row in members]
    )

    def compute_squared_distances(cluster_ids):
        centroids = np.array(
            [shares[cluster_ids == cluster].mean(axis=0) for cluster in range(5)]
        )
        distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
        return distances[np.arange(len(shares)), cluster_ids], distances.min(axis=1)

    assigned_dist, nearest_dist = compute_squared_distances(
        np.array([row.cluster for row in members])
    )
    assert [row.distance for row in members] == pytest.approx(assigned_dist)
    assert np.mean(assigned_dist <= nearest_dist) >= 0.98
    assert (
        assigned_dist.sum()
        <= compute_squared_distances(shares.argmax(axis=1))[0].sum() + 1e-9
    )

    saved_centroids = taste_clusters.Centroids.load(spark, tmp_path)
    shares_df = taste_clusters.content_type_shares(
        extract_views(tables.content_log(spark, data_dir))
    )
    assignments = dict(
        shares_df.select("Contract", saved_centroids.nearest()).collect()
    )
    assert (
        np.mean([assignments[row.Contract] == row.cluster for row in members]) >= 0.98
    )


@pytest.mark.parametrize("mixes", [1, 3, 5, 7])
def test_no_cluster_is_empty_given_enough_distinct_share_vectors(
    spark, tmp_path, mixes
):
    records = []
    for n in range(3 * mixes):
        records += [
            view(f"c{n}", "CHANNEL", 1, 97),
            view(f"c{n}", "VOD", 1, 1 + n % mixes),
        ]
    folder = write_tables(tmp_path, content_log=records)
    members = queries.viewer_taste_clusters(spark, folder).collect()
    assert len({row.cluster for row in members}) == min(mixes, 5)
    assert (
        len({(int(row.Contract[1:]) % mixes, row.cluster) for row in members}) == mixes
    )


def test_identical_share_vectors_form_one_cluster_with_exact_centroid(spark):
    shares = [0.1, 0.2, 0.3, 0.15, 0.25]
    contracts = spark.range(0, 1_000_000, 1, 1).toDF("Contract")
    shares_df = contracts.withColumns(
        dict(zip(taste_clusters.SHARES, map(lit, shares)))
    )
    _, centroids = taste_clusters.fit_clusters(shares_df)
    assert centroids.mixes == {2: shares}


def test_lapse_model_meets_auc_threshold_and_is_calibrated(spark, sample_dir, tmp_path):
    predictions = queries.viewer_lapse_model(spark, sample_dir, str(tmp_path))
    rows = predictions.collect()
    probabilities = np.array([row.lapse_probability for row in rows])
    lapsed = np.array([row.lapsed for row in rows])
    auc = (
        np.sign(probabilities[lapsed][:, None] - probabilities[~lapsed]).mean() + 1
    ) / 2
    assert auc >= 0.8
    assert abs(probabilities.mean() - lapsed.mean()) <= 0.05
    assert load_json(spark, tmp_path, "quality")["roc_area"] == pytest.approx(
        auc, abs=0.01
    )

    days = active_days(extract_views(tables.content_log(spark, sample_dir)))
    assert row_multiset(
        lapse.predict(LogisticModel.load(spark, tmp_path), days, april(30))
    ) == row_multiset(rows)


def test_lapse_probabilities_do_not_leak_future_data(spark, awkward_dir, tmp_path):
    sql = """
        SELECT Contract, NOT bool_or(Date BETWEEN DATE '2022-05-01' AND DATE '2022-05-07')
        FROM views GROUP BY Contract HAVING min(Date) <= DATE '2022-04-30'
    """
    predictions = queries.viewer_lapse_model(spark, awkward_dir)
    assert row_multiset(predictions.select("Contract", "lapsed")) == row_multiset(
        fetch_sql_rows(sql, awkward_dir)
    )
    truncated_dir = altered(awkward_dir, tmp_path, "content_log", without_may)
    truncated_predictions = queries.viewer_lapse_model(spark, truncated_dir)
    assert row_multiset(truncated_predictions.drop("lapsed")) == row_multiset(
        predictions.drop("lapsed")
    )


def test_forecast_beats_monthly_mean_baseline(spark, sample_dir):
    rows = queries.daily_audience_forecast(spark, sample_dir).collect()
    error = sum(abs(row.forecast - row.viewers) for row in rows)
    assert error <= 0.8 * sum(abs(row.baseline - row.viewers) for row in rows)


def test_forecast_reports_actuals_without_training_on_them(spark, data_dir, tmp_path):
    sql = "SELECT Type, Date, count(DISTINCT Contract) FROM views GROUP BY ALL"
    audience = Counter(
        {
            (content_type, day): n
            for content_type, day, n in fetch_sql_rows(sql, data_dir)
        }
    )
    expected = [
        (
            content_type,
            day,
            audience[content_type, day],
            sum(audience[content_type, april(n)] for n in range(1, 31)) / 30,
        )
        for content_type in CONTENT_TYPES
        for day in map(april, range(31, 38))
    ]
    rows = sorted(queries.daily_audience_forecast(spark, data_dir).collect())
    assert [row[:4] for row in rows] == sorted(expected)
    truncated_dir = altered(data_dir, tmp_path, "content_log", without_may)
    truncated_rows = sorted(
        queries.daily_audience_forecast(spark, truncated_dir).collect()
    )
    assert [row.forecast for row in truncated_rows] == pytest.approx(
        [row.forecast for row in rows]
    )


def test_forecast_is_zero_for_type_last_seen_before_training_window(spark, tmp_path):
    folder = write_tables(
        tmp_path, content_log=[view("c", "VOD", 0, 1), view("c", "CHILD", 31, 1)]
    )
    forecast = queries.daily_audience_forecast(spark, folder).drop("Date")
    assert row_multiset(forecast) == {("Feature film", 0, 0.0, 0.0): 7}


def test_classifier_doubles_majority_class_accuracy(spark, sample_dir, tmp_path):
    labels = dict(fetch_sql_rows("SELECT * FROM folded_labels", sample_dir))
    train_counts = Counter(
        genre for keyword, genre in labels.items() if len(keyword) % 5
    )
    majority_genre = max(train_counts, key=train_counts.get)
    rows = queries.keyword_genre_classifier(spark, sample_dir, str(tmp_path)).collect()
    held_out = [row for row in rows if row.known_genre]
    accuracy = np.mean([row.predicted_genre == row.known_genre for row in held_out])
    assert accuracy >= 2 * np.mean(
        [row.known_genre == majority_genre for row in held_out]
    )
    assert load_json(spark, tmp_path, "quality")["accuracy"] == pytest.approx(accuracy)

    saved_model = PipelineModel.load(str(tmp_path / "model"))
    predictions = genre_classifier.predict(
        saved_model, make_df(spark, "keyword string, known string", held_out)
    )
    assert row_multiset(predictions) == row_multiset(held_out)


def test_classifier_covers_all_keywords_without_leaking_held_out_labels(
    spark, awkward_dir, tmp_path
):
    labels = dict(fetch_sql_rows("SELECT * FROM folded_labels", awkward_dir))
    submitted = dict(
        fetch_sql_rows("SELECT keyword, NULL FROM folded_counts", awkward_dir)
    )
    train_labels = {
        keyword: genre for keyword, genre in labels.items() if len(keyword) % 5
    }
    predictions = queries.keyword_genre_classifier(spark, awkward_dir)
    rows = predictions.collect()
    assert row_multiset(row[:2] for row in rows) == row_multiset(
        (submitted | labels).items() - train_labels.items()
    )
    assert all(row.predicted_genre in train_labels.values() for row in rows)
    assert all(0 <= row.confidence <= 1 for row in rows)

    def relabel(row):
        return (
            row | {"category": "Other"}
            if row["keyword"] in labels.keys() - train_labels
            else row
        )

    relabelled_dir = altered(awkward_dir, tmp_path, "keyword_category", relabel)
    new_predictions = queries.keyword_genre_classifier(spark, relabelled_dir)
    assert row_multiset(new_predictions) != row_multiset(rows)
    assert row_multiset(new_predictions.drop("known_genre")) == row_multiset(
        predictions.drop("known_genre")
    )


def test_classifier_trains_on_single_keyword_with_no_tokens(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        search_log=[make_event("u", "new")],
        keyword_category=entries(("?!", "Quiz")),
    )
    assert row_multiset(
        queries.keyword_genre_classifier(spark, folder)
    ) == row_multiset([("new", None, "Quiz", 1.0)])


def test_next_genre_model_beats_repeat_last_genre_baseline(spark, large_dir, tmp_path):
    rows = queries.next_genre_model(spark, large_dir, str(tmp_path)).collect()
    accuracy = np.mean([row.predicted_genre == row.genre_july for row in rows])
    baseline_accuracy = np.mean([row.genre_june == row.genre_july for row in rows])
    assert accuracy > baseline_accuracy
    assert load_json(spark, tmp_path, "quality") == pytest.approx(
        {"users": len(rows), "accuracy": accuracy, "repeat_accuracy": baseline_accuracy}
    )


def test_next_genre_model_covers_held_out_users_without_leaking_july_data(
    spark, data_dir, tmp_path
):
    sql = """
        SELECT user_id, category_month6, category_month7 FROM trends
        WHERE matching = 'exact' AND Previous IS NOT NULL AND right(user_id, 1) IN ('0', '5')
    """
    predictions = queries.next_genre_model(spark, data_dir)
    assert row_multiset(predictions.drop("predicted_genre")) == row_multiset(
        fetch_sql_rows(sql, data_dir)
    )
    labels_sql = "SELECT keyword, category FROM keyword_category WHERE category <> ''"
    labels = fetch_sql_rows(labels_sql, data_dir)
    assert {row.predicted_genre for row in predictions.collect()} <= {
        genre for _, genre in labels
    }

    def replace_held_out_keyword(row):
        is_held_out = (row["user_id"] or "").endswith(("0", "5")) and row[
            "folder_date"
        ] >= july(1)
        return row | {"keyword": labels[0][0]} if is_held_out else row

    new_predictions = queries.next_genre_model(
        spark, altered(data_dir, tmp_path, "search_log", replace_held_out_keyword)
    )
    assert row_multiset(predictions.drop("genre_july")) <= row_multiset(
        new_predictions.drop("genre_july")
    )


def titles_by_user(folder, date_predicate):
    sql = f"""
        SELECT user_id, list(DISTINCT keyword) FROM submitted JOIN genres USING (keyword)
        WHERE user_id IS NOT NULL AND folder_date {date_predicate} GROUP BY user_id
    """
    return {user: set(titles) for user, titles in fetch_sql_rows(sql, folder)}


def test_recommendations_beat_popularity_baseline(spark, large_dir, tmp_path):
    seen, held_out = (
        titles_by_user(large_dir, f"{op} '2022-07-01'") for op in ("<", ">=")
    )
    user_counts = Counter(title for titles in seen.values() for title in titles)
    ranked_titles = sorted(user_counts, key=lambda title: (-user_counts[title], title))
    baseline_hits = sum(
        len(
            held_out.get(user, set())
            & set([title for title in ranked_titles if title not in titles][:10])
        )
        for user, titles in seen.items()
    )
    rows = queries.keyword_recommendations(spark, large_dir, str(tmp_path)).collect()
    hits = sum(row.keyword in held_out.get(row.user_id, ()) for row in rows)
    assert hits > baseline_hits
    assert load_json(spark, tmp_path, "quality") == {
        "hits": hits,
        "popularity_hits": baseline_hits,
    }


def test_recommendations_match_brute_force_scoring(spark, data_dir):
    seen = titles_by_user(data_dir, "< '2022-07-01'")
    genres = dict(
        fetch_sql_rows(
            "SELECT keyword, lower(trim(coalesce(genre, ''))) FROM genres", data_dir
        )
    )
    user_counts = Counter(title for titles in seen.values() for title in titles)
    genre_counts = Counter(genres[title] for title in user_counts.elements())
    recommendations = defaultdict(list)
    for row in sorted(queries.keyword_recommendations(spark, data_dir).collect()):
        recommendations[row.user_id].append(row)
    assert recommendations.keys() <= seen.keys()
    for user, titles in seen.items():
        user_genre_counts = Counter(genres[title] for title in titles)
        affinity = {
            g: user_genre_counts[g] / n + 4 / user_counts.total()
            for g, n in genre_counts.items()
        }
        scores = {
            t: user_counts[t] * affinity[genres[t]] / (len(titles) + 4)
            for t in user_counts.keys() - titles
        }
        top_scores, rows = (
            sorted(scores.values(), reverse=True)[:10],
            recommendations[user],
        )
        assert [row.rank for row in rows] == list(range(1, len(top_scores) + 1))
        assert [row.score for row in rows] == pytest.approx(top_scores)
        assert [scores.pop(row.keyword) for row in rows] == pytest.approx(top_scores)


def test_topics_separate_audiences_and_flag_unlabelled_topic(spark, tmp_path):
    words_by_genre = {
        "Cooking": "soup stew pie roast".split(),
        None: "rocket comet orbit moon".split(),
    }
    events = [
        make_event(f"{genre} fan {n}", f"{words[n % 4]} {words[i]}")
        for genre, words in words_by_genre.items()
        for n in range(60)
        for i in range(4)
    ]
    titles = [f"{word} {word} {word} show" for word in words_by_genre["Cooking"]]
    keyword_map = entries(*[(title, "Cooking") for title in titles])
    folder = write_tables(tmp_path, search_log=events, keyword_category=keyword_map)
    for row in queries.search_topic_discovery(spark, folder).collect():
        assert row.keyword.split()[0] in words_by_genre[row.closest_genre]
        assert row.suggests_new_genre == (row.closest_genre is None)


def test_topics_recover_held_out_genre(spark, large_dir):
    ranked_genres = fetch_sql_rows(
        "SELECT genre FROM folded_labels GROUP BY 1 ORDER BY -count(*), 1", large_dir
    )
    is_held_out = col("genre") == ranked_genres[3][0]
    all_labels = folded_labels(tables.keyword_map(spark, large_dir))
    events = tables.search_log(spark, large_dir)
    labels = all_labels.filter(~is_held_out)
    model = topics.train(
        topics.unlabelled_user_terms(topics.normalized_searches(events), labels)
    )
    assignments = topics.assign_themes(model, normalized_keyword_counts(events), labels)

    def compute_flag_rate(df):
        return np.mean([bool(row.suggests_new_genre) for row in df.collect()])

    assert (
        compute_flag_rate(assignments.join(all_labels.filter(is_held_out), "keyword"))
        > 0.6
    )
    assert compute_flag_rate(assignments) < 0.25


def test_topic_vocabulary_is_uncapped_and_excludes_single_user_terms(spark):
    shared_terms = spark.range(300_000).selectExpr(
        "id % 997 AS user_id", "string(id DIV 2) AS term"
    )
    single_user_terms = spark.range(300_000).selectExpr(
        "id % 997 AS user_id", "concat('own', id) AS term"
    )
    model = topics.train(shared_terms.union(single_user_terms), topics=2)
    assert model.counts.count() == 150_000
    keywords = make_df(spark, "keyword string, submits long", [("own7", 1), ("7", 2)])
    assignments = topics.assign_themes(
        model, keywords, make_df(spark, "keyword string, genre string", [])
    )
    assert {row.keyword for row in assignments.collect() if row.topic is None} == {
        "own7"
    }


def test_topics_do_not_shuffle_scores_per_occurrence_of_frequent_terms(
    spark, monkeypatch
):
    monkeypatch.setattr(topics, "_SETTLED", 1e9)
    term_expr = "string(pmod(hash(id), 1 + pmod(hash(-id), 150))) AS term"
    user_terms = (
        spark.range(100_000).selectExpr("id DIV 100 AS user_id", term_expr).distinct()
    )
    model, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: topics.train(user_terms)
    )
    assert shuffle_bytes / user_terms.count() < 150

    monkeypatch.setattr(topics, "_BROADCAST_TERMS", 20)
    model_counts = [
        m.counts.orderBy("term").drop("term").collect()
        for m in (model, topics.train(user_terms))
    ]
    np.testing.assert_allclose(*model_counts, atol=1e-9)


def test_classifier_does_not_truncate_large_vocabulary(spark):
    keyword_expr = (
        "concat_ws(' ', transform(sequence(1, 70), n -> concat(id, 'x', n))) AS keyword"
    )
    model = genre_classifier.train(
        spark.range(2_000).selectExpr(keyword_expr, "string(id % 2) AS genre")
    )
    assert len(model.stages[1].vocabulary) == 2 * 70 * 2_000 + 1


def test_topic_discovery_returns_every_unlabelled_keyword(spark, awkward_dir):
    sql = "SELECT * FROM folded_counts ANTI JOIN folded_labels USING (keyword)"
    actual = queries.search_topic_discovery(spark, awkward_dir).select(
        "keyword", "submits"
    )
    assert row_multiset(actual) == row_multiset(fetch_sql_rows(sql, awkward_dir))
