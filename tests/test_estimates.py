"""Test that sketch and sample estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import col, floor, lit, sqrt, when

from tests.builders import april, row_multiset
from tests.comparison import fetch_sql_rows
from viewlens.sketches import audiences, distributions, queries
from viewlens.viewing import segments
from viewlens.viewing.queries import dashboard_contract_sample, viewing_profile


def within_tolerance(estimate, exact, scale=None):
    return abs(estimate - exact) <= max(2, 0.05 * (exact if scale is None else scale))


def test_viewer_reach(spark, data_dir):
    sql = """
        SELECT grain, date_trunc(grain, Date)::DATE, kind, count(DISTINCT Contract)
        FROM views, unnest(['day', 'week', 'month']) g (grain), unnest([Type, 'ALL']) t (kind)
        GROUP BY ALL
    """
    exact = {row[:3]: row[3] for row in fetch_sql_rows(sql, data_dir)}
    estimates = queries.approx_viewer_reach(spark, data_dir).collect()
    assert sorted(row[:3] for row in estimates) == sorted(exact)
    assert all(within_tolerance(row.reach, exact[row[:3]]) for row in estimates)


def test_genre_audience_overlap(spark, data_dir):
    sql = """
        SELECT period, genre, list(user_id) FROM genre_submits
        WHERE user_id IS NOT NULL GROUP BY ALL
    """
    rows = fetch_sql_rows(sql, data_dir)
    june, july = (
        {g: set(users) for p, g, users in rows if p == name}
        for name in ("June", "July")
    )
    estimates = queries.approx_genre_audience_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(
        (a, b) for a in june for b in july
    )
    for row in estimates:
        a, b = june[row.genre_june], july[row.genre_july]
        assert within_tolerance(row.users_june, len(a)) and within_tolerance(
            row.users_july, len(b)
        )
        assert within_tolerance(row.users_both, len(a & b), scale=len(a | b))


def test_audience_sketches_stay_compact_and_accurate_at_high_cardinality(spark):
    audience_df = spark.range(600_000).select(
        lit(april(1)).alias("Date"),
        lit("x").alias("Type"),
        lit("x").alias("genre"),
        when(col("id") < 300_000, "June").otherwise("July").alias("period"),
        *[
            (col("id") % 500_000).cast("string").alias(name)
            for name in ("Contract", "user_id")
        ],
    )
    viewers_df = audiences.viewer_sketches(audience_df)
    searchers_df = audiences.searcher_sketches(audience_df)
    assert len(viewers_df.first().sketch) < 17 * 1_024
    assert len(searchers_df.first().sketch) < 256 * 1_024
    assert within_tolerance(
        audiences.estimate_viewer_reach(viewers_df).first().reach, 500_000
    )
    overlap = audiences.estimate_audience_overlap(searchers_df, "June", "July").first()
    assert within_tolerance(overlap.users_june, 300_000) and within_tolerance(
        overlap.users_both, 100_000, scale=500_000
    )


def test_duration_quantiles(spark, data_dir):
    sql = """
        SELECT Date, Type, list(TotalDuration) FROM views
        WHERE TotalDuration IS NOT NULL GROUP BY ALL
    """
    exact = {
        (day, content_type): sorted(values)
        for day, content_type, values in fetch_sql_rows(sql, data_dir)
    }
    estimates = queries.approx_duration_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in estimates) == sorted(
        (*k, len(v)) for k, v in exact.items()
    )
    for row in estimates:
        values, tolerance = exact[row.Date, row.Type], 0.005 * row.records + 1
        for name, quantile in distributions.QUANTILES.items():
            ranks = range(
                bisect_left(values, row[name]) + 1, bisect_right(values, row[name]) + 1
            )
            assert any(
                abs(rank - quantile * row.records) <= tolerance for rank in ranks
            )


def assert_frequent_items(estimates, exact_counts):
    totals = Counter()
    for period, _, submits in exact_counts:
        totals[period] += submits
    estimates_by_key = {(row.period, row.keyword): row for row in estimates}
    assert len(estimates_by_key) == len(estimates) > 0
    for period, keyword, submits in exact_counts:
        if row := estimates_by_key.pop((period, keyword), None):
            assert row.period_submits == totals[period]
            assert submits >= 0.004 * totals[period]
            assert abs(row.estimate - submits) <= 0.001 * totals[period]
        else:
            assert submits < 0.005 * totals[period]
    assert not estimates_by_key


def test_frequent_keywords(spark, data_dir):
    sql = "SELECT period, lowered, count(*) FROM submitted WHERE period <> '' GROUP BY ALL"
    estimates = queries.approx_frequent_keywords(spark, data_dir).collect()
    assert_frequent_items(estimates, fetch_sql_rows(sql, data_dir))


def test_frequent_keywords_when_cardinality_exceeds_sketch_capacity(spark):
    keyword = when(col("id") % 3 > 0, -col("id")).otherwise(floor(sqrt("id") / 6))
    submits_df = spark.range(400_000).select(
        lit("June").alias("period"), keyword.cast("string").alias("keyword")
    )
    exact_counts = submits_df.groupBy("period", "keyword").count().collect()
    assert_frequent_items(
        distributions.find_frequent_keywords(submits_df).collect(), exact_counts
    )


def test_stratified_sample_draws_five_percent_per_segment_with_weights(spark, data_dir):
    sql = """
        SELECT Contract, most_watch, customer_activeness, total_seconds
        FROM profiles WHERE scope = 'all'
    """
    contracts = fetch_sql_rows(sql, data_dir)
    segment_sizes = Counter(row[1:3] for row in contracts)
    sample = dashboard_contract_sample(spark, data_dir).collect()
    sample_sizes = Counter(row[1:3] for row in sample)
    assert row_multiset(row[:4] for row in sample) <= row_multiset(contracts)
    assert sample_sizes == {
        segment: max(1, int(n / 20 + 0.5)) for segment, n in segment_sizes.items()
    }
    assert all(
        row.weight == pytest.approx(segment_sizes[row[1:3]] / sample_sizes[row[1:3]])
        for row in sample
    )


def test_stratified_sample_depends_on_seed_not_row_order(spark, sample_dir, scattered):
    profiles_df = viewing_profile(spark, sample_dir)
    sample = row_multiset(segments.draw_stratified_sample(profiles_df, seed=1))
    assert (
        row_multiset(
            segments.draw_stratified_sample(profiles_df.repartition(5), seed=1)
        )
        == sample
    )
    assert row_multiset(segments.draw_stratified_sample(profiles_df, seed=2)) != sample
