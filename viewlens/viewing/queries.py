"""Viewing reports over the archived tables in ``data_dir``.

A *view* is a viewing record with a known app code and a contract that is neither null nor '0'. Its
date comes from its source file. Records are not deduplicated. Wherever ``seconds`` are summed, null
durations are ignored and negative durations reduce the total.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from viewlens.operators import viewing
from viewlens.periods import APRIL_HALVES, Period
from viewlens.sources import tables
from viewlens.viewing import audience, devices, habits, segments, value


def _read_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return viewing.extract_views(tables.content_log(spark, data_dir))


def content_classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a valid contract and a known app code, labelled by content type.

    This is the cleaned log that all viewing reports start from. App codes must match exactly;
    ``viewing_reject_audit`` accounts for the rejected records.
    """
    return _read_views(spark, data_dir).select(
        "Contract", "Date", "Type", "TotalDuration"
    )


def daily_type_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum viewing time per contract, content type and day.

    ``TotalDuration`` is null where none of the day's records has a duration.
    """
    return viewing.daily_type_duration(_read_views(spark, data_dir))


def viewing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per contract: time per content type, favourite type, taste and activeness.

    ``most_watch`` is the type with the most time; ties go to Television, then Feature film,
    Entertainment, Kid and Sport. ``customer_taste`` lists the types with non-zero time.
    ``Log_count`` counts the distinct (type, day) pairs. ``customer_activeness`` is 'high' if that
    count exceeds four and 'low' otherwise.
    """
    return viewing.contract_profiles(_read_views(spark, data_dir))


def viewing_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate contracts and viewing time by favourite, taste and activeness, with all subtotals.

    Dashboards can slice by any of the three dimensions without re-aggregating; rolled-up dimensions
    are labelled 'ALL'. Each cell also includes its mean time per contract and its share of all
    contracts.
    """
    return segments.build_segment_cube(viewing_profile(spark, data_dir))


def activeness_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the contracts that each candidate activeness threshold would label 'high'.

    The longer the log, the more contracts exceed a fixed threshold. This report helps to tune it:
    for each distinct ``Log_count`` it gives the number of contracts above that value and their
    shares of all contracts and of total viewing time.
    """
    return segments.sweep_activeness_thresholds(viewing_profile(spark, data_dir))


def most_watch_shift(
    spark: SparkSession, data_dir: str, periods: Sequence[Period] = APRIL_HALVES
) -> DataFrame:
    """Compare each contract's favourite content type between two periods.

    Returns one row per contract active in both periods, with per-period columns suffixed ``_a`` and
    ``_b``. As in the search trend, ``Trending_type`` indicates whether the favourite changed and
    ``Previous`` describes the transition.
    """
    return segments.compute_favourite_shift(_read_views(spark, data_dir), periods)


def type_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure audience overlap between content types to inform bundling.

    Returns one row per ordered pair of types that co-occur in at least one contract's taste.
    ``confidence`` is the share of the first type's contracts that also watch the second. A ``lift``
    above 1 means that they do so more often than contracts overall.
    """
    return segments.compute_type_affinities(_read_views(spark, data_dir))


def dashboard_contract_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Draw a reproducible, weighted 5% stratified sample of contracts that covers every segment.

    Intended for desktop tools that cannot load all profiles. A segment is a (favourite type,
    activeness) pair. Multiply by ``weight`` to estimate totals; the same seed draws the same rows.
    """
    return segments.draw_stratified_sample(viewing_profile(spark, data_dir), seed=seed)


def daily_viewing_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute audience, time, share, month-to-date total and weekly change per day and type.

    ``viewers`` counts distinct contracts. ``day_share`` is the type's share of the day's seconds.
    ``week_change`` compares with exactly seven days earlier, and is null if the type had no views
    on that day.
    """
    return audience.compute_daily_measures(_read_views(spark, data_dir))


def rolling_active_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contracts active in the last 1, 7 and 28 days, with new contracts and stickiness.

    The counts are exact, and every calendar day from the first view to the last has a row.
    ``stickiness`` is the ratio of daily to 28-day active contracts.
    """
    return audience.count_rolling_active_contracts(_read_views(spark, data_dir))


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly contract retention by cohort.

    A cohort is identified by the Monday of the week in which its contracts first appear. It has a
    row for every ``week_offset`` up to the end of the log, even where ``retained`` is zero.
    """
    return audience.build_retention_cohorts(_read_views(spark, data_dir))


def viewer_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down weekly audience change into new, returned and lapsed contracts.

    An active contract is new in its first week, retained if it was also active the previous week,
    and returned otherwise. A contract lapses in the first inactive week after an active one. Net
    weekly growth is therefore new plus returned minus lapsed contracts.
    """
    return audience.compute_weekly_lifecycle(_read_views(spark, data_dir))


def viewing_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contract's active days, longest streak and longest gap.

    These distinguish daily viewers from occasional ones with the same total time. ``streak_start``
    is the first day of the earliest longest streak. Only gaps between two active days are counted.
    """
    return habits.compute_streaks(_read_views(spark, data_dir))


def viewing_day_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with unusually high viewing time for a contract, such as a device left running.

    Contracts with at least seven active days are compared with their own daily median. ``score`` is
    the number of median absolute deviations (``mad_seconds``) above that median. Days scoring above
    15 are returned.
    """
    return habits.find_outlier_days(_read_views(spark, data_dir))


def top_viewers_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 contracts by viewing time for each content type.

    Ties are broken by contract ID. ``type_share`` is the contract's share of the type's total time,
    which shows how much the type depends on a few heavy viewers.
    """
    return value.get_top_contracts(_read_views(spark, data_dir))


def viewer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each contract from 1 to 5 on recency, frequency and viewing time.

    A score is 1 plus the number of full quintiles of contracts that rank strictly lower, so tied
    values get the same score. Recency is relative to the last day of the log.
    """
    return value.compute_rfm_scores(_read_views(spark, data_dir))


def viewing_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each content type's viewing time by contract decile.

    Only contracts with positive time in the type are included. Decile 1 holds the heaviest viewers,
    and ``cumulative_share`` reaches 1 in the last decile.
    """
    return value.compute_decile_concentration(_read_views(spark, data_dir))


def contract_device_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize set-top box usage per contract to detect shared or commercial use.

    Reports the distinct device count, the peak daily device count, the number of devices shared
    with other contracts, and the device with the most views.
    """
    return devices.compute_device_usage(_read_views(spark, data_dir))


def household_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group contracts by shared devices so that a household counts as one customer.

    Records are included regardless of app code. Contracts belong to the same group if shared
    devices connect them directly or transitively. Returns one row per contract with the group's
    size and ID, which is the smallest contract ID in the group.
    """
    records = viewing.unnest_source(tables.content_log(spark, data_dir))
    return devices.assign_households(viewing.filter_valid_contracts(records))


def household_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one viewing profile per household, aggregated over all its contracts.

    A household that switches contracts mid-month appears as two partially active customers in
    ``viewing_profile``. Here it has one row, keyed by its ``group_id`` from ``household_groups``.
    """
    return devices.build_household_profiles(
        _read_views(spark, data_dir), household_groups(spark, data_dir)
    )
