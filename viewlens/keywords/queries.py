"""Reports for labellers, run on the archived tables in ``data_dir``.

A *normalized* keyword is in Unicode NFC and lowercased, with whitespace trimmed and collapsed. A
*label* is a normalized map keyword that has a genre.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from viewlens.keywords import map_health, matching, propagation, spelling
from viewlens.operators import search
from viewlens.periods import SEARCH_PERIODS, Period, in_periods
from viewlens.sources import tables


def _load_log_and_map(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return tables.search_log(spark, data_dir), tables.keyword_map(spark, data_dir)


def _load_unlabelled_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    labels = matching.folded_labels(tables.keyword_map(spark, data_dir))
    return (
        matching.unlabelled_keywords(tables.search_log(spark, data_dir), labels),
        labels,
    )


def keyword_map_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily submits that match the map exactly, after lowercasing, or after normalization.

    Each submit is counted under the minimum normalization needed to match, or as ``unmatched``.
    ``coverage`` is the share of exact matches, which are the submits the search trend uses.
    """
    return map_health.daily_coverage(*_load_log_and_map(spark, data_dir))


def keyword_map_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List map entries that need review, with the number of submits each affects.

    ``issues`` lists a keyword's failed checks: 'no_keyword', 'repeated', 'conflict' (different
    genres), 'no_category', 'padded_category', 'padded_keyword', 'not_lower' and 'not_nfc'
    (decomposed accents).
    """
    return map_health.audit_map_entries(*_load_log_and_map(spark, data_dir))


def keyword_label_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mapped titles that are likely mislabelled, based on their users' other searches.

    A wrong genre cannot be detected from the map alone, but it biases the trend of every user who
    searches for the title. Titles with ten or more such users are flagged if their affinity for
    ``suggested_genre`` is clearly higher than for the mapped genre.
    """
    return map_health.find_genre_mismatches(*_load_log_and_map(spark, data_dir))


def keyword_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group keywords that differ only in accents, case or spacing, with their most common spelling.

    Returns one row per ``plain_form`` submitted in two or more spellings. ``usual_spelling`` is the
    most submitted variant, and the best candidate to add to the map.
    """
    return spelling.find_spelling_variants(tables.search_log(spark, data_dir))


def keyword_typo_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate keywords, using the most submitted as each cluster's representative.

    Returns one row per normalized keyword of eight or more characters. Keywords connected by a
    chain of single insertions, deletions or substitutions form a cluster and can share one label.
    """
    return spelling.cluster_typos(tables.search_log(spark, data_dir))


def keyword_fuzzy_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a genre for each misspelt keyword from a title at most two edits away.

    Covers every unlabelled normalized keyword of six or more characters that has such a match. The
    nearest label is used, with ties broken lexicographically.
    """
    return matching.match_by_edit_distance(
        *_load_unlabelled_and_labels(spark, data_dir)
    )


def keyword_phrase_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest genres for searches containing a title plus extra words, such as an episode number.

    The label must appear as consecutive whole words. If several match, the longest determines the
    genre. ``labels_found`` is the number of matching labels.
    """
    return matching.match_by_phrase(*_load_unlabelled_and_labels(spark, data_dir))


def keyword_title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each submitted keyword to its most likely labelled title.

    ``matched_by`` is the first strategy that succeeds: 'same' (equal after normalization),
    'accents' (equal ignoring accents), 'typo' (as in ``keyword_fuzzy_labels``) or 'phrase' (as in
    ``keyword_phrase_labels``). Unmatched keywords are omitted.
    """
    events, keyword_map = _load_log_and_map(spark, data_dir)
    return matching.match_titles(events, matching.folded_labels(keyword_map))


def search_trend_by_title(
    spark: SparkSession, data_dir: str, periods: Sequence[Period] = SEARCH_PERIODS
) -> DataFrame:
    """Compute user trends with each search attributed to its most likely title.

    ``search_trend`` misses users who type without accents, with typos or with extra words. This
    query attributes their searches using ``keyword_title_matches`` and returns the same schema.
    """
    events, keyword_map = _load_log_and_map(spark, data_dir)
    events = search.filter_signed_in(events).filter(in_periods("folder_date", periods))
    titles = matching.match_titles(events, matching.folded_labels(keyword_map))
    submits = matching.replace_keywords_with_titles(events, titles)
    return search.user_trends(
        submits, search.normalize_keyword_map(keyword_map), periods
    )


def keyword_genre_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a genre for each keyword connected to a labelled one by rapid consecutive searches.

    Two lowercased keywords are linked each time a user types one within two minutes after the
    other. Genres propagate from the map along these edges: ``round_no`` is the number of hops, and
    ``support`` is the total edge weight for the selected genre.
    """
    edges = propagation.build_keyword_edges(tables.search_log(spark, data_dir))
    return propagation.propagate_genres(edges, tables.keyword_map(spark, data_dir))
