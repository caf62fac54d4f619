"""Suggest genres for unlabelled keywords by fuzzy and phrase matching against labelled titles."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    explode,
    expr,
    floor,
    inline,
    length,
    levenshtein,
    lit,
    posexplode,
    size,
    split,
    substr,
)

from viewlens.functions.text import plain_form
from viewlens.operators import search
from viewlens.operators.joins import broadcast_if_small
from viewlens.operators.ranking import first_per_group, leader
from viewlens.storage.workspace import materialize


def folded_labels(keyword_map: DataFrame) -> DataFrame:
    """Return (keyword, genre) for each non-empty normalized map keyword that has a genre."""
    genres = search.keyword_genres(search.normalize_keyword_map(keyword_map))
    return genres.filter("keyword <> '' AND genre IS NOT NULL")


def unlabelled_keywords(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Return (keyword, submits) for each normalized keyword that is not in ``labels``."""
    return search.normalized_keyword_counts(events).join(labels, "keyword", "left_anti")


def _extract_segment(
    text_col: str, num_segments: int, shift: Column | int = 0
) -> Column:
    """Extract segment ``piece_no``, with bounds based on ``label_length`` and moved by ``shift``."""
    start = floor(col("piece_no") * col("label_length") / num_segments)
    end = floor((col("piece_no") + 1) * col("label_length") / num_segments)
    return substr(text_col, (start + shift + 1).cast("int"), (end - start).cast("int"))


def _segment_placements(max_distance: int) -> Column:
    """Enumerate where an unedited label segment can occur in a keyword within ``max_distance``.

    Of the ``max_distance + 1`` segments, some segment i is unedited, with at most i edits before it
    and at most ``max_distance - i`` after it, which bounds its shift.
    """
    placements = [
        f"named_struct('growth', {length_diff}, 'piece_no', {segment_index}, 'shift', {shift})"
        for length_diff in range(-max_distance, max_distance + 1)
        for segment_index in range(max_distance + 1)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= max_distance - segment_index
    ]
    return expr(f"array({', '.join(placements)})")


def match_by_edit_distance(
    keywords: DataFrame, labels: DataFrame, max_distance: int = 2, min_length: int = 6
) -> DataFrame:
    """Match each keyword to its nearest label within ``max_distance`` edits, if there is one.

    Labels are split into ``max_distance + 1`` segments, so every match shares a whole segment and
    an equi-join on segments has no false negatives (Li et al., "Pass-Join", 2011). Each keyword
    generates a fixed number of probes, regardless of its length.
    """
    num_segments = max_distance + 1
    label_segments = (
        labels.withColumnRenamed("keyword", "matched_keyword")
        .withColumn("label_length", length("matched_keyword"))
        .withColumn("piece_no", explode(lit(list(range(num_segments)))))
        .withColumn("piece", _extract_segment("matched_keyword", num_segments))
    )
    probes = (
        keywords.filter(length("keyword") >= min_length)
        .select("*", inline(_segment_placements(max_distance)))
        .withColumn("label_length", length("keyword") - col("growth"))
        .withColumn("piece", _extract_segment("keyword", num_segments, col("shift")))
    )
    matches = (
        probes.join(
            broadcast_if_small(label_segments), ["label_length", "piece_no", "piece"]
        )
        .withColumn("distance", levenshtein("keyword", "matched_keyword", max_distance))
        .filter("distance > 0")
        .select("keyword", "matched_keyword", "genre", "distance", "submits")
    )
    return first_per_group(matches, ["keyword"], ["distance", "matched_keyword"])


def match_by_phrase(keywords: DataFrame, labels: DataFrame) -> DataFrame:
    """Match each keyword to the longest label it contains as consecutive whole words.

    A word n-gram is extracted only where an n-word label starts with the same word, and is then
    equi-joined to the labels.
    """
    words = split("keyword", " ")
    label_prefixes = labels.select(
        words[0].alias("word"), size(words).alias("span")
    ).distinct()
    ngram = array_join(F.slice("words", col("word_no") + 1, col("span")), " ")
    matches = (
        keywords.withColumn("words", words)
        .select("*", posexplode("words").alias("word_no", "word"))
        .join(broadcast_if_small(label_prefixes), "word")
        .select("keyword", "submits", ngram.alias("label"))
        .join(labels.withColumnRenamed("keyword", "label"), "label")
        .withColumn("label_length", length("label"))
        .distinct()
    )
    longest_match = leader("label_length", "label", "genre")
    return matches.groupBy("keyword").agg(
        longest_match["label"].alias("matched_keyword"),
        longest_match["genre"].alias("genre"),
        count("*").cast("int").alias("labels_found"),
        F.max("submits").alias("submits"),
    )


def match_ignoring_accents(keywords: DataFrame, labels: DataFrame) -> DataFrame:
    """Match keywords to labels ignoring accents, breaking ties by lexicographic label order."""
    join_key = plain_form(col("keyword"))
    forms = labels.withColumn("plain", join_key).withColumnRenamed(
        "keyword", "matched_keyword"
    )
    lookup = first_per_group(
        forms.filter("plain <> ''"), ["plain"], ["matched_keyword"]
    )
    return keywords.withColumn("plain", join_key).join(lookup, "plain").drop("plain")


def match_titles(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Resolve each normalized keyword to a labelled ``title``, keeping the most reliable match."""
    keywords = materialize(search.normalized_keyword_counts(events))
    labels = materialize(labels)
    unlabelled = keywords.join(labels, "keyword", "left_anti")
    prioritized_matches = {
        "same": keywords.join(labels, "keyword").withColumn(
            "matched_keyword", col("keyword")
        ),
        "accents": match_ignoring_accents(unlabelled, labels),
        "typo": match_by_edit_distance(unlabelled, labels),
        "phrase": match_by_phrase(unlabelled, labels),
    }
    matches = [
        df.select(
            "keyword",
            col("matched_keyword").alias("title"),
            "genre",
            lit(strategy).alias("matched_by"),
            "submits",
            lit(priority).alias("doubt"),
        )
        for priority, (strategy, df) in enumerate(prioritized_matches.items())
    ]
    return first_per_group(
        reduce(DataFrame.union, matches), ["keyword"], ["doubt"]
    ).drop("doubt")


def replace_keywords_with_titles(events: DataFrame, titles: DataFrame) -> DataFrame:
    """Replace submitted keywords with titles from ``match_titles``, dropping unmatched submits."""
    lookup = broadcast_if_small(materialize(titles.select("keyword", "title")))
    matched = search.normalize_keywords(search.search_submits(events)).join(
        lookup, "keyword"
    )
    return matched.withColumn("keyword", col("title")).drop("title")
