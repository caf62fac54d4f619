"""Group spelling variants so that each title only needs to be labelled once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    first,
    lag,
    left,
    lit,
    octet_length,
    overlay,
    posexplode,
    right,
    sequence,
    sha2,
    struct,
    when,
    xxhash64,
)

from viewlens.functions.text import plain_form
from viewlens.operators import search
from viewlens.operators.components import connected_components, with_component
from viewlens.operators.joins import with_group_aggregates
from viewlens.operators.partitions import repartition_evenly
from viewlens.operators.ranking import leader
from viewlens.storage.workspace import materialize

_LONG_KEYWORD_LENGTH = 64


def find_spelling_variants(events: DataFrame) -> DataFrame:
    """Return each ``plain_form`` submitted in multiple spellings, with the most common one."""
    spellings = search.keyword_counts(search.search_submits(events))
    return (
        spellings.withColumn("plain_form", plain_form(col("keyword")))
        .filter(col("plain_form") != "")
        .groupBy("plain_form")
        .agg(
            count("*").alias("spellings"),
            F.sum("submits").alias("submits"),
            leader("submits", "keyword")["keyword"].alias("usual_spelling"),
            (F.max("submits") / F.sum("submits")).alias("usual_share"),
        )
        .filter("spellings >= 2")
    )


def _filter_typo_candidates(keywords: DataFrame) -> DataFrame:
    """Filter out long keywords that cannot be within one edit of any other keyword.

    A single edit leaves the first or last half of a string unchanged. Checking this first avoids
    generating deletion variants for pasted paragraphs, which takes time quadratic in their length.
    """
    length = F.length("keyword")
    half_length = (col("shorter") / 2).cast("int")
    halves = array(left("keyword", half_length), right("keyword", half_length))
    half_hashes = (
        keywords.filter(length >= _LONG_KEYWORD_LENGTH)
        .withColumn("shorter", explode(array(length, length - 1)))
        .select("keyword", "shorter", posexplode(halves).alias("side", "half"))
        .select("keyword", xxhash64("shorter", "side", "half").alias("half"))
    )
    shared_hashes = half_hashes.groupBy("half").count().filter("count > 1")
    return (
        half_hashes.join(shared_hashes, "half", "left_semi")
        .filter(length > _LONG_KEYWORD_LENGTH)
        .select("keyword")
        .distinct()
        .union(keywords.filter(length <= _LONG_KEYWORD_LENGTH))
    )


def _compact_key(text: Column) -> Column:
    """Return short text as is, and long text as a digest that cannot collide with short text."""
    digest = concat(lit("#"), sha2(text, 256))
    return when(octet_length(text) <= _LONG_KEYWORD_LENGTH, text).otherwise(digest)


def build_one_edit_edges(keywords: DataFrame) -> DataFrame:
    """Build (node, neighbour) edges connecting the compact keys of all keywords one edit apart.

    A keyword's deletion variants (``stem``) are itself and each single-character deletion. Two
    keywords are one edit apart if and only if deleting the same position yields the same variant,
    or one is a variant of the other. Each keyword gets one edge per variant, which avoids listing
    all pairs. Keywords sharing a variant differ in one character, so the alphabet size bounds
    their number.
    """
    keyword = col("keyword")
    drop_pos = col("dropped")
    variant = when(drop_pos == 0, keyword).otherwise(
        overlay(keyword, lit(""), drop_pos, 1)
    )
    variants = (
        repartition_evenly(
            _filter_typo_candidates(keywords.select("keyword")), "keyword"
        )
        .withColumn("node", _compact_key(keyword))
        .withColumn("dropped", explode(sequence(lit(0), F.length(keyword))))
        .withColumn("stem", variant)
        .select("node", "dropped", _compact_key(col("stem")).alias("stem"))
    )
    window = Window.partitionBy(xxhash64("stem"), "stem").orderBy(drop_pos, "node")
    variant_is_keyword = first(drop_pos).over(window) == 0
    is_same_position = lag(drop_pos).over(window) == drop_pos
    neighbour = when(variant_is_keyword, col("stem")).when(
        is_same_position, lag("node").over(window)
    )
    return variants.select("node", neighbour.alias("neighbour")).filter(
        "node <> neighbour"
    )


def cluster_typos(events: DataFrame, min_length: int = 8) -> DataFrame:
    """Cluster normalized keywords by connected components of the single-edit graph."""
    counts = materialize(
        search.normalized_keyword_counts(events).filter(
            F.length("keyword") >= min_length
        )
    )
    components = connected_components(build_one_edit_edges(counts), "node", "neighbour")
    nodes = counts.withColumn("node", _compact_key(col("keyword")))
    return with_group_aggregates(
        with_component(nodes, "node", components, "cluster"),
        "cluster",
        "keyword",
        head=(F.min, struct(-col("submits"), "keyword")),
        cluster_keywords=(F.sum, lit(1)),
        cluster_submits=(F.sum, "submits"),
    ).select(
        "keyword",
        "submits",
        col("head.keyword").alias("head_keyword"),
        "cluster_keywords",
        "cluster_submits",
    )
