"""Propagate genres from labelled keywords to those searched immediately before or after them."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, inline, lit, struct

from viewlens.operators.joins import join_skewed
from viewlens.operators.ranking import first_per_group
from viewlens.operators.search import keyword_genres
from viewlens.operators.search_order import keyword_moves
from viewlens.storage.workspace import (
    materialize,
    drop_scratch_tables,
    replace_scratch_table,
)


def build_keyword_edges(events: DataFrame) -> DataFrame:
    """Build bidirectional (keyword, neighbour, weight) edges, weighted by transition count."""
    pair = col("from_keyword"), col("to_keyword")
    edges = [
        struct(a.alias("keyword"), b.alias("neighbour")) for a, b in (pair, pair[::-1])
    ]
    return (
        keyword_moves(events)
        .select(inline(array(*edges)))
        .groupBy("keyword", "neighbour")
        .agg(F.count("*").alias("weight"))
    )


def _expand_frontier(edges: DataFrame, frontier: DataFrame) -> DataFrame:
    """Assign each keyword adjacent to the frontier the genre with the highest total edge weight."""
    neighbours = frontier.select(col("keyword").alias("neighbour"), "genre")
    votes = (
        join_skewed(edges, neighbours, "neighbour")
        .groupBy("keyword", "genre")
        .agg(F.sum("weight").alias("support"))
    )
    return first_per_group(votes, ["keyword"], [desc("support"), "genre"])


def _drop_labelled_edges(edges: DataFrame, frontier: DataFrame) -> DataFrame:
    return join_skewed(edges, frontier.select("keyword"), "keyword", "left_anti")


def propagate_genres(edges: DataFrame, keyword_map: DataFrame) -> DataFrame:
    """Propagate genres breadth-first from mapped keywords until no new keyword is reachable.

    A keyword's edges are dropped once it is labelled, so each iteration reads fewer edges.
    """
    frontier = keyword_genres(keyword_map).filter(col("genre").isNotNull())
    edges, result_files = materialize(edges), []
    for iteration in count(1):
        edges = replace_scratch_table(edges, _drop_labelled_edges(edges, frontier))
        newly_labelled = _expand_frontier(edges, frontier).withColumn(
            "round_no", lit(iteration)
        )
        frontier = materialize(
            newly_labelled.select("keyword", "genre", "round_no", "support")
        )
        if frontier.isEmpty():
            drop_scratch_tables(edges)
            return frontier.sparkSession.read.schema(frontier.schema).parquet(
                *result_files
            )
        result_files += frontier.inputFiles()
