"""Test the generic operators against brute-force results on skewed, multi-partition data."""

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from tests.brute_force import smallest_connected
from tests.builders import at, row_multiset, make_event, make_df
from viewlens.operators import joins, search_order
from viewlens.operators.components import connected_components
from viewlens.operators.ranking import with_predecessor, with_running_totals


def skewed_rows(num_rows=600):
    rng = Random(2)
    groups = rng.choices(["hot", "warm", "rare", None], [80, 15, 1, 4], k=num_rows)
    return [(group, row_id, rng.randint(-3, 9)) for row_id, group in enumerate(groups)]


def test_running_totals_cross_partition_boundaries(spark, scattered):
    rows = skewed_rows()
    sums = defaultdict(int)
    expected = []
    for group, row_id, weight in sorted(rows, key=lambda row: (-row[2], row[1])):
        sums[group] += weight
        expected.append((group, row_id, weight, sums[group]))
    df = make_df(spark, "g string, n int, w int", rows)
    totals = with_running_totals(df, ["g"], [desc("w"), "n"], so_far=col("w"))
    assert row_multiset(totals) == row_multiset(
        [(*row, sums[row[0]]) for row in expected]
    )


def test_global_rank_has_no_gaps(spark, scattered):
    ranked = with_running_totals(spark.range(1_000), [], [desc("id")], rank=lit(1))
    assert row_multiset(ranked) == row_multiset(
        [(n, 1_000 - n, 1_000) for n in range(1_000)]
    )


def test_predecessor_is_found_across_partition_boundaries(spark, scattered):
    rows = sorted(row for row in skewed_rows() if row[0])
    actual = with_predecessor(
        make_df(spark, "g string, n int, w int", rows[::-1]), ["g", "n"]
    )
    assert row_multiset(actual) == row_multiset(
        [(*row, prev_row) for row, prev_row in zip(rows, [None, *rows])]
    )


def test_keyword_transitions_with_tied_timestamps_are_complete_and_not_skewed(
    spark, scattered
):
    events = [make_event("bot", f"word {n}", time=at(0)) for n in range(1_000)]
    transitions = search_order.keyword_moves(make_df(spark, "search_log", events))
    assert row_multiset(transitions) == row_multiset(
        ("bot", f"word {n}", f"word {n + 1}", 0) for n in range(999)
    )
    assert (
        max(row_multiset(transitions.select(spark_partition_id())).values())
        < len(events) / 2
    )


@pytest.mark.parametrize("heavy", ["hot", "unlisted", None])
def test_skewed_join_distributes_hot_key_and_matches_plain_join(
    spark, scattered, heavy
):
    df = make_df(
        spark, "g string, n int", [(heavy if n % 9 else "rare", n) for n in range(600)]
    )
    lookup = make_df(
        spark, "g string, label string", [("hot", "h"), ("rare", "r"), (None, "n")]
    )
    joined = joins.join_skewed(df, lookup, "g", "left")
    assert row_multiset(joined) == row_multiset(df.join(lookup, "g", "left"))
    assert max(row_multiset(joined.select(spark_partition_id())).values()) < 300


def test_salted_join_distributes_hot_key_and_matches_plain_join(spark, scattered):
    df = make_df(spark, "g string, n int, w int", skewed_rows())
    lookup = make_df(
        spark, "g string, uses int", [("hot", 480), ("warm", 0), ("rare", None)]
    )
    joined = joins.join_salted(df, lookup, ["g"], "uses", ["n"])
    assert row_multiset(joined) == row_multiset(df.join(lookup, "g"))
    assert max(row_multiset(joined.select(spark_partition_id())).values()) < 300


def test_group_aggregates_are_added_to_every_row_and_hot_key_is_distributed(
    spark, scattered
):
    rows = [row for row in skewed_rows() if row[0]]
    group_sizes = Counter(group for group, _, _ in rows)
    df = make_df(spark, "g string, n int, w int", rows)
    actual = joins.with_group_aggregates(df, "g", "n", size=(F.sum, lit(1)))
    assert row_multiset(actual) == row_multiset(
        [(*row, group_sizes[row[0]]) for row in rows]
    )
    group_partition_sizes = row_multiset(actual.select("g", spark_partition_id()))
    assert max(group_partition_sizes.values()) < group_sizes["hot"] / 2


def test_connected_components_of_long_paths_stars_and_random_graphs(spark, scattered):
    rng = Random(4)
    shuffled_nodes = rng.sample(range(1_000, 1_200), 200)
    edges = [(n, n + 1) for n in range(200)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(2_500, leaf) for leaf in range(2_400, 2_600)] * 2 + [(9_000, 9_000)]
    edges += [
        (rng.randrange(3_000, 3_400), rng.randrange(3_000, 3_400)) for _ in range(220)
    ]
    actual = connected_components(
        make_df(spark, "a int, b int", [*edges, (1, None)]), "a", "b"
    )
    roots = smallest_connected(edges)
    assert row_multiset(actual) == row_multiset(
        [(node, root) for node, root in roots.items() if node != root]
    )


def test_lookup_is_broadcast_only_within_size_limit(spark, monkeypatch):
    def has_broadcast_hint(df):
        plan = joins.broadcast_if_small(df)._jdf.queryExecution().logical()
        return "broadcast" in plan.toString()

    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 1_000)
    assert has_broadcast_hint(make_df(spark, "k string", [("a",), (None,)]))
    assert not has_broadcast_hint(make_df(spark, "k string", [("a" * 1_000,)]))
    assert not has_broadcast_hint(spark.range(1_000))
