"""Tests that the generic operators match naive implementations and spread hot keys across tasks."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from giftloom.operators import pagerank
from giftloom.operators.clustering import fit_centres, nearest_centre
from giftloom.operators.components import connected_components
from giftloom.operators.intervals import find_missing_ranges
from giftloom.operators.overlap import SETS_PER_STRIPE, count_shared_members
from giftloom.operators.quantiles import median, permille, rank_values
from giftloom.operators.sequences import SlicedGroups
from giftloom.operators.skew import join_skewed
from giftloom.sources.tables import create_small_dataframe
from tests import brute_force
from tests.helpers import assert_same_rows

ROW_COUNT = 6000


def make_skewed_df(session):
    """Return a DataFrame where a third of the rows have key 0 and another third have a null key."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END")
    value = F.expr("CAST(pmod(xxhash64(id), 997) AS DOUBLE)")
    return session.range(ROW_COUNT, numPartitions=32).withColumns(
        {"key": key, "value": value}
    )


@pytest.fixture
def skewed(cluster_like):
    return make_skewed_df(cluster_like)


def max_partition_rows(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(how, skewed, cluster_like):
    lookup_df = cluster_like.range(600).selectExpr("id % 300 AS key", "id AS extra")
    assert_same_rows(
        join_skewed(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_keys_null_keys_and_duplicates(
    skewed, cluster_like
):
    lookup_df = cluster_like.range(500).select(
        F.col("id").alias("key"), F.col("id").alias("extra")
    )
    joined_df = join_skewed(skewed.select("key"), lookup_df, ["key"], "left")
    assert (
        max_partition_rows(joined_df)
        < ROW_COUNT / 3
        <= max_partition_rows(skewed.join(lookup_df, "key", "left"))
    )


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError):
        join_skewed(skewed, skewed, ["key"], "full")


@pytest.mark.parametrize(
    ("session", "row_count"),
    [("cluster_like", ROW_COUNT), ("cluster_like", 25), ("spark", ROW_COUNT)],
    ids=["long_slices", "slices_shorter_than_depth", "one_slice"],
)
def test_sliced_groups_match_native_window_functions(session, row_count, request):
    def build_lookback_columns(window):
        return {
            "previous": F.lag("value").over(window),
            "recent": F.avg("value").over(window.rowsBetween(-6, -1)),
        }

    df = make_skewed_df(request.getfixturevalue(session)).filter(
        F.col("id") < row_count
    )
    value = F.col("value")
    sliced = SlicedGroups.of(df, ["key"], ["id"]).look_back(6, build_lookback_columns)
    assert (sliced.slice_count == 1) == (session == "spark")
    sliced = sliced.sums(before={"before": value}, overall={"overall": value})
    sliced = sliced.max_before("peak", value).rows

    key_window = Window.partitionBy("key")
    expected_df = df.withColumns(
        {
            **build_lookback_columns(key_window.orderBy("id")),
            "before": F.sum(value).over(key_window.orderBy("id")) - value,
            "overall": F.sum(value).over(key_window),
            "peak": F.max(value).over(
                key_window.orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    assert_same_rows(sliced, expected_df)


def test_hot_keys_are_split_across_slices(skewed):
    slice_sizes_df = (
        SlicedGroups.of(skewed, ["key"], ["id"]).sliced.groupBy("_slice").count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < ROW_COUNT / 4


@pytest.mark.parametrize("key", [["key"], []], ids=["hot_groups", "one_group"])
def test_running_sums_are_distributed_across_partitions(key, skewed):
    sums_df = (
        SlicedGroups.of(skewed, key, ["id"])
        .sums(before={"before": F.col("value")})
        .rows
    )
    assert max_partition_rows(sums_df.filter("before >= 0")) < ROW_COUNT / 4


def test_order_statistics_are_exact(skewed):
    ranked_df = rank_values(skewed, ["key"], F.col("value"))
    by_key = skewed.groupBy("key")
    assert_same_rows(
        median(ranked_df, ["key"], "middle"), by_key.agg(F.median("value"))
    )
    upper_quartile = F.expr("percentile_disc(0.75) WITHIN GROUP (ORDER BY value)")
    assert_same_rows(
        permille(ranked_df, ["key"], 750, "upper"), by_key.agg(upper_quartile)
    )


def test_finds_gaps_within_and_between_blocks(cluster_like):
    boundaries = [
        2**power + offset for power in (6, 16, 21, 32, 42) for offset in (-1, 0)
    ]
    dense = [
        *range(100, 319),
        *range(1025, 1088),
        *Random(0).sample(range(400, 900), 350),
    ]
    numbers = sorted([0, 1, 5, *boundaries, *dense, 2**17 + 1, 2**50, 2**63 - 1])
    rows = [[number] for number in (*numbers, *numbers, -1, -70, None)]
    df = create_small_dataframe(cluster_like, rows, "number long")
    gaps = [(low + 1, high - 1) for low, high in pairwise(numbers) if high - low > 1]
    assert_same_rows(find_missing_ranges(df, "number"), gaps)


def test_overlap_counts_with_high_degree_member(cluster_like):
    rng = Random(0)
    sets_by_member = {
        n: sorted(rng.sample(range(6), rng.randint(1, 3))) for n in range(200)
    }
    sets_by_member[-1] = list(range(2 * SETS_PER_STRIPE + 2))
    links = [
        (set_id, member)
        for member, set_ids in sets_by_member.items()
        for set_id in set_ids
    ]
    expected = Counter(
        pair for set_ids in sets_by_member.values() for pair in combinations(set_ids, 2)
    )
    counts_df = count_shared_members(
        create_small_dataframe(cluster_like, links, "s int, m int"), "s", "m"
    )
    assert_same_rows(
        counts_df, [(*pair, shared_count) for pair, shared_count in expected.items()]
    )


def test_connected_components_with_long_chain_hub_and_random_edges(spark):
    rng = Random(0)
    edges = [
        *pairwise(range(400)),
        *((1000, leaf) for leaf in range(1001, 1300)),
        *(rng.sample(range(2000, 2300), 2) for _ in range(150)),
    ]
    nodes_by_component = defaultdict(set)
    labels_df = connected_components(
        create_small_dataframe(spark, edges, "a long, b long")
    )
    for node, component in labels_df.collect():
        nodes_by_component[component].add(node)
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    assert set(map(frozenset, nodes_by_component.values())) == set(
        brute_force.components(edges)
    )


def test_pagerank_with_salted_hubs_and_a_long_chain(cluster_like, monkeypatch):
    monkeypatch.setattr(pagerank, "EDGES_PER_SALT", 20)
    monkeypatch.setattr(pagerank, "EDGES_PER_PARTITION", 300)
    rng = Random(0)
    edges = [
        *((item, member) for item in range(100, 160) for member in (item, item + 1)),
        *((0, member) for member in range(1000, 1400)),
        *((item, 1000) for item in range(101)),
        *((rng.randrange(90), rng.randrange(1000, 1600)) for _ in range(400)),
        (999, 9999),
    ]
    edges_df = create_small_dataframe(cluster_like, edges, "item int, member int")
    scores = dict(
        pagerank.bipartite_pagerank(edges_df, "item", "member").drop("degree").collect()
    )
    assert scores == pytest.approx(brute_force.pagerank(edges), rel=5e-4)


@pytest.mark.parametrize("different", [1, 5, 6, 30])
def test_clustering_produces_no_empty_clusters(different, spark):
    points = [[[0.0, 0.0]]] * 5000 + [
        [[n / 1000, float(n > 2)]] for n in range(different)
    ]
    df = create_small_dataframe(spark, points, "point array<double>")
    labels_df = df.select(
        nearest_centre(F.col("point"), fit_centres(df, "point", 5))
    ).distinct()
    assert sorted(row[0] for row in labels_df.collect()) == list(
        range(min(different, 5))
    )
