"""Connected components that scale to long paths and high-degree nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftloom.operators.skew import join_skewed
from giftloom.sources.workspace import materialize, materialize_and_count, release


def build_star_edges(
    memberships: DataFrame, item_col: str, group_col: str
) -> DataFrame:
    """Build an edge from each group's smallest item, ``a``, to each of its other items, ``b``.

    This gives the same connectivity as all pairs, with at most one edge per membership.
    ``memberships`` is read more than once, so it should be cheap to read.
    """
    hubs = (
        memberships.groupBy(group_col)
        .agg(F.min(item_col).alias("a"), F.count("*").alias("items"))
        .filter("items > 1")
    )
    edges = join_skewed(memberships, hubs, [group_col]).select(
        "a", F.col(item_col).alias("b")
    )
    return edges.filter("a != b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``-``b`` with its ``component`` representative.

    Each iteration rehashes the node priorities and contracts every node into the lowest-priority
    node among itself and its neighbours. This removes a constant fraction of the nodes, so the
    number of iterations is logarithmic (Bögeholz et al., "In-database connected component
    analysis", ICDE 2020).
    """
    leader_mappings: list[DataFrame] = []
    edges, edge_count = materialize_and_count(_normalize_edges(edges))
    while edge_count:
        node_leaders = materialize(_elect_leaders(edges, seed=len(leader_mappings)))
        leader_mappings.append(node_leaders.drop("count"))
        previous_edges = edges
        edges, edge_count = materialize_and_count(_contract_edges(edges, node_leaders))
        release(previous_edges)

    labels = (leader_mappings.pop() if leader_mappings else edges).toDF(
        "node", "component"
    )
    for mapping in reversed(leader_mappings):
        leader_labels = materialize(labels.withColumnRenamed("node", "leader"))
        labels = join_skewed(mapping, leader_labels, ["leader"], "left").select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels


def _contract_edges(edges: DataFrame, node_leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        leaders = node_leaders.withColumnRenamed("node", endpoint)
        joined = join_skewed(
            edges, leaders.drop("count"), [endpoint], key_counts=leaders
        )
        edges = joined.withColumn(endpoint, F.col("leader")).drop("leader")
    return _normalize_edges(edges)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter("a != b").select(*endpoints).distinct()


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return each ``node`` with its ``leader`` and its degree as ``count``."""
    candidates = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("priority"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    ]
    node_candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*candidates).alias("offer")
    )
    return node_candidates.groupBy("node").agg(
        F.min("offer")["node"].alias("leader"), F.count("*").alias("count")
    )
