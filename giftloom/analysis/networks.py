"""Graph analysis of overlapping events, relisted fundraisers and shared-donor networks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.operators.components import connected_components, build_star_edges
from giftloom.operators.pagerank import bipartite_pagerank
from giftloom.operators.skew import join_skewed
from giftloom.plans.dataset import Dataset
from giftloom.schemas import LINK_KEY
from giftloom.sources.workspace import materialize


def _add_component_metrics(
    nodes: DataFrame, node_col: str, edges: DataFrame, **measures: Column
) -> DataFrame:
    """Add connected-component aggregates to each node. An isolated node is its own component."""
    components = connected_components(edges).withColumnRenamed("node", node_col)
    members = materialize(
        nodes.join(components, node_col, "left").withColumn(
            "component", F.coalesce("component", node_col)
        )
    )
    component_metrics = members.groupBy("component").agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    return join_skewed(members, component_metrics, ["component"]).select(
        node_col, *measures
    )


def _compute_networks(
    memberships: DataFrame, node_col: str, shared_col: str
) -> DataFrame:
    """Return each node with its component's minimum id, size and distinct ``shared_col`` count.

    A value with n distinct memberships produces n - 1 edges, so memberships minus edges counts each
    value exactly once.
    """
    memberships = materialize(memberships)
    edges = materialize(
        build_star_edges(memberships.dropna(), node_col, shared_col)
        .groupBy("a", "b")
        .count()
    )
    nodes = (
        memberships.select(
            node_col, F.isnotnull(shared_col).cast("long").alias("values")
        )
        .union(edges.select("b", -F.col("count")))
        .groupBy(node_col)
        .agg(F.sum("values").alias("values"))
    )
    return _add_component_metrics(
        nodes,
        node_col,
        edges,
        smallest=F.min(node_col),
        size=F.count("*"),
        value_count=F.sum("values"),
    )


def cluster_events(links: DataFrame) -> DataFrame:
    """Cluster events that share fundraisers, directly or transitively."""
    clusters = _compute_networks(links.select(*LINK_KEY), "event_id", "fund_id")
    return clusters.toDF("event_id", "cluster_id", "cluster_events", "cluster_funds")


def find_donor_networks(donations: DataFrame) -> DataFrame:
    """Group the fundraiser ids in ``donations`` into connected components by shared donors."""
    fund_donors = (
        donations.select("fund_id", "profile_url").dropna(subset=["fund_id"]).distinct()
    )
    networks = _compute_networks(fund_donors, "fund_id", "profile_url")
    return networks.toDF("fund_id", "network_id", "network_funds", "network_donors")


def group_listings(pages: DataFrame) -> DataFrame:
    """Group listings transitively linked by the same URL, or by the same organizer and title."""
    has_organizer_and_title = F.isnotnull("organizer_name") & F.isnotnull("title")
    match_keys = F.array(
        F.when(F.isnotnull("url"), F.array("url")),
        F.when(has_organizer_and_title, F.array("organizer_name", "title")),
    )
    listings = materialize(
        pages.select("fund_id", "date_created", match_keys.alias("marks"))
    )
    memberships = listings.select("fund_id", F.explode("marks").alias("mark")).dropna()
    creation_order = F.struct(F.isnull("date_created"), "date_created", "fund_id")
    return _add_component_metrics(
        listings.drop("marks"),
        "fund_id",
        build_star_edges(memberships, "fund_id", "mark"),
        original_fund_id=F.min(creation_order)["fund_id"],
        listing_count=F.count("*"),
    )


def compute_donor_centrality(donations: DataFrame) -> DataFrame:
    """Compute each fundraiser's PageRank in the bipartite donor-fundraiser graph."""
    edges = donations.select("fund_id", "profile_url").dropna()
    scores = bipartite_pagerank(edges, "fund_id", "profile_url")
    return scores.toDF("fund_id", "donor_count", "centrality")


def event_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping events into clusters whose totals can be summed without double-counting."""
    return cluster_events(Dataset(spark, data_dir).links)


def relisted_fundraisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fundraisers relisted under a new id, which key-based deduplication cannot detect."""
    return group_listings(Dataset(spark, data_dir).pages)


def donor_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fundraisers that share donors and are therefore not independent observations."""
    return find_donor_networks(Dataset(spark, data_dir).donations)


def fundraiser_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each fundraiser's social reach by its centrality in the donor network."""
    return compute_donor_centrality(Dataset(spark, data_dir).donations)
