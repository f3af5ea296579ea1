"""PageRank on an undirected bipartite graph, with a guaranteed relative error bound.

The two node types are items and members. Substituting the member equations into the item equations
gives one linear system over the items alone. Members of degree 1, usually the majority, only return
score to their own item and drop out of the iteration. The remaining matrix has real eigenvalues
between 0 and the squared damping factor, so Chebyshev acceleration converges in about eight
iterations, compared with over fifty for plain power iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.operators.skew import join_skewed
from giftloom.sources.tables import observe_metrics
from giftloom.sources.workspace import materialize, release

EDGES_PER_SALT = 20_000
EDGES_PER_PARTITION = 1_000_000
MAX_ITERATIONS = 200


def bipartite_pagerank(
    edges: DataFrame,
    item: str,
    member: str,
    damping: float = 0.85,
    tolerance: float = 5e-4,
) -> DataFrame:
    """Return each item's ``degree`` and ``score``, with a relative error of at most ``tolerance``.

    Edges are deduplicated. Item and member scores together sum to 1.
    """
    distinct_edges = materialize(
        edges.select(item, member).toDF("item", "member").distinct()
    )
    member_degrees = distinct_edges.groupBy("member").agg(
        F.count("*").alias("member_degree")
    )
    weighted = join_skewed(
        distinct_edges, member_degrees.filter("member_degree > 1"), ["member"], "left"
    )

    items, metrics = observe_metrics(
        weighted.groupBy("item").agg(
            F.count("*").alias("item_degree"),
            F.count("member_degree").alias("shared_edges"),
            F.sum(1 / F.coalesce("member_degree", F.lit(1))).alias("member_share"),
        ),
        nodes=F.count("*") + F.sum("member_share"),
        shared_edges=F.sum("shared_edges"),
    )
    items = _with_equation_terms(materialize(items), damping)

    scores = items.filter("shared_edges = 0").select("item", "item_degree", "base")
    if metrics.get["shared_edges"]:
        coupled = items.filter("shared_edges > 0")
        shared_edges = join_skewed(
            weighted.dropna(), coupled.select("item", "item_degree"), ["item"]
        )
        partitions = _partition_count(edges.sparkSession, metrics.get["shared_edges"])
        scores = scores.union(
            _solve_scores(
                coupled, materialize(shared_edges), partitions, damping, tolerance
            )
        )
    result = scores.toDF(item, "degree", "score")
    return result.withColumn("score", F.col("score") / (metrics.get["nodes"] or 1))


def _partition_count(spark: SparkSession, edge_count: int) -> int:
    """Return a partition count that caps partition size and, given enough data, uses every core."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, ceil(edge_count / EDGES_PER_SALT)
    )
    return max(usable_cores, ceil(edge_count / EDGES_PER_PARTITION))


def _with_equation_terms(items: DataFrame, damping: float) -> DataFrame:
    """Add the terms of ``score = base + gain * inflow``, with scores scaled to a mean of 1."""
    leaf_fraction = 1 - F.col("shared_edges") / F.col("item_degree")
    self_loop_factor = 1 / (1 - damping**2 * leaf_fraction)
    teleport = (1 - damping) * (1 + damping * F.col("member_share"))
    return items.withColumns(
        {"base": teleport * self_loop_factor, "gain": damping**2 * self_loop_factor}
    )


def _solve_scores(
    items: DataFrame,
    edges: DataFrame,
    partitions: int,
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Iterate until no residual exceeds ``tolerance`` times its ``base``.

    The system's inverse is non-negative, so this also bounds each score's relative error. All joins
    are sort-merge, because a broadcast would send every score through the driver on each iteration.
    """
    base = F.col("base")
    gain = F.col("gain")
    score = F.col("score")
    # The initial estimate is exact if neighbouring items have the same score per edge.
    initial_score = base / (1 - gain * F.col("shared_edges") / F.col("item_degree"))
    state = items.select(
        "item",
        "item_degree",
        "base",
        "gain",
        initial_score.alias("score"),
        F.lit(0.0).alias("step"),
    )
    edges_by_item = _partition_edges(edges, "item", partitions)
    edges_by_member = _partition_edges(edges, "member", partitions)
    try:
        for momentum, step_size in _chebyshev_weights(damping**2):
            previous_state, state = state, state.withColumn(
                "score", score + F.col("step")
            )
            member_scores = _propagate_scores(state, edges_by_item, "item", "member")
            item_scores = _propagate_scores(
                member_scores, edges_by_member, "member", "item"
            )
            inflows = item_scores.select("item", score.alias("inflow"))
            residual = base + gain * F.col("inflow") - score
            max_error = F.max(F.abs(residual) / base)
            state, metrics = observe_metrics(
                state.join(inflows.hint("merge"), "item"), worst=max_error
            )
            step = momentum * F.col("step") + step_size * residual
            state = materialize(state.withColumn("step", step).drop("inflow"))
            release(previous_state)
            if metrics.get["worst"] <= tolerance:
                return state.select("item", "item_degree", "score")
    finally:
        edges_by_item.unpersist()
        edges_by_member.unpersist()
    raise ArithmeticError(f"PageRank did not converge in {MAX_ITERATIONS} passes")


def _chebyshev_weights(spectral_radius: float) -> Iterator[tuple[float, float]]:
    """Yield each iteration's weights for the previous step and the residual."""
    centre = 1 - spectral_radius / 2
    half_width = spectral_radius / 2
    ratio = half_width / centre
    yield 0.0, 1 / centre
    for _ in range(MAX_ITERATIONS - 1):
        previous_ratio = ratio
        ratio = 1 / (2 * centre / half_width - ratio)
        yield ratio * previous_ratio, 2 * ratio / half_width


def _salt_count(side: str) -> Column:
    return F.ceil(F.col(f"{side}_degree") / EDGES_PER_SALT)


def _partition_edges(edges: DataFrame, side: str, partitions: int) -> DataFrame:
    """Partition and cache edges by ``side``, salting hubs, so iterations shuffle only scores."""
    salted = edges.withColumn(
        "salt", F.pmod(F.xxhash64("item", "member"), _salt_count(side))
    )
    return (
        salted.repartition(partitions, side, "salt")
        .sortWithinPartitions(side, "salt")
        .persist()
    )


def _propagate_scores(
    scores: DataFrame, edges: DataFrame, src: str, dst: str
) -> DataFrame:
    """Split each source node's score evenly across its edges and sum by destination node."""
    messages = scores.select(
        src,
        F.explode(F.sequence(F.lit(0), _salt_count(src) - 1)).alias("salt"),
        (F.col("score") / F.col(f"{src}_degree")).alias("portion"),
    )
    joined = edges.join(messages.hint("merge"), [src, "salt"])
    return joined.groupBy(dst, f"{dst}_degree").agg(F.sum("portion").alias("score"))
