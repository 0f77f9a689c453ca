"""Iterative graph algorithms built on joins and aggregations, with lineage truncated after every iteration."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_aware_join
from tillhouse.session import checkpoint, materialize

_MAX_BROADCAST_BYTES = 64 * 2**20


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column undirected edge list to its ``root``, the smallest node in its component.

    Roots themselves get no row. This alternates the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014): the iteration count is logarithmic in path length, the edge count
    never grows, and a node's neighbours are only aggregated, never collected into a list.
    """
    src_col, dst_col = edges.columns
    links = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    links = materialize(links.filter("node <> root").distinct(), "links")
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)), "links")
    return links


def _with_smallest_root(df: DataFrame, links: DataFrame) -> DataFrame:
    return skew_aware_join(
        df, links.groupBy("node").agg(F.min("root").alias("smallest")), ["node"], "left"
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_smallest_root(
        links.selectExpr("node AS larger", "root AS node"), links
    )
    return larger_neighbours.selectExpr(
        "larger AS node", "coalesce(smallest, node) AS root"
    ).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    smaller_neighbours = _with_smallest_root(links, links)
    return smaller_neighbours.selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every non-root node links to exactly one root and no root has an outgoing link."""
    endpoints = links.selectExpr("stack(2, node, 1, root, 0) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("points").alias("pointing"), F.count("*").alias("touching")
    )
    return degrees.filter("pointing > 0 AND touching > 1").isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` over weighted ``source`` to ``target`` edges. Scores sum to 1.

    Dangling nodes distribute their score uniformly. The mass to redistribute is whatever did not flow along edges,
    and is observed while each iteration is checkpointed to avoid an extra scan. Scores are broadcast if small enough,
    so the edges aren't shuffled; otherwise both sides of the join are shuffled.
    """
    node_count, score_bytes = nodes.selectExpr(
        "count(*)", "sum(octet_length(CAST(node AS STRING)) + 32)"
    ).first()
    if node_count == 0:
        return nodes.withColumn("score", F.lit(0.0))
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("leaving"))
    transitions = skew_aware_join(edges, out_weights, ["source"]).select(
        F.col("source").alias("node"),
        "target",
        (damping * F.col("weight") / F.col("leaving")).alias("share"),
    )
    # Zero-weight self-loops keep nodes with no incoming edges in the scores table.
    transitions = materialize(
        transitions.union(nodes.selectExpr("node", "node AS target", "0D AS share")),
        "shares",
    )

    scores = nodes.select("node", F.lit(1 / node_count).alias("score"))
    for _ in range(iterations):
        contributions = transitions.join(
            F.broadcast(scores) if score_bytes <= _MAX_BROADCAST_BYTES else scores,
            "node",
        )
        sums = contributions.groupBy("target").agg(
            F.expr("sum(share * score) AS received")
        )
        observation = Observation()
        received = checkpoint(
            sums.observe(observation, F.expr("sum(received) AS flowed"))
        )
        base_score = (1 - observation.get["flowed"]) / node_count
        scores = received.selectExpr(
            "target AS node", f"received + {base_score}D AS score"
        )
    return nodes.join(scores, "node")
