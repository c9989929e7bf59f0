"""Graph algorithms on edge tables. Each iteration is materialized to truncate the lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import SkewedRows, lookup_join, lookup_joins
from playmart.operators.numbering import with_unique_key
from playmart.storage.scratch import IterationMaterializer, materialize

_WALK_STEPS_PER_PASS = 4


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the minimum node it is connected to.

    ``links`` has two columns of non-null nodes. Each component's minimum node has no output row.
    The iteration count is logarithmic in the graph's size, not proportional to its diameter.
    See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014.
    """
    materializer = IterationMaterializer(links.sparkSession)
    edges = materializer.run(_canonicalize_edges, links)
    while not _is_star_forest(edges):
        edges = materializer.run(_small_star, materializer.run(_shortcut_edges, edges))
    return edges.toDF("node", "component")


def _canonicalize_edges(links: DataFrame) -> DataFrame:
    endpoints = links.columns
    return (
        links.select(
            F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
        )
        .filter(F.col("high") != F.col("low"))
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame, name: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(name)).agg(F.min("low").alias("least"))


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum lower neighbour, if any."""
    joined = lookup_join(edges, _find_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the minimum among them."""
    node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return (
        lookup_join(edges, _find_min_neighbours(edges, "high"), "high")
        .select(node.alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that appears as a ``high`` endpoint has degree 1."""
    return (
        edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
        .groupBy("node")
        .agg((F.max("is_high") & (F.count("*") > 1)).alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.001,
    max_iterations: int = 100,
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``. Scores sum to 1.

    Converges when no score changes by more than a fixed fraction of the per-node teleport mass in
    one iteration. That fraction bounds the relative error of every node, regardless of degree.
    Iterations use numeric node IDs to avoid shuffling long names at each step.

    Args:
        nodes: A single column of distinct nodes, including every edge endpoint.
        edges: ``source``, ``target`` and a positive ``weight``. The random walk always teleports
            from dangling nodes (those without outgoing edges).
        tolerance: The maximum relative error of any score.
    """
    degrees = materialize(
        with_unique_key(_compute_weighted_degrees(nodes, edges), "number")
    )
    num_nodes, total_weight = degrees.agg(F.count("*"), F.sum("inflow")).first()
    if not total_weight:
        return degrees.select("node", F.lit(1 / max(num_nodes, 1)).alias("score"))

    outgoing = SkewedRows(
        materialize(_build_transitions(edges, degrees, damping)), "node"
    )
    materializer = IterationMaterializer(nodes.sparkSession)
    # Start from weighted in-degree, which approximates the score when inflow is close to outflow.
    initial_score = (
        F.col("inflow") * (damping / total_weight) + (1 - damping) / num_nodes
    )
    scores = degrees.withColumns(
        {"node": F.col("number"), "score": initial_score, "before": F.lit(float("inf"))}
    )
    for _ in range(max_iterations):
        total_mass, dangling_mass, max_delta = scores.selectExpr(
            "sum(score)", "sum(IF(outflow = 0, score, 0))", "max(abs(score - before))"
        ).first()
        # Scores are in units of the teleport mass, so ``max_delta`` is already a fraction of it.
        if max_delta <= tolerance / (2 + tolerance):
            normalized = scores.select("node", F.col("score") / total_mass).toDF(
                "number", "score"
            )
            return degrees.join(normalized, "number").select("node", "score")
        teleport_mass = (
            (1 - damping) * total_mass + damping * dangling_mass
        ) / num_nodes
        start = scores.select(
            "node", "outflow", (F.col("score") / teleport_mass).alias("before")
        )
        scores = materializer.run(_walk(start, outgoing).join, start, "node")
    raise RuntimeError(f"PageRank did not settle within {max_iterations} passes")


def _compute_weighted_degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute each node's weighted out-degree (``outflow``) and in-degree (``inflow``)."""
    endpoints_sql = (
        "stack(2, source, weight, NULL, target, NULL, weight) AS (node, sent, got)"
    )
    return (
        edges.selectExpr(endpoints_sql)
        .unionByName(nodes.toDF("node"), allowMissingColumns=True)
        .groupBy("node")
        .agg(F.sum("sent").alias("outflow"), F.sum("got").alias("inflow"))
        .fillna(0, ["outflow", "inflow"])
    )


def _build_transitions(
    edges: DataFrame, degrees: DataFrame, damping: float
) -> DataFrame:
    """Build damped transition probabilities (``share``) from ``node`` to ``target``, by numeric ID.

    A zero-weight self-loop keeps each node in the result of every step. Edges are sorted by node
    within partitions so that they compress well when shuffled.
    """
    targets = degrees.selectExpr("node AS target", "number AS target_number")
    sources = degrees.selectExpr("node AS source", "number AS node", "outflow")
    weighted = lookup_joins(edges, {"target": targets, "source": sources}, "inner")
    share = (F.col("weight") / F.col("outflow") * damping).alias("share")
    transitions = weighted.select("node", F.col("target_number").alias("target"), share)
    self_loops = degrees.selectExpr("number AS node", "number AS target", "0D AS share")
    return transitions.unionByName(self_loops).sortWithinPartitions(
        "node", "share", "target"
    )


def _walk(start: DataFrame, outgoing: SkewedRows) -> DataFrame:
    """Propagate the ``before`` scores for several steps, each adding teleport mass 1 per node."""
    scores = start.selectExpr("node", "before AS score")
    for _ in range(_WALK_STEPS_PER_PASS):
        scores = (
            outgoing.join(scores, sized_like=start)
            .groupBy(F.col("target").alias("node"))
            .agg(F.expr("1 + sum(score * share) AS score"))
        )
    return scores
