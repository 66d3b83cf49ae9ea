"""Connected components and PageRank, implemented with iterative joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.rows import lookup, union_all
from reelhouse.sinks.scratch import discard, save

# Number of propagation steps per query plan before the lineage is truncated.
_CHECKPOINT_INTERVAL = 5


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component. Roots have no row.

    ``edges`` is undirected, with endpoints ``a`` and ``b``. This alternates the large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), so
    even long chains converge in a roughly logarithmic number of iterations.
    """
    links = save(
        _clean_edges(edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS root"))
    )
    while not _has_converged(links):
        previous_links = links
        links = save(_small_star(_large_star(links)))
        discard(previous_links)
    return links


def _clean_edges(links: DataFrame) -> DataFrame:
    return links.where(F.col("node") != F.col("root")).distinct()


def _get_min_roots(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Relink each node to the minimum root of its current root, if there is one."""
    grandparents = _get_min_roots(links).withColumnRenamed("node", "root")
    joined = lookup(links, grandparents, ["root"], "left")
    return _clean_edges(
        joined.select("node", F.coalesce("least", "root").alias("root"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and all of its roots to the minimum of those roots."""
    joined = lookup(links, _get_min_roots(links), ["node"])
    endpoints = F.explode(F.array("node", "root")).alias("node")
    return _clean_edges(joined.select(endpoints, F.col("least").alias("root")))


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    endpoints = links.unpivot([], ["node", "root"], "role", "name")
    is_unresolved = F.bool_or(F.col("role") == "node") & (F.count("*") > 1)
    return (
        endpoints.groupBy("name")
        .agg(is_unresolved.alias("tangled"))
        .where("tangled")
        .isEmpty()
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank ``score`` and ``in_degree`` of each ``node``.

    ``edges`` holds distinct ``source`` to ``target`` pairs. Scores start uniform, and the scores of
    dangling nodes (those with no outgoing edges) are redistributed across all nodes.

    Each iteration gives every node the same base score plus contributions from its incoming edges.
    The base score depends on a global aggregate, and blocking on it in every iteration makes the
    standard algorithm slow. By linearity, a score is a weighted sum of the mass reaching the node
    through walks of length 0, 1, 2, ... when every node starts with 1. The walks are therefore
    propagated first, without blocking, and the weights are derived from one total per length.
    Dangling nodes are excluded until the final iteration.
    """
    edges = save(edges)
    nodes = save(_compute_degrees(edges))
    sources = nodes.where(F.col("out_degree") > 0)
    transition_probs = sources.selectExpr("node AS source", "1 / out_degree AS share")
    weighted_edges = lookup(edges, transition_probs, ["source"])
    inner_edges = save(
        lookup(weighted_edges, sources.selectExpr("node AS target"), ["target"])
    )
    walks = _compute_walk_weights(sources.select("node"), inner_edges, iterations - 1)

    totals = dict(walks.groupBy("length").agg(F.sum("amount")).collect())
    base_scores = _compute_base_scores(
        totals, max(nodes.count(), 1), iterations, damping
    )
    weights = F.lit(
        [base_scores[iterations - 1 - k] * damping**k for k in range(iterations)]
    )
    previous_scores = walks.groupBy("node").agg(
        F.sum(F.get(weights, "length") * F.col("amount")).alias("amount")
    )
    inflow = F.coalesce("amount", F.lit(0.0))
    return nodes.join(
        _propagate(previous_scores, weighted_edges), "node", "left"
    ).select(
        "node", (base_scores[iterations] + damping * inflow).alias("score"), "in_degree"
    )


def _compute_degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.unpivot([], ["source", "target"], "end", "node")
    return endpoints.groupBy("node").agg(
        F.count_if(F.col("end") == "source").alias("out_degree"),
        F.count_if(F.col("end") == "target").alias("in_degree"),
    )


def _propagate(node_mass: DataFrame, weighted_edges: DataFrame) -> DataFrame:
    joined = lookup(
        weighted_edges, node_mass.selectExpr("node AS source", "amount"), ["source"]
    )
    inflow = F.sum(F.col("amount") * F.col("share")).alias("amount")
    return joined.groupBy(F.col("target").alias("node")).agg(inflow)


def _compute_walk_weights(
    nodes: DataFrame, weighted_edges: DataFrame, max_length: int
) -> DataFrame:
    """Compute the mass (``amount``) reaching each ``node`` through walks of each ``length``."""
    parts = [nodes.select("node", F.lit(1.0).alias("amount"), F.lit(0).alias("length"))]
    for start in range(0, max_length, _CHECKPOINT_INTERVAL):
        node_mass = parts[-1].where(F.col("length") == start)
        steps = []
        for length in range(
            start + 1, min(start + _CHECKPOINT_INTERVAL, max_length) + 1
        ):
            node_mass = _propagate(node_mass, weighted_edges)
            steps.append(node_mass.withColumn("length", F.lit(length)))
        parts.append(save(union_all(steps)))
    return union_all(parts)


def _compute_base_scores(
    walk_totals: dict[int, float], n_nodes: int, iterations: int, damping: float
) -> list[float]:
    """Compute the edge-independent score shared by all nodes, initially and in each iteration."""
    base_scores = [1 / n_nodes]
    for _ in range(iterations):
        non_dangling_mass = sum(
            base_score * damping**length * walk_totals.get(length, 0.0)
            for length, base_score in enumerate(reversed(base_scores))
        )
        base_scores.append((1 - damping * non_dangling_mass) / n_nodes)
    return base_scores
