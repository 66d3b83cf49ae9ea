"""Build clusters from verified edges without enumerating every edge in a cluster."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.graphs import find_connected_components
from reelhouse.operators.rows import lookup


def count_blocks(n_rows: Column, rows_per_block: int) -> Column:
    """Return the number of blocks needed for a cell of ``n_rows`` rows."""
    return F.ceil(n_rows / rows_per_block).cast("int")


def explode_blocks(n_blocks: Column) -> Column:
    """Generate one row per block index, from 0 to ``n_blocks - 1``."""
    return F.explode(F.sequence(F.lit(0), n_blocks - 1))


def assign_block(key: str, n_blocks: Column) -> Column:
    """Assign each row to a block, using a hash independent of Spark's partitioning hash."""
    return F.pmod(F.xxhash64(key), n_blocks).cast("int")


def union_edges(parents: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Add edges to a union-find where each node points directly to its component's minimum node."""
    while (is_unmerged := parents[src] != parents[dst]).any():
        src = parents[src[is_unmerged]]
        dst = parents[dst[is_unmerged]]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := parents[parents]) != parents).any():
            parents[:] = grandparents


def with_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``root`` and ``component_id`` (the component's minimum ``first_id``) to each ``node``.

    ``edges`` is undirected, with endpoints ``a`` and ``b``. ``nodes`` is read twice.
    """
    with_roots = lookup(nodes, find_connected_components(edges), ["node"], "left")
    with_roots = with_roots.withColumn("root", F.coalesce("root", "node"))
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup(with_roots, component_ids, ["root"])
