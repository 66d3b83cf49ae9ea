"""Find near-duplicate vectors with random-hyperplane LSH (Charikar, 2002) and exact cosine checks.

Each hash table buckets vectors by the signs of their projections onto its hyperplane normals.
Identical vectors are hashed once, and oversized buckets are split into tiles of bounded size.

Replicating every vector to every table would shuffle the input many times. Instead, candidates are
prefiltered on a sketch (a vector's first 256 sign bits), and the full vector is shuffled only to
buckets that contain another similar sketch. A task then verifies each tile with one matrix product
and emits only link counts and a spanning forest. Each pair is counted in the first table where it
collides, so pairs don't need to be materialized for deduplication.
"""

import functools
import itertools
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import arrays
from reelhouse.llm.clusters import (
    explode_blocks,
    count_blocks,
    assign_block,
    union_edges,
    with_connected_components,
)
from reelhouse.llm.frames import map_groups, store
from reelhouse.operators.rows import lookup, union_all

_CELL_KEYS = ["width", "table", "bucket"]
_TILE_KEYS = [*_CELL_KEYS, "low", "high"]
_BUCKET_ROWS = 256
_FEWEST_BITS, _MOST_BITS = 4, 30

# The sketch filter gets this share of the miss rate budget; the hash tables get the rest.
_SKETCH_BITS, _SKETCH_SHARE = 256, 0.1

# Shuffle files are cleaned up between passes, so disk usage doesn't grow with the table count.
_TABLES_PER_PASS = 16

Pairs = tuple[np.ndarray, np.ndarray]


class LshParams(NamedTuple):
    """The number of hash tables and the number of hyperplanes per table."""

    n_tables: int
    n_bits: int


class _Hyperplanes:
    """Hyperplane normals in table order, plus any extra needed to fill a sketch.

    Each task generates them locally and caches them per vector dimension.
    """

    def __init__(self, tables: LshParams, seed: int):
        self.tables = tables
        self._seed = seed
        self._by_width = {}

    def signs(self, unit_vectors: np.ndarray) -> np.ndarray:
        if (width := unit_vectors.shape[1]) not in self._by_width:
            shape = max(self.tables.n_tables * self.tables.n_bits, _SKETCH_BITS), width
            rng = np.random.default_rng([self._seed, width])
            self._by_width[width] = rng.standard_normal(shape)
        return unit_vectors @ self._by_width[width].T >= 0


def plan_lsh_tables(n_vectors: int, threshold: float, miss_rate: float) -> LshParams:
    """Choose enough bits to keep buckets small and enough tables to stay within ``miss_rate``."""
    n_bits = math.ceil(math.log2(max(n_vectors / _BUCKET_ROWS, 1)))
    n_bits = min(max(n_bits, _FEWEST_BITS), _MOST_BITS)
    collision_prob = (1 - math.acos(threshold) / math.pi) ** n_bits
    return LshParams(
        math.ceil(math.log(miss_rate) / math.log1p(-collision_prob)), n_bits
    )


def compute_max_sketch_distance(threshold: float, miss_rate: float) -> int:
    """Return the Hamming distance a true match exceeds with probability at most ``miss_rate``."""
    p_flip = math.acos(threshold) / math.pi
    n = _SKETCH_BITS
    probs = (
        math.comb(n, k) * p_flip**k * (1 - p_flip) ** (n - k) for k in range(n, 0, -1)
    )
    return sum(tail > miss_rate for tail in itertools.accumulate(probs))


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    miss_rate: float = 1e-4,
    seed: int = 0,
    tile_rows: int = 2048,
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity (in float64) is at least ``threshold``.

    Args:
        miss_rate: False negative rate for pairs exactly at the threshold; it is lower for more
            similar pairs. Pairs below the threshold are never linked.
        tile_rows: Approximate number of vectors on each side of a tile. Does not affect the result.

    Returns:
        One row per input row, with ``vec_id``, ``n_links`` (other rows linked directly),
        ``component_id`` (the minimum ``vec_id`` in its connected component) and ``kept`` (true if
        the two ids are equal). Other columns are ignored.

    Null, empty and zero vectors, and vectors with a null or non-finite element, are never linked.
    Neither are vectors of different dimensions. Duplicate rows link to each other. Rows that share
    a ``vec_id`` are each compared on their own vector, and a null ``vec_id`` can be linked but
    never labels a component. Empty input gives an empty result. High-dimensional vectors are
    compared in full, and a task holds up to twice ``tile_rows`` of them in memory.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise ValueError("threshold and miss_rate must lie between 0 and 1")
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    distinct = rows.where(_is_finite_nonzero(F.col("embedding"))).groupBy("embedding")
    distinct = distinct.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("n_rows")
    )
    tables = plan_lsh_tables(rows.count(), threshold, (1 - _SKETCH_SHARE) * miss_rate)
    planes = _Hyperplanes(tables, seed)
    hashes = _make_lsh_udf(planes)("embedding").alias("hashes")
    nodes = distinct.select("*", F.monotonically_increasing_id().alias("node"), hashes)
    digest = _hash_vector(F.col("embedding"))
    nodes = store(nodes.select(*distinct.columns, "node", digest, "hashes.*"))

    max_distance = compute_max_sketch_distance(threshold, _SKETCH_SHARE * miss_rate)
    candidates = _promising_entries(nodes, tables, max_distance, tile_rows)
    verify = functools.partial(_verify_candidates, threshold=threshold, planes=planes)
    edges = store(
        map_groups(
            _replicate_to_tiles(candidates, tile_rows),
            _TILE_KEYS,
            verify,
            "a long, b long, n long",
        )
    )
    link_counts = edges.groupBy(F.col("a").alias("node")).agg(
        F.sum("n").alias("n_near")
    )
    groups = nodes.select("node", "first_id", "n_rows", "digest")
    groups = lookup(
        with_connected_components(groups, edges.select("a", "b")),
        link_counts,
        ["node"],
        "left",
    )
    joined = lookup(rows.select("vec_id", digest), groups, ["digest"], "left")
    component_id = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id",
        (F.coalesce("n_near", F.lit(0)) + F.coalesce("n_rows", F.lit(1)) - 1).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return is_finite & F.exists(vector, lambda x: x != 0)


def _hash_vector(vector: Column) -> Column:
    """Hash a vector to a 128-bit join key, which is null unless it is finite and nonzero."""
    digest = F.struct(
        *(F.xxhash64(F.lit(half), vector).alias(half) for half in ("low", "high"))
    )
    return F.when(_is_finite_nonzero(vector), digest).alias("digest")


def _normalize_rows(vectors: pa.Array) -> np.ndarray:
    """L2-normalize vectors of equal dimension, rescaling first so squaring can't overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _buckets(signs: np.ndarray, n_tables: int, n_bits: int) -> np.ndarray:
    """Return each row's bucket in the first ``n_tables`` tables, or as many as ``signs`` covers."""
    n_tables = min(n_tables, signs.shape[1] // n_bits)
    by_table = signs[:, : n_tables * n_bits].reshape(len(signs), n_tables, n_bits)
    return by_table @ (1 << np.arange(n_bits, dtype=np.int32))


def _make_lsh_udf(planes: _Hyperplanes) -> Callable[[str], Column]:
    tables = planes.tables

    def compute_hashes(vectors: pa.Array) -> pa.Array:
        widths = pc.list_value_length(vectors).to_numpy()
        buckets = np.zeros((len(vectors), tables.n_tables), np.int32)
        sketches = np.zeros((len(vectors), _SKETCH_BITS // 8), np.uint8)
        for width in np.unique(widths).tolist():
            indices = np.flatnonzero(widths == width)
            for chunk in np.array_split(
                indices, math.ceil(len(indices) / _BUCKET_ROWS)
            ):
                signs = planes.signs(_normalize_rows(vectors.take(chunk)))
                buckets[chunk] = _buckets(signs, *tables)
                sketches[chunk] = np.packbits(signs[:, :_SKETCH_BITS], axis=1)
        rows = np.repeat(np.arange(len(vectors)), tables.n_tables)
        bounds = np.arange(len(vectors) + 1) * sketches.shape[1]
        return arrays.to_struct_array(
            width=widths,
            buckets=arrays.to_lists(pa.array(buckets.ravel()), rows, len(vectors)),
            sketch=arrays.to_binary(arrays.FlatTexts(sketches.ravel(), bounds)),
        )

    return F.arrow_udf(compute_hashes, "width int, buckets array<int>, sketch binary")


def _promising_entries(
    nodes: DataFrame, tables: LshParams, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return one row per vector and hash table where its sketch has a candidate match."""
    table_buckets = F.posexplode("buckets").alias("table", "bucket")
    sketches = nodes.select("node", "sketch", "width", table_buckets)
    prefilter = functools.partial(
        _filter_by_sketch, max_distance=max_distance, n_bits=tables.n_bits
    )

    def run_pass(start: int) -> DataFrame:
        subset = sketches.where(
            F.col("table").between(start, start + _TABLES_PER_PASS - 1)
        )
        return store(
            map_groups(
                _replicate_to_tiles(subset, tile_rows),
                _TILE_KEYS,
                prefilter,
                "node long, table int",
            )
        )

    candidates = union_all(map(run_pass, range(0, tables.n_tables, _TABLES_PER_PASS)))
    tables_by_node = candidates.groupBy("node").agg(
        F.collect_set("table").alias("tables")
    )
    vectors = store(
        nodes.drop("sketch", "first_id", "digest").join(tables_by_node, "node")
    )
    entries = vectors.withColumn("table", F.explode("tables"))
    bucket = F.get("buckets", "table").alias("bucket")
    return entries.select("node", "n_rows", "embedding", "width", "table", bucket)


def _replicate_to_tiles(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Replicate each bucket entry once per block it must be compared with."""
    block_counts = entries.groupBy(_CELL_KEYS).agg(
        count_blocks(F.count("*"), tile_rows).alias("blocks")
    )
    oversized_buckets = store(block_counts.where(F.col("blocks") > 1))
    n_blocks = F.coalesce("blocks", F.lit(1))
    replicated = lookup(entries, oversized_buckets, _CELL_KEYS, "left").select(
        *entries.columns,
        assign_block("node", n_blocks).alias("block"),
        explode_blocks(n_blocks).alias("other"),
    )
    tile_columns = {
        "low": F.least("block", "other"),
        "high": F.greatest("block", "other"),
    }
    return replicated.withColumns(tile_columns).drop("other")


def _iter_tiles(tiles: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(row offset, tile)`` for each tile in a batch."""
    starts = arrays.find_run_starts(*(tiles[key].to_numpy() for key in _TILE_KEYS))
    for start, stop in itertools.pairwise([*starts, len(tiles)]):
        yield start, tiles[start:stop]


def _filter_by_sketch(
    tiles: pa.RecordBatch, max_distance: int, n_bits: int
) -> pa.RecordBatch:
    """Keep entries in pairs whose sketches are similar and show no earlier bucket collision."""
    is_candidate = np.zeros(len(tiles), bool)
    for start, tile in _iter_tiles(tiles):
        signs = np.unpackbits(arrays.flatten(tile["sketch"]).data).reshape(
            len(tile), -1
        )
        sign_vectors = 2 * signs.astype(np.float32) - 1
        pairs = _find_similar_pairs(tile, sign_vectors, _SKETCH_BITS - 2 * max_distance)
        for indices in _drop_seen_pairs(
            pairs, _buckets(signs, tile["table"][0].as_py(), n_bits)
        ):
            is_candidate[start + indices] = True
    return tiles.select(["node", "table"]).filter(is_candidate)


def _verify_candidates(
    tiles: pa.RecordBatch, threshold: float, planes: _Hyperplanes
) -> pa.RecordBatch:
    """Return each linked node ``a``, its tile-local root ``b`` and its new link count ``n``."""
    nodes = tiles["node"].to_numpy()
    weights = tiles["n_rows"].to_numpy()
    roots = np.arange(len(tiles))
    counts = np.zeros(len(tiles))
    for start, tile in _iter_tiles(tiles):
        unit_vectors = _normalize_rows(tile["embedding"])
        # Rehashing is cheaper than shuffling all of a vector's buckets with every entry.
        earlier_buckets = _buckets(
            planes.signs(unit_vectors), tile["table"][0].as_py(), planes.tables.n_bits
        )
        pairs = _drop_seen_pairs(
            _find_similar_pairs(tile, unit_vectors, threshold), earlier_buckets
        )
        left, right = (start + indices for indices in pairs)
        if len(left):
            counts += np.bincount(left, weights[right], len(tiles))
            counts += np.bincount(right, weights[left], len(tiles))
            union_edges(roots, left, right)
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, roots, nodes)
    edges = {"a": nodes, "b": min_nodes[roots], "n": counts.astype(np.int64)}
    return pa.record_batch(edges).filter(counts > 0)


def _find_similar_pairs(
    tile: pa.RecordBatch, vectors: np.ndarray, min_dot: float
) -> Pairs:
    """Return the row pairs assigned to this tile whose dot product is at least ``min_dot``."""
    low, high = (tile[key][0].as_py() for key in ("low", "high"))
    blocks = tile["block"].to_numpy()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    left_idx, right_idx = np.nonzero(vectors[left] @ vectors[right].T >= min_dot)
    unique_mask = (left_idx < right_idx) | (low != high)
    return left[left_idx[unique_mask]], right[right_idx[unique_mask]]


def _drop_seen_pairs(pairs: Pairs, earlier_buckets: np.ndarray) -> Pairs:
    """Drop pairs that share a bucket in any earlier table."""
    left, right = pairs
    for buckets in earlier_buckets.T:
        if not len(left):
            break
        is_unseen = buckets[left] != buckets[right]
        left, right = left[is_unseen], right[is_unseen]
    return left, right
