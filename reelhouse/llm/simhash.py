"""Near-duplicate document detection using SimHash fingerprints and multi-index hashing.

Based on Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing"
(2012). Fingerprints are split into segments, each with its own hash table. Two fingerprints within
the maximum distance are within a small radius in at least one segment, so probing those Hamming
balls and verifying the full distance finds every matching pair.

Fingerprints are deduplicated before the search, and a single shuffle co-locates probes and entries.
Skewed cells (hash buckets) are split into tiles of bounded size, and each task emits only a
spanning forest of the edges it verifies.
"""

import functools
import itertools
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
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
from reelhouse.llm.frames import select_keyed_texts, map_groups, store, text_key
from reelhouse.operators.rows import first, lookup

_BITS = 64
_HASH_SEED = 42
_PAIRS_PER_BATCH = 1 << 20
_CELL_KEYS = ["segment", "value"]

# Matches up to 64 KB of text, extended to the end of the last word.
_TEXT_CHUNK_PATTERN = re.compile(rb".{1,65536}\S*", re.DOTALL)

# At or above this fingerprint count, two long segments save enough comparisons to offset their probes.
_TWO_SEGMENT_THRESHOLD = 1 << 31

# A segment's (bit offset, width, search radius).
Segment = tuple[int, int, int]


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text's word shingles, counting repeats and lowercasing A-Z.

    A bit is set if it is set in the XXH64 of more than half of the shingles. A text with fewer
    than ``shingle_words`` words is a single shingle. Null texts and texts without words hash to zero.
    """
    compute_batch = functools.partial(
        _compute_fingerprints, shingle_words=shingle_words
    )
    return arrays.make_chunked_udf(compute_batch, "long")(text)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = 2048,
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints within Hamming distance ``max_distance``.

    Args:
        tile_rows: Approximate number of fingerprints per side of a tile. Does not affect the result.

    Returns:
        One row per row of ``docs``, with its ``doc_id``, ``fingerprint`` and ``component_id`` (the
        minimum ``doc_id`` in its cluster). Other columns are ignored.

    Null and empty texts have fingerprint zero and are matched like any other. Rows that share a
    ``doc_id`` are fingerprinted independently. Rows with a null ``doc_id`` are clustered but never
    supply the ``component_id``, which is null if a cluster has only such rows. Empty input gives
    empty output. Long texts are hashed 64 KB at a time, so memory use stays close to the text size.
    """
    clustered = _cluster_documents(docs, shingle_words, max_distance, tile_rows)
    return clustered.select(
        "doc_id", F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = 2048,
) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` cluster, preserving all columns.

    Exactly one row with the lowest ``doc_id`` is kept, even with duplicate rows or tied or null ids.
    Texts are joined only against the keys to drop or deduplicate, so they are shuffled at most once,
    and not at all if those keys are few enough to broadcast.
    """
    join_keys = ["doc_id", "text_key"]
    clustered = _cluster_documents(docs, shingle_words, max_distance, tile_rows)
    members = store(
        clustered.groupBy("root", *join_keys).agg(F.count("*").alias("n_rows"))
    )
    representatives = first(members, ["root"], F.asc_nulls_last("doc_id"), "text_key")
    duplicate_keys = store(representatives.where("n_rows > 1").select(join_keys))
    excluded_keys = store(
        lookup(members, representatives.where("n_rows = 1"), join_keys, "anti").select(
            join_keys
        )
    )

    keyed_docs = docs.select(
        F.col("doc_id").cast("long"), text_key(), F.struct("*").alias("row")
    )
    result = lookup(keyed_docs, excluded_keys, join_keys, "anti")
    if not duplicate_keys.isEmpty():
        result = result.union(
            lookup(keyed_docs, duplicate_keys, join_keys, "semi").dropDuplicates(
                join_keys
            )
        )
    return result.select("row.*")


def find_hamming_edges(
    nodes: DataFrame, max_distance: int, n_segments: int, tile_rows: int
) -> DataFrame:
    """Return edges ``(a, b)`` that transitively connect distinct ``node`` values within ``max_distance``."""
    segments = _plan_segments(n_segments, max_distance)
    entries = nodes.select("node", F.inline(_enumerate_cells(segments, own_only=True)))
    skewed_cells = store(_find_skewed_cells(entries, segments, tile_rows))

    def assign_tiles(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        block_counts = {
            side: F.coalesce(f"{side}_blocks", F.lit(1))
            for side in (this_side, other_side)
        }
        blocks = lookup(df, skewed_cells, _CELL_KEYS, "left").select(
            *_CELL_KEYS,
            "node",
            assign_block("node", block_counts[this_side]).alias(this_side),
            explode_blocks(block_counts[other_side]).alias(other_side),
        )
        tile_id = F.xxhash64(*_CELL_KEYS, "probe", "entry").alias("tile")
        return blocks.select(
            tile_id, "node", F.lit(this_side == "probe").alias("is_probe")
        )

    probes = assign_tiles(
        _generate_probes(nodes.select("node"), segments), "probe", "entry"
    )
    tiles = probes.unionByName(assign_tiles(entries, "entry", "probe"))
    verify = functools.partial(_verify_candidates, max_distance=max_distance)
    return map_groups(tiles, ["tile"], verify, "a long, b long")


def _generate_probes(nodes: DataFrame, segments: list[Segment]) -> DataFrame:
    """Return the cells each node probes, skipping values below its own to avoid symmetric pairs."""
    cells = nodes.select("*", F.inline(_enumerate_cells(segments, own_only=False)))
    return cells.where(F.col("value") >= F.col("own_value"))


def _find_skewed_cells(
    entries: DataFrame, segments: list[Segment], tile_rows: int
) -> DataFrame:
    """Return the cells that need multiple tiles, with their probe and entry block counts.

    A cell is not counted if a full Hamming ball of cells of its size would fit in one tile.
    """
    max_ball_size = max(
        len(_generate_flip_masks(width, radius)) for _, width, radius in segments
    )
    cell_sizes = entries.groupBy(
        F.col("segment").alias("home"), F.col("value").alias("home_value")
    )
    cell_sizes = cell_sizes.agg(F.count("*").alias("n"), F.min("node").alias("node"))
    probes = _generate_probes(
        cell_sizes.where(F.col("n") * max_ball_size > tile_rows), segments
    )
    entry_count = F.max(F.when(F.col("value") == F.col("own_value"), F.col("n")))
    block_counts = (
        probes.where(F.col("segment") == F.col("home"))
        .groupBy(_CELL_KEYS)
        .agg(
            count_blocks(F.sum("n"), tile_rows).alias("probe_blocks"),
            count_blocks(entry_count, tile_rows).alias("entry_blocks"),
        )
    )
    return block_counts.where(F.col("probe_blocks") > 1)


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> DataFrame:
    fingerprint_col = fingerprint("text", shingle_words).alias("node")
    fingerprints = store(
        select_keyed_texts(docs).select("doc_id", "text_key", fingerprint_col)
    )
    nodes = store(fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id")))
    n_segments = 3 if nodes.count() < _TWO_SEGMENT_THRESHOLD else 2
    edges = find_hamming_edges(nodes, max_distance, n_segments, tile_rows)
    return lookup(fingerprints, with_connected_components(nodes, edges), ["node"])


def _compute_fingerprints(column: pa.Array, shingle_words: int) -> pa.Array:
    fingerprints = np.zeros(len(column), np.int64)
    for row_idx, text in enumerate(column.cast(pa.large_binary()).to_pylist()):
        bit_counts = np.zeros(_BITS, np.int64)
        n_shingles = 0
        for shingles in _iter_shingle_batches(text or b"", shingle_words):
            digests = map(
                xxhash.xxh64_intdigest, shingles, itertools.repeat(_HASH_SEED)
            )
            bits = np.unpackbits(np.fromiter(digests, "<u8").view(np.uint8)).reshape(
                -1, _BITS
            )
            bit_counts += bits.sum(0, dtype=np.uint32)
            n_shingles += len(bits)
        fingerprints[row_idx] = np.packbits(bit_counts > n_shingles // 2).view("<i8")[0]
    return pa.array(fingerprints)


def _iter_shingle_batches(text: bytes, length: int) -> Iterator[Iterator[bytes]]:
    """Yield a text's shingles in batches, overlapping consecutive chunks by ``length - 1`` words."""
    overlap, is_short = [], True
    for chunk in _TEXT_CHUNK_PATTERN.finditer(text):
        words = overlap + chunk[0].lower().split()
        is_short &= len(words) < length
        yield map(
            b" ".join, zip(*(words[start:] for start in range(length)), strict=False)
        )
        overlap = words[max(len(words) - length + 1, 0) :]
    if is_short and overlap:
        yield iter([b" ".join(overlap)])


def _plan_segments(n_segments: int, max_distance: int) -> list[Segment]:
    """Choose segments so any pair within ``max_distance`` is within the radius of at least one."""
    bounds = [math.ceil(_BITS * i / n_segments) for i in range(n_segments + 1)]
    radii = [(max_distance - i) // n_segments for i in range(n_segments)]
    return [
        (bounds[i], bounds[i + 1] - bounds[i], r) for i, r in enumerate(radii) if r >= 0
    ]


def _generate_flip_masks(width: int, radius: int) -> list[int]:
    """Return all ``width``-bit masks with at most ``radius`` bits set."""
    bit_combinations = (
        itertools.combinations(range(width), n) for n in range(radius + 1)
    )
    return [
        sum(1 << bit for bit in bits) for bits in itertools.chain(*bit_combinations)
    ]


def _enumerate_cells(segments: list[Segment], own_only: bool) -> Column:
    """Return the cells of ``node`` if ``own_only``, otherwise all cells in their Hamming balls."""
    cells = []
    for segment_idx, (bit_offset, width, radius) in enumerate(segments):
        segment_value = F.shiftrightunsigned("node", bit_offset).bitwiseAND(
            (1 << width) - 1
        )
        cells.append(
            _hamming_ball(
                segment_idx,
                segment_value,
                _generate_flip_masks(width, 0 if own_only else radius),
            )
        )
    return F.concat(*cells)


def _hamming_ball(
    segment_idx: int, segment_value: Column, flip_masks: list[int]
) -> Column:
    return F.transform(
        F.lit(flip_masks).cast("array<long>"),
        lambda mask: F.struct(
            F.lit(segment_idx).alias("segment"),
            segment_value.bitwiseXOR(mask).alias("value"),
            segment_value.alias("own_value"),
        ),
    )


def _verify_candidates(tiles: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Compare probes with entries in each tile and return a spanning forest of the matching pairs."""
    tile_ids = tiles["tile"].to_numpy()
    is_probe = tiles["is_probe"].to_numpy(zero_copy_only=False)
    nodes, node_idx = np.unique(tiles["node"].to_numpy(), return_inverse=True)
    probes = node_idx[is_probe]
    entries = node_idx[~is_probe]
    fingerprints = nodes.view(np.uint64)
    starts, stops = (
        np.searchsorted(tile_ids[~is_probe], tile_ids[is_probe], side)
        for side in ("left", "right")
    )
    parents = np.arange(len(nodes))
    for batch in arrays.slice_by_size(stops - starts, _PAIRS_PER_BATCH):
        probe_idx, entry_idx = arrays.expand_ranges(
            starts[batch], stops[batch] - starts[batch]
        )
        src = probes[batch][probe_idx]
        dst = entries[entry_idx]
        is_match = (
            np.bitwise_count(fingerprints[src] ^ fingerprints[dst]) <= max_distance
        )
        union_edges(parents, src[is_match], dst[is_match])
    has_parent = parents != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[has_parent], "b": nodes[parents[has_parent]]})
