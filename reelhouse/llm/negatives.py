"""Exact hard negative mining for contrastive training, pruned with score bounds.

Each vector is indexed once with the means and deviations of its segments (see ``score_bounds``).
Anchors are then searched against the index in blocks of bounded size: one scan finds a block's
positives, and a second finds the negatives in the score band below each positive. Each task emits
only its top-k rows per band. The index is never grouped by label or by content, so frequent labels
and duplicate vectors cannot cause partition skew.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import arrays
from reelhouse.llm.frames import side_input, store
from reelhouse.llm.score_bounds import (
    SCORE_LIMIT,
    BandSearch,
    Vectors,
    downcast_if_lossless,
    summarize_vectors,
)
from reelhouse.operators.rows import evaluate_once, first, top, union_all
from reelhouse.sinks.scratch import discard

# Batch sizes for computing score bounds, small enough for the bounds to fit in the CPU cache.
_ANCHORS_AT_ONCE, _ROWS_AT_ONCE = 256, 512

_RESULT_SCHEMA = "anchor_id long, band long, vec_id long, score long"


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    band_percent: tuple[int, int] = (80, 100),
    scale: float = 256,
    segment_lengths: Sequence[int] = (32, 8, 2),
    block_bytes: int = 1 << 24,
) -> DataFrame:
    """Find each anchor's top positives and the top negatives that score close to each positive.

    Positives share the anchor's label; negatives have a different one. A score is the integer
    inner product of two ``embedding``s, with each component x quantized to ``floor(scale * x)``.
    Rows are ranked by descending score, with ties broken by the smaller ``vec_id``.

    Args:
        vectors: Rows with ``vec_id``, ``embedding`` and an integer ``label``.
        is_anchor: Predicate that selects the anchor rows.
        band_percent: Inclusive lower and upper bounds on a negative's score, as percentages of
            its positive's score. A positive that scores below zero therefore has no negatives.
        segment_lengths: Segment length at each summary level, from coarse to fine.
        block_bytes: Approximate size of the anchor data held by each task. Like
            ``segment_lengths``, it doesn't affect the result.

    Returns:
        ``anchor_id``, ``positive_id``, the negative's 1-based ``rank``, ``negative_id``,
        ``positive_score`` and ``negative_score``. Other input columns are ignored.

    A row is excluded if its id, label or vector is null, if a component is null or not finite,
    or if its squared norm would not fit in 61 bits. Rows are deduplicated by ``vec_id``, keeping
    the one with the smallest label and vector. Vectors of different dimensions are never
    compared. An empty input, or one without anchors, produces an empty result.
    """
    if min(n_positives, n_negatives, *segment_lengths) < 1 or not segment_lengths:
        raise ValueError("counts and segment lengths must be positive")
    if not 0 <= band_percent[0] <= band_percent[1] <= 200:
        raise ValueError("band_percent must be a range within 0 and 200")
    index = store(build_summary_index(vectors, is_anchor, scale, segment_lengths))
    anchors = index.where("is_anchor")
    n_bytes = F.sum(
        8 * F.size("vector") + F.length("summary") + 24 * n_positives * n_negatives
    )
    n_blocks = math.ceil((anchors.agg(n_bytes).first()[0] or 1) / block_bytes)

    def mine_block(block: DataFrame) -> DataFrame:
        full_band = {"floors": F.lit([-SCORE_LIMIT]), "ceilings": F.lit([SCORE_LIMIT])}
        # Sort by label so each anchor batch has few labels and can skip rows with any other label.
        sorted_anchors = block.withColumns(full_band).orderBy("label", "vec_id")
        top_matches = _search_top_k(
            index, sorted_anchors, n_positives, True, segment_lengths
        )
        ranked_list = F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score")))
        positives = store(
            top_matches.groupBy("anchor_id").agg(ranked_list.alias("positives"))
        )
        banded = block.join(positives, F.col("vec_id") == F.col("anchor_id"))
        banded = banded.withColumns(
            _compute_score_bands(F.col("positives.score"), *band_percent)
        )
        negatives = _search_top_k(index, banded, n_negatives, False, segment_lengths)
        positive = F.get("positives", F.col("band").cast("int"))
        triplets = negatives.join(positives, "anchor_id").select(
            "anchor_id",
            positive["vec_id"].alias("positive_id"),
            F.col("rank").cast("int"),
            F.col("vec_id").alias("negative_id"),
            positive["score"].alias("positive_score"),
            F.col("score").alias("negative_score"),
        )
        stored_triplets = store(triplets)
        discard(positives)
        return stored_triplets

    block_id = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))
    block_results = [mine_block(anchors.where(block_id == i)) for i in range(n_blocks)]
    discard(index)
    return union_all(block_results)


def build_summary_index(
    vectors: DataFrame, is_anchor: Column, scale: float, segment_lengths: Sequence[int]
) -> DataFrame:
    """Return ``vec_id``, ``label``, ``is_anchor``, quantized ``vector`` and packed ``summary``."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    df = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("long"),
        is_anchor.alias("is_anchor"),
        "embedding",
    )
    df = evaluate_once(df.dropna(subset=["vec_id", "label"]), scaled=scaled)
    # The norm check also filters out vectors with null, infinite or NaN components.
    squared_norm = F.aggregate("scaled", F.lit(0.0), lambda acc, x: acc + x * x)
    valid = df.where(squared_norm < SCORE_LIMIT // 2)
    vector = F.transform("scaled", lambda x: F.floor(x)).alias("vector")
    valid = valid.select("vec_id", "label", "is_anchor", vector)

    def compute_summaries(column: pa.Array) -> pa.Array:
        packed = np.empty(len(column), object)
        for indices, values in _by_width(column):
            packed[indices] = [
                row.tobytes() for row in summarize_vectors(values, segment_lengths)
            ]
        return pa.array(packed, pa.binary())

    deduplicated = first(valid, ["vec_id"], "label", "vector", F.desc("is_anchor"))
    return deduplicated.withColumn(
        "summary", F.arrow_udf(compute_summaries, "binary")("vector")
    )


def _compute_score_bands(
    scores: Column, low_percent: int, high_percent: int
) -> dict[str, Column]:
    """Return the inclusive integer bounds of the given percentage range of each score."""

    def percent_of(score: Column, percent: int) -> Column:
        return score.cast("decimal(20, 0)") * percent / 100

    return {
        "floors": F.transform(
            scores, lambda s: F.ceil(percent_of(s, low_percent)).cast("long")
        ),
        "ceilings": F.transform(
            scores, lambda s: F.floor(percent_of(s, high_percent)).cast("long")
        ),
    }


def _search_top_k(
    index: DataFrame,
    anchors: DataFrame,
    k: int,
    same_label: bool,
    segment_lengths: Sequence[int],
) -> DataFrame:
    """Return the top ``k`` rows per anchor and score band (``floors`` to ``ceilings``)."""
    read_anchors = side_input(
        anchors.select("vec_id", "label", "vector", "summary", "floors", "ceilings")
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [
            (
                queries.values.shape[1],
                BandSearch(queries, *bands, k, same_label, segment_lengths),
            )
            for batch in read_anchors(_ANCHORS_AT_ONCE)
            for indices, queries in _iter_vectors_by_width(batch)
            for bands in [_pad_bands(batch.take(indices))]
        ]
        for batch in batches:
            for _, rows in _iter_vectors_by_width(batch):
                for search in (
                    s for width, s in searches if width == rows.values.shape[1]
                ):
                    for start in range(0, len(rows.ids), _ROWS_AT_ONCE):
                        search.add(rows.where(slice(start, start + _ROWS_AT_ONCE)))
        return (pa.record_batch(search.results()) for _, search in searches)

    candidates = index.drop("is_anchor").mapInArrow(scan_partition, _RESULT_SCHEMA)
    return top(
        candidates, ["anchor_id", "band"], [F.desc("score"), "vec_id"], k, "rank"
    )


def _by_width(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension, yielding each group's row indices and value matrix."""
    widths = pc.list_value_length(column).to_numpy()
    for width in np.unique(widths):
        indices = np.flatnonzero(widths == width)
        yield indices, column.take(indices).flatten().to_numpy().reshape(
            len(indices), width
        )


def _iter_vectors_by_width(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, Vectors]]:
    for indices, values in _by_width(batch["vector"]):
        packed = arrays.flatten(batch["summary"].take(indices)).data.view(np.float32)
        ids, labels = (batch[name].to_numpy()[indices] for name in ("vec_id", "label"))
        yield indices, Vectors(
            ids, labels, downcast_if_lossless(values), packed.reshape(len(indices), -1)
        )


def _pad_bands(anchors: pa.RecordBatch) -> list[np.ndarray]:
    """Return floors and ceilings as matrices, padding short rows with bands that match no score."""
    counts = pc.list_value_length(anchors["floors"]).to_numpy()
    limits = []
    has_band = np.arange(counts.max()) < counts[:, None]
    for name, padding in (("floors", SCORE_LIMIT), ("ceilings", -SCORE_LIMIT)):
        limits.append(np.full(has_band.shape, padding))
        limits[-1][has_band] = anchors[name].flatten().to_numpy()
    return limits
