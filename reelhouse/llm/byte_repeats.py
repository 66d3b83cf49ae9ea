"""Deduplicate byte substrings across documents using run-length indexes.

An index of the whole corpus is too large for one task, so the corpus is partitioned by content:

1. Text without a shared anchor is skipped, and identical segments are deduplicated (see
   ``segments``). The rest is split into fragments whose windows all have the same anchor, so
   identical windows end up in the same group.
2. Tasks index their groups (see ``run_index``), stream the matching statistics and mark the long
   matches. A group holds variants of one passage, which produces long runs in the transform.
3. The marked ranges are merged into maximal spans and removed.

A skewed anchor is sharded across several indexes so that each fits in a task. Each shard marks the
repeats among its own fragments and emits only the first occurrences. These are repartitioned by
window and indexed again to find the repeats across shards.
"""

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import arrays, removal, run_index
from reelhouse.llm.anchors import Fragments, Winnowing, extend_ngram_hashes, winnow
from reelhouse.llm.arrays import FlatTexts
from reelhouse.llm.frames import select_keyed_texts, map_groups, store
from reelhouse.llm.segments import (
    EXCERPT_SCHEMA,
    MARK_COLUMNS,
    deduplicate_segments,
    build_excerpts,
)
from reelhouse.operators.rows import lookup, union_all

_MIN_REPEAT_BYTES = 16

# Long texts are split into overlapping pieces of at most this many windows.
PIECE_WINDOWS = 1 << 19

# Skew detection samples enough segments to see an anchor at the threshold about this many times.
_SAMPLES_PER_GROUP = 200


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 50, max_group: int = 20_000
) -> DataFrame:
    """Remove every ``min_bytes``-byte window that also occurs under a smaller ``doc_id``.

    Texts are compared as UTF-8, and matches never cross document boundaries. Each document is
    compared with the original input, not the deduplicated output. Repeats within a document are kept.

    Args:
        max_group: Frequency above which an anchor is treated as skewed. Doesn't affect the result.

    Returns:
        One row per input row, with ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed
        ``spans`` (end exclusive) and the ``kept`` bytes, which may contain partial characters.
        Other columns are ignored.

    Null text is treated as empty. Rows that share a ``doc_id`` are processed separately and are not
    deduplicated against each other. Rows with a null ``doc_id`` are left intact and excluded from
    matching. Empty input gives an empty result. Very long texts are searched in overlapping
    pieces; only the span removal step needs a few copies of the full text.
    """
    if min_bytes < _MIN_REPEAT_BYTES:
        raise ValueError(f"min_bytes must be at least {_MIN_REPEAT_BYTES}")
    texts = select_keyed_texts(docs)
    gram_length = min_bytes // 16 * 8
    split_fn = functools.partial(
        _winnow_bytes, length=min_bytes, gram_length=gram_length
    )
    winnowing = Winnowing(split_fn, min_bytes, gram_length, 1)
    segments, duplicates = deduplicate_segments(
        _split_texts(texts, min_bytes), winnowing, "piece_id"
    )

    def find_repeats(fragments: DataFrame) -> DataFrame:
        mark_fn = functools.partial(_mark_repeats, length=min_bytes)
        return store(map_groups(fragments, ["group"], mark_fn, EXCERPT_SCHEMA))

    skewed_anchors = _find_skewed_anchors(segments, split_fn, max_group)
    shard = F.pmod(F.xxhash64("doc_id", "start"), "n_indexes")
    fragments = lookup(
        _split_excerpts(segments, split_fn), skewed_anchors, ["group"], "left"
    ).withColumn("shard", shard)
    salted_key = F.coalesce(F.col("group").bitwiseXOR(F.col("shard")), "group")
    salted = fragments.withColumns(
        {"group": salted_key, "is_partial": F.isnotnull("shard")}
    )
    first_pass = find_repeats(salted.drop("n_indexes", "shard"))
    marks = [duplicates, first_pass.where(F.isnull("text"))]
    if not skewed_anchors.isEmpty():
        split_by_window = functools.partial(
            _winnow_bytes, length=min_bytes, gram_length=min_bytes
        )
        windows = _split_excerpts(
            first_pass.where(F.isnotnull("text")), split_by_window
        )
        marks.append(find_repeats(windows.withColumn("is_partial", F.lit(False))))
    return removal.remove_byte_spans(
        texts, union_all(df.select(MARK_COLUMNS) for df in marks)
    )


def _split_texts(texts: DataFrame, length: int) -> DataFrame:
    """Split texts into pieces with a ``start`` and ``piece_id``, covering each window once."""
    last_start = F.greatest(F.octet_length("text") - length, F.lit(0)).cast("long")
    starts = F.sequence(F.lit(0), last_start, F.lit(PIECE_WINDOWS))
    size = PIECE_WINDOWS + length - 1

    def split_into_pieces(data: Column) -> Column:
        def build_piece(start: Column) -> Column:
            return F.struct(
                start.alias("start"), F.substring(data, start + 1, size).alias("text")
            )

        return F.transform(starts, build_piece)

    # Pass the text as a lambda argument so it is cast to binary once rather than once per piece.
    pieces = F.inline(
        F.transform(F.array(F.col("text").cast("binary")), split_into_pieces)[0]
    )
    df = texts.where(F.isnotnull("doc_id")).select("doc_id", "text_key", pieces)
    continuation_id = F.when(F.col("start") > 0, F.xxhash64("doc_id", "start"))
    return df.withColumn("piece_id", F.coalesce(continuation_id, "doc_id"))


def _find_skewed_anchors(
    segments: DataFrame, split_fn: Callable[[FlatTexts], Fragments], max_group: int
) -> DataFrame:
    """Return the anchors estimated to exceed ``max_group`` fragments, with their ``n_indexes``."""
    fraction = min(1.0, _SAMPLES_PER_GROUP / max_group)
    sampled_groups = _split_excerpts(
        segments.sample(fraction, seed=0), split_fn
    ).groupBy("group")
    n_indexes = F.ceil(F.count("*") / (fraction * max_group)).alias("n_indexes")
    return store(sampled_groups.agg(n_indexes).where(F.col("n_indexes") > 1))


def _winnow_bytes(texts: FlatTexts, length: int, gram_length: int) -> Fragments:
    hashes = extend_ngram_hashes(arrays.sliding_uint64(texts.data), 8, gram_length)
    return winnow(hashes[: max(len(hashes) - 7, 0)], texts.bounds, gram_length, length)


def _split_excerpts(
    excerpts: DataFrame, split_fn: Callable[[FlatTexts], Fragments]
) -> DataFrame:
    """Split excerpts into smaller ones, each with its anchor as the group key."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches, "text"):
            texts = arrays.flatten(batch["text"])
            yield build_excerpts(batch, texts, split_fn(texts))

    return excerpts.mapInArrow(split_batches, EXCERPT_SCHEMA)


def _mark_repeats(rows: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the excerpts that also occur in an earlier document, with their text set to null.

    ``rows`` must contain whole groups. For groups flagged ``is_partial``, the unmatched windows are
    also returned, with their text.
    """
    doc_ids = rows["doc_id"].to_numpy()
    group_starts = arrays.find_run_starts(rows["group"].to_numpy())
    min_ids, max_ids = (
        arrays.reduce_over_runs(ufunc, doc_ids, group_starts)
        for ufunc in (np.minimum, np.maximum)
    )
    is_partial = rows["is_partial"].to_numpy(zero_copy_only=False)
    is_candidate = (min_ids != max_ids) | is_partial
    rows = rows.filter(is_candidate)
    texts = arrays.flatten(rows["text"])
    is_repeat = np.zeros(len(texts.data), bool)
    if len(rows):
        is_repeat[
            run_index.find_repeat_positions(texts, doc_ids[is_candidate], length)
        ] = True
    partial_starts = texts.bounds[:-1][is_partial[is_candidate]]
    partial_ends = texts.bounds[1:][is_partial[is_candidate]]
    is_unmatched = (
        arrays.ranges_to_mask(partial_starts, partial_ends - length + 1, len(is_repeat))
        & ~is_repeat
    )

    def mask_to_excerpts(is_window_start: np.ndarray) -> pa.RecordBatch:
        runs = arrays.find_true_runs(is_window_start, texts.bounds)
        row_indices = arrays.find_row_indices(runs.starts, texts.bounds)
        ends = runs.ends + length - 1
        relative_offsets = (
            runs.starts - texts.bounds[row_indices],
            ends - texts.bounds[row_indices],
        )
        dummy_anchors = np.zeros_like(row_indices)
        return build_excerpts(
            rows,
            texts,
            Fragments(row_indices, dummy_anchors, *relative_offsets, runs.starts, ends),
        )

    marks = mask_to_excerpts(is_repeat).drop_columns("text")
    marks = marks.append_column("text", pa.nulls(len(marks), pa.binary()))
    return pa.concat_batches([marks, mask_to_excerpts(is_unmatched)])
