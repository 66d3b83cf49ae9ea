"""Reduce a corpus to the distinct text segments that may contain duplicated text.

Most text has no shared anchor and is filtered out. The remainder is mostly duplicates, so it is
split into segments by content-defined chunking. Among identical segments, only those from the
earliest document need further matching; the others are marked as exact duplicates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import arrays
from reelhouse.llm.anchors import MERGE_BYTES, Fragments, Winnowing, find_shared_anchors
from reelhouse.llm.frames import store
from reelhouse.operators.rows import lookup

# A span of a document's text units. Null text marks a known duplicate of an earlier document's span.
EXCERPT_SCHEMA = (
    "group long, doc_id long, text_key long, start long, end long, text binary"
)
MARK_COLUMNS = ["doc_id", "text_key", "start", "end"]

_FRAGMENTS_PER_SEGMENT = 16
_TASKS_PER_GROUP = 1024


def deduplicate_segments(
    texts: DataFrame, winnowing: Winnowing, key: str = "doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Return the segments that need further matching and the spans of known duplicates.

    Every window shared by documents with different ids is covered by one of the two outputs. If
    the texts are document chunks, each must have its own ``start`` and ``key``.
    """
    shared_anchors = find_shared_anchors(
        texts.select(F.col(key).alias("doc_id"), "text"), winnowing
    )
    anchors_by_key = (
        shared_anchors.toDF(key, "anchor")
        .groupBy(key)
        .agg(F.collect_list("anchor").alias("shared"))
    )

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in arrays.rebatch_by_text_size(batches, "text", MERGE_BYTES):
            excerpts = [
                _split_into_segments(batch, winnowing)
                for batch in arrays.rebatch_by_text_size([docs], "text")
            ]
            yield settle_copies(pa.concat_batches(excerpts))

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(
            settle_copies, arrays.rebatch_by_text_size(batches, "text", MERGE_BYTES)
        )

    # Salting large groups is safe: a duplicate missed here is simply checked again downstream.
    segments = lookup(texts, anchors_by_key, [key]).mapInArrow(
        segment_batches, EXCERPT_SCHEMA
    )
    salt = F.floor(F.spark_partition_id() / _TASKS_PER_GROUP)
    partitioned = assign_groups(segments, F.xxhash64("text", salt)).repartition("group")
    deduplicated = store(
        partitioned.sortWithinPartitions("group").mapInArrow(
            deduplicate_batches, EXCERPT_SCHEMA
        )
    )
    return deduplicated.where(F.isnotnull("text")), deduplicated.where(
        F.isnull("text")
    ).select(MARK_COLUMNS)


def assign_groups(rows: DataFrame, key: Column) -> DataFrame:
    """Set each excerpt's ``group`` to ``key``, but distribute known duplicates evenly to avoid skew."""
    duplicate_group = F.when(F.isnull("text"), F.xxhash64("doc_id", "start"))
    return rows.withColumn("group", F.coalesce(duplicate_group, key))


def build_excerpts(
    source: pa.RecordBatch, texts: arrays.FlatTexts, fragments: Fragments
) -> pa.RecordBatch:
    """Build excerpts from fragments of documents or other excerpts, with the anchor as ``group``."""
    base_offsets = (
        source["start"].to_numpy()[fragments.rows]
        if "start" in source.schema.names
        else 0
    )
    return pa.record_batch(
        {
            "group": fragments.anchors,
            "doc_id": source["doc_id"].take(fragments.rows),
            "text_key": source["text_key"].take(fragments.rows),
            "start": base_offsets + fragments.starts,
            "end": base_offsets + fragments.ends,
            "text": arrays.to_binary(
                arrays.gather_ranges(texts.data, fragments.lows, fragments.highs)
            ),
        }
    )


def settle_copies(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Null out the text of excerpts that duplicate one with a lower ``doc_id`` in the same batch."""
    encoded = rows["text"].dictionary_encode("encode")
    doc_ids = rows["doc_id"].to_numpy()
    codes = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    masked_texts = rows["text"].take(
        pa.array(np.arange(len(rows)), mask=doc_ids > min_doc_ids[codes])
    )
    return rows.drop_columns("text").append_column("text", masked_texts)


def _split_into_segments(docs: pa.RecordBatch, winnowing: Winnowing) -> pa.RecordBatch:
    texts = arrays.flatten(docs["text"])
    fragments = winnowing.cut(texts)
    fragments = fragments.where(
        np.isin(fragments.anchors, docs["shared"].flatten().to_numpy())
    )
    stops = fragments.ends - winnowing.length + 1
    run_ids = np.cumsum(fragments.starts != np.roll(stops, 1))
    run_starts = arrays.find_run_starts(fragments.rows, run_ids)

    # Windows near a run boundary overlap the text surrounding the passage. Give each such fragment
    # its own segment, so the interior segments match in every document containing the passage.
    margin = winnowing.length - winnowing.gram_length + 1
    in_margin = (
        fragments.starts
        < arrays.reduce_over_runs(np.minimum, fragments.starts, run_starts) + margin
    )
    in_margin |= stops > arrays.reduce_over_runs(np.maximum, stops, run_starts) - margin
    is_new_anchor = fragments.anchors != np.roll(fragments.anchors, 1)
    is_start = (
        in_margin
        | np.roll(in_margin, 1)
        | (is_new_anchor & (fragments.anchors % _FRAGMENTS_PER_SEGMENT == 0))
    )
    first_fragments = fragments.where(is_start)
    last_fragments = fragments.where(np.roll(is_start, -1))
    return build_excerpts(
        docs,
        texts,
        first_fragments._replace(ends=last_fragments.ends, highs=last_fragments.highs),
    )
