"""Compute winnowing fingerprints (anchors) and find those shared by multiple documents.

A window's anchor is the minimum hash of its k-grams (Schleimer, Wilkerson and Aiken, "Winnowing",
2003). It depends only on the window's content, so identical windows have identical anchors, and a
window whose anchor is unique to one document cannot be duplicated in another.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import arrays
from reelhouse.llm.arrays import FlatTexts
from reelhouse.llm.frames import map_groups, store

# Bytes of text whose anchors are combined map-side before the shuffle.
MERGE_BYTES = 1 << 22

_ANCHORS_PER_BUCKET = 250_000
_PACKET_SCHEMA = "bucket int, shared boolean, anchors binary, doc_ids binary"


class Fragments(NamedTuple):
    """Runs of consecutive windows that select the same anchor occurrence.

    Attributes:
        rows: The row index of the source text.
        starts, ends: The range covered by the windows, in units from the start of that text.
        lows, highs: The same range as offsets into the flattened data of all texts.
    """

    rows: np.ndarray
    anchors: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def where(self, selection: np.ndarray) -> "Fragments":
        return Fragments(*(field[selection] for field in self))


class Winnowing(NamedTuple):
    """Winnowing configuration.

    ``cut`` splits texts into fragments. Lengths are measured in its units, such as words or bytes.
    """

    cut: Callable[[FlatTexts], Fragments]
    length: int
    gram_length: int
    bytes_per_unit: int


def extend_ngram_hashes(hashes: np.ndarray, span: int, length: int) -> np.ndarray:
    """Combine hashes of ``span``-unit n-grams into hashes of ``length``-unit n-grams."""
    while span < length:
        step = min(span, length - span)
        hashes = arrays.mix64(hashes[:-step]) + hashes[step:]
        span = span + step
    return arrays.mix64(hashes).view(np.int64)


def winnow(
    gram_hashes: np.ndarray, bounds: np.ndarray, gram_length: int, length: int
) -> Fragments:
    """Group each sequence's windows of ``length`` units by their leftmost minimum k-gram hash."""
    min_hashes = gram_hashes
    span = 1
    grams_per_window = length - gram_length + 1
    while span < grams_per_window:
        step = min(span, grams_per_window - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step
    is_start = np.ones(len(min_hashes), bool)
    is_start[1:] = (min_hashes[1:] != min_hashes[:-1]) | (
        gram_hashes[: len(min_hashes)] == min_hashes
    )[:-1]
    is_start[bounds[bounds < len(min_hashes)]] = True
    starts = np.flatnonzero(is_start)
    rows = arrays.find_row_indices(starts, bounds)
    stops = np.minimum(
        np.append(starts[1:], len(min_hashes)), bounds[rows + 1] - length + 1
    )
    row_offsets = bounds[rows]
    ends = stops + length - 1
    fragments = Fragments(
        rows, min_hashes[starts], starts - row_offsets, ends - row_offsets, starts, ends
    )
    return fragments.where(stops > starts)


def find_shared_anchors(docs: DataFrame, winnowing: Winnowing) -> DataFrame:
    """Return ``doc_id`` and ``anchor`` for anchors that occur under more than one document id.

    There are hundreds of anchors per document, so they are shuffled as packed arrays. To avoid skew
    from frequent anchors, an anchor repeated within a task's batch sends only one entry to its
    bucket. Entries already known to be shared are partitioned by document id instead.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    units_per_anchor = (winnowing.length - winnowing.gram_length + 2) / 2
    n_anchors = int(n_bytes / winnowing.bytes_per_unit / units_per_anchor)
    n_buckets = max(8 * n_partitions, n_anchors // _ANCHORS_PER_BUCKET)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches, "text", MERGE_BYTES):
            yield from _pack_anchors(batch, winnowing, n_buckets)

    packed_anchors = docs.mapInArrow(pack_partition, _PACKET_SCHEMA)
    return store(
        map_groups(
            packed_anchors, ["bucket"], _find_shared_entries, "doc_id long, anchor long"
        )
    )


def _pack_anchors(
    docs: pa.RecordBatch, winnowing: Winnowing, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    anchors, doc_ids = [], []
    for row_slice in arrays.slice_by_text_size(docs["text"]):
        fragments = winnowing.cut(arrays.flatten(docs["text"][row_slice]))
        fragments = fragments.where(
            arrays.find_run_starts(fragments.anchors, fragments.rows)
        )
        anchors.append(fragments.anchors)
        doc_ids.append(docs["doc_id"][row_slice].to_numpy()[fragments.rows])
    anchors, doc_ids, run_starts, is_shared = _match_anchors(
        np.concatenate(anchors), np.concatenate(doc_ids)
    )
    for is_known_shared, selection, partition_keys in (
        (False, run_starts, anchors),
        (True, is_shared, doc_ids),
    ):
        buckets = arrays.mix64(partition_keys[selection].view(np.uint64)) % np.uint64(
            n_buckets
        )
        order = np.argsort(buckets)
        starts = arrays.find_run_starts(buckets[order])
        bounds = 8 * np.append(starts, len(order))
        yield pa.record_batch(
            {
                "bucket": buckets[order][starts].astype(np.int32),
                "shared": np.full(len(starts), is_known_shared),
                "anchors": arrays.to_binary(
                    FlatTexts(anchors[selection][order], bounds)
                ),
                "doc_ids": arrays.to_binary(
                    FlatTexts(doc_ids[selection][order], bounds)
                ),
            }
        )


def _match_anchors(anchors: np.ndarray, doc_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sort entries by anchor and flag those whose anchor occurs in multiple documents.

    Returns the sorted anchors, their document ids, each anchor's start index and the flags.
    """
    order = np.argsort(anchors)
    anchors, doc_ids = anchors[order], doc_ids[order]
    run_starts = arrays.find_run_starts(anchors)
    min_doc_ids, max_doc_ids = (
        arrays.reduce_over_runs(ufunc, doc_ids, run_starts)
        for ufunc in (np.minimum, np.maximum)
    )
    return anchors, doc_ids, run_starts, min_doc_ids != max_doc_ids


def _find_shared_entries(packets: pa.RecordBatch) -> pa.RecordBatch:
    def unpack(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [
            arrays.flatten(batch[name]).data.view(np.int64)
            for name in ("anchors", "doc_ids")
        ]

    is_known_shared = packets["shared"].to_numpy(zero_copy_only=False)
    anchors, doc_ids = ([values] for values in unpack(packets.filter(is_known_shared)))
    packets = packets.filter(~is_known_shared)
    starts = arrays.find_run_starts(packets["bucket"].to_numpy())
    for start, stop in zip(starts, [*starts[1:], len(packets)], strict=False):
        bucket_anchors, bucket_doc_ids, _, is_shared = _match_anchors(
            *unpack(packets[start:stop])
        )
        anchors.append(bucket_anchors[is_shared])
        doc_ids.append(bucket_doc_ids[is_shared])
    return pa.record_batch(
        {"doc_id": np.concatenate(doc_ids), "anchor": np.concatenate(anchors)}
    )
