"""Remove marked word or byte spans from documents."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import arrays
from reelhouse.llm.arrays import FlatTexts
from reelhouse.operators.rows import lookup

MARK_SCHEMA = "doc_id long, text_key long, start long, end long"

_SPANS_SCHEMA = "spans array<struct<start: long, end: long>>"


def remove_word_spans(texts: DataFrame, marks: DataFrame) -> DataFrame:
    """Remove the marked words and their trailing whitespace, preserving all other whitespace.

    Returns:
        ``doc_id``, ``n_words``, ``n_removed``, the maximal removed ``spans`` and the ``kept`` text.
    """
    remove_udf = arrays.make_chunked_udf(
        _remove_words_batch,
        f"n_words long, n_removed long, {_SPANS_SCHEMA}, kept string",
    )
    return _apply_removal(texts, marks, remove_udf("text", _filter_marks_by_text_key()))


def remove_byte_spans(texts: DataFrame, marks: DataFrame) -> DataFrame:
    """Remove the marked bytes from each text.

    Returns:
        ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` and ``kept`` bytes.
    """
    remove_udf = arrays.make_chunked_udf(
        _remove_bytes_batch,
        f"n_bytes long, n_removed long, {_SPANS_SCHEMA}, kept binary",
    )
    return _apply_removal(texts, marks, remove_udf("text", _filter_marks_by_text_key()))


def _filter_marks_by_text_key() -> Column:
    return F.filter("marks", lambda mark: mark["text_key"] == F.col("text_key"))


def _apply_removal(
    texts: DataFrame, marks: DataFrame, removal_expr: Column
) -> DataFrame:
    mark_list = F.collect_list(F.struct("text_key", "start", "end")).alias("marks")
    marked = lookup(texts, marks.groupBy("doc_id").agg(mark_list), ["doc_id"], "left")
    return marked.select("doc_id", removal_expr.alias("cut")).select("doc_id", "cut.*")


def _sum_run_lengths(runs: arrays.WordSpans) -> np.ndarray:
    return np.diff(arrays.sizes_to_bounds(runs.ends - runs.starts)[runs.bounds])


def _merge_spans(marks: pa.Array, bounds: np.ndarray) -> arrays.WordSpans:
    """Merge each sequence's ``start``/``end`` spans into maximal runs. Null lists are empty."""
    rows = np.repeat(
        np.arange(len(marks)), pc.list_value_length(marks).fill_null(0).to_numpy()
    )
    starts, ends = (
        bounds[rows] + marks.flatten().field(n).to_numpy() for n in ("start", "end")
    )
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    first_idx = arrays.find_run_starts(rows, np.cumsum(starts > np.roll(max_ends, 1)))
    last_idx = first_idx + np.diff(first_idx, append=len(starts)) - 1
    return arrays.WordSpans(
        starts[first_idx],
        max_ends[last_idx],
        np.searchsorted(starts[first_idx], bounds),
    )


def _get_remaining_bytes(texts: FlatTexts, removed_spans: arrays.WordSpans) -> pa.Array:
    edges = np.column_stack([removed_spans.starts, removed_spans.ends]).ravel()
    sizes = np.diff(edges, prepend=0, append=len(texts.data))
    keep_mask = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
    bounds = arrays.sizes_to_bounds(
        np.diff(texts.bounds) - _sum_run_lengths(removed_spans)
    )
    return arrays.to_binary(FlatTexts(texts.data[keep_mask], bounds))


def _remove_bytes_batch(column: pa.Array, marks: pa.Array) -> pa.Array:
    texts = arrays.flatten(column)
    runs = _merge_spans(marks, texts.bounds)
    return arrays.to_struct_array(
        n_bytes=np.diff(texts.bounds),
        n_removed=_sum_run_lengths(runs),
        spans=arrays.spans_by_row(runs, texts.bounds),
        kept=_get_remaining_bytes(texts, runs),
    )


def _remove_words_batch(column: pa.Array, marks: pa.Array) -> pa.Array:
    texts = arrays.flatten(column)
    words = arrays.find_words(texts)
    runs = _merge_spans(marks, words.bounds)
    text_ends = texts.bounds[arrays.find_row_indices(runs.starts, words.bounds) + 1]
    next_word_starts = np.append(words.starts, len(texts.data))[runs.ends]
    byte_spans = arrays.WordSpans(
        words.starts[runs.starts], np.minimum(next_word_starts, text_ends), runs.bounds
    )
    return arrays.to_struct_array(
        n_words=np.diff(words.bounds),
        n_removed=_sum_run_lengths(runs),
        spans=arrays.spans_by_row(runs, words.bounds),
        kept=_get_remaining_bytes(texts, byte_spans).view(pa.string()),
    )
