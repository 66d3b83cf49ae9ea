"""Detect benchmark contamination in documents with word-level Wu-Manber search.

Implements Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994). A shift table maps
the block of words at the cursor to the distance the cursor can skip without missing the end of a
pattern. When the shift is zero, the block's bucket and a prefix hash select candidate patterns,
which are verified word by word. The search is vectorized over many cursors, each scanning its own
lane (segment) of the text.

The benchmark is split into blocks, which are indexed on the executors. Documents are read once and
never shuffled or materialized: each task buffers some as word ids and streams every benchmark
block against them.
"""

import io
import itertools
import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import arrays
from reelhouse.llm.arrays import FlatTexts
from reelhouse.llm.frames import side_input

# Lookup table of word bytes: ASCII digits and letters, and all non-ASCII bytes.
_IS_WORD_BYTE = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])

_LANE_WORDS = 128
_SCAN_BYTES, _SCANS_HELD = 1 << 21, 16
_PAIRS_PER_BATCH = 1 << 20
_MATCHES_SCHEMA = (
    "n_words long, spans array<struct<start: long, end: long>>, item_ids array<string>"
)
_BLOCK = (
    "vocabulary array<binary>, item_ids array<string>, patterns array<array<binary>>"
)


class PatternIndex(NamedTuple):
    """Index of the distinct patterns of one length, sorted by ``keys`` (bucket, then prefix hash).

    The items containing pattern ``i`` are ``items[item_bounds[i]:item_bounds[i + 1]]``.
    """

    words: np.ndarray
    keys: np.ndarray
    shifts: np.ndarray
    items: np.ndarray
    item_bounds: np.ndarray


class BenchmarkIndex(NamedTuple):
    """Search index for one block of items. Word ids are 1-based positions in ``vocabulary``."""

    vocabulary: pa.Array
    item_ids: pa.Array
    patterns: list[PatternIndex]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    block_bytes: int = 1 << 21,
) -> DataFrame:
    """Find every occurrence of ``window_words`` consecutive words of a benchmark item.

    Matching ignores ASCII case, and non-alphanumeric ASCII characters are word delimiters. A
    shorter item with at least one word is treated as a single window.

    Args:
        benchmark: Items with ``item_id`` and ``text``.
        block_bytes: Approximate bytes of benchmark text per index block. A task loads one block
            at a time. Does not affect the result.

    Returns:
        One row per row of ``docs``, with ``doc_id``, ``n_words``, ``n_hit`` (words covered by any
        match), the merged ``spans`` of matched words (word positions, end exclusive) and the sorted
        distinct ``item_ids`` as strings. Other columns are ignored.

    Null and empty texts have no words. Rows are processed independently, even if ``doc_id`` is null
    or duplicated. An item with a null ``item_id`` still matches but is omitted from ``item_ids``.
    An empty benchmark matches nothing, and empty input gives an empty result. Very long texts are
    not split, and searching one takes about ten times its size in memory.
    """
    matches = _search_all_blocks(
        docs.select("doc_id", "text"), benchmark, window_words, block_bytes
    )
    span_lengths = F.transform("found.spans", lambda span: span["end"] - span["start"])
    return matches.select(
        "row.doc_id",
        "found.n_words",
        F.aggregate(span_lengths, F.lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "n_hit"
        ),
        "found.spans",
        F.array_sort(F.array_distinct(F.array_compact("found.item_ids"))).alias(
            "item_ids"
        ),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    block_bytes: int = 1 << 21,
) -> DataFrame:
    """Return the rows where ``find_contamination`` finds no match, keeping all columns."""
    matches = _search_all_blocks(docs, benchmark, window_words, block_bytes)
    return matches.where(F.size("found.spans") == 0).select("row.*")


def _search_all_blocks(
    docs: DataFrame, benchmark: DataFrame, window_words: int, block_bytes: int
) -> DataFrame:
    """Return each input ``row`` with its matches across all benchmark blocks in ``found``."""
    read_blocks = side_input(_blocks(benchmark, window_words, block_bytes))

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunks = (
            texts[rows]
            for texts in batches
            for rows in arrays.slice_by_text_size(texts, _SCAN_BYTES)
        )
        while scanners := [
            _ContaminationScanner(chunk)
            for chunk in itertools.islice(chunks, _SCANS_HELD)
        ]:
            for block in map(_deserialize_benchmark, read_blocks(1)):
                for scanner in scanners:
                    scanner.search(block)
            yield from (scanner.found() for scanner in scanners)

    arrays.limit_arrow_batch_size(docs.sparkSession)
    # Mark the UDF nondeterministic so the optimizer doesn't rerun it for each filter on its result.
    matches = F.arrow_udf(search, _MATCHES_SCHEMA).asNondeterministic()("text")
    return docs.select(F.struct("*").alias("row"), matches.alias("found"))


def _blocks(benchmark: DataFrame, window_words: int, block_bytes: int) -> DataFrame:
    """Split the benchmark into blocks and return one serialized index row per block."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").where(
        F.col("text") != ""
    )
    n_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 1

    def build_indexes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.rebatch_by_text_size(batches, "text", 2 * block_bytes):
            yield _serialize_benchmark(
                prepare(block["item_id"], block["text"], window_words)
            )

    return items.repartition(math.ceil(n_bytes / block_bytes)).mapInArrow(
        build_indexes, _BLOCK
    )


def _serialize_benchmark(block: BenchmarkIndex) -> pa.RecordBatch:
    def to_bytes(table: np.ndarray) -> bytes:
        np.save(buffer := io.BytesIO(), table)
        return buffer.getvalue()

    tables = [[to_bytes(table) for table in patterns] for patterns in block.patterns]
    fields = (*block[:2], pa.array(tables, pa.list_(pa.binary())))
    columns = [pa.ListArray.from_arrays([0, len(field)], field) for field in fields]
    return pa.record_batch(columns, list(BenchmarkIndex._fields))


def _deserialize_benchmark(row: pa.RecordBatch) -> BenchmarkIndex:
    vocabulary, item_ids, tables = (
        row[name].flatten() for name in BenchmarkIndex._fields
    )
    patterns = [
        PatternIndex(*map(np.load, map(io.BytesIO, blobs)))
        for blobs in tables.to_pylist()
    ]
    return BenchmarkIndex(vocabulary, item_ids, patterns)


def prepare(item_ids: pa.Array, texts: pa.Array, window_words: int) -> BenchmarkIndex:
    """Build the shift tables and hash buckets for a block of benchmark items."""
    words, bounds = _words(texts)
    encoded = words.dictionary_encode()
    word_ids = encoded.indices.to_numpy() + 1
    word_counts = np.diff(bounds)
    lengths = np.minimum(word_counts, window_words)
    patterns = []
    for length in np.unique(lengths[lengths > 0]):
        items = np.flatnonzero(lengths == length)
        range_idx, starts = arrays.expand_ranges(
            bounds[items], word_counts[items] - length + 1
        )
        patterns.append(
            _build_pattern_index(
                word_ids[starts[:, None] + np.arange(length)], items[range_idx]
            )
        )
    return BenchmarkIndex(encoded.dictionary, item_ids, patterns)


def _words(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    texts = arrays.flatten(column)
    is_word_byte = _IS_WORD_BYTE[texts.data]
    words = arrays.find_true_runs(is_word_byte, texts.bounds)
    word_bytes = arrays.LOWER_CASE[texts.data[is_word_byte]]
    sizes = words.ends - words.starts
    return (
        arrays.to_binary(FlatTexts(word_bytes, arrays.sizes_to_bounds(sizes))),
        words.bounds,
    )


def _choose_block_length(length: int) -> int:
    return min(3, (length + 1) // 2)


def _hash_blocks(
    word_ids: np.ndarray, ends: np.ndarray, block_length: int
) -> np.ndarray:
    """Compute 32-bit hashes of the word blocks ending at ``ends`` (inclusive)."""
    hashes = np.zeros(len(ends), np.uint64)
    for offset in range(block_length):
        hashes = arrays.mix64(hashes + word_ids[ends - offset].astype(np.uint64))
    return (hashes >> np.uint64(32)).astype(np.int64)


def _keys(
    word_ids: np.ndarray, ends: np.ndarray, length: int, n_buckets: int
) -> np.ndarray:
    block_length = _choose_block_length(length)
    buckets = _hash_blocks(word_ids, ends, block_length) % n_buckets
    return buckets << 32 | _hash_blocks(
        word_ids, ends - length + block_length, block_length
    )


def _build_pattern_index(windows: np.ndarray, items: np.ndarray) -> PatternIndex:
    length = windows.shape[1]
    block_length = _choose_block_length(windows.shape[1])
    word_ids = windows.ravel()
    ends = np.arange(1, len(windows) + 1) * length - 1
    shifts = np.full(
        32 * len(windows), length - block_length + 1, np.min_scalar_type(length)
    )
    for shift in reversed(range(length - block_length + 1)):
        shifts[_hash_blocks(word_ids, ends - shift, block_length) % len(shifts)] = shift
    keys = _keys(word_ids, ends, length, len(shifts))
    order = np.lexsort([*windows.T, keys])
    run_starts = arrays.find_run_starts(*windows[order].T)
    unique_idx = order[run_starts]
    item_bounds = np.append(run_starts, len(order))
    return PatternIndex(
        windows[unique_idx], keys[unique_idx], shifts, items[order], item_bounds
    )


def _find_candidate_ends(word_ids: np.ndarray, patterns: PatternIndex) -> np.ndarray:
    """Return the positions with a zero shift, where a pattern may end."""
    length = patterns.words.shape[1]
    cursors = np.arange(length - 1, len(word_ids), _LANE_WORDS)
    limits = np.minimum(cursors + _LANE_WORDS, len(word_ids))
    ends = [cursors[:0]]
    while len(cursors):
        hashes = _hash_blocks(word_ids, cursors, _choose_block_length(length))
        shifts = patterns.shifts[hashes % len(patterns.shifts)]
        ends.append(cursors[shifts == 0])
        cursors = cursors + np.maximum(shifts, 1)
        in_bounds = cursors < limits
        cursors = cursors[in_bounds]
        limits = limits[in_bounds]
    return np.concatenate(ends)


def _find_occurrences(
    word_ids: np.ndarray, bounds: np.ndarray, patterns: PatternIndex
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield start positions and pattern indices of verified matches that lie within one text."""
    length = patterns.words.shape[1]
    ends = _find_candidate_ends(word_ids, patterns)
    ends = ends[ends - length + 1 >= bounds[arrays.find_row_indices(ends, bounds)]]
    keys = _keys(word_ids, ends, length, len(patterns.shifts))
    lows, highs = (
        np.searchsorted(patterns.keys, keys, side) for side in ("left", "right")
    )
    for batch in arrays.slice_by_size(highs - lows, _PAIRS_PER_BATCH):
        range_idx, pattern_idx = arrays.expand_ranges(
            lows[batch], highs[batch] - lows[batch]
        )
        starts = ends[batch][range_idx] - length + 1
        for offset in range(length):
            is_match = word_ids[starts + offset] == patterns.words[pattern_idx, offset]
            starts = starts[is_match]
            pattern_idx = pattern_idx[is_match]
        yield starts, pattern_idx


class _ContaminationScanner:
    """Accumulates matches across benchmark blocks for a batch of dictionary-encoded texts."""

    def __init__(self, column: pa.Array):
        words, self._bounds = _words(column)
        self._words = words.dictionary_encode()
        self._hit = np.zeros(len(words), bool)
        self._rows = [np.zeros(0, np.int64)]
        self._item_ids = [pa.array([], pa.string())]

    def search(self, block: BenchmarkIndex) -> None:
        vocab_ids = (
            pc.index_in(self._words.dictionary, block.vocabulary)
            .fill_null(-1)
            .to_numpy()
            + 1
        )
        word_ids = vocab_ids[self._words.indices.to_numpy()]
        bounds = self._bounds
        n_items = len(block.item_ids)
        row_items = [np.zeros(0, np.int64)]
        for patterns in block.patterns:
            for starts, pattern_idx in _find_occurrences(word_ids, bounds, patterns):
                for offset in range(patterns.words.shape[1]):
                    self._hit[starts + offset] = True
                pairs = np.unique(
                    arrays.find_row_indices(starts, bounds) * len(patterns.keys)
                    + pattern_idx
                )
                rows, pattern_idx = np.divmod(pairs, len(patterns.keys))
                item_starts = patterns.item_bounds[pattern_idx]
                range_idx, positions = arrays.expand_ranges(
                    item_starts, patterns.item_bounds[pattern_idx + 1] - item_starts
                )
                row_items.append(
                    np.unique(rows[range_idx] * n_items + patterns.items[positions])
                )
        rows, items = np.divmod(np.unique(np.concatenate(row_items)), n_items)
        self._rows.append(rows)
        self._item_ids.append(block.item_ids.take(items))

    def found(self) -> pa.Array:
        rows = np.concatenate(self._rows)
        bounds = self._bounds
        order = np.argsort(rows)
        item_ids = pa.concat_arrays(self._item_ids).take(order)
        return arrays.to_struct_array(
            n_words=np.diff(bounds),
            spans=arrays.spans_by_row(arrays.find_true_runs(self._hit, bounds), bounds),
            item_ids=arrays.to_lists(item_ids, rows[order], len(bounds) - 1),
        )
