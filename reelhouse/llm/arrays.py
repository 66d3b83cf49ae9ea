"""Utilities for processing Arrow text batches as flat NumPy arrays inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Batches are processed in chunks of this size so that temporary arrays fit in the CPU cache.
PIECE_BYTES = 1 << 18
_GROUP_BATCH_BYTES = 1 << 19

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000

# Lookup tables indexed by byte value: a mask excluding ASCII whitespace, and ASCII lowercasing.
NOT_SPACE = ~np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class FlatTexts(NamedTuple):
    """Concatenated sequences, where sequence ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray


class WordSpans(NamedTuple):
    """Byte ranges of words. The words of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def flatten(column: pa.Array) -> FlatTexts:
    """Flatten a string or binary column into UTF-8 bytes and offsets, treating nulls as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return FlatTexts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return FlatTexts(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def to_binary(texts: FlatTexts) -> pa.Array:
    """Convert flat texts to an Arrow binary array. The inverse of ``flatten``."""
    buffers = [
        None,
        pa.py_buffer(texts.bounds.astype(np.int32)),
        pa.py_buffer(texts.data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(texts.bounds) - 1, buffers)


def to_lists(values: pa.Array, row_indices: np.ndarray, n_rows: int) -> pa.Array:
    """Group values into one list per row. The values must be sorted by ``row_indices``."""
    bounds = np.searchsorted(row_indices, np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert sequence sizes to start offsets, followed by the end offset of the last sequence."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_row_indices(positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that contains each position."""
    return np.searchsorted(bounds, positions, "right") - 1


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range index and the value of every integer in the given ranges."""
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - sizes_to_bounds(sizes)[:-1])[range_ids],
    )


def gather_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> FlatTexts:
    """Extract the given ranges of ``data``, which may overlap."""
    return FlatTexts(
        data[expand_ranges(starts, ends - starts)[1]], sizes_to_bounds(ends - starts)
    )


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run in which all keys are constant."""
    changed = np.arange(len(keys[0])) == 0
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


def reduce_over_runs(
    ufunc: np.ufunc, values: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Reduce each run with ``ufunc`` and repeat the result for every element of the run."""
    return np.repeat(
        ufunc.reduceat(values, starts), np.diff(starts, append=len(values))
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    bounds, start = sizes_to_bounds(sizes), 0
    while start < len(sizes):
        stop = max(start + 1, int(find_row_indices(bounds[start] + limit, bounds)))
        yield slice(start, stop)
        start = stop


def slice_by_text_size(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[slice]:
    """Apply ``slice_by_size`` to the byte lengths of a text column."""
    return slice_by_size(pc.binary_length(column).fill_null(0).to_numpy() + 1, limit)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = PIECE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of a text column, as Spark's batches can be much larger."""
    for batch in batches:
        yield from (batch[chunk] for chunk in slice_by_text_size(batch[column], limit))


def is_character_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return data.view(np.int8) >= -64


def find_words(texts: FlatTexts, is_word_byte: np.ndarray = NOT_SPACE) -> WordSpans:
    """Find the maximal runs of bytes flagged in the ``is_word_byte`` lookup table."""
    return find_true_runs(is_word_byte[texts.data], texts.bounds)


def find_true_runs(mask: np.ndarray, bounds: np.ndarray) -> WordSpans:
    """Find the maximal runs of true values within each sequence."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[bounds] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return WordSpans(starts, ends, np.searchsorted(starts, bounds))


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside any of the ranges."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def spans_by_row(runs: WordSpans, bounds: np.ndarray) -> pa.Array:
    """Group runs into one list per row, with ``start`` and ``end`` relative to that row."""
    row_indices = find_row_indices(runs.starts, bounds)
    offsets = [runs.starts - bounds[row_indices], runs.ends - bounds[row_indices]]
    return to_lists(
        to_struct_array(start=offsets[0], end=offsets[1]), row_indices, len(bounds) - 1
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(
        [pa.array(x) for x in fields.values()], list(fields)
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a little-endian uint64, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply an invertible 64-bit mix in which every input bit affects both low and high bits."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    By default a text batch can reach 64 MB, and each task holds several copies of it outside the
    JVM heap. The setting is not restored, because Spark only reads it at execution time.
    """
    if not spark.conf.get(_BATCH_SETTING, None):
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def make_chunked_udf(
    func: Callable[..., pa.Array], result_type: str, piece_bytes: int = PIECE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on chunks sized by the text in its first column."""
    limit_arrow_batch_size(SparkSession.active())

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        slices = list(slice_by_text_size(columns[0], piece_bytes)) or [slice(0, 0)]
        return pa.concat_arrays(
            [func(*(c[chunk] for c in columns)) for chunk in slices]
        )

    # Mark as nondeterministic so the optimizer doesn't rerun the UDF for each filter on its result.
    return F.arrow_udf(apply_in_chunks, result_type).asNondeterministic()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by integer ``keys`` into small batches that never split a group."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        starts = find_run_starts(*(batch[key].to_numpy() for key in keys))
        for chunk in slice_by_size(
            np.diff(starts), _GROUP_BATCH_BYTES * len(batch) // batch.nbytes
        ):
            yield batch[starts[chunk.start] : starts[chunk.stop]]
        pending = [batch[starts[-1] :]]
    yield from pending
