"""Cross-document passage deduplication using word-level seed-and-extend matching.

1. Winnowing selects anchors. Each occurrence of an anchor shared by several documents is a seed.
   Runs of seeds with identical text are processed only once (see ``segments``).
2. Each seed is joined to the first seed of its anchor, and the match is extended word by word in
   both directions. This takes one comparison per seed, however many documents share the anchor.
3. Windows that don't match the first seed may still be shared by later seeds. These are reseeded
   with the whole window as the anchor, so they need no further extension.
4. Overlapping and adjacent matches are merged into maximal spans and removed.
"""

import functools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import arrays, removal
from reelhouse.llm.anchors import Fragments, Winnowing, extend_ngram_hashes, winnow
from reelhouse.llm.arrays import FlatTexts, WordSpans
from reelhouse.llm.frames import select_keyed_texts, store
from reelhouse.llm.segments import (
    EXCERPT_SCHEMA,
    MARK_COLUMNS,
    deduplicate_segments,
    build_excerpts,
)
from reelhouse.operators.rows import lookup, union_all

_BYTES_PER_WORD = 6


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also occur under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Each document is
    compared with the original input, not the deduplicated output. Repeats within a single
    document are kept.

    Returns:
        One row per input row, with ``doc_id``, ``n_words``, ``n_removed``, the maximal removed
        ``spans`` (word positions, end exclusive) and the ``kept`` text. Other columns are ignored.

    A null or empty text has no words and yields an empty string. Rows that share a ``doc_id`` are
    not deduplicated against each other, and each is evaluated on its own text. A row with a null
    ``doc_id`` is left intact and causes no removals from other rows. An empty input produces an
    empty result. Even very long texts are winnowed whole, using about 12x their size in memory.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts = select_keyed_texts(docs)
    winnow_fn = functools.partial(_winnow_words, min_words=min_words)
    winnowing = Winnowing(
        winnow_fn, min_words, _choose_ngram_length(min_words), _BYTES_PER_WORD
    )
    segments, duplicates = deduplicate_segments(texts, winnowing)
    matches = store(
        _extend_seeds(store(_extract_seeds(segments, min_words)), min_words)
    )
    confirmed, reseeded = (
        matches.where(predicate("window")) for predicate in (F.isnull, F.isnotnull)
    )
    earliest = reseeded.groupBy("window").agg(F.min("doc_id").alias("earliest"))
    repeats = lookup(reseeded, earliest, ["window"]).where(
        F.col("doc_id") > F.col("earliest")
    )
    marks = union_all(
        df.select(MARK_COLUMNS) for df in (duplicates, confirmed, store(repeats))
    )
    return removal.remove_word_spans(texts, marks)


def _choose_ngram_length(min_words: int) -> int:
    """Return the n-gram length. Shorter n-grams give fewer anchors but more spurious seeds."""
    return (min_words + 1) // 2


def _hash_word_ngrams(texts: FlatTexts, words: WordSpans, length: int) -> np.ndarray:
    """Hash word n-grams using each word's prefix and suffix. A collision only adds a seed."""
    packed = arrays.sliding_uint64(texts.data)
    sizes = words.ends - words.starts
    unused_bits = (8 * (8 - np.minimum(sizes, 8))).astype(np.uint64)
    prefixes = packed[words.starts] << unused_bits
    suffixes = packed[np.maximum(words.starts, words.ends - 8)] << unused_bits
    hashes = arrays.mix64(arrays.mix64(prefixes + sizes.astype(np.uint64)) + suffixes)
    return extend_ngram_hashes(hashes, 1, length)


def _winnow_words(texts: FlatTexts, min_words: int) -> Fragments:
    words = arrays.find_words(texts)
    length = _choose_ngram_length(min_words)
    fragments = winnow(
        _hash_word_ngrams(texts, words, length), words.bounds, length, min_words
    )
    return fragments._replace(
        lows=words.starts[fragments.lows], highs=words.ends[fragments.highs - 1]
    )


def _extract_seeds(segments: DataFrame, min_words: int) -> DataFrame:
    """Return each seed with the ``text`` of its windows and the anchor's word ``offset`` in it."""
    length = _choose_ngram_length(min_words)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches, "text"):
            texts = arrays.flatten(batch["text"])
            words = arrays.find_words(texts)
            fragments = _winnow_words(texts, min_words)
            windows = sliding_window_view(
                _hash_word_ngrams(texts, words, length), min_words - length + 1
            )
            offsets = windows[words.bounds[fragments.rows] + fragments.starts].argmin(
                axis=1
            )
            yield build_excerpts(batch, texts, fragments).append_column(
                "offset", pa.array(offsets)
            )

    return segments.mapInArrow(extract, f"{EXCERPT_SCHEMA}, offset long")


def _extend_seeds(seeds: DataFrame, min_words: int) -> DataFrame:
    """Return spans matching a first seed, and unmatched windows with their digest as ``window``."""
    first_seeds = seeds.groupBy("group").agg(
        F.min(F.struct("doc_id", "offset", "text")).alias("first")
    )
    is_identical = (F.col("text") == F.col("first.text")) & (
        F.col("offset") == F.col("first.offset")
    )
    is_later = F.col("doc_id") > F.col("first.doc_id")
    ref_cols = [
        F.col(f"first.{name}").alias(f"its_{name}") for name in ("offset", "text")
    ]
    pairs = lookup(seeds, first_seeds, ["group"]).where(is_later | ~is_identical)
    pairs = pairs.select(
        *MARK_COLUMNS[:3], is_later.alias("is_later"), "offset", "text", *ref_cols
    )
    fields = dict.fromkeys(MARK_COLUMNS, pa.int64())
    schema = pa.schema(fields | {"window": pa.binary()})

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches, "text"):
            rows = zip(*(column.to_pylist() for column in batch.columns), strict=True)
            spans = [
                (doc_id, text_key, start + begin, start + end, window)
                for doc_id, text_key, start, *pair in rows
                for begin, end, window in _extend_seed(*pair, min_words)
            ]
            if spans:
                yield pa.record_batch(list(zip(*spans, strict=True)), schema)

    return pairs.mapInArrow(extend, f"{removal.MARK_SCHEMA}, window binary")


def _extend_seed(
    is_later: bool,
    offset: int,
    text: bytes,
    ref_offset: int,
    ref_text: bytes,
    min_words: int,
) -> Iterator[tuple[int, int, bytes | None]]:
    words, ref_words = text.split(), ref_text.split()
    match_start = offset - _common_prefix_length(
        words[:offset][::-1], ref_words[:ref_offset][::-1]
    )
    match_end = offset + _common_prefix_length(words[offset:], ref_words[ref_offset:])
    if is_later and match_end - match_start >= min_words:
        yield match_start, match_end, None
    for start in range(len(words) - min_words + 1):
        if start < match_start or start + min_words > match_end:
            window = b" ".join(words[start : start + min_words])
            yield start, start + min_words, xxhash.xxh3_128_digest(window)


def _common_prefix_length(left: Sequence[bytes], right: Sequence[bytes]) -> int:
    """Return the number of words in the longest common prefix of two sequences."""
    if left == right:
        return len(left)
    mismatches = (
        i for i, (a, b) in enumerate(zip(left, right, strict=False)) if a != b
    )
    return next(mismatches, min(len(left), len(right)))
