"""Quality filters based on repetition within a document.

Implements the repetition filters of Rae et al., "Scaling Language Models" (2021): the fractions of
a text covered by duplicate word n-grams of several lengths, and by duplicate lines.

One prefix sum over a batch of texts gives the rolling hash of any word n-gram. Equal hashes are
found by sorting and verified word by word, so the counts are exact. An n-gram can only repeat if
its prefix does, so each length checks only the matches from the previous one. Long texts are
scanned and sorted in blocks, and each block's distinct n-grams are then partitioned by hash range
for comparison across blocks. No shuffle is required.
"""

import functools
import itertools
import operator
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import arrays
from reelhouse.llm.arrays import FlatTexts

# Characters that are typical of markup and rare in prose.
SYMBOLS = "#*$%&|<>"

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))
_IS_CONTINUATION_BYTE = ~arrays.is_character_start(np.arange(256, dtype=np.uint8))
_NOT_NEWLINE = np.arange(256) != ord("\n")

# Block size: in bytes when scanning, and in words when hashing or sorting.
_BLOCK = 1 << 18

_HASH_BASE = 0x9E3779B97F4A7C15
_COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "dup_line_chars",
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filters. Characters are counted as code points within words.

    Attributes:
        min_words: Minimum word count required to pass the base rule.
        window_words, max_repeat_percent: A text also fails the base rule if more than this
            percentage of its words fall in duplicate windows of this length.
        max_dup_lines, max_dup_line_chars: Maximum fractions of lines and of characters,
            respectively, in lines that duplicate an earlier line.
        max_ngram_chars: Maximum fraction of characters in duplicate n-grams, keyed by n. The
            defaults for n >= 5 are the published limits. Shorter n-grams repeat in any long
            prose, so they have no limit unless the caller sets one.
    """

    min_words: int = 10
    window_words: int = 5
    max_repeat_percent: int = 20
    max_dup_lines: float = 0.3
    max_dup_line_chars: float = 0.2
    max_ngram_chars: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )

    @property
    def lengths(self) -> list[int]:
        """The n-gram lengths to measure, in ascending order."""
        return sorted({self.window_words, *self.max_ngram_chars})


def repetition_metrics(text: Column | str, lengths: Sequence[int]) -> Column:
    """Return a struct of repetition counts for the full text, splitting words on ASCII whitespace.

    The fields are ``n_words``, ``word_chars`` and ``n_symbols``; ``n_lines`` (non-blank lines),
    ``n_dup_lines`` and ``dup_line_chars`` (lines that duplicate an earlier line); and, for each n,
    ``dup_<n>gram_words`` and ``dup_<n>gram_chars`` (words and characters covered by duplicate
    n-grams, including the first occurrence).
    """
    lengths = sorted(set(lengths))
    if lengths and lengths[0] < 1:
        raise ValueError("an n-gram has at least one word")
    names = [
        *_COUNT_FIELDS,
        *(f"dup_{n}gram_{unit}" for n in lengths for unit in ("words", "chars")),
    ]
    metrics_fn = functools.partial(_compute_metrics, lengths=lengths)
    return arrays.make_chunked_udf(
        metrics_fn, ", ".join(f"{name} long" for name in names)
    )(text)


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Compute each document's repetition metrics and check them against the rules.

    Returns:
        One row per input row, with ``doc_id``, the ``repetition_metrics`` fields,
        ``base_failed``, ``exceeded`` (names of the coverage limits exceeded) and ``kept`` (true if
        it passes both the base rule and the limits). Other input columns are ignored.

    Null and empty texts have no words and fail the base rule. A fraction equal to its limit
    passes. Rows are evaluated independently, even with a null or duplicate ``doc_id``, and an empty
    input produces an empty result. Very long texts are processed in blocks, but repeats are found
    at any distance. A task stores a few numbers per word and line, which for prose uses about 5x
    the text's size in memory.
    """
    metrics = repetition_metrics("text", rules.lengths).alias("measures")
    return _apply_rules(
        docs.select("doc_id", metrics).select("doc_id", "measures.*"), rules
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Keep rows that pass ``evaluate_repetition``, preserving all columns."""
    metrics = repetition_metrics("text", rules.lengths).alias("measures")
    metrics_df = docs.select(F.struct("*").alias("row"), metrics).select(
        "row", "measures.*"
    )
    return _apply_rules(metrics_df, rules).where("kept").select("row.*")


def _apply_rules(metrics_df: DataFrame, rules: RepetitionRules) -> DataFrame:
    n_words = F.col("n_words")
    n_repeated = F.col(f"dup_{rules.window_words}gram_words")
    violations = [
        n_words < rules.min_words,
        100 * n_repeated > rules.max_repeat_percent * n_words,
    ]
    limits = [
        ("n_dup_lines", "n_lines", rules.max_dup_lines),
        ("dup_line_chars", "word_chars", rules.max_dup_line_chars),
        *(
            (f"dup_{n}gram_chars", "word_chars", limit)
            for n, limit in rules.max_ngram_chars.items()
        ),
    ]
    exceeded = (
        F.when(F.try_divide(metric, total) > limit, metric)
        for metric, total, limit in limits
    )
    evaluated = metrics_df.select(
        "*",
        functools.reduce(operator.or_, violations).alias("base_failed"),
        F.array_compact(F.array(*exceeded)).alias("exceeded"),
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("exceeded") == 0)
    )


def _compute_metrics(column: pa.Array, lengths: Sequence[int]) -> pa.Array:
    texts = arrays.flatten(column)
    starts, ends = _runs(texts, arrays.NOT_SPACE)
    bounds = np.searchsorted(starts, texts.bounds.astype(np.int32))
    word_ids = _factorize_ranges(texts.data, starts, ends)
    chars_before = _count_chars_before(texts, starts, ends)
    metrics = {
        "n_words": np.diff(bounds),
        "word_chars": np.diff(chars_before[bounds]),
        "n_symbols": np.diff(_count_before(texts.data, _IS_SYMBOL, texts.bounds)),
        **_compute_line_metrics(texts, starts, chars_before),
    }
    del starts, ends
    for length, dup_starts in find_duplicate_ngrams(word_ids, bounds, lengths):
        span_starts, span_ends = _merge_overlapping_ranges(dup_starts, length)
        chars = chars_before[span_ends] - chars_before[span_starts]
        metrics[f"dup_{length}gram_words"] = _sum_by_row(
            span_ends - span_starts, span_starts, bounds
        )
        metrics[f"dup_{length}gram_chars"] = _sum_by_row(chars, span_starts, bounds)
    return arrays.to_struct_array(
        **{name: counts.astype(np.int64) for name, counts in metrics.items()}
    )


def _compute_line_metrics(
    texts: FlatTexts, word_starts: np.ndarray, chars_before: np.ndarray
) -> dict[str, np.ndarray]:
    starts, ends = _runs(texts, _NOT_NEWLINE)
    char_starts, char_ends = (
        chars_before[np.searchsorted(word_starts, pos)] for pos in (starts, ends)
    )
    has_word = char_ends > char_starts
    starts, ends, chars = (
        starts[has_word],
        ends[has_word],
        (char_ends - char_starts)[has_word],
    )
    # A line longer than half the batch cannot have a duplicate, so avoid copying its bytes.
    ends = np.where(ends - starts > len(texts.data) // 2, starts, ends)
    keys = arrays.find_row_indices(starts, texts.bounds) << 32 | _factorize_ranges(
        texts.data, starts, ends
    )
    is_duplicate = np.ones(len(keys), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return {
        "n_lines": np.diff(np.searchsorted(starts, texts.bounds)),
        "n_dup_lines": _sum_by_row(is_duplicate, starts, texts.bounds),
        "dup_line_chars": _sum_by_row(chars * is_duplicate, starts, texts.bounds),
    }


def _blocks(size: int) -> list[tuple[int, int]]:
    """Split ``size`` items into (start, end) blocks. A size of zero gives one empty block."""
    return [(low, min(low + _BLOCK, size)) for low in range(0, size or 1, _BLOCK)]


def _runs(texts: FlatTexts, byte_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find run starts and ends like ``find_words``, but block by block and as int32 offsets."""
    starts, ends = [], []
    for low, high in _blocks(len(texts.data)):
        # Read one extra byte on each side to detect runs that cross a block boundary.
        offset = max(low - 1, 0)
        data = texts.data[offset : high + 1]
        runs = arrays.find_true_runs(
            byte_mask.take(data), np.clip(texts.bounds - offset, 0, len(data))
        )
        for output, edges, first in (
            (starts, runs.starts, low),
            (ends, runs.ends, low + 1),
        ):
            edges = (edges + offset).astype(np.int32)
            output.append(edges[(edges >= first) & (edges < first + high - low)])
    return np.concatenate(starts), np.concatenate(ends)


def _count_before(
    data: np.ndarray, byte_mask: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Count bytes matching the ``byte_mask`` lookup table before each of the sorted positions."""
    counts = np.zeros(len(positions), np.int32)
    total = 0
    for low, high in _blocks(len(data)):
        in_block = slice(
            *np.searchsorted(positions, np.array([low, high], np.int32), "right")
        )
        matches = np.flatnonzero(byte_mask.take(data[low:high]))
        counts[in_block] = total + np.searchsorted(matches, positions[in_block] - low)
        total += len(matches)
    return counts


def _count_chars_before(
    texts: FlatTexts, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return prefix sums of code points per word, starting at zero and ending with the total."""
    prefix_sums = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(ends - starts, dtype=np.int32, out=prefix_sums[1:])
    prefix_sums[1:] -= _count_before(texts.data, _IS_CONTINUATION_BYTE, ends)
    return prefix_sums


def _factorize_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Dictionary-encode disjoint byte ranges, so that only ranges with equal bytes share an id."""

    def extract_strings(low: int, high: int) -> pa.Array:
        offsets = np.append(
            np.column_stack([starts[low:high], ends[low:high]]), len(data)
        )
        return arrays.to_binary(FlatTexts(data, offsets)).take(
            np.arange(0, 2 * (high - low), 2)
        )

    encoded = pa.chunked_array(
        itertools.starmap(extract_strings, _blocks(len(starts)))
    ).dictionary_encode()
    return pa.chunked_array(
        [chunk.indices for chunk in encoded.chunks], pa.int32()
    ).to_numpy()


def _merge_overlapping_ranges(
    starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping fixed-length ranges. Ranges that are only adjacent are not merged."""
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = np.diff(starts) >= length
    return starts[is_boundary[:-1]], starts[is_boundary[1:]] + length


def _sum_by_row(
    values: np.ndarray, positions: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Sum the values whose positions fall within each row's bounds. Positions must be sorted."""
    return np.diff(arrays.sizes_to_bounds(values)[np.searchsorted(positions, bounds)])


class RollingHash:
    """Polynomial rolling hash, modulo 2**64, for windows of any length in an integer sequence."""

    def __init__(self, values: np.ndarray, seed: int):
        powers, inverses = (
            np.cumprod(np.full(min(len(values), _BLOCK), base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
        )
        self._prefixes = np.zeros(len(values) + 1, np.uint64)
        for low, high in _blocks(len(values)):
            seeded = values[low:high].astype(np.uint64) + np.uint64(seed << 32)
            sums = np.cumsum(
                arrays.mix64(arrays.mix64(seeded)) * inverses[: high - low]
            )
            self._prefixes[low + 1 : high + 1] = (sums + self._prefixes[low]) * powers[
                : high - low
            ]

    def of(self, starts: np.ndarray, length: int) -> np.ndarray:
        shift = np.uint64(pow(_HASH_BASE, length, 1 << 64))
        return (
            self._prefixes.take(starts + length) - self._prefixes.take(starts) * shift
        )


def find_duplicate_ngrams(
    word_ids: np.ndarray, bounds: np.ndarray, lengths: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length with the start positions of n-grams duplicated within their own sequence.

    ``lengths`` must be ascending. On a hash collision, that length is retried with a new seed.
    """
    ends = bounds[1:].astype(np.int32)
    rows = np.repeat(
        np.arange(len(ends), dtype=np.min_scalar_type(len(ends))), np.diff(bounds)
    )
    hashers = (RollingHash(word_ids, seed) for seed in itertools.count(1))
    hasher, starts = next(hashers), np.arange(len(word_ids), dtype=np.int32)

    def find_verified_duplicates(length: int) -> np.ndarray | None:
        is_duplicate = np.zeros(len(word_ids), bool)
        for left, right in _find_equal_hash_pairs(
            starts, lambda pos: hasher.of(pos, length) + rows.take(pos)
        ):
            mismatches = (
                word_ids.take(left + i) != word_ids.take(right + i)
                for i in range(length)
            )
            if any(map(np.any, mismatches)):
                return None
            is_duplicate[left] = is_duplicate[right] = True
        return starts[is_duplicate[starts]]

    for length in lengths:
        starts = starts[starts <= (ends - length)[rows[starts]]]
        while (dup_starts := find_verified_duplicates(length)) is None:
            hasher = next(hashers)
        starts = dup_starts
        yield length, starts


def _find_equal_hash_pairs(
    starts: np.ndarray, hash_fn: Callable[[np.ndarray], np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of start positions with equal hashes, covering every start with a shared hash.

    Each block is deduplicated by hash before range partitioning, so frequent n-grams cause no skew.
    """

    def sort_by_hash(
        positions: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes = hash_fn(positions)
        order = np.argsort(hashes)
        hashes = hashes[order]
        return positions[order], hashes, np.flatnonzero(hashes[1:] == hashes[:-1])

    blocks = _blocks(len(starts))
    partitioned_blocks = []
    hash_bounds = np.array(
        [(n << 64) // len(blocks) for n in range(1, len(blocks))], np.uint64
    )
    for low, high in blocks:
        positions, hashes, ties = sort_by_hash(starts[low:high])
        yield positions[ties], positions[ties + 1]
        if len(blocks) > 1:
            split_indices = np.searchsorted(np.delete(hashes, ties), hash_bounds)
            partitioned_blocks.append(
                np.split(np.delete(positions, ties), split_indices)
            )
    for partition in zip(*partitioned_blocks, strict=True):
        positions, _, ties = sort_by_hash(np.concatenate(partition))
        yield positions[ties], positions[ties + 1]
