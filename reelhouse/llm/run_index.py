"""A run-length compressed Burrows-Wheeler transform (BWT) index of one task's byte strings.

Based on the r-index of Gagie, Navarro and Prezza, "Fully Functional Suffix Trees and Optimal
Text Searching in BWT-Runs Bounded Space" (2020): the suffix array is sampled only at BWT run
boundaries. Text is compared and matches are located only at those samples. Every other match
extends the previous one by one byte to the left, so long repeats need neither operation.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from reelhouse.llm import arrays
from reelhouse.llm.arrays import FlatTexts


class RunIndex(NamedTuple):
    """An index with one entry per BWT run. A row is a suffix's rank in the suffix array.

    Attributes:
        first_rows: The first row of the run.
        targets: The LF mapping of the first row, i.e. the row of its suffix extended left by a byte.
        samples: The text position of the suffix in the row preceding the target. That row is the
            LF mapping of another run's last row.
        seam_matches: The longest common prefix (LCP) length of these two suffixes, in bytes.
    """

    first_rows: np.ndarray
    targets: np.ndarray
    samples: np.ndarray
    seam_matches: np.ndarray


class Matches(NamedTuple):
    """The longest match of each suffix with any lexicographically smaller suffix.

    ``positions`` and ``rows`` hold each suffix's text position and rank, ``lengths`` its match
    length, and ``partners`` the text position of its predecessor in the suffix array.
    """

    positions: np.ndarray
    rows: np.ndarray
    lengths: np.ndarray
    partners: np.ndarray


def build_run_index(texts: FlatTexts) -> RunIndex:
    """Build the index, ending each string with a unique sentinel so matches cannot span strings."""
    n_texts = len(texts.bounds) - 1
    symbols = np.insert(
        texts.data.astype(np.int64) + n_texts, texts.bounds[1:], np.arange(n_texts)
    )
    suffix_array = build_suffix_array(symbols)
    bwt = np.maximum(symbols[suffix_array - 1] - n_texts + 1, 0).astype(np.uint16)
    first_rows = arrays.find_run_starts(bwt)
    run_lengths = np.diff(first_rows, append=len(bwt))
    first_samples = suffix_array[first_rows]
    last_samples = suffix_array[first_rows + run_lengths - 1]

    # The LF mapping places the runs contiguously, in stable order of their symbols.
    order = np.argsort(bwt[first_rows], kind="stable")
    targets, samples, boundary_lcps = np.zeros((3, len(first_rows)), np.int64)
    targets[order] = arrays.sizes_to_bounds(run_lengths[order])[:-1]
    target_pos = first_samples[order[1:]] - 1
    prev_pos = last_samples[order[:-1]] - 1
    boundary_lcps[order[1:]] = _common_prefix_lengths(symbols, target_pos, prev_pos)
    samples[order[1:]] = (
        prev_pos - np.cumsum(symbols < n_texts, dtype=np.int32)[prev_pos]
    )
    # Sentinels sort in string order, so the last one directly precedes the first non-sentinel suffix.
    samples[targets == n_texts] = len(texts.data)
    return RunIndex(first_rows, targets, samples, boundary_lcps)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by sorting on progressively longer prefixes."""
    ranks = symbols
    prefix_length = 1
    size = len(symbols)
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        keys = np.zeros(size, np.int64)
        ranks_per_key = 63 // rank_bits
        for offset in range(0, ranks_per_key * prefix_length, prefix_length):
            keys <<= rank_bits
            keys[: max(size - offset, 0)] |= ranks[offset:]
        order = np.argsort(keys)
        sorted_keys = keys[order]
        ranks = np.zeros(size, np.int64)
        ranks[order[1:]] = np.cumsum(sorted_keys[1:] != sorted_keys[:-1])
        if ranks[order[-1]] == size - 1:
            return order
        prefix_length *= ranks_per_key


def matching_statistics(index: RunIndex, bounds: np.ndarray) -> Iterator[Matches]:
    """Yield matches while scanning all indexed strings backwards, one byte of each per step."""
    starts, positions = bounds[:-1], bounds[1:]
    rows = np.arange(len(starts))
    lengths = np.zeros_like(starts)
    match_positions = np.roll(positions, 1)
    while (active := positions > starts).any():
        starts = starts[active]
        positions = positions[active] - 1
        rows = rows[active]
        run_idx = arrays.find_row_indices(rows, index.first_rows)
        run_offsets = rows - index.first_rows[run_idx]
        lengths = np.where(
            run_offsets > 0, lengths[active] + 1, index.seam_matches[run_idx]
        )
        match_positions = np.where(
            run_offsets > 0, match_positions[active] - 1, index.samples[run_idx]
        )
        rows = index.targets[run_idx] + run_offsets
        yield Matches(positions, rows, lengths, match_positions)


def find_repeat_positions(
    texts: FlatTexts, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """Return the starts of ``length``-byte windows that also occur in a document with a lower id.

    Only matches of at least ``length`` bytes are retained. They form edges that connect every
    occurrence of a window to its first occurrence in suffix order.
    """
    edges = [np.zeros((2, 0), np.int64)]
    for matches in matching_statistics(build_run_index(texts), texts.bounds):
        is_long = matches.lengths >= length
        edges.append(np.stack([matches.positions[is_long], matches.partners[is_long]]))
    positions, endpoints = np.unique(np.hstack(edges).ravel(), return_inverse=True)
    parents, (src, dst) = np.arange(len(positions)), np.split(endpoints, 2)
    parents[src] = dst
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    window_doc_ids = doc_ids[arrays.find_row_indices(positions, texts.bounds)]
    min_doc_ids = window_doc_ids.copy()
    np.minimum.at(min_doc_ids, parents, window_doc_ids)
    return positions[window_doc_ids > min_doc_ids[parents]]


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left))
    offset = 0
    while len(active_pairs):
        lengths[active_pairs] = offset
        is_equal = symbols[left] == symbols[right]
        active_pairs = active_pairs[is_equal]
        left = left[is_equal] + 1
        right = right[is_equal] + 1
        offset += 1
    return lengths
