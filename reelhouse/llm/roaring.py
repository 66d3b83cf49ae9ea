"""A compressed set of text positions that supports rank and select queries.

Based on Lemire et al., "Consistently Faster and Smaller Compressed Bitmaps with Roaring" (2016).
Positions are split into chunks of 65,536, and each non-empty chunk is stored in the smallest of
three container types. To select the k-th position, a binary search over the cumulative
cardinalities finds its container, which resolves the offset. All lookups are vectorized.
"""

from collections.abc import Iterable

import numpy as np

from reelhouse.llm.arrays import sizes_to_bounds, find_row_indices

CHUNK_SIZE = 1 << 16


class ArrayContainer:
    """Stores a sparse chunk as a sorted array of positions."""

    def __init__(self, mask: np.ndarray):
        self.values = np.flatnonzero(mask).astype(np.uint16)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self.values[ranks]

    def rank(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.values, positions)


class BitmapContainer:
    """Stores a dense chunk as a bitmap, with the cumulative cardinality before each 64-bit word."""

    def __init__(self, mask: np.ndarray):
        self.words = np.zeros((CHUNK_SIZE // 64, 8), np.uint8)
        self.words.ravel()[: (len(mask) + 7) // 8] = np.packbits(mask)
        self.before = sizes_to_bounds(np.bitwise_count(self.words.view(np.uint64)))[
            :-1
        ].astype(np.uint16)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        word_idx = find_row_indices(ranks, self.before)
        prefix_counts = np.unpackbits(self.words[word_idx], axis=1).cumsum(
            axis=1, dtype=np.int64
        )
        return 64 * word_idx + (
            prefix_counts <= (ranks - self.before[word_idx])[:, None]
        ).sum(axis=1)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx, bit_idx = np.divmod(positions, 64)
        preceding_bits = np.unpackbits(self.words[word_idx], axis=1) & (
            np.arange(64) < bit_idx[:, None]
        )
        return self.before[word_idx] + preceding_bits.sum(axis=1, dtype=np.int64)


class RunContainer:
    """Run-length encodes a chunk as each run's start and the cumulative cardinality before it."""

    def __init__(self, mask: np.ndarray):
        run_bounds = np.flatnonzero(np.diff(mask, prepend=False, append=False))
        self.starts = run_bounds[::2].astype(np.uint16)
        self.before = sizes_to_bounds(run_bounds[1::2] - run_bounds[::2])[:-1].astype(
            np.uint16
        )
        self.size = np.count_nonzero(mask)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run_idx = find_row_indices(ranks, self.before)
        return ranks - self.before[run_idx] + self.starts[run_idx]

    def rank(self, positions: np.ndarray) -> np.ndarray:
        run_idx = np.maximum(find_row_indices(positions, self.starts), 0)
        run_end_ranks = np.append(self.before, self.size)[run_idx + 1]
        return np.clip(
            positions - self.starts[run_idx] + self.before[run_idx], 0, run_end_ranks
        )


def build_smallest_container(
    mask: np.ndarray,
) -> ArrayContainer | BitmapContainer | RunContainer:
    """Build the container that stores one chunk's set positions in the fewest bytes."""
    n_runs = np.count_nonzero(mask[1:] > mask[:-1]) + int(mask[0])
    byte_sizes = {
        ArrayContainer: 2 * np.count_nonzero(mask),
        RunContainer: 4 * n_runs,
        BitmapContainer: CHUNK_SIZE // 8,
    }
    return min(byte_sizes, key=byte_sizes.get)(mask)


class PositionSet:
    """A Roaring bitmap built from consecutive chunks of a boolean mask."""

    def __init__(self, chunks: Iterable[np.ndarray]):
        keys, sizes, self.containers = [], [], []
        for key, mask in enumerate(chunks):
            if size := np.count_nonzero(mask):
                keys.append(key)
                sizes.append(size)
                self.containers.append(build_smallest_container(mask))
        self.keys = np.array(keys, np.int64)
        self.before = sizes_to_bounds(np.array(sizes, np.int64))

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the positions at the given zero-based ``ranks``."""
        container_idx = find_row_indices(ranks, self.before)
        positions = self.keys[container_idx] * CHUNK_SIZE
        for i in np.unique(container_idx):
            in_container = container_idx == i
            positions[in_container] += self.containers[i].select(
                ranks[in_container] - self.before[i]
            )
        return positions

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set members strictly less than each of ``positions``."""
        keys, offsets = np.divmod(positions, CHUNK_SIZE)
        container_idx = np.searchsorted(self.keys, keys)
        ranks = self.before[container_idx]
        for i in np.unique(container_idx[container_idx < len(self.keys)]):
            in_container = keys == self.keys[i]
            ranks[in_container] += self.containers[i].rank(offsets[in_container])
        return ranks
