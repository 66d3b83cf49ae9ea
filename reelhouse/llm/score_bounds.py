"""Top-k inner product search within score bands, pruned using per-segment summary statistics.

Two segments of length L, with means m and n and standard deviations s and t, have an inner product
between ``L * (m * n - s * t)`` and ``L * (m * n + s * t)``, by the Cauchy-Schwarz inequality (see
Hwang, Han and Ahn, "A Fast Nearest Neighbor Search Algorithm by Nonlinear Embedding", 2012).
Summing over the segments bounds the full score, and shorter segments give tighter bounds. A pair
is scored exactly only if its bounds overlap the range spanned by the bands at every level.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Exclusive upper bound on the absolute value of a score.
SCORE_LIMIT = 1 << 62

_PAIRS_PER_BATCH = 2048


class Vectors(NamedTuple):
    """Integer vectors of equal dimension, with ids, label codes and ``summarize_vectors`` output."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    summaries: np.ndarray

    def where(self, selector: np.ndarray | slice) -> "Vectors":
        return Vectors(*(field[selector] for field in self))


def downcast_if_lossless(values: np.ndarray) -> np.ndarray:
    """Cast integer vectors to float32 for speed, provided that all scores remain exact.

    No partial sum of an inner product exceeds the larger of the two vectors' squared norms.
    """
    return (
        values.astype(np.float32)
        if (np.vecdot(values, values) < 1 << 24).all()
        else values
    )


def summarize_vectors(values: np.ndarray, segment_lengths: Sequence[int]) -> np.ndarray:
    """Return each level's segment means followed by its standard deviations, scaled by sqrt(L).

    The scaling makes the upper bound a plain dot product. The last segment may be shorter.
    """
    values, columns = values.astype(np.float64), []
    for length in segment_lengths:
        starts = np.arange(0, values.shape[1], length)
        sizes = np.diff(starts, append=values.shape[1])
        means = np.add.reduceat(values, starts, axis=1) / sizes
        sum_squares = np.add.reduceat(
            (values - np.repeat(means, sizes, axis=1)) ** 2, starts, axis=1
        )
        columns += [means * np.sqrt(sizes), np.sqrt(sum_squares)]
    return np.concatenate(columns, axis=1).astype(np.float32)


def get_level_slices(dim: int, segment_lengths: Sequence[int]) -> list[slice]:
    """Return each level's slice of the summary columns for vectors of dimension ``dim``."""
    offsets = np.cumsum([0, *(2 * -(-dim // length) for length in segment_lengths)])
    return [slice(start, end) for start, end in zip(offsets, offsets[1:], strict=False)]


def compute_score_bounds(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute lower and upper score bounds for every pair from one level's summaries.

    Both bounds are widened by more than the worst-case float32 rounding error.
    """
    n_segments = left.shape[1] // 2
    tolerance = np.float32((n_segments + 8) * 2.0**-22)
    norms = [np.linalg.norm(side, axis=1, keepdims=True) for side in (left, right)]
    centers = left[:, :n_segments] @ right[:, :n_segments].T
    left_terms = np.hstack([left[:, n_segments:], tolerance * norms[0]])
    right_terms = [right[:, n_segments:], norms[1]]
    radii = left_terms @ np.hstack(right_terms).T
    return centers - radii, centers + radii


def find_candidate_pairs(
    anchors: Vectors,
    candidates: Vectors,
    pair_mask: np.ndarray,
    floors: np.ndarray,
    ceilings: np.ndarray,
    segment_lengths: Sequence[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs in ``pair_mask`` whose bounds overlap the anchor's score range at every level."""
    active_idx = np.arange(len(candidates.ids))
    floors, ceilings = (
        limit.astype(np.float32)[:, None] for limit in (floors, ceilings)
    )
    for level in get_level_slices(candidates.values.shape[1], segment_lengths):
        has_pair = pair_mask.any(axis=0)
        if not has_pair.all():
            active_idx = active_idx[has_pair]
            pair_mask = pair_mask[:, has_pair]
        lower, upper = compute_score_bounds(
            anchors.summaries[:, level], candidates.summaries[active_idx, level]
        )
        pair_mask = pair_mask & (upper >= floors) & (lower <= ceilings)
    anchor_idx, column_idx = np.divmod(
        np.flatnonzero(pair_mask), max(len(active_idx), 1)
    )
    return anchor_idx, active_idx[column_idx]


def _compute_exact_scores(
    anchors: np.ndarray,
    candidates: np.ndarray,
    anchor_idx: np.ndarray,
    candidate_idx: np.ndarray,
) -> np.ndarray:
    """Compute the inner product of each ``(anchor_idx, candidate_idx)`` pair."""
    if anchors.dtype != candidates.dtype:
        anchors = anchors.astype(np.int64)
        candidates = candidates.astype(np.int64)
    scores = np.zeros(len(anchor_idx), np.int64)
    for start in range(0, len(anchor_idx), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        scores[batch] = np.vecdot(
            anchors.take(anchor_idx[batch], 0), candidates.take(candidate_idx[batch], 0)
        )
    return scores


class BandSearch:
    """Tracks the top ``k`` candidates per anchor and band, by descending score, then ascending id.

    ``floors`` and ``ceilings`` have one row per anchor and one column per band. Once a band is
    full, its floor is raised to its k-th best score, so fewer pairs need exact scoring.
    """

    def __init__(
        self,
        anchors: Vectors,
        floors: np.ndarray,
        ceilings: np.ndarray,
        k: int,
        same_label: bool,
        segment_lengths: Sequence[int],
    ):
        self._anchors = anchors
        self._floors = floors.copy()
        self._ceilings = ceilings
        self._k = k
        self._same_label = same_label
        self._segment_lengths = segment_lengths
        self._best = np.zeros((3, 0), np.int64)
        self.n_scored = 0

    def add(self, candidates: Vectors) -> None:
        """Update the top-k results with a batch of candidates, excluding self-matches."""
        anchors = self._anchors
        pair_mask = (anchors.labels[:, None] == candidates.labels) == self._same_label
        pair_mask &= anchors.ids[:, None] != candidates.ids
        limits = self._floors.min(axis=1), self._ceilings.max(axis=1)
        anchor_idx, candidate_idx = find_candidate_pairs(
            anchors, candidates, pair_mask, *limits, self._segment_lengths
        )
        scores = _compute_exact_scores(
            anchors.values, candidates.values, anchor_idx, candidate_idx
        )
        self.n_scored += len(scores)

        in_range = (scores >= limits[0][anchor_idx]) & (scores <= limits[1][anchor_idx])
        anchor_idx = anchor_idx[in_range]
        candidate_idx = candidate_idx[in_range]
        scores = scores[in_range, None]
        in_band = (scores >= self._floors[anchor_idx]) & (
            scores <= self._ceilings[anchor_idx]
        )
        pair_idx, band_idx = np.nonzero(in_band)
        group_ids = anchor_idx[pair_idx] * self._floors.shape[1] + band_idx
        if len(pair_idx):
            self._keep_best(
                np.stack(
                    [
                        group_ids,
                        candidates.ids[candidate_idx[pair_idx]],
                        scores[pair_idx, 0],
                    ]
                )
            )

    def results(self) -> dict[str, np.ndarray]:
        """Return the top-k results as ``anchor_id``, ``band``, ``vec_id`` and ``score`` columns."""
        group_ids, vec_ids, scores = self._best
        anchor_idx, band_idx = np.divmod(group_ids, self._floors.shape[1])
        anchor_ids = self._anchors.ids[anchor_idx]
        return {
            "anchor_id": anchor_ids,
            "band": band_idx,
            "vec_id": vec_ids,
            "score": scores,
        }

    def _keep_best(self, new_entries: np.ndarray) -> None:
        group_ids, vec_ids, scores = entries = np.hstack([self._best, new_entries])
        group_ids, vec_ids, scores = entries = entries[
            :, np.lexsort([vec_ids, -scores, group_ids])
        ]
        ranks = np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)
        is_kth = ranks == self._k - 1
        self._floors.flat[group_ids[is_kth]] = scores[is_kth]
        self._best = entries[:, ranks < self._k]
