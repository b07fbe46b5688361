"""R-trees over count vectors for computing upper bounds on set overlap (Zhang et al., 2017).

Tokens are hashed into `NUM_BUCKETS` buckets, and each set is represented by its vector of bucket
counts. The overlap of two sets is at most the sum of the element-wise minimum of their vectors.
The upper corner of a bounding box gives the same bound for every vector inside it, so entire
subtrees can be pruned at once.

Each task bulk-loads one tree per tile of vectors and self-joins all its trees in one traversal.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from hydrospark.llm import batches

NUM_BUCKETS = 256
NUM_PARITY_BUCKETS = 8 * NUM_BUCKETS

PairBatches = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]

_FAN_OUT = 4
_PAIR_BATCH_SIZE = 4096
_MAX_COUNT = np.iinfo(np.uint8).max


class _TreeLevel(NamedTuple):
    """Bounding boxes at one level of all trees. At the leaf level, each box is a single vector."""

    corner: np.ndarray
    # Number of tokens not counted in the corner, because counts are clipped to one byte.
    excess: np.ndarray
    # Minimum and maximum of the set size (column 0) and of each label (remaining columns).
    low: np.ndarray
    high: np.ndarray
    children: np.ndarray | None = None


def compute_count_vectors(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the count vector of each set of hashed tokens, as a row of `NUM_BUCKETS` bytes."""
    flat_indices = (
        batches.list_parent_indices(offsets) * NUM_BUCKETS + tokens % NUM_BUCKETS
    )
    counts = np.bincount(flat_indices, minlength=(len(offsets) - 1) * NUM_BUCKETS)
    return np.minimum(counts, _MAX_COUNT).astype(np.uint8).reshape(-1, NUM_BUCKETS)


def compute_count_parities(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a bitmap of each set's count parities over `NUM_PARITY_BUCKETS` separate buckets."""
    bit_indices = (
        batches.list_parent_indices(offsets) * NUM_PARITY_BUCKETS
        + tokens // NUM_BUCKETS % NUM_PARITY_BUCKETS
    )
    bits = np.zeros((len(offsets) - 1) * NUM_PARITY_BUCKETS // 8, np.uint8)
    np.bitwise_xor.at(bits, bit_indices >> 3, (1 << (bit_indices & 7)).astype(np.uint8))
    return bits.reshape(-1, NUM_PARITY_BUCKETS // 8)


def find_candidate_pairs(
    tiles: np.ndarray,
    vectors: np.ndarray,
    sizes: np.ndarray,
    labels: np.ndarray,
    threshold: Fraction,
) -> PairBatches:
    """Find row pairs within each tile whose Jaccard similarity may meet the threshold.

    Yields left indices, right indices and similarity upper bounds in batches of a few thousand.
    Pairs that match in any column of ``labels`` are excluded.
    """
    order = np.lexsort((sizes, tiles))
    ranges = np.column_stack([sizes, labels])[order]
    excess = (sizes - vectors.sum(axis=1, dtype=np.int64))[order]
    levels = _bulk_load_trees(
        tiles[order], _TreeLevel(vectors[order], excess, ranges, ranges)
    )
    roots = np.arange(len(levels[-1].corner))
    for left, right, upper_bound in _traverse_trees(levels, roots, roots, threshold):
        yield order[left], order[right], upper_bound


def filter_by_parity_bound(
    pairs: PairBatches, parities: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> PairBatches:
    """Filter candidate pairs using the overlap bound from `compute_count_parities`.

    Each differing bit implies a token present in only one set. For near-duplicates just below the
    threshold, this prunes most pairs whose differences cancel out in the coarse bucket counts.
    """
    words = parities.view(np.uint64)
    for left, right, upper_bound in pairs:
        size_sum = sizes[left] + sizes[right]
        hamming_distance = np.bitwise_count(words[left] ^ words[right]).sum(
            axis=1, dtype=np.int64
        )
        overlap = (size_sum - hamming_distance) // 2
        mask = _meets_threshold(overlap, size_sum, threshold)
        yield left[mask], right[mask], np.minimum(
            upper_bound, overlap / (size_sum - overlap)
        )[mask]


def _meets_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _bulk_load_trees(tiles: np.ndarray, leaves: _TreeLevel) -> list[_TreeLevel]:
    """Build the trees bottom-up, grouping adjacent nodes in each tile until it has a single root."""
    levels = [leaves]
    while not (is_tile_start := np.append(True, tiles[1:] != tiles[:-1])).all():
        positions = batches.list_element_positions(
            np.append(np.flatnonzero(is_tile_start), len(tiles))
        )
        child_starts = np.flatnonzero(positions % _FAN_OUT == 0)
        child_level = levels[-1]
        levels.append(
            _TreeLevel(
                corner=np.maximum.reduceat(child_level.corner, child_starts),
                excess=np.maximum.reduceat(child_level.excess, child_starts),
                low=np.minimum.reduceat(child_level.low, child_starts),
                high=np.maximum.reduceat(child_level.high, child_starts),
                children=np.append(child_starts, len(tiles)),
            )
        )
        tiles = tiles[child_starts]
    return levels


def _traverse_trees(
    levels: list[_TreeLevel],
    left_nodes: np.ndarray,
    right_nodes: np.ndarray,
    threshold: Fraction,
) -> PairBatches:
    *lower_levels, level = levels
    for start in range(0, len(left_nodes), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        left, right, upper_bound = _prune_pairs(
            level, left_nodes[batch], right_nodes[batch], threshold
        )
        if lower_levels:
            yield from _traverse_trees(
                lower_levels,
                *_expand_child_pairs(level.children, left, right),
                threshold,
            )
        else:
            yield left, right, upper_bound


def _prune_pairs(
    level: _TreeLevel, left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lows = (level.low[left], level.low[right])
    highs = (level.high[left], level.high[right])
    size_sum = np.add(*lows)[:, 0]
    overlap = np.minimum(*highs)[:, 0]
    labels_differ = (np.minimum(*lows) < np.maximum(*highs))[:, 1:].all(axis=1)
    mask = labels_differ & _meets_threshold(overlap, size_sum, threshold)
    left = left[mask]
    right = right[mask]
    size_sum = size_sum[mask]
    overlap = overlap[mask]

    min_count_sum = np.minimum(level.corner[left], level.corner[right]).sum(
        axis=1, dtype=np.uint16
    )
    overlap = np.minimum(
        overlap, min_count_sum + np.minimum(level.excess[left], level.excess[right])
    )
    mask = _meets_threshold(overlap, size_sum, threshold)
    return left[mask], right[mask], (overlap / np.maximum(size_sum - overlap, 1))[mask]


def _expand_child_pairs(
    child_offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    left_slots, right_slots = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    left_children = child_offsets[left, None] + left_slots
    right_children = child_offsets[right, None] + right_slots
    is_valid = (left_children < child_offsets[left + 1, None]) & (
        right_children < child_offsets[right + 1, None]
    )
    is_valid &= left_children <= right_children
    return left_children[is_valid], right_children[is_valid]
