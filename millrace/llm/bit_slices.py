"""Bit-sliced Hamming distance search over 64-bit fingerprints within a task, comparing 64 per machine word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from millrace.llm.batches import lengths_to_offsets, concat_ranges

_LANES = 64
# Block comparisons per chunk. Each yields at most 64 pairs, so this bounds a task's memory usage.
_CHUNK_SIZE = 1 << 14
_PLANES_BETWEEN_CHECKS = 8
_ALL_LANES_MASK = np.uint64(2**64 - 1)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes.

    Bit ``j`` of ``planes[b, k]`` is bit ``b`` of fingerprint ``64 * k + j``.
    """
    padded = np.pad(fingerprints.view("<u8"), (0, -len(fingerprints) % _LANES))
    return np.ascontiguousarray(
        np.packbits(_unpack_bits(padded).T, axis=1, bitorder="little")
    ).view("<u8")


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all row pairs ``i < j < ends[i]`` within Hamming distance ``radius``, one chunk at a time."""
    planes = to_bit_planes(fingerprints)
    rows = np.flatnonzero(ends > np.arange(len(ends)) + 1)
    first_blocks = (rows + 1) // _LANES
    block_counts = (ends[rows] - 1) // _LANES + 1 - first_blocks
    chunk_starts = (
        np.flatnonzero(np.diff(lengths_to_offsets(block_counts)[:-1] // _CHUNK_SIZE))
        + 1
    )
    for chunk in np.split(np.arange(len(rows)), chunk_starts):
        row = np.repeat(rows[chunk], block_counts[chunk])
        block = concat_ranges(first_blocks[chunk], block_counts[chunk])
        lane_masks = _lane_mask_from(row + 1 - block * _LANES) & ~_lane_mask_from(
            ends[row] - block * _LANES
        )
        matches, lane_masks = _within_radius(
            planes, fingerprints[row], block, lane_masks, radius
        )
        match_idx, lane = np.nonzero(_unpack_bits(lane_masks))
        yield row[matches][match_idx], block[matches][match_idx] * _LANES + lane


def find_component_roots(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> np.ndarray:
    """Return the lowest row index in each row's connected component, with edges from :func:`find_close_pairs`."""
    parent = np.arange(len(fingerprints))
    for left, right in find_close_pairs(fingerprints, ends, radius):
        while (unmerged := parent[left] != parent[right]).any():
            left = parent[left[unmerged]]
            right = parent[right[unmerged]]
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while ((grandparent := parent[parent]) != parent).any():
                parent = grandparent
    return parent


def _within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the selected lanes of its block; return the indices and lane masks of matches.

    Each lane has a bit-sliced counter of differing bits, biased so that it overflows exactly when
    the distance exceeds ``radius``. A carry-save adder accumulates two planes at a time, and a
    comparison is pruned once all of its lanes have overflowed.
    """
    counter_bits = max(radius.bit_length(), 1)
    bias = (1 << counter_bits) - 1 - radius
    counters = [
        np.full(len(lane_masks), _ALL_LANES_MASK if bias >> i & 1 else 0, np.uint64)
        for i in range(counter_bits)
    ]
    indices = np.arange(len(lane_masks))
    for bit in range(0, 64, 2):
        low_diff, high_diff = (
            planes[pos][blocks] ^ (-(queries >> pos & 1)).view(np.uint64)
            for pos in (bit, bit + 1)
        )
        partial_sum = low_diff ^ high_diff
        carry = (low_diff & high_diff) | (counters[0] & partial_sum)
        counters[0] ^= partial_sum
        for i in range(1, counter_bits):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        lane_masks = lane_masks & ~carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_masks)
            indices, queries, blocks, lane_masks = (
                indices[active],
                queries[active],
                blocks[active],
                lane_masks[active],
            )
            counters = [counter[active] for counter in counters]
    return indices, lane_masks


def _lane_mask_from(start: np.ndarray) -> np.ndarray:
    return np.where(
        start >= _LANES,
        np.uint64(0),
        _ALL_LANES_MASK << np.clip(start, 0, _LANES - 1).astype(np.uint64),
    )


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)
