"""Bit-sliced Hamming distance comparison against 64 fingerprints at a time.

Each block of 64 fingerprints is transposed into 64 bit planes, one word per bit position. A single
XOR compares a plane with the probe's bit, and carry-save adders accumulate 64 distances in a few
words, one per counter bit. A block is pruned once all its distances exceed the radius.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from threadtone.llm.batches import sizes_to_bounds, concat_ranges

BITS = 64
_PLANES_PER_CHECK = 8
_COMPARISON_BATCH_SIZE = 1 << 14


def cluster_fingerprints(
    fingerprints: np.ndarray, run_ends: np.ndarray, radius: int
) -> np.ndarray:
    """Cluster near-duplicates with union-find and return the smallest index in each fingerprint's cluster.

    Each fingerprint is compared with those after it, up to its entry in ``run_ends``. Other
    fingerprints in the same blocks are compared too, which can only add true matches.
    """
    parents = np.arange(len(fingerprints))
    for left, right in _find_near_pairs(fingerprints, run_ends, radius):
        while (unmerged := parents[left] != parents[right]).any():
            left = parents[left[unmerged]]
            right = parents[right[unmerged]]
            np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := parents[parents]) != parents).any():
                parents = grandparents
    return parents


def _find_near_pairs(
    fingerprints: np.ndarray, run_ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    planes = _to_bit_planes(fingerprints)
    next_idx = np.arange(1, len(fingerprints) + 1)
    first_blocks = next_idx // BITS
    block_counts = np.where(
        next_idx < run_ends, (run_ends - 1) // BITS - first_blocks + 1, 0
    )
    batch_starts = np.flatnonzero(
        np.diff(
            sizes_to_bounds(block_counts)[:-1] // _COMPARISON_BATCH_SIZE, prepend=-1
        )
    )
    for start, end in pairwise([*batch_starts, len(fingerprints)]):
        probes = np.repeat(np.arange(start, end), block_counts[start:end])
        blocks = concat_ranges(first_blocks[start:end], block_counts[start:end])
        matched_idx, masks = _compare_blocks(
            fingerprints[probes], planes, blocks, radius
        )
        rows, lanes = np.nonzero(_unpack_bits(masks))
        left = probes[matched_idx[rows]]
        right = blocks[matched_idx[rows]] * BITS + lanes
        in_bounds = right < len(fingerprints)
        yield left[in_bounds], right[in_bounds]


def _compare_blocks(
    probes: np.ndarray, planes: np.ndarray, blocks: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block; return the indices of probes with matches and their match bitmasks."""
    # Bias the counters so they overflow when the distance exceeds the radius.
    width = max(radius.bit_length(), 1)
    bias = (1 << width) - 1 - radius
    counters = [
        np.full(len(probes), -(bias >> bit & 1)).view(np.uint64) for bit in range(width)
    ]
    active, masks = np.arange(len(probes)), np.full(len(probes), -1).view(np.uint64)
    for plane in range(0, BITS, 2):
        first_diff, second_diff = (
            planes[i][blocks] ^ -(probes >> i & 1) for i in (plane, plane + 1)
        )
        half_sum = first_diff ^ second_diff
        carry = (first_diff & second_diff) | (counters[0] & half_sum)
        counters[0] ^= half_sum
        for bit in range(1, width):
            counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
        masks &= ~carry
        if (plane + 2) % _PLANES_PER_CHECK == 0:
            keep_idx = np.flatnonzero(masks)
            active, masks, probes, blocks, *counters = (
                a[keep_idx] for a in (active, masks, probes, blocks, *counters)
            )
    return active, masks


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints so that ``planes[p, b]`` holds bit ``p`` of every fingerprint in block ``b``."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % BITS)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )
