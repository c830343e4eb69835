"""Find similar 64-bit fingerprints using bit slicing, with 64 comparisons per word operation.

Fingerprints are transposed into bit planes: word ``w`` of plane ``b`` holds bit ``b`` of the 64
fingerprints in block ``w``. Their 64 Hamming distances from a query are accumulated in the same
layout, one word per counter bit.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from martforge.llm.tasks import lengths_to_offsets, ranges

_PLANES_PER_CHECK = 8
_BLOCKS_AT_ONCE = 1 << 15
_ALL_LANES_MASK = ~np.uint64(0)
_LOW_LANE_MASKS = np.array([(1 << lanes) - 1 for lanes in range(65)], np.uint64)


def find_component_roots(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> np.ndarray:
    """Map each index to the smallest in its connected component of ``find_close_pairs`` edges."""
    roots = np.arange(len(fingerprints))
    for left, right in find_close_pairs(fingerprints, ends, radius):
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(compressed := roots[roots], roots):
                roots = compressed
    return roots


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all pairs ``i < j < ends[i]`` within Hamming ``radius``, in bounded batches."""
    planes = _to_bit_planes(fingerprints)
    starts = np.arange(1, len(fingerprints) + 1)
    block_counts = np.where(starts < ends, (ends - 1) // 64 - starts // 64 + 1, 0)
    splits = np.unique(
        lengths_to_offsets(block_counts)[:-1] // _BLOCKS_AT_ONCE, return_index=True
    )[1]
    for start, end in pairwise([*splits, len(fingerprints)]):
        queries = np.repeat(np.arange(start, end), block_counts[start:end])
        blocks = ranges(starts[start:end] // 64, block_counts[start:end])
        lanes = _lane_mask_before(ends[queries], blocks) & ~_lane_mask_before(
            queries + 1, blocks
        )
        hits, lanes = _compare(planes, fingerprints[queries], blocks, lanes, radius)
        rows, columns = np.nonzero(_unpack_bits(lanes))
        yield queries[hits[rows]], 64 * blocks[hits[rows]] + columns


def _compare(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of query-block pairs with a match within ``radius``."""
    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    num_bits = max(radius.bit_length(), 1)
    bias = (1 << num_bits) - 1 - radius
    counters = [
        np.full(len(lanes), _ALL_LANES_MASK * (bias >> n & 1)) for n in range(num_bits)
    ]
    hits = np.arange(len(lanes))
    for plane in range(0, 64, 2):
        pair = plane, plane + 1
        diff_a, diff_b = (
            planes[n][blocks] ^ (queries >> n & 1) * _ALL_LANES_MASK for n in pair
        )
        # A carry-save adder sums two planes at once, and only its carry propagates to higher bits.
        partial_sum = diff_a ^ diff_b
        carry = diff_a & diff_b | counters[0] & partial_sum
        counters[0] ^= partial_sum
        for bit in range(1, num_bits):
            counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
        lanes = lanes & ~carry
        if (plane + 2) % _PLANES_PER_CHECK == 0:
            active = np.flatnonzero(lanes)
            state = hits, queries, blocks, lanes, *counters
            hits, queries, blocks, lanes, *counters = (
                values[active] for values in state
            )
    return hits, lanes


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    padded = np.pad(fingerprints, (0, -len(fingerprints) % 64))
    return np.packbits(
        np.ascontiguousarray(_unpack_bits(padded).T), axis=1, bitorder="little"
    ).view("<u8")


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def _lane_mask_before(positions: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    return _LOW_LANE_MASKS[np.clip(positions - 64 * blocks, 0, 64)]
