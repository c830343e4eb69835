"""A minimal perfect hash by "hash and displace" (Belazzougui, Botelho and Dietzfelbinger, 2009).

Keys are pairs of 64-bit hashes, one pair per row. Buckets hold two keys on average, and each has a
pilot (displacement value) that maps its keys to free slots. ``n`` keys fill exactly ``n`` slots,
and finding a key's slot requires one pilot lookup.
"""

from itertools import count

import numpy as np

from martforge.llm.tasks import mix64, lengths_to_offsets

PILOT_DTYPE = np.dtype("<i4")


def bucket_count(num_keys: int) -> int:
    """Return the number of buckets, each with one pilot, for ``num_keys`` keys."""
    return num_keys // 2 + 1


def compute_buckets(keys: np.ndarray, num_slots: int) -> np.ndarray:
    """Return each key's bucket, which is its index into the pilot array."""
    return (mix64(keys[..., 0]) % bucket_count(num_slots)).astype(np.int64)


def compute_slots(keys: np.ndarray, pilots: np.ndarray, num_slots: int) -> np.ndarray:
    """Return each key's slot given its pilot. A negative pilot encodes a singleton bucket's slot."""
    hashed_slots = (
        mix64(keys[..., 1] ^ mix64(keys[..., 0] + pilots.astype(np.uint64))) % num_slots
    )
    return np.where(pilots < 0, ~pilots, hashed_slots.astype(np.int64))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find pilots that map distinct keys to slots without collisions.

    Buckets are processed largest first, testing each pilot on all equal-sized buckets at once.
    """
    num_keys = len(keys)
    if len(np.unique(keys, axis=0)) < num_keys:
        raise ValueError("a perfect hash needs distinct keys")
    buckets = compute_buckets(keys, num_keys)
    bucket_sizes = np.bincount(buckets, minlength=bucket_count(num_keys))
    sorted_keys = keys[np.argsort(buckets)]
    offsets = lengths_to_offsets(bucket_sizes)
    pilots = np.zeros(len(bucket_sizes), PILOT_DTYPE)
    occupied = np.zeros(num_keys, bool)
    for bucket_size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == bucket_size)
        for pilot in count(1):
            if not len(pending):
                break
            bucket_keys = sorted_keys[offsets[pending, None] + np.arange(bucket_size)]
            slots = compute_slots(bucket_keys, np.array([pilot]), num_keys)
            is_first_occurrence = np.zeros(slots.size, bool)
            is_first_occurrence[np.unique(slots, return_index=True)[1]] = True
            collision_free = (
                is_first_occurrence.reshape(slots.shape) & ~occupied[slots]
            ).all(axis=1)
            pilots[pending[collision_free]], occupied[slots[collision_free]] = (
                pilot,
                True,
            )
            pending = pending[~collision_free]
    pilots[bucket_sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
