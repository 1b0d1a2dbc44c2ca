"""Minimal perfect hashing using hash-and-displace (Pagh, 1999).

Keys are hashed into buckets of two keys on average. Each bucket stores one *pilot*: the index of a
hash function that maps its keys to free slots or, for a single-key bucket, the bitwise complement
of the slot. ``n`` keys fill exactly ``n`` slots, a lookup reads one pilot, and the pilots take two
bytes per key.
"""

from __future__ import annotations

import numpy as np

from cellarbook.llm.arrays import mix64, make_salts

PILOT_DTYPE = np.dtype("<i4")


def bucket_count(size: int) -> int:
    return size // 2 + 1


def buckets_of(keys: np.ndarray, size: int) -> np.ndarray:
    """Return the bucket index of each unsigned 64-bit key in a table of ``size`` slots."""
    return (mix64(keys) % bucket_count(size)).astype(np.int64)


def compute_slots(keys: np.ndarray, pilots: np.ndarray, size: int) -> np.ndarray:
    """Return each key's slot given its bucket's pilot. An unknown key gets another key's slot."""
    return np.where(
        pilots < 0, ~pilots, (mix64(keys + make_salts(pilots)) % size).astype(np.int64)
    )


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find pilots that map distinct keys one-to-one onto ``0 .. len(keys) - 1``."""
    size = len(keys)
    if not np.diff(np.sort(keys)).all():
        raise ValueError("a perfect hash needs distinct keys")
    buckets = buckets_of(keys, size)
    keys_by_bucket = keys[np.argsort(buckets)]
    bucket_sizes = np.bincount(buckets, minlength=bucket_count(size))
    bucket_offsets = np.cumsum(bucket_sizes) - bucket_sizes
    pilots = np.zeros(len(bucket_sizes), PILOT_DTYPE)
    occupied = np.zeros(size, bool)

    # Place the largest buckets first, while most slots are free. Equal-sized buckets are batched.
    for bucket_size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == bucket_size)
        while len(pending):
            bucket_keys = keys_by_bucket[
                bucket_offsets[pending, None] + np.arange(bucket_size)
            ]
            slots = compute_slots(bucket_keys, pilots[pending, None], size)
            is_first_occurrence = np.zeros(slots.shape, bool)
            is_first_occurrence.flat[np.unique(slots, return_index=True)[1]] = True
            placed = (is_first_occurrence & ~occupied[slots]).all(axis=1)
            occupied[slots[placed]] = True
            pending = pending[~placed]
            pilots[pending] += 1
    pilots[bucket_sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
