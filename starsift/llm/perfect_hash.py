"""Minimal perfect hashing of 64-bit keys using hash-and-displace.

Keys are hashed into small buckets. Each bucket stores a pilot: the seed of a hash function that
maps its keys to free slots. A single-key bucket encodes its slot directly as a negative pilot, so
the last slots need no search. `n` keys fill exactly `n` slots, and a lookup reads a single pilot.
"""

import numpy as np

from starsift.llm.texts import mix64

PILOT_DTYPE = np.dtype("<i4")

# Each use of a key has its own hash seed. Non-negative seeds are reserved for pilots.
_PART, _BUCKET, _FINGERPRINT = -1, -2, -3


def partition_ids(keys: np.ndarray, n_partitions: int) -> np.ndarray:
    """Return each key's partition id. Each partition is an independent hash table."""
    return _bounded_hash(keys, _PART, n_partitions)


def key_fingerprints(keys: np.ndarray) -> np.ndarray:
    """Return 32-bit fingerprints, used to reject unknown keys that hash to a stored key's slot."""
    return _bounded_hash(keys, _FINGERPRINT, 1 << 32)


def bucket_count(n_keys: int) -> int:
    """Return the number of buckets, and therefore pilots, in a table of `n_keys` keys."""
    return n_keys // 2 + 1


def bucket_ids(keys: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's bucket id, which is the index of its pilot."""
    return _bounded_hash(keys, _BUCKET, bucket_count(n_keys))


def slot_indices(keys: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's slot, given its bucket's pilot."""
    return np.where(pilots < 0, ~pilots, _bounded_hash(keys, pilots, n_keys))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find pilots that map distinct keys one-to-one onto slots, placing the largest buckets first."""
    n_keys = len(keys)
    if len(np.unique(keys)) < n_keys:
        raise ValueError("A perfect hash needs distinct keys.")
    buckets = bucket_ids(keys, n_keys)
    sizes = np.bincount(buckets, minlength=bucket_count(n_keys))
    keys_by_bucket = keys[np.argsort(buckets)]
    offsets = np.cumsum(sizes) - sizes
    pilots = np.zeros(len(sizes), PILOT_DTYPE)
    occupied = np.zeros(n_keys, bool)
    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        while len(pending):
            pending_keys = keys_by_bucket[offsets[pending, None] + np.arange(size)]
            slots = slot_indices(pending_keys, pilots[pending, None], n_keys)
            is_first_occurrence = np.zeros(slots.size, bool)
            is_first_occurrence[np.unique(slots, return_index=True)[1]] = True
            placed = (is_first_occurrence.reshape(slots.shape) & ~occupied[slots]).all(
                axis=1
            )
            occupied[slots[placed]] = True
            pending = pending[~placed]
            pilots[pending] += 1
    pilots[sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots


def _bounded_hash(keys: np.ndarray, seed: np.ndarray | int, modulus: int) -> np.ndarray:
    salts = mix64(np.atleast_1d(seed).astype(np.int64).view(np.uint64))
    hashes = mix64(mix64(keys.astype(np.int64).view(np.uint64)) + salts)
    return (hashes % np.uint64(modulus)).astype(np.int64)
