"""Deterministic Bernoulli sampling.

Examples are sampled by hashing the seed, the iteration, the local step and the example's key. The result does not
depend on partitioning, row order or task retries, and duplicates of an example are sampled together. The Spark and
NumPy implementations select the same examples, so the sampling operators return exactly the rows used in training.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42

# The five primes from the XXH64 specification, and the initial seed of Spark's xxhash64.
_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)
_SPARK_HASH_SEED = 42

_UNIFORM_BITS = 53


def check_fraction(fraction: float) -> None:
    if not 0.0 < fraction <= 1.0:
        raise ValueError(f"fraction must be above 0 and at most 1, got {fraction}")


def sampling_key(columns: Sequence[str]) -> Column:
    """Hash ``row_id``, together with ``shard_id`` if present, into an example's sampling key."""
    return (
        xxhash64("shard_id", "row_id") if "shard_id" in columns else xxhash64("row_id")
    )


def is_sampled(
    key: Column,
    fraction: float,
    seed: int,
    iteration: Column | int,
    step: Column | int = 0,
) -> Column:
    """Return true with probability ``fraction``. Step 0 selects the sample for a whole iteration."""
    check_fraction(fraction)
    row_hash = xxhash64(
        *(lit(part).cast("long") for part in (seed, iteration, step)), key
    )
    return shiftrightunsigned(row_hash, 64 - _UNIFORM_BITS) < int(
        fraction * 2**_UNIFORM_BITS
    )


def sample_mask(
    keys: np.ndarray, fraction: float, seed: int, iteration: int, step: int = 0
) -> np.ndarray:
    """NumPy equivalent of :func:`is_sampled` for an array of keys inside a task."""
    hashes = np.array([_SPARK_HASH_SEED], dtype=np.uint64)
    for part in ([seed], [iteration], [step], keys):
        hashes = _hash_longs(np.asarray(part, dtype=np.int64).view(np.uint64), hashes)
    return (hashes >> (64 - _UNIFORM_BITS)) < int(fraction * 2**_UNIFORM_BITS)


def _hash_longs(values: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Compute the XXH64 hash of each 8-byte value."""
    p1, p2, p3, p4, p5 = _PRIMES
    state = (seed + p5 + 8) ^ (_rotate_left(values * p2, 31) * p1)
    state = _rotate_left(state, 27) * p1 + p4
    state = (state ^ (state >> 33)) * p2
    state = (state ^ (state >> 29)) * p3
    return state ^ (state >> 32)


def _rotate_left(bits: np.ndarray, shift: int) -> np.ndarray:
    return (bits << shift) | (bits >> (64 - shift))
