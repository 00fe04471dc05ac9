"""Seeded, key-derived randomness.

Random draws come from a seeded 64-bit hash of a row key, never from
``rand()`` or ``sample()``: the same key and seed give the same draw in every
task, after a retry on another executor and whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(1 << 53)


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """64-bit xxHash of the seed followed by the key columns."""
    return F.xxhash64(F.lit(int(seed)), *cols)


def unit_uniform(seed: int, *cols: Column | str) -> Column:
    """A draw in [0, 1) that depends only on the seed and the key."""
    h = seeded_hash(seed, *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def hash_bucket(seed: int, bits: int, *cols: Column | str) -> Column:
    """Top ``bits`` bits of the seeded hash, as a bucket number in [0, 2^bits)."""
    return F.shiftrightunsigned(seeded_hash(seed, *cols), 64 - bits).cast("int")
