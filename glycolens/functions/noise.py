"""Repeatable pseudo-random numbers keyed by content, not by partition.

``rand(seed)`` and ``randn(seed)`` depend on how rows are split into
partitions. Hashing (seed, key, column) instead gives every value its own
draw, identical on any cluster layout and on reruns.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def uniform(seed: int, key: Column, name: str, draw: int = 0) -> Column:
    """A uniform number in (0, 1) from xxHash64 of (seed, key, name, draw)."""
    h = F.xxhash64(F.lit(seed), key, F.lit(name), F.lit(draw))
    return (F.pmod(h, F.lit(2 ** 53)).cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def normal(seed: int, key: Column, name: str) -> Column:
    """A standard normal number (Box-Muller over two hashed uniforms)."""
    u1 = uniform(seed, key, name, 1)
    u2 = uniform(seed, key, name, 2)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def dropped(seed: int, key: Column, name: str, probability: float) -> Column:
    """True for a share ``probability`` of keys, independently per name."""
    return uniform(seed, key, name, 3) < F.lit(probability)
