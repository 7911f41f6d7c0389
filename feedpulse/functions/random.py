"""Repeatable seeds for random draws.

``rand(seed)`` depends on how rows are partitioned, so a re-planned or
retried task could draw differently. Draws here are seeded by a hash of
``(seed, keys...)`` of the row they belong to: the same seed and input give
the same draws on any cluster layout, and a lost task recomputes exactly
what it lost.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash64(seed: int, *keys: Column) -> Column:
    """A signed 64-bit hash of ``(seed, keys)``, used to seed a row's draws."""
    return F.xxhash64(F.lit(seed).cast("bigint"), *keys)
