"""Joining many rows with one small row per group, without gathering a group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_spread(rows: DataFrame, per_group: DataFrame, keys: Sequence[str], spread_by: str, ways: int = 64) -> DataFrame:
    """Inner join of ``rows`` with ``per_group``, which has one row per ``keys``.

    Each group's rows are spread over ``ways`` join keys by a hash of column
    ``spread_by``, and its single row is repeated for each of them, so one
    large group is shared by many tasks.
    """
    slot = F.pmod(F.xxhash64(spread_by), F.lit(ways)).cast("int")
    repeated = per_group.withColumn("_slot", F.explode(F.sequence(F.lit(0), F.lit(ways - 1))))
    return rows.withColumn("_slot", slot).join(repeated, [*keys, "_slot"]).drop("_slot")
