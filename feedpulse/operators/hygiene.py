"""Ingest checks and deduplication of the event logs.

Validation judges every row on its own (repeated rows included) against an
ordered list of rules and tags the first one it breaks; clean and
quarantined rows together give back the input row for row. Deduplication
collapses the copies of one event, equal in every event column with NULL
equal to NULL, into one row that keeps the earliest load time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions import columns as C

UNSET_CLOCK_BEFORE = dt.datetime(2000, 1, 1, tzinfo=C.UTC)

FEED_EVENT_COLUMNS = ("user_id", "time", "action", "os", "gender", "age", "exp_group")
MESSAGE_EVENT_COLUMNS = ("user_id", "receiver_id", "time", "os", "gender", "age")


def first_broken_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first rule whose failure condition holds, else NULL."""
    reason = None
    for name, fails in rules:
        cond = F.coalesce(fails, F.lit(False))
        reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
    return reason


def feed_rules() -> list[tuple[str, Column]]:
    """Feed rules in order: exact action spelling, a set clock, no time after the load."""
    return [
        ("bad_action", ~F.col("action").isin("view", "like") | F.col("action").isNull()),
        ("unset_time", F.col("time") < F.lit(UNSET_CLOCK_BEFORE)),
        ("future_time", F.col("time") > F.col("inserted_at")),
    ]


def message_rules() -> list[tuple[str, Column]]:
    """Message rules in order: a recipient, a set clock, no time after the load."""
    return [
        ("no_receiver", F.col("receiver_id").isNull()),
        ("unset_time", F.col("time") < F.lit(UNSET_CLOCK_BEFORE)),
        ("future_time", F.col("time") > F.col("inserted_at")),
    ]


def split_valid(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)``: rows breaking no rule, and the others with ``reason``."""
    tagged = df.withColumn("reason", first_broken_rule(rules))
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull())
    return clean, quarantine


def deduplicate(df: DataFrame, event_columns: Sequence[str], loaded: str = "inserted_at") -> DataFrame:
    """One row per distinct event, keeping the smallest ``loaded`` time.

    A grouped ``min`` combines map-side, so copies collapse before the
    shuffle; grouping treats NULL as equal to NULL.
    """
    return df.groupBy(*event_columns).agg(F.min(loaded).alias(loaded)).select(*event_columns, loaded)
