"""Small hand-built logs for tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feedpulse.sources import schemas

UTC = dt.timezone.utc


def at(day: str, hh: int = 12, mm: int = 0, ss: int = 0) -> dt.datetime:
    d = dt.date.fromisoformat(day)
    return dt.datetime(d.year, d.month, d.day, hh, mm, ss, tzinfo=UTC)


def feed(spark: SparkSession, rows) -> DataFrame:
    """Rows of (user_id, time, action, os, gender, age[, exp_group[, inserted_at]])."""
    full = []
    for r in rows:
        r = list(r)
        if len(r) < 7:
            r.append(0)
        if len(r) < 8:
            r.append(r[1])
        full.append(tuple(r))
    return spark.createDataFrame(full, schemas.FEED_ACTIONS)


def messages(spark: SparkSession, rows) -> DataFrame:
    """Rows of (user_id, receiver_id, time, os, gender, age[, inserted_at])."""
    full = [tuple(list(r) + [r[2]]) if len(r) < 7 else tuple(r) for r in rows]
    return spark.createDataFrame(full, schemas.MESSAGE_ACTIONS)


def example_a(spark: SparkSession, user5: int = 5) -> tuple[DataFrame, DataFrame]:
    """Five users on 2022-12-08, plus one view at 2022-12-09 00:00 that a load of the 8th excludes."""
    d = "2022-12-08"
    f = feed(
        spark,
        [
            (1, at(d, 9), "view", "iOS", 1, 25),
            (1, at(d, 10), "view", "iOS", 1, 25),
            (1, at(d, 11), "like", "iOS", 1, 25),
            (2, at(d, 9), "view", "Android", 0, 30),
            (user5, at(d, 9), "view", "iOS", 0, 30),
            (1, at("2022-12-09", 0), "view", "iOS", 1, 25),
        ],
    )
    m = messages(
        spark,
        [
            (1, 2, at(d, 12), "iOS", 1, 25),
            (1, 2, at(d, 13), "iOS", 1, 25),
            (1, 3, at(d, 14), "iOS", 1, 25),
            (3, 1, at(d, 15), "Android", 1, 25),
            (3, 4, at(d, 16), "Android", 1, 25),
        ],
    )
    return f, m


def write_logs(spark: SparkSession, folder: str, feed_df: DataFrame, messages_df: DataFrame, experiments_rows=None) -> str:
    feed_df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/feed_actions.parquet")
    messages_df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/message_actions.parquet")
    exp = spark.createDataFrame(experiments_rows or [], schemas.EXPERIMENTS)
    exp.coalesce(1).write.mode("overwrite").parquet(f"{folder}/experiments.parquet")
    return folder
