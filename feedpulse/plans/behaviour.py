"""How people use the feed and the messenger, as jobs over both logs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions import columns as C
from feedpulse.operators import audience, contacts, history, lifecycle, visits
from feedpulse.plans.reporting import HISTORY
from feedpulse.sources import sinks, tables


def _messages(spark: SparkSession, data_dir: str, first: dt.date, last: dt.date) -> DataFrame:
    return tables.read_messages(spark, data_dir).where(C.on_days("time", first, last))


def _feed(spark: SparkSession, data_dir: str, first: dt.date, last: dt.date) -> DataFrame:
    return tables.read_feed(spark, data_dir).where(C.on_days("time", first, last))


def reply_times(spark: SparkSession, data_dir: str, first: dt.date = HISTORY[0], last: dt.date = HISTORY[1]) -> DataFrame:
    """Each message with the first later message back from its receiver."""
    return contacts.reply_times(_messages(spark, data_dir, first, last))


def feed_return_after_message(spark: SparkSession, data_dir: str, first: dt.date = HISTORY[0], last: dt.date = HISTORY[1]) -> DataFrame:
    """For each message, whether its receiver came back to the feed within 30 minutes."""
    day = dt.timedelta(days=1)
    return visits.feed_return_after_message(_feed(spark, data_dir, first - day, last + day), _messages(spark, data_dir, first, last))


def feed_sessions(spark: SparkSession, data_dir: str, first: dt.date = HISTORY[0], last: dt.date = HISTORY[1]) -> DataFrame:
    """Every visit to the feed with its length, views and likes."""
    return visits.feed_sessions(_feed(spark, data_dir, first, last))


def attribute_history(spark: SparkSession, data_dir: str, first: dt.date = HISTORY[0], last: dt.date = HISTORY[1], path: str | None = None) -> DataFrame:
    """Write every user's platform, gender and age as a table of periods; returns the written table."""
    path = path or f"{sinks.dataset_folder(spark, data_dir)}/attribute_history"
    periods = history.attribute_history(_feed(spark, data_dir, first, last), _messages(spark, data_dir, first, last))
    periods.write.mode("overwrite").parquet(path)
    return spark.read.schema(periods.schema).parquet(path)


def store_daily_audience(spark: SparkSession, data_dir: str, first: dt.date, last: dt.date, path: str) -> None:
    """Summarize the active users of each day and segment, replacing the days from ``first`` to ``last`` in the table at ``path``."""
    summaries = sinks.durable(audience.daily_audience(_feed(spark, data_dir, first, last), _messages(spark, data_dir, first, last)))
    days = [first + dt.timedelta(days=n) for n in range((last - first).days + 1)]
    sinks.overwrite_partitions(summaries, path, "event_date", days, audience.DAILY_AUDIENCE)


def active_users_by_range(
    spark: SparkSession,
    data_dir: str,
    ranges: Sequence[tuple[dt.date, dt.date]] | None = None,
    first: dt.date = HISTORY[0],
    last: dt.date = HISTORY[1],
    path: str | None = None,
) -> DataFrame:
    """Store the summaries of all days, then answer every range from them alone.

    Without ``ranges``, these are the 1, 7 and 28 days ending with each date.
    """
    path = path or f"{sinks.dataset_folder(spark, data_dir)}/daily_audience"
    store_daily_audience(spark, data_dir, first, last, path)
    if ranges is None:
        ends = [first + dt.timedelta(days=n) for n in range((last - first).days + 1)]
        ranges = [(end - dt.timedelta(days=days - 1), end) for end in ends for days in (1, 7, 28)]
    return audience.active_users(sinks.read_table(spark, path, audience.DAILY_AUDIENCE), ranges)


def contact_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each user's contacts are also in contact with each other."""
    return contacts.contact_triangles(tables.read_messages(spark, data_dir))


def dominant_accounts(spark: SparkSession, data_dir: str, share: float = 0.05, first: dt.date = HISTORY[0], last: dt.date = HISTORY[1]) -> DataFrame:
    """Accounts that make up at least ``share`` of a 15-minute bucket or a day of either log."""
    logs = {"feed": _feed(spark, data_dir, first, last), "messages": _messages(spark, data_dir, first, last)}
    return audience.dominant_accounts(logs, share)


def message_flow(spark: SparkSession, data_dir: str, first: dt.date = HISTORY[0], last: dt.date = HISTORY[1]) -> DataFrame:
    """Messages between platforms, genders and ages, as sender and recipient had them at the time."""
    messages = _messages(spark, data_dir, first, last)
    periods = sinks.durable(history.attribute_history(_feed(spark, data_dir, first, last), messages))
    return history.message_flow(messages, periods)


def activation_funnel(spark: SparkSession, data_dir: str, first: dt.date = HISTORY[0], last: dt.date = HISTORY[1]) -> DataFrame:
    """How many of each day's newcomers like a post and then write a message in their first week."""
    return lifecycle.activation_funnel(_feed(spark, data_dir, first, last), _messages(spark, data_dir, first, last))


def churn_scores(spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2022, 12, 7), horizon: int = 7) -> DataFrame:
    """How likely each recently active user is to stay away for the days after ``cutoff``."""
    logs = [read(spark, data_dir).where(C.on_days("time", HISTORY[0], cutoff)) for read in (tables.read_feed, tables.read_messages)]
    return lifecycle.churn_scores(logs, cutoff, horizon)
