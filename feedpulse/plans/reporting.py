"""The daily feed and app reports, as runnable jobs.

Each report runs at ``as_of`` over the seven complete days before it, builds
its KPI tables, headline and chart series, and delivers one message row per
run to an outbox table. Outbox and series partitions are keyed by report and
run, so a rerun replaces its delivery instead of adding a second one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from feedpulse.functions import columns as C
from feedpulse.operators import audience, reports
from feedpulse.sources import sinks, tables

AS_OF = dt.datetime(2022, 12, 14, 11, 0, tzinfo=C.UTC)
DAYS = 7
HISTORY = (dt.date(2022, 10, 24), dt.date(2022, 12, 14))

FEED_MESSAGE = StructType(
    [
        StructField("report", StringType()),
        StructField("run", StringType()),
        StructField("as_of", TimestampType()),
        StructField("date", DateType()),
        StructField("users", LongType()),
        StructField("views", LongType()),
        StructField("likes", LongType()),
        StructField("ctr", DoubleType()),
        StructField("text", StringType()),
    ]
)

APP_MESSAGE = StructType(
    [
        StructField("report", StringType()),
        StructField("run", StringType()),
        StructField("as_of", TimestampType()),
        StructField("date", DateType()),
        StructField("users_single_service", LongType()),
        StructField("users_total", LongType()),
        StructField("views", LongType()),
        StructField("likes", LongType()),
        StructField("messages", LongType()),
        StructField("text", StringType()),
    ]
)

SERIES = StructType(
    [
        StructField("report", StringType()),
        StructField("run", StringType()),
        StructField("chart", StringType()),
        StructField("series", StringType()),
        StructField("date", DateType()),
        StructField("value", DoubleType()),
    ]
)


def daily_feed_kpis(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, days: int = DAYS) -> DataFrame:
    """Daily active feed users, views, likes and CTR over the report window."""
    return reports.daily_feed_kpis(tables.read_feed(spark, data_dir), as_of, days)


def daily_feed_kpis_approx(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, days: int = DAYS) -> DataFrame:
    """As ``daily_feed_kpis`` with a HyperLogLog++ estimate of daily active users."""
    return reports.daily_feed_kpis(tables.read_feed(spark, data_dir), as_of, days, approx=True)


def daily_feed_kpis_by_group(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, days: int = DAYS) -> DataFrame:
    """The feed KPIs per date and experiment group."""
    kpis = reports.daily_feed_kpis(tables.read_feed(spark, data_dir), as_of, days, by=["exp_group"])
    return kpis.select("date", "exp_group", "users", "views", "likes", "ctr")


def feed_headline(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, days: int = DAYS) -> DataFrame:
    """The feed report's headline row for the latest day."""
    return reports.feed_headline(daily_feed_kpis(spark, data_dir, as_of, days))


def audience_segments(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, days: int = DAYS) -> DataFrame:
    """Feed-only, messenger-only and both-service users per day."""
    return reports.audience_segments(tables.read_feed(spark, data_dir), tables.read_messages(spark, data_dir), as_of, days)


def daily_activity(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, days: int = DAYS) -> DataFrame:
    """Views, likes and messages per day seen in both logs."""
    return reports.daily_activity(tables.read_feed(spark, data_dir), tables.read_messages(spark, data_dir), as_of, days)


def _daily_totals(spark: SparkSession, data_dir: str, as_of: dt.datetime, days: int) -> DataFrame:
    """One stored row per day, read by every table of a report."""
    return sinks.durable(reports.daily_totals(tables.read_feed(spark, data_dir), tables.read_messages(spark, data_dir), as_of, days))


def app_headline(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, days: int = DAYS) -> DataFrame:
    """The app report's headline row for the latest day."""
    totals = _daily_totals(spark, data_dir, as_of, days)
    return reports.app_headline(reports.segments_of(totals), reports.activity_of(totals))


def report_series(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, days: int = DAYS) -> DataFrame:
    """All ten chart lines of both reports as one long table."""
    totals = _daily_totals(spark, data_dir, as_of, days)
    return reports.report_series(reports.kpis_of(totals), reports.segments_of(totals), reports.activity_of(totals))


def _active_days(spark: SparkSession, data_dir: str, first: dt.date, last: dt.date) -> DataFrame:
    return audience.active_days(tables.read_feed(spark, data_dir), tables.read_messages(spark, data_dir), first, last)


def audience_growth(spark: SparkSession, data_dir: str, first: dt.date = HISTORY[0], last: dt.date = HISTORY[1]) -> DataFrame:
    """Daily, weekly and monthly active users with the new, returned and lost users behind each change."""
    return audience.audience_growth(_active_days(spark, data_dir, first, last), first, last)


def retention_cohorts(spark: SparkSession, data_dir: str, first: dt.date = HISTORY[0], last: dt.date = HISTORY[1]) -> DataFrame:
    """How many of each day's new users were active again on every later day."""
    return audience.retention_cohorts(_active_days(spark, data_dir, first, last), last)


def outbox_folder(spark: SparkSession, data_dir: str, report: str) -> str:
    """The outbox table of one report (one schema per report)."""
    return f"{sinks.dataset_folder(spark, data_dir)}/outbox_{report}"


def series_folder(spark: SparkSession, data_dir: str) -> str:
    """The chart series table shared by the reports."""
    return f"{sinks.dataset_folder(spark, data_dir)}/report_series"


def _deliver(message: DataFrame, series: DataFrame, report: str, as_of: dt.datetime, outbox: str, charts: str, schema: StructType) -> DataFrame:
    run = sinks.run_key(as_of)
    key = {"report": report, "run": run}
    stamped = message.withColumn("as_of", F.lit(as_of))
    sinks.replace_run(stamped, outbox, key, schema)
    sinks.replace_run(series, charts, key, SERIES)
    delivered = sinks.read_run(message.sparkSession, outbox, key, schema)
    return delivered


def feed_daily_report(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, outbox: str | None = None, charts: str | None = None
) -> DataFrame:
    """The daily feed report job: KPIs, headline and chart data, delivered once per run."""
    as_of = C.as_utc(as_of)
    feed = tables.read_feed(spark, data_dir)
    kpis = sinks.durable(reports.daily_feed_kpis(feed, as_of, DAYS))
    headline = reports.feed_headline(kpis)
    series = reports.report_series(kpis, None, None)
    delivered = _deliver(
        headline, series, "feed_daily", as_of, outbox or outbox_folder(spark, data_dir, "feed_daily"), charts or series_folder(spark, data_dir), FEED_MESSAGE
    )
    return delivered.select("report", "as_of", "date", "users", "views", "likes", "ctr", "text")


def app_daily_report(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, outbox: str | None = None, charts: str | None = None
) -> DataFrame:
    """The daily app report job: segments, activity, headline and chart data, delivered once per run."""
    as_of = C.as_utc(as_of)
    totals = _daily_totals(spark, data_dir, as_of, DAYS)
    segments, activity = reports.segments_of(totals), reports.activity_of(totals)
    headline = reports.app_headline(segments, activity)
    series = reports.report_series(None, segments, activity)
    delivered = _deliver(
        headline, series, "app_daily", as_of, outbox or outbox_folder(spark, data_dir, "app_daily"), charts or series_folder(spark, data_dir), APP_MESSAGE
    )
    return delivered.select(
        "report", "as_of", "date", "users_single_service", "users_total", "views", "likes", "messages", "text"
    )
