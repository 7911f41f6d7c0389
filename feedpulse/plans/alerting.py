"""The 15-minute alert job and its building blocks, as runnable jobs.

A run at ``as_of`` builds the six metrics from 00:00 UTC of the day before up
to the last closed bucket, judges the latest bucket of each metric, and
delivers one message per alerted metric with its chart data. Outbox rows are
partitioned by run, so rerunning the same ``as_of`` replaces its messages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

from feedpulse.functions import columns as C
from feedpulse.operators import anomaly
from feedpulse.sources import sinks, tables

AS_OF = dt.datetime(2022, 12, 14, 3, 20, tzinfo=C.UTC)
HISTORY_START = dt.datetime(2022, 10, 24, tzinfo=C.UTC)
HISTORY_END = dt.datetime(2022, 12, 15, tzinfo=C.UTC)

ALERT_MESSAGE = StructType(
    [
        StructField("run", StringType()),
        StructField("as_of", TimestampType()),
        StructField("metric", StringType()),
        StructField("ts", TimestampType()),
        StructField("detector", StringType()),
        StructField("value", DoubleType()),
        StructField("compared_to", DoubleType()),
        StructField("deviation", DoubleType()),
        StructField("text", StringType()),
    ]
)

ALERT_CHART = StructType(
    [
        StructField("run", StringType()),
        StructField("metric", StringType()),
        StructField("detector", StringType()),
        StructField("ts", TimestampType()),
        StructField("value", DoubleType()),
        StructField("up", DoubleType()),
        StructField("low", DoubleType()),
        StructField("yesterday", DoubleType()),
    ]
)

VERDICT_COLUMNS = ("metric", "ts", "detector", "value", "compared_to", "deviation")


def _logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.read_feed(spark, data_dir), tables.read_messages(spark, data_dir)


def bucket_metrics(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, history_days: int = 1) -> DataFrame:
    """The alert run's six 15-minute metrics, buckets present in both logs.

    The range starts at 00:00 UTC ``history_days`` before ``as_of``'s date.
    """
    start, end = anomaly.alert_range(as_of, history_days)
    return anomaly.bucket_metrics(*_logs(spark, data_dir), start, end)


def bucket_metrics_filled(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, history_days: int = 1) -> DataFrame:
    """The alert run's metrics with every bucket of the range, empty ones as zeros."""
    start, end = anomaly.alert_range(as_of, history_days)
    return anomaly.bucket_metrics(*_logs(spark, data_dir), start, end, fill_gaps=True)


def bucket_metrics_history(
    spark: SparkSession, data_dir: str, start: dt.datetime = HISTORY_START, end: dt.datetime = HISTORY_END
) -> DataFrame:
    """The six metrics over the whole span of the logs."""
    return anomaly.bucket_metrics(*_logs(spark, data_dir), start, end)


def bucket_metrics_long(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The alert run's metrics as six ``(metric, ts, value)`` series."""
    return anomaly.to_long(bucket_metrics(spark, data_dir, as_of))


def iqr_bands(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, a: float = 3.0, n: int = 5) -> DataFrame:
    """Rolling interquartile bands and verdicts of every bucket of the alert run."""
    return anomaly.iqr_bands(bucket_metrics_long(spark, data_dir, as_of), a, n)


def seasonal_bands(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, a: float = 3.0, n: int = 5, period: int = 96
) -> DataFrame:
    """Seasonal sigma bands and verdicts of every bucket of the alert run."""
    return anomaly.seasonal_bands(bucket_metrics_long(spark, data_dir, as_of), a, n, period)


def detect_alerts(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Alerts on the latest bucket of each metric, with message text."""
    return anomaly.detect_alerts(bucket_metrics_long(spark, data_dir, as_of))


def detect_alerts_all_buckets(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The two-stage check applied to every bucket of the alert run."""
    return anomaly.judge(bucket_metrics_long(spark, data_dir, as_of), latest_only=False)


def detect_alerts_filled(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The latest-bucket check on gap-filled series (positions are time steps)."""
    return anomaly.judge(anomaly.to_long(bucket_metrics_filled(spark, data_dir, as_of)))


def alert_series(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Chart data of each alert of the run."""
    series = bucket_metrics_long(spark, data_dir, as_of)
    return anomaly.alert_series(series, anomaly.judge(series))


def alert_backtest(
    spark: SparkSession, data_dir: str, start: dt.datetime = HISTORY_START, end: dt.datetime = HISTORY_END
) -> DataFrame:
    """Every bucket of the whole history judged with only the rows up to it."""
    series = anomaly.to_long(bucket_metrics_history(spark, data_dir, start, end))
    return anomaly.judge(series, latest_only=False)


def alert_digest(
    spark: SparkSession, data_dir: str, start: dt.datetime = HISTORY_START, end: dt.datetime = HISTORY_END
) -> DataFrame:
    """How often each metric would have alerted, per UTC day and detector.

    Built on the back-test of the whole history: one row per (date, metric,
    detector) with at least one alert, with the number of alerting buckets
    and the largest deviation. Used to tune the detector thresholds.
    """
    verdicts = alert_backtest(spark, data_dir, start, end)
    return (
        verdicts.groupBy(C.utc_date("ts").alias("date"), "metric", "detector")
        .agg(F.count(F.lit(1)).alias("alerts"), F.max("deviation").alias("max_deviation"))
        .select("date", "metric", "detector", "alerts", "max_deviation")
    )


def alert_breakdown(
    spark: SparkSession, data_dir: str, start: dt.datetime = HISTORY_START, end: dt.datetime = HISTORY_END
) -> DataFrame:
    """Which users moved each alert of the history: every dimension value's change between the compared buckets."""
    series = anomaly.to_long(bucket_metrics_history(spark, data_dir, start, end))
    alerts = sinks.durable(anomaly.judge(series, latest_only=False, with_base=True))
    return anomaly.alert_breakdown(*_logs(spark, data_dir), alerts, start, end)


def segment_bucket_metrics(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The alert run's metrics per operating system (rows with a known os)."""
    start, end = anomaly.alert_range(as_of)
    return anomaly.bucket_metrics(*_logs(spark, data_dir), start, end, by=["os"])


def segment_alerts(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The latest-bucket check per (os, metric) series."""
    series = anomaly.to_long(segment_bucket_metrics(spark, data_dir, as_of), keys=["os"])
    verdicts = anomaly.judge(series, keys=["os", "metric"])
    return verdicts.select("os", *VERDICT_COLUMNS)


def outbox_folder(spark: SparkSession, data_dir: str) -> str:
    return f"{sinks.dataset_folder(spark, data_dir)}/outbox_alerts"


def chart_folder(spark: SparkSession, data_dir: str) -> str:
    return f"{sinks.dataset_folder(spark, data_dir)}/alert_charts"


def alert_run(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime = AS_OF,
    outbox: str | None = None,
    charts: str | None = None,
    history_days: int = 1,
    link: str | None = None,
) -> DataFrame:
    """The job run every 15 minutes: metrics, verdicts, messages and chart data.

    Messages end with ``link``, the address of a dashboard, if one is given.

    The bucket series (at most a few hundred rows a metric) is materialized
    once; verdicts and charts are computed from it and written to the run's
    outbox partition, which a rerun replaces.
    """
    as_of = C.as_utc(as_of)
    start, end = anomaly.alert_range(as_of, history_days)
    series = sinks.durable(anomaly.to_long(anomaly.bucket_metrics(*_logs(spark, data_dir), start, end)))
    alerts = sinks.durable(anomaly.detect_alerts(series, link=link))
    chart = anomaly.alert_series(series, alerts)
    key = {"run": sinks.run_key(as_of)}
    outbox = outbox or outbox_folder(spark, data_dir)
    sinks.replace_run(alerts.withColumn("as_of", F.lit(as_of)), outbox, key, ALERT_MESSAGE)
    sinks.replace_run(chart, charts or chart_folder(spark, data_dir), key, ALERT_CHART)
    delivered = sinks.read_run(spark, outbox, key, ALERT_MESSAGE)
    return delivered.select("as_of", *VERDICT_COLUMNS, "text")
