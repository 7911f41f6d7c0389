"""The streaming jobs over the stored logs read as streams.

Each job reads both logs as file streams with their declared schemas, runs
until the available input is consumed, and returns what its sink table holds.
Each query's checkpoint sits next to its sink table, so running a job again
resumes from its saved offsets and state instead of starting over.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feedpulse.sources import sinks, tables
from feedpulse.streaming import alerts as A
from feedpulse.streaming import buckets as B
from feedpulse.streaming import incidents as I

# Version of the stateful plan. Saved state only fits the plan that wrote it,
# so a change to the streaming aggregation gets a new tag and with it a new
# sink and checkpoint instead of resuming from incompatible state.
PLAN_VERSION = "v5"


def _streams(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Both logs as file streams; ``max_files_per_trigger`` bounds a micro-batch.

    Replaying a log stored as many files with a bound lets the watermark close
    buckets batch by batch, so state holds only the open buckets.
    """
    options = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}
    feed = tables.stream_feed(spark, tables.table_path(data_dir, "feed_actions"), **options)
    messages = tables.stream_messages(spark, tables.table_path(data_dir, "message_actions"), **options)
    return feed, messages


def stream_bucket_metrics(
    spark: SparkSession, data_dir: str, lateness: str = "0 seconds", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Closed 15-minute buckets of both logs, maintained by a stream."""
    table = f"{sinks.dataset_folder(spark, data_dir)}/stream_buckets_{PLAN_VERSION}"
    logs = _streams(spark, data_dir, max_files_per_trigger)
    query = B.run_bucket_stream(*logs, table, sinks.stream_checkpoint(table), lateness)
    query.awaitTermination()
    return B.read_buckets(spark, table)


def _alert_stream(
    spark: SparkSession, data_dir: str, job: str, lateness: str, max_files_per_trigger: int | None, **options
) -> DataFrame:
    folder = sinks.dataset_folder(spark, data_dir)
    job = f"{job}_{PLAN_VERSION}"
    query = A.run_alert_stream(
        *_streams(spark, data_dir, max_files_per_trigger),
        bucket_table=f"{folder}/{job}_buckets",
        outbox=f"{folder}/{job}_outbox",
        checkpoint=sinks.stream_checkpoint(f"{folder}/{job}_outbox"),
        lateness=lateness,
        **options,
    )
    query.awaitTermination()
    return A.read_alerts(spark, f"{folder}/{job}_outbox")


def alert_stream(
    spark: SparkSession, data_dir: str, lateness: str = "0 seconds", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The alert job as a stream: each closed bucket judged once, alerts delivered once.

    Its verdicts equal the back-test's if no row arrives later than
    ``lateness`` behind the slower log's newest event, as when the whole log
    is one batch. Set it when ``max_files_per_trigger`` splits a log whose
    files follow arrival.
    """
    return _alert_stream(spark, data_dir, "alert_stream", lateness, max_files_per_trigger)


def alert_stream_live(
    spark: SparkSession,
    data_dir: str,
    lateness: str = "1 hour",
    max_files_per_trigger: int | None = None,
    every: str | None = None,
    start: dt.datetime = B.STREAM_START,
) -> DataFrame:
    """The alert stream with a live watermark: rows later than ``lateness``
    behind the newest event are dropped, verdicts are never revised.

    Events before ``start`` are left out, as are those of unset clocks. There
    is no last day; events dated after their arrival are left out too. With
    ``every`` (such as "15 minutes") the stream looks for new rows at that
    interval until it is stopped; without it, it ends with the stored input.
    """
    return _alert_stream(
        spark, data_dir, "alert_stream_live", lateness, max_files_per_trigger, end=None, start=start, available_now=every is None, processing_time=every
    )


def alert_incidents(
    spark: SparkSession, data_dir: str, lateness: str = "0 seconds", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The alert stream's alerts joined to incidents, with one notice when each opens and one when it closes."""
    folder = f"{sinks.dataset_folder(spark, data_dir)}/alert_incidents_{PLAN_VERSION}"
    steps = I.on_alerts(folder, f"{folder}_notices")
    _alert_stream(spark, data_dir, "alert_incidents_alerts", lateness, max_files_per_trigger, on_alerts=steps)
    return I.read_incidents(spark, folder)
