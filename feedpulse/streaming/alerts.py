"""The alert job as one continuous stream.

Closed buckets from :mod:`feedpulse.streaming.buckets` are judged once, by
the two-stage check over the series up to each of them. The rows a verdict
needs besides the new buckets are the last ``period + n`` before them; each
micro-batch leaves these for the next one, so its cost does not grow with the
stored history. Alerts are written to the outbox partition of the batch,
replacing it on replay, so a verdict is delivered once and never reopened.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from feedpulse.operators import anomaly
from feedpulse.sources import sinks
from feedpulse.streaming import buckets as B

ALERTS = StructType(
    [
        StructField("metric", StringType()),
        StructField("ts", TimestampType()),
        StructField("detector", StringType()),
        StructField("value", DoubleType()),
        StructField("compared_to", DoubleType()),
        StructField("deviation", DoubleType()),
        StructField("text", StringType()),
    ]
)


PERIOD, NEIGHBOURS = 96, 5


def judge_new_buckets(earlier: DataFrame, new: DataFrame, a: float = 3.0, n: int = NEIGHBOURS, period: int = PERIOD) -> DataFrame:
    """Alerts for the buckets of ``new``, each judged with only the rows up to
    it; ``earlier`` holds the last ``period + n`` buckets before them."""
    verdicts = anomaly.judge(anomaly.to_long(earlier.unionByName(new)), a, n, period, latest_only=False)
    return verdicts.join(new, "ts", "left_semi").withColumn("text", anomaly.alert_text()).select(*ALERTS.fieldNames())


def run_alert_stream(
    feed: DataFrame,
    messages: DataFrame,
    bucket_table: str,
    outbox: str,
    checkpoint: str,
    lateness: str = "0 seconds",
    available_now: bool = True,
    processing_time: str | None = None,
    end: dt.datetime | None = B.STREAM_END,
    start: dt.datetime = B.STREAM_START,
    on_alerts: Callable[[DataFrame, DataFrame, int], None] | None = None,
):
    """Start the alert stream; returns the streaming query.

    ``on_alerts(alerts, buckets, batch_id)`` runs after each batch's alerts are stored.
    """

    def on_buckets(new: DataFrame, batch_id: int) -> None:
        # Two folders in turn: a replayed batch still finds what the one before it left.
        def recent(batch: int) -> str:
            return f"{bucket_table}_recent/turn={batch % 2}"

        earlier = sinks.read_table(new.sparkSession, recent(batch_id - 1), B.BUCKETS)
        judge_new_buckets(earlier, new).write.mode("overwrite").parquet(f"{outbox}/batch={batch_id}")
        last = earlier.unionByName(new).orderBy(F.col("ts").desc()).limit(PERIOD + NEIGHBOURS)
        last.write.mode("overwrite").parquet(recent(batch_id))
        if on_alerts is not None:
            on_alerts(new.sparkSession.read.schema(ALERTS).parquet(f"{outbox}/batch={batch_id}"), new, batch_id)

    return B.run_bucket_stream(
        feed,
        messages,
        bucket_table,
        checkpoint,
        lateness=lateness,
        on_buckets=on_buckets,
        available_now=available_now,
        processing_time=processing_time,
        end=end,
        start=start,
    )


def read_alerts(spark: SparkSession, outbox: str) -> DataFrame:
    """All alerts delivered by the stream."""
    return sinks.read_table(spark, outbox, StructType(ALERTS.fields + [StructField("batch", LongType())])).drop("batch")
