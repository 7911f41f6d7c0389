"""The six 15-minute metrics maintained continuously from both logs.

Both logs are read as streams, tagged with their source and unioned. One
stateful aggregation keyed by (15-minute window, log, part of the users) holds
the open buckets; the watermark closes a bucket and emits all of its parts in
one micro-batch (they share the window end), so ``foreachBatch`` can add them
up per bucket with a plain batch aggregate. State is the counters of each part
and the ids of its users, eight bytes for each user of an open bucket; a hot
account is one id, however many rows it has.

Each micro-batch writes its buckets to the partition ``batch=<id>`` of the
bucket table with overwrite, so a batch replayed after a restart replaces
its own output and no bucket is stored twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType, TimestampType

from feedpulse.functions import columns as C
from feedpulse.sources import sinks

BUCKETS = StructType(
    [
        StructField("ts", TimestampType()),
        StructField("feed_users", LongType()),
        StructField("views", LongType()),
        StructField("likes", LongType()),
        StructField("ctr", DoubleType()),
        StructField("message_users", LongType()),
        StructField("messages", LongType()),
    ]
)

#: Parts into which a hash deals the users of a bucket, so that a busy bucket is shared by many tasks.
USER_PARTS = 64

STREAM_START = dt.datetime(2022, 10, 24, tzinfo=C.UTC)
STREAM_END = dt.datetime(2022, 12, 15, tzinfo=C.UTC)


def user_buckets(
    feed: DataFrame,
    messages: DataFrame,
    start: dt.datetime = STREAM_START,
    end: dt.datetime | None = STREAM_END,
    lateness: str = "0 seconds",
    bucket: str = "15 minutes",
) -> DataFrame:
    """Streaming counts per bucket, log and part of the users, emitted when the bucket closes.

    Every user is in one part of a bucket, so the parts' ``users`` add up.

    Rows with ``time`` outside ``[start, end)`` are dropped before the
    watermark, so unset or far-future clocks never move event time; without an
    ``end``, rows dated after their arrival are. Each log has its own
    watermark, ``lateness`` behind its newest event, and the slower log's
    closes buckets and drops late rows.
    """
    until = F.col("time") <= F.col("inserted_at") if end is None else F.col("time") < F.lit(C.as_utc(end))
    wanted = (F.col("time") >= F.lit(C.as_utc(start))) & until
    f = feed.where(wanted).withWatermark("time", lateness).select(
        F.lit(True).alias("is_feed"),
        "user_id",
        "time",
        (F.col("action") == "view").cast("long").alias("is_view"),
        (F.col("action") == "like").cast("long").alias("is_like"),
    )
    m = messages.where(wanted).withWatermark("time", lateness).select(
        F.lit(False).alias("is_feed"),
        "user_id",
        "time",
        F.lit(0).cast("long").alias("is_view"),
        F.lit(0).cast("long").alias("is_like"),
    )
    events = f.unionByName(m)
    part = F.pmod(F.xxhash64("user_id"), F.lit(USER_PARTS)).cast("int").alias("part")
    counts = events.groupBy(F.window("time", bucket).alias("window"), "is_feed", part).agg(
        F.collect_set("user_id").alias("ids"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.coalesce(F.col("is_view"), F.lit(0))).alias("views"),
        F.sum(F.coalesce(F.col("is_like"), F.lit(0))).alias("likes"),
    )
    return counts.select("window", "is_feed", F.size("ids").cast("long").alias("users"), "rows", "views", "likes")


def close_buckets(parts: DataFrame) -> DataFrame:
    """Bucket metrics from one micro-batch of closed parts.

    Keeps the buckets present in both logs, as the batch metrics do.
    """
    is_feed = F.col("is_feed")
    agg = parts.groupBy(F.col("window.start").alias("ts")).agg(
        F.sum(F.when(is_feed, F.col("users"))).alias("feed_users"),
        F.sum(F.when(is_feed, F.col("views"))).alias("views"),
        F.sum(F.when(is_feed, F.col("likes"))).alias("likes"),
        F.sum(F.when(~is_feed, F.col("users"))).alias("message_users"),
        F.sum(F.when(~is_feed, F.col("rows"))).alias("messages"),
    )
    both = agg.where(F.col("feed_users").isNotNull() & F.col("message_users").isNotNull())
    return both.withColumn("ctr", C.ratio("likes", "views")).select(*BUCKETS.fieldNames())


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Store one micro-batch's rows as partition ``batch=<id>`` (replacing it)."""
    df.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")


def read_buckets(spark: SparkSession, table: str) -> DataFrame:
    """All stored buckets of a bucket table."""
    return sinks.read_table(spark, table, StructType(BUCKETS.fields + [StructField("batch", LongType())])).drop("batch")


def run_bucket_stream(
    feed: DataFrame,
    messages: DataFrame,
    table: str,
    checkpoint: str,
    lateness: str = "0 seconds",
    on_buckets: Callable[[DataFrame, int], None] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    end: dt.datetime | None = STREAM_END,
    start: dt.datetime = STREAM_START,
):
    """Start the bucket stream writing to ``table``; returns the query.

    ``on_buckets(buckets, batch_id)`` runs after each batch's buckets are
    stored (the alert stream judges them there). With ``available_now`` the
    query processes what is available and stops. ``start`` and ``end`` are as in
    :func:`user_buckets`.
    """

    def each_batch(parts: DataFrame, batch_id: int) -> None:
        buckets = close_buckets(parts)
        write_batch(buckets, table, batch_id)
        if on_buckets is not None:
            on_buckets(read_batch(parts.sparkSession, table, batch_id), batch_id)

    writer = user_buckets(feed, messages, start, end, lateness).writeStream.outputMode("append").foreachBatch(each_batch)
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_batch(spark: SparkSession, table: str, batch_id: int) -> DataFrame:
    return spark.read.schema(BUCKETS).parquet(f"{table}/batch={batch_id}")
