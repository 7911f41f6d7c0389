"""The streaming jobs equal the batch jobs on closed buckets, also after a restart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from feedpulse.operators import anomaly
from feedpulse.sources import tables
from feedpulse.streaming import alerts as A
from feedpulse.streaming import buckets as B


def split(spark, src: str, dst: str, parts: int) -> None:
    """Write a log as ``parts`` files in load order, one per stream batch."""
    df = spark.read.parquet(src)
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("inserted_at")))
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{dst}/part={p:03d}")


def streams(spark, folder):
    f = tables.stream_feed(spark, f"{folder}/feed", maxFilesPerTrigger=1, recursiveFileLookup="true")
    m = tables.stream_messages(spark, f"{folder}/messages", maxFilesPerTrigger=1, recursiveFileLookup="true")
    return f, m


def test_stream_equals_batch_and_survives_restart(spark, sf0001, scratch_dir):
    src = f"{scratch_dir}/src"
    split(spark, f"{sf0001}/feed_actions.parquet", f"{src}/feed", 1)
    split(spark, f"{sf0001}/message_actions.parquet", f"{src}/messages", 1)
    table, outbox, ckpt = f"{scratch_dir}/buckets", f"{scratch_dir}/outbox", f"{scratch_dir}/ckpt"
    A.run_alert_stream(*streams(spark, src), table, outbox, ckpt).awaitTermination()
    # Restart on the same checkpoint: nothing new, nothing repeated.
    A.run_alert_stream(*streams(spark, src), table, outbox, ckpt).awaitTermination()
    got = B.read_buckets(spark, table)
    feed, msgs = tables.read_feed(spark, sf0001), tables.read_messages(spark, sf0001)
    batch = anomaly.bucket_metrics(feed, msgs, B.STREAM_START, B.STREAM_END)
    last = batch.agg(F.max("ts")).first()[0]
    assert got.exceptAll(batch).count() == 0
    assert batch.where(F.col("ts") < F.lit(last)).exceptAll(got).count() == 0
    alerts = A.read_alerts(spark, outbox).drop("text")
    # Every bucket the stream closed is judged; the newest bucket may still be open.
    backtest = anomaly.judge(anomaly.to_long(batch), latest_only=False).join(got.select("ts"), "ts", "left_semi").select(*alerts.columns)
    assert alerts.exceptAll(backtest).count() == 0 and backtest.exceptAll(alerts).count() == 0


def test_restart_mid_stream_gives_the_same_buckets(spark, sf0001, scratch_dir):
    src = f"{scratch_dir}/src"
    split(spark, f"{sf0001}/feed_actions.parquet", f"{src}/feed", 4)
    split(spark, f"{sf0001}/message_actions.parquet", f"{src}/messages", 4)
    whole = f"{scratch_dir}/whole"
    B.run_bucket_stream(*streams(spark, src), whole, f"{scratch_dir}/c1", lateness="3 days").awaitTermination()

    partial = f"{scratch_dir}/partial_src"
    for log in ("feed", "messages"):
        for p in (1, 2):
            spark.read.parquet(f"{src}/{log}/part={p:03d}").coalesce(1).write.parquet(f"{partial}/{log}/part={p:03d}")
    staged = f"{scratch_dir}/staged"
    B.run_bucket_stream(*streams(spark, partial), staged, f"{scratch_dir}/c2", lateness="3 days").awaitTermination()
    for log in ("feed", "messages"):
        for p in (3, 4):
            spark.read.parquet(f"{src}/{log}/part={p:03d}").coalesce(1).write.parquet(f"{partial}/{log}/part={p:03d}")
    B.run_bucket_stream(*streams(spark, partial), staged, f"{scratch_dir}/c2", lateness="3 days").awaitTermination()
    a, b = B.read_buckets(spark, whole), B.read_buckets(spark, staged)
    assert a.count() > 0 and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert b.groupBy("ts").count().where("count > 1").count() == 0


def test_live_stream_only_drops_late_rows(spark, sf0001, scratch_dir):
    src = f"{scratch_dir}/src"
    split(spark, f"{sf0001}/feed_actions.parquet", f"{src}/feed", 6)
    split(spark, f"{sf0001}/message_actions.parquet", f"{src}/messages", 6)
    table = f"{scratch_dir}/live"
    B.run_bucket_stream(*streams(spark, src), table, f"{scratch_dir}/ck", lateness="15 minutes").awaitTermination()
    live = B.read_buckets(spark, table)
    feed, msgs = tables.read_feed(spark, sf0001), tables.read_messages(spark, sf0001)
    batch = anomaly.bucket_metrics(feed, msgs, B.STREAM_START, B.STREAM_END)
    # Late rows are dropped, never added: every live bucket exists in the batch
    # metrics with counts at least as large, and no bucket is emitted twice.
    joined = live.alias("l").join(batch.alias("b"), "ts", "left")
    assert joined.where(F.col("b.messages").isNull()).count() == 0
    for c in ("feed_users", "views", "likes", "message_users", "messages"):
        assert joined.where(F.col(f"l.{c}") > F.col(f"b.{c}")).count() == 0
    assert live.groupBy("ts").count().where("count > 1").count() == 0
    assert live.count() > 0


def test_a_log_that_is_behind_keeps_its_buckets(spark, scratch_dir):
    """Two made-up logs in order of time; messages come three files behind the feed."""
    start = dt.datetime(2022, 12, 20)  # the live stream has no last day
    feed, messages = f"{scratch_dir}/feed", f"{scratch_dir}/messages"
    for n in range(12):
        times = [(start + dt.timedelta(minutes=15 * (2 * n + i // 4) + i % 4),) for i in range(8)]
        rows = spark.createDataFrame(times, "time timestamp").withColumn("inserted_at", F.col("time"))
        rows = rows.selectExpr("1L as user_id", "time", "'view' as action", "'iOS' as os", "1 as gender", "20 as age", "1 as exp_group", "inserted_at")
        rows.coalesce(1).write.parquet(f"{feed}/part={n:03d}")
        if n >= 3:
            old = rows.withColumn("time", F.col("time") - F.expr("interval 90 minutes")).withColumn("inserted_at", F.col("time"))
            old.selectExpr("1L as user_id", "2L as receiver_id", "time", "os", "gender", "age", "inserted_at").coalesce(1).write.parquet(f"{messages}/part={n:03d}")
    table = f"{scratch_dir}/buckets"
    B.run_bucket_stream(*streams(spark, scratch_dir), table, f"{scratch_dir}/ck", end=None).awaitTermination()
    closed = B.read_buckets(spark, table)
    # Messages span 18 buckets from 00:00; the newest is still open.
    assert closed.count() == 17
    assert {(r["views"], r["messages"]) for r in closed.collect()} == {(4, 4)}


def test_state_of_a_bucket_does_not_grow_by_a_row_for_each_user(spark, scratch_dir):
    """Made-up logs: 1,000 users in each of two buckets, each acting twice."""
    start = dt.datetime(2022, 12, 8)
    rows = spark.range(4000).selectExpr("id % 1000 as user_id", f"timestamp'{start}' + make_dt_interval(0, 0, 15 * int(id div 2000)) as time", "'view' as action", "'iOS' as os", "1 as gender", "20 as age", "1 as exp_group")
    rows = rows.withColumn("inserted_at", F.col("time"))
    rows.coalesce(1).write.parquet(f"{scratch_dir}/feed/part=0")
    rows.selectExpr("user_id", "2L as receiver_id", "time", "os", "gender", "age", "inserted_at").coalesce(1).write.parquet(f"{scratch_dir}/messages/part=0")
    query = B.run_bucket_stream(*streams(spark, scratch_dir), f"{scratch_dir}/buckets", f"{scratch_dir}/ck")
    query.awaitTermination()
    closed = B.read_buckets(spark, f"{scratch_dir}/buckets").collect()
    assert [(r["feed_users"], r["views"], r["message_users"], r["messages"]) for r in closed] == [(1000, 2000, 1000, 2000)]
    most = max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress)
    assert 0 < most <= 2 * 2 * B.USER_PARTS


def test_alerts_of_many_batches_equal_one_check_of_their_buckets(spark, sf0001, scratch_dir):
    src = f"{scratch_dir}/src"
    split(spark, f"{sf0001}/feed_actions.parquet", f"{src}/feed", 5)
    split(spark, f"{sf0001}/message_actions.parquet", f"{src}/messages", 5)
    table, outbox = f"{scratch_dir}/buckets", f"{scratch_dir}/outbox"
    A.run_alert_stream(*streams(spark, src), table, outbox, f"{scratch_dir}/ck", lateness="2 days").awaitTermination()
    alerts = A.read_alerts(spark, outbox).drop("text")
    whole = anomaly.judge(anomaly.to_long(B.read_buckets(spark, table)), latest_only=False).select(*alerts.columns)
    assert spark.read.parquet(table).select("batch").distinct().count() > 2
    assert alerts.count() > 0 and alerts.exceptAll(whole).count() == 0 and whole.exceptAll(alerts).count() == 0
