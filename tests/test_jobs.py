"""Stored tables: day loads, appends, backfill, late-day reloads and outboxes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedpulse.plans import alerting, daily, ingest, reporting
from feedpulse.sources import schemas, sinks

from builders import at, example_a, feed, write_logs


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def logs(spark, scratch_dir):
    f, m = example_a(spark)
    extra_f = feed(spark, [(9, at("2022-12-07", 8), "view", "iOS", 1, 40, 0, at("2022-12-11"))])
    return write_logs(spark, f"{scratch_dir}/logs", f.unionByName(extra_f), m)


def test_day_load_replaces_only_its_day_and_is_idempotent(spark, logs, scratch_dir):
    target = f"{scratch_dir}/slices"
    first = rows(daily.daily_slices_load(spark, logs, day=dt.date(2022, 12, 8), target=target))
    daily.daily_slices_load(spark, logs, day=dt.date(2022, 12, 7), target=target)
    again = rows(daily.daily_slices_load(spark, logs, as_of=dt.datetime(2022, 12, 9, 23, tzinfo=dt.timezone.utc), target=target))
    assert first == again and len(first) == 6
    table = sinks.read_table(spark, target, schemas.DIMENSION_SLICES)
    assert table.where("event_date = date'2022-12-07'").count() == 3
    assert table.count() == 9


def test_empty_day_leaves_an_empty_partition(spark, logs, scratch_dir):
    target = f"{scratch_dir}/slices"
    assert daily.daily_slices_load(spark, logs, day=dt.date(2022, 12, 1), target=target).count() == 0
    assert sinks.read_table(spark, target, schemas.DIMENSION_SLICES).count() == 0


def test_append_keeps_earlier_rows(spark, logs, scratch_dir):
    target = f"{scratch_dir}/appended"
    one = rows(daily.daily_slices_append(spark, logs, day=dt.date(2022, 12, 8), target=target))
    daily.daily_slices_append(spark, logs, day=dt.date(2022, 12, 8), target=target)
    table = sinks.read_table(spark, target, schemas.DIMENSION_SLICES)
    assert rows(table) == sorted(one + one)


def test_backfill_resumes_without_doubling(spark, logs, scratch_dir):
    target = f"{scratch_dir}/backfill"
    first, last = dt.date(2022, 12, 5), dt.date(2022, 12, 9)
    progress = f"{target}_progress/range={first}_{last}"
    # A finished first chunk and no completion row stand for a run stopped after that chunk.
    daily.load_slices(spark, logs, [first, first + dt.timedelta(days=1)], target)
    spark.createDataFrame([("r1", first + dt.timedelta(days=n), False, dt.datetime(2022, 12, 12)) for n in (0, 1)], daily.PROGRESS).write.parquet(progress)
    resumed = rows(daily.daily_slices_backfill(spark, logs, first, last, target=target, chunk_days=2))
    log = spark.read.parquet(progress)
    assert log.where("run = 'r1' AND complete").count() == 1 and log.where("run = 'r1' AND day = date'2022-12-05'").count() == 1
    fresh = rows(daily.daily_slices_backfill(spark, logs, first, last, target=f"{scratch_dir}/fresh", chunk_days=5))
    assert resumed == fresh and len(fresh) == 12
    # A completed run started again rebuilds every day under a new run id.
    again = rows(daily.daily_slices_backfill(spark, logs, first, last, target=target, chunk_days=2))
    assert again == fresh and spark.read.parquet(progress).select("run").distinct().count() == 2


def test_late_days_are_found_and_reloaded(spark, logs, scratch_dir):
    target = f"{scratch_dir}/slices"
    got = daily.slices_reload_late_days(spark, logs, cutoff=dt.datetime(2022, 12, 10, tzinfo=dt.timezone.utc), first=dt.date(2022, 12, 1), target=target)
    assert {r.event_date for r in got.collect()} == {dt.date(2022, 12, 7)}


def test_report_outbox_holds_one_message_per_run(spark, logs, scratch_dir):
    as_of = dt.datetime(2022, 12, 9, 11, tzinfo=dt.timezone.utc)
    outbox, charts = f"{scratch_dir}/outbox", f"{scratch_dir}/charts"
    for _ in range(2):
        msg = reporting.feed_daily_report(spark, logs, as_of, outbox=outbox, charts=charts).collect()
    assert len(msg) == 1 and msg[0].users == 3
    stored = spark.read.parquet(outbox)
    assert stored.count() == 1
    assert spark.read.parquet(charts).where("chart = 'feed'").count() == 4 * 2


def test_alert_outbox_is_replaced_on_rerun(spark, sf001, scratch_dir):
    outbox = f"{scratch_dir}/alerts"
    a = alerting.alert_run(spark, sf001, outbox=outbox, charts=f"{scratch_dir}/charts").count()
    b = alerting.alert_run(spark, sf001, outbox=outbox, charts=f"{scratch_dir}/charts").count()
    assert 0 < a == b == spark.read.parquet(outbox).count()


def test_validation_splits_every_row_once(spark, odd, scratch_dir):
    folder = f"{scratch_dir}/validated"
    bad = ingest.feed_ingest_validate(spark, odd, folder=folder)
    good = ingest.clean_rows(spark, folder, schemas.FEED_ACTIONS)
    source = spark.read.parquet(f"{odd}/feed_actions.parquet")
    assert good.count() + bad.count() == source.count()
    assert good.unionByName(bad.drop("reason")).exceptAll(source).count() == 0
    assert set(r.reason for r in bad.select("reason").distinct().collect()) <= {"bad_action", "unset_time", "future_time"}


def test_validation_fails_before_writing_on_a_wrong_schema(spark, scratch_dir):
    f, m = example_a(spark)
    logs = write_logs(spark, f"{scratch_dir}/bad", f.withColumn("age", F.col("age").cast("string")), m)
    with pytest.raises(schemas.SchemaMismatch):
        ingest.feed_ingest_validate(spark, logs, folder=f"{scratch_dir}/out")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(f"{scratch_dir}/out").count()


def test_dedup_is_idempotent_and_keeps_first_load(spark, odd, scratch_dir):
    once = ingest.feed_actions_dedup(spark, odd, path=f"{scratch_dir}/d1")
    twice = ingest._dedup(once, ingest.hygiene.FEED_EVENT_COLUMNS, schemas.FEED_ACTIONS, f"{scratch_dir}/d2")
    assert rows(once) == rows(twice)
    keys = list(ingest.hygiene.FEED_EVENT_COLUMNS)
    assert once.groupBy(*keys).count().where("count > 1").count() == 0


def test_backfill_reload_and_nightly_load_share_one_table(spark, logs):
    day = dt.date(2022, 12, 7)  # one of its rows arrives on the 11th
    daily.daily_slices_load(spark, logs, day=day)
    table = daily.slice_table(spark, logs)
    spark.read.parquet(table).where("false").drop("event_date").write.mode("overwrite").parquet(f"{table}/event_date={day}")
    assert daily.slices_reload_late_days(spark, logs, dt.datetime(2022, 12, 10), day).count() > 0
    assert spark.read.parquet(table).where(F.col("event_date") == F.lit(day)).count() > 0


def test_resumed_backfill_reloads_days_with_later_arrivals(spark, logs, scratch_dir):
    target, day = f"{scratch_dir}/backfill", dt.date(2022, 12, 7)
    done = [("r1", day, False, dt.datetime(2022, 12, 10))]  # loaded empty, before the row of the 11th came
    spark.createDataFrame(done, daily.PROGRESS).write.parquet(f"{target}_progress/range={day}_{day}")
    assert daily.daily_slices_backfill(spark, logs, day, day, target=target).count() > 0
