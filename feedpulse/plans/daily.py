"""The daily slice load and its per-user building blocks, as runnable jobs.

The nightly job runs at ``as_of`` and loads the UTC day before it: both logs
are read with their declared schemas, the day's per-user counters are built
and summed into the long slice table, and that day's partition of the slice
table is replaced. Backfill and late-row reloads replace many days with one
scan and one write.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StringType, StructField, StructType, TimestampType

from feedpulse.functions import columns as C
from feedpulse.operators import etl
from feedpulse.sources import sinks, tables
from feedpulse.sources.schemas import DIMENSION_SLICES

DAY = dt.date(2022, 12, 13)
HISTORY_FIRST = dt.date(2022, 10, 24)
HISTORY_LAST = dt.date(2022, 12, 14)
LATE_CUTOFF = dt.datetime(2022, 12, 10, tzinfo=C.UTC)


def load_day(as_of: dt.datetime) -> dt.date:
    """The day a run at ``as_of`` loads: the UTC day before it."""
    return C.as_utc(as_of).date() - dt.timedelta(days=1)


def feed_user_daily(spark: SparkSession, data_dir: str, day: dt.date = DAY) -> DataFrame:
    """Views and likes per (user, date, os, gender, age) of one day."""
    return etl.feed_user_daily(tables.read_feed(spark, data_dir), day)


def messages_sent_daily(spark: SparkSession, data_dir: str, day: dt.date = DAY) -> DataFrame:
    """Messages sent and exact distinct recipients per sender row key of one day."""
    return etl.messages_sent_daily(tables.read_messages(spark, data_dir), day)


def messages_sent_daily_approx(spark: SparkSession, data_dir: str, day: dt.date = DAY) -> DataFrame:
    """As ``messages_sent_daily`` with a HyperLogLog++ distinct recipient count."""
    return etl.messages_sent_daily(tables.read_messages(spark, data_dir), day, approx=True)


def messages_received_daily(spark: SparkSession, data_dir: str, day: dt.date = DAY) -> DataFrame:
    """Messages received and exact distinct senders per recipient of one day."""
    return etl.messages_received_daily(tables.read_messages(spark, data_dir), day)


def messages_received_daily_approx(spark: SparkSession, data_dir: str, day: dt.date = DAY) -> DataFrame:
    """As ``messages_received_daily`` with a HyperLogLog++ distinct sender count."""
    return etl.messages_received_daily(tables.read_messages(spark, data_dir), day, approx=True)


def message_user_daily(spark: SparkSession, data_dir: str, day: dt.date = DAY) -> DataFrame:
    """Sent and received counters per user of one day, keeping pure recipients."""
    return etl.message_user_daily(tables.read_messages(spark, data_dir), day)


def user_daily_activity(spark: SparkSession, data_dir: str, day: dt.date = DAY) -> DataFrame:
    """All six counters per user row key, received counters on sender rows only."""
    return etl.user_daily_activity(tables.read_feed(spark, data_dir), tables.read_messages(spark, data_dir), day)


def user_daily_activity_any(spark: SparkSession, data_dir: str, day: dt.date = DAY) -> DataFrame:
    """All six counters per user row key, received counters on every active user."""
    return etl.user_daily_activity(
        tables.read_feed(spark, data_dir), tables.read_messages(spark, data_dir), day, attribution="any_activity"
    )


def dimension_slices(spark: SparkSession, data_dir: str, day: dt.date = DAY, attribution: str = "sender") -> DataFrame:
    """The long slice table of one day (os, gender and age slices)."""
    activity = etl.user_daily_activity(
        tables.read_feed(spark, data_dir), tables.read_messages(spark, data_dir), day, attribution=attribution
    )
    return etl.dimension_slices(activity)


def dimension_slices_any(spark: SparkSession, data_dir: str, day: dt.date = DAY) -> DataFrame:
    """The slice table crediting received messages to every active user."""
    return dimension_slices(spark, data_dir, day, attribution="any_activity")


def slices_audit(
    spark: SparkSession,
    data_dir: str,
    first: dt.date = HISTORY_FIRST,
    last: dt.date = HISTORY_LAST,
    load_delay: dt.timedelta = dt.timedelta(days=1, hours=23),
) -> DataFrame:
    """How much of each day's counters the nightly load missed; it runs at 23:00 UTC of the next day."""
    return etl.slices_audit(tables.read_feed(spark, data_dir), tables.read_messages(spark, data_dir), first, last, load_delay)


def slices_for_days(feed: DataFrame, messages: DataFrame, days: list[dt.date]) -> DataFrame:
    """Slices of several days in one plan: one scan of each log over the
    covering date range, every step keyed by ``event_date``."""
    if not days:
        return feed.sparkSession.createDataFrame([], DIMENSION_SLICES)
    return etl.dimension_slices(etl.user_daily_activity(feed, messages, list(days)))


def slice_table(spark: SparkSession, data_dir: str, name: str = "dimension_slices") -> str:
    return f"{sinks.dataset_folder(spark, data_dir)}/{name}"


def load_slices(spark: SparkSession, data_dir: str, days: list[dt.date], target: str) -> DataFrame:
    """Replace the partitions of ``days`` in the slice table at ``target``.

    The slices are materialized in the checkpoint folder first, so the write
    and the returned rows come from one computation. Days without rows get
    an empty partition; other partitions are left alone.
    """
    feed = tables.read_feed(spark, data_dir)
    messages = tables.read_messages(spark, data_dir)
    slices = sinks.durable(slices_for_days(feed, messages, days))
    write_slices(slices, target, days)
    return slices


def write_slices(slices: DataFrame, target: str, days: list[dt.date], mode: str = "overwrite_day") -> None:
    """Store slices in the table at ``target`` (created if missing).

    ``mode='overwrite_day'`` replaces the partitions of ``days`` (empty ones
    for days without rows), so reruns are idempotent; ``mode='append'``
    adds the rows and removes nothing.
    """
    if mode == "overwrite_day":
        sinks.overwrite_partitions(slices, target, "event_date", days, DIMENSION_SLICES)
    elif mode == "append":
        sinks.append_rows(slices, target, "event_date", DIMENSION_SLICES)
    else:
        raise ValueError(f"unknown mode {mode!r}")


def daily_slices_load(
    spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None, day: dt.date = DAY, target: str | None = None
) -> DataFrame:
    """The nightly load: replace day ``day`` (or the day before ``as_of``) in the slice table.

    Returns the stored partition after the run.
    """
    day = load_day(as_of) if as_of is not None else C.as_date(day)
    target = target or slice_table(spark, data_dir)
    load_slices(spark, data_dir, [day], target)
    return sinks.read_table(spark, target, DIMENSION_SLICES).where(F.col("event_date") == F.lit(day))


def daily_slices_append(
    spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None, day: dt.date = DAY, target: str | None = None
) -> DataFrame:
    """The nightly load as an append: earlier rows, of any day, are kept.

    Returns the rows this run appended.
    """
    day = load_day(as_of) if as_of is not None else C.as_date(day)
    target = target or slice_table(spark, data_dir, "dimension_slices_appended")
    feed = tables.read_feed(spark, data_dir)
    messages = tables.read_messages(spark, data_dir)
    slices = sinks.durable(slices_for_days(feed, messages, [day]))
    write_slices(slices, target, [day], mode="append")
    return slices


def _days(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


PROGRESS = StructType(
    [
        StructField("run", StringType()),
        StructField("day", DateType()),
        StructField("complete", BooleanType()),
        StructField("seen", TimestampType()),
    ]
)


def _resume_point(spark: SparkSession, progress: str) -> tuple[str | None, dict]:
    """The unfinished backfill run recorded in ``progress``, and its loaded days
    with the newest arrival that each load saw.

    A run appends one row per loaded day and a final ``complete`` row; only a
    run without that row is resumed, so a finished backfill started again
    rebuilds every day.
    """
    rows = sinks.read_table(spark, progress, PROGRESS)
    latest = rows.agg(F.max("run").alias("run")).first()["run"]
    if latest is None:
        return None, {}
    mine = rows.where(F.col("run") == latest)
    if mine.where(F.col("complete")).limit(1).count():
        return None, {}
    return latest, {r["day"]: r["seen"] for r in mine.where("day is not null").groupBy("day").agg(F.max("seen").alias("seen")).collect()}


def daily_slices_backfill(
    spark: SparkSession,
    data_dir: str,
    first: dt.date = HISTORY_FIRST,
    last: dt.date = HISTORY_LAST,
    target: str | None = None,
    chunk_days: int = 31,
) -> DataFrame:
    """Rebuild the slice table for every day from ``first`` to ``last``.

    Days are loaded in chunks of ``chunk_days``, each one scan and one
    partition-replacing write. A progress log next to the slice table records
    each finished chunk and, at the end, the completion of the run; a run
    stopped part-way is resumed after its last finished chunk by the next
    start, together with finished days that have received rows since. Since every write replaces whole days, a chunk loaded twice never
    doubles a day. Days outside the range are left alone.
    """
    first, last = C.as_date(first), C.as_date(last)
    target = target or slice_table(spark, data_dir)
    progress = f"{target}_progress/range={first.isoformat()}_{last.isoformat()}"
    run, done = _resume_point(spark, progress)
    if run is None:
        run = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    days = _days(first, last)
    feed, messages = tables.read_feed(spark, data_dir), tables.read_messages(spark, data_dir)
    if done:
        late = [_arrived(df, first, last, F.lit(min(done.values()))) for df in (feed, messages)]
        # At most one row per day of the range.
        arrived = late[0].unionByName(late[1]).groupBy("event_date").agg(F.max("inserted_at").alias("at")).collect()
        for row in arrived:
            if row["event_date"] in done and row["at"] > done[row["event_date"]]:
                del done[row["event_date"]]
    arrivals = [df.where(C.on_days("time", first, last)).select("inserted_at") for df in (feed, messages)]
    newest = arrivals[0].unionByName(arrivals[1]).agg(F.max("inserted_at")).first()[0] or dt.datetime(1970, 1, 1)
    for start in range(0, len(days), chunk_days):
        chunk = days[start : start + chunk_days]
        if set(chunk) <= done.keys():
            continue
        load_slices(spark, data_dir, chunk, target)
        spark.createDataFrame([(run, d, False, newest) for d in chunk], PROGRESS).write.mode("append").parquet(progress)
    spark.createDataFrame([(run, None, True, newest)], PROGRESS).write.mode("append").parquet(progress)
    return sinks.read_table(spark, target, DIMENSION_SLICES).where(F.col("event_date").between(F.lit(first), F.lit(last)))


def _arrived(df: DataFrame, first: dt.date, last: dt.date, after: Column) -> DataFrame:
    """(event_date, inserted_at) of the rows of ``first..last`` that arrived later than ``after``."""
    rows = df.where(C.on_days("time", first, last) & (F.col("inserted_at") > after))
    return rows.select(C.utc_date("time").alias("event_date"), "inserted_at")


def late_days(feed: DataFrame, messages: DataFrame, cutoff: dt.datetime, first: dt.date = HISTORY_FIRST) -> DataFrame:
    """UTC dates from ``first`` to the day before ``cutoff``'s date that received
    rows inserted after ``cutoff``, in either log."""
    cutoff = C.as_utc(cutoff)
    last = cutoff.date() - dt.timedelta(days=1)

    late = [_arrived(df, first, last, F.lit(cutoff)).select("event_date") for df in (feed, messages)]
    return late[0].unionByName(late[1]).distinct()


def slices_reload_late_days(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.datetime = LATE_CUTOFF,
    first: dt.date = HISTORY_FIRST,
    target: str | None = None,
) -> DataFrame:
    """Rebuild only the loaded days that received rows after ``cutoff``.

    Returns the rebuilt rows of those days; no late day means no change.
    """
    target = target or slice_table(spark, data_dir)
    feed = tables.read_feed(spark, data_dir)
    messages = tables.read_messages(spark, data_dir)
    # At most one row per calendar day of the range.
    days = sorted(r["event_date"] for r in late_days(feed, messages, cutoff, C.as_date(first)).collect())
    if not days:
        return spark.createDataFrame([], DIMENSION_SLICES)
    load_slices(spark, data_dir, days, target)
    return sinks.read_table(spark, target, DIMENSION_SLICES).where(F.col("event_date").isin(days))
