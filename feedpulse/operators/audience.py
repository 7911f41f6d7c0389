"""Audience accounting over a range of days: active, new, returned and lost
users per day, and the retention of each day's newcomers.

Both logs are reduced to one row per (user, active day). A window over a
user's days, at most one row per day of the range, adds the days around each;
users with the same dates then count together, so everything after the first
aggregates runs on tables whose size depends on the number of days alone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, StringType, StructField, StructType

from feedpulse.functions import columns as C

GROWTH_COUNTS = ("dau", "wau", "mau", "new_users", "returned_users", "lost_users")


def active_days(feed: DataFrame, messages: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Distinct ``(user_id, date)`` with any feed row or a sent message."""
    rows = [log.where(C.on_days("time", first, last)).select("user_id", C.utc_date("time").alias("date")) for log in (feed, messages)]
    return rows[0].unionByName(rows[1]).distinct()


def audience_growth(days: DataFrame, first: dt.date, last: dt.date, week: int = 7, month: int = 28) -> DataFrame:
    """Users active per day, week and month ending that day, and who came or went.

    ``days`` holds distinct ``(user_id, date)``. A user counts as new on the
    first active day, as returned when active after at least ``week`` silent
    days, and as lost ``week`` days after the last activity. Each active day
    keeps its user in the rolling counts until the next active day or the end
    of the period, whichever comes first, so no user counts twice. Every date
    from ``first`` to ``last`` gives a row.
    """
    own_days = Window.partitionBy("user_id").orderBy("date")
    silent_before = F.datediff("date", F.lag("date").over(own_days))
    until_next = F.datediff(F.lead("date").over(own_days), F.col("date"))
    alike = (
        days.select(
            "date",
            silent_before.isNull().alias("is_new"),
            F.coalesce(silent_before > week, F.lit(False)).alias("is_back"),
            F.least(F.coalesce(until_next, F.lit(month)), F.lit(month)).alias("reach"),
        )
        .groupBy("date", "is_new", "is_back", "reach")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    later = alike.withColumn("after", F.explode(F.sequence(F.lit(0), F.col("reach") - 1)))

    def users(condition) -> F.Column:
        return F.sum(F.when(condition, F.col("users")).otherwise(0))

    today = F.col("after") == 0
    counts = later.groupBy(F.date_add("date", F.col("after")).alias("date")).agg(
        users(today).alias("dau"),
        users(F.col("after") < week).alias("wau"),
        F.sum("users").alias("mau"),
        users(today & F.col("is_new")).alias("new_users"),
        users(today & F.col("is_back")).alias("returned_users"),
        users(F.col("after") == week).alias("lost_users"),
    )
    return calendar(days.sparkSession, first, last).join(counts, "date", "left").fillna(0, subset=list(GROWTH_COUNTS))


def retention_cohorts(days: DataFrame, last: dt.date) -> DataFrame:
    """Share of each day's new users active again on every later day up to ``last``.

    ``days`` holds distinct ``(user_id, date)``; a user's cohort is the first
    of their dates. Days on which nobody of a cohort came back give zeros.
    """
    cohort = F.min("date").over(Window.partitionBy("user_id"))
    active = (
        days.withColumn("cohort_date", cohort)
        .groupBy("cohort_date", F.datediff("date", "cohort_date").alias("day_number"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    by_day = F.map_from_entries(F.collect_list(F.struct("day_number", "active_users")))
    cohorts = active.groupBy("cohort_date").agg(by_day.alias("by_day"))
    every_day = F.explode(F.sequence(F.lit(0), F.datediff(F.lit(last), F.col("cohort_date"))))
    rows = cohorts.select("cohort_date", every_day.alias("day_number"), "by_day").select(
        "cohort_date",
        "day_number",
        F.col("by_day")[0].alias("cohort_users"),
        F.coalesce(F.try_element_at("by_day", F.col("day_number")), F.lit(0)).alias("active_users"),
    )
    return rows.withColumn("retention", C.ratio("active_users", "cohort_users"))


def calendar(spark, first: dt.date, last: dt.date) -> DataFrame:
    """Every date from ``first`` to ``last``, both included."""
    return spark.range((last - first).days + 1).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("date"))


DAILY_AUDIENCE = StructType(
    [
        StructField("event_date", DateType()),
        StructField("dimension", StringType()),
        StructField("dimension_value", StringType()),
        StructField("users", BinaryType()),
    ]
)

#: Sketches of 2^14 registers: a standard error of 0.8% after merging.
SKETCH_BITS = 14


def daily_audience(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """A mergeable sketch of the active users of each day: of all, and by platform, gender and age.

    Users are active with any feed row or a sent message. They count in every
    segment found on their rows; null is a segment of its own.
    """
    attributes = ["os", "gender", "age"]
    rows = [log.select("user_id", C.utc_date("time").alias("event_date"), *attributes) for log in (feed, messages)]
    seen = rows[0].unionByName(rows[1]).distinct()
    values = {"all": F.lit("all"), "os": F.col("os"), "gender": C.gender_label("gender"), "age": F.col("age").cast("string")}
    segments = F.array(*[F.struct(F.lit(d).alias("dimension"), v.alias("dimension_value")) for d, v in values.items()])
    by_segment = seen.select("user_id", "event_date", F.explode(segments).alias("s")).groupBy("event_date", "s.dimension", "s.dimension_value")
    return by_segment.agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))


def active_users(daily: DataFrame, ranges: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Estimate the distinct users of each range of days and segment from :func:`daily_audience`."""
    asked = daily.sparkSession.createDataFrame(list(ranges), "first_date date, last_date date").distinct()
    days = asked.select("*", F.explode(F.sequence("first_date", "last_date")).alias("event_date"))
    merged = daily.join(F.broadcast(days), "event_date").groupBy("first_date", "last_date", "dimension", "dimension_value")
    return merged.agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"))


def dominant_accounts(logs: Mapping[str, DataFrame], share: float, slots: int = 64) -> DataFrame:
    """Accounts that hold at least ``share`` of the rows of a 15-minute bucket or a UTC day.

    Counts are exact. A hash deals the accounts to ``slots``, and the rows of
    each bucket and slot are counted first. An account with a large share lies
    in a slot with at least that share, so accounts are counted one by one in
    such slots alone. Each log is read twice; what is shuffled and kept in
    memory grows with the number of buckets, hardly with that of the accounts.
    """
    slot = F.pmod(F.xxhash64("user_id"), F.lit(slots)).cast("int").alias("slot")
    rows = reduce(DataFrame.unionByName, [r.select(F.lit(log).alias("log"), C.bucket_start("time").alias("bucket"), slot, "user_id") for log, r in logs.items()])
    periods = F.explode(
        F.array(F.struct(F.lit("bucket").alias("period"), F.col("bucket").alias("start")), F.struct(F.lit("day").alias("period"), C.bucket_start("bucket", 86400).alias("start")))
    )
    key = ["log", "period", "start"]
    counted = rows.groupBy("log", "bucket", "slot").agg(F.count(F.lit(1)).alias("n"))
    by_slot = counted.select("log", periods.alias("p"), "slot", "n").groupBy("log", "p.period", "p.start", "slot").agg(F.sum("n").alias("slot_rows"))
    large = by_slot.withColumn("total_rows", F.sum("slot_rows").over(Window.partitionBy(*key))).where(C.ratio("slot_rows", "total_rows") >= share).drop("slot_rows")
    each = rows.select("log", periods.alias("p"), "slot", "user_id").select("log", "p.*", "slot", "user_id")
    accounts = each.join(F.broadcast(large), [*key, "slot"]).groupBy(*key, "user_id", "total_rows").agg(F.count(F.lit(1)).alias("account_rows"))
    shares = accounts.withColumn("share", C.ratio("account_rows", "total_rows"))
    return shares.where(F.col("share") >= share).select(*key, "user_id", "total_rows", "account_rows", "share")
