"""Seven-day KPI reports: feed KPIs, audience overlap, activity and headlines.

A report run at ``as_of`` covers the ``days`` complete UTC days before
``as_of``'s date. Each operator reads only that date range (the filter is a
timestamp range, pushed to the scan) and aggregates per date; the per-date
results have at most ``days`` rows, so the headline and chart steps work on
tiny tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions import columns as C


def report_days(as_of: dt.datetime, days: int = 7) -> tuple[dt.date, dt.date]:
    """First and last date of the report window (both included)."""
    today = C.as_utc(as_of).date()
    return today - dt.timedelta(days=days), today - dt.timedelta(days=1)


def _window(df: DataFrame, as_of: dt.datetime, days: int) -> DataFrame:
    first, last = report_days(as_of, days)
    return df.where(C.on_days("time", first, last)).withColumn("date", C.utc_date("time"))


def daily_feed_kpis(feed: DataFrame, as_of: dt.datetime, days: int = 7, by=(), approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per date (and optional ``by`` columns): distinct users, views, likes and CTR."""
    users = F.approx_count_distinct("user_id", rsd) if approx else F.count_distinct("user_id")
    return (
        _window(feed, as_of, days)
        .groupBy("date", *by)
        .agg(users.alias("users"), C.count_action("view").alias("views"), C.count_action("like").alias("likes"))
        .withColumn("ctr", C.ratio("likes", "views"))
    )


def feed_headline(kpis: DataFrame) -> DataFrame:
    """The latest date's KPI row with a message text."""
    latest = kpis.orderBy(F.col("date").desc()).limit(1)
    text = F.concat(
        F.lit("Feed report for "),
        C.date_text("date"),
        F.lit(": daily active users "),
        F.col("users").cast("string"),
        F.lit(", views "),
        F.col("views").cast("string"),
        F.lit(", likes "),
        F.col("likes").cast("string"),
        F.lit(", CTR "),
        C.significant("ctr", 4),
        F.lit("."),
    )
    return latest.select("date", "users", "views", "likes", "ctr", text.alias("text"))


def daily_totals(feed: DataFrame, messages: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Everything both reports show, as one row per date from one scan of each log.

    The two logs are tagged and unioned, reduced once per (date, user), which
    tells users of the feed, of the messenger (senders) and of both apart, and
    then summed per date. :func:`kpis_of`, :func:`segments_of` and
    :func:`activity_of` read the single tables from it.
    """
    zero = F.lit(0).cast("long")
    feed_side = _window(feed, as_of, days).select(
        "date", "user_id", F.lit(1).cast("long").alias("posts"), _is("view").alias("views"), _is("like").alias("likes"), zero.alias("messages")
    )
    message_side = _window(messages, as_of, days).select(
        "date", "user_id", zero.alias("posts"), zero.alias("views"), zero.alias("likes"), F.lit(1).cast("long").alias("messages")
    )
    counts = ("posts", "views", "likes", "messages")
    per_user = feed_side.unionByName(message_side).groupBy("date", "user_id").agg(*[F.sum(c).alias(c) for c in counts])
    in_feed, in_messages = F.col("posts") > 0, F.col("messages") > 0
    return per_user.groupBy("date").agg(
        F.count_if(in_feed & ~in_messages).alias("feed"),
        F.count_if(in_messages & ~in_feed).alias("messenger"),
        F.count_if(in_feed & in_messages).alias("both"),
        *[F.sum(c).alias(c) for c in counts[1:]],
    )


def _is(action: str) -> Column:
    return F.when(F.col("action") == action, 1).otherwise(0).cast("long")


def kpis_of(totals: DataFrame) -> DataFrame:
    """The feed KPIs of :func:`daily_totals`, as :func:`daily_feed_kpis` gives them."""
    users = F.col("feed") + F.col("both")
    return totals.where(users > 0).select("date", users.alias("users"), "views", "likes", C.ratio("likes", "views").alias("ctr"))


def segments_of(totals: DataFrame) -> DataFrame:
    """Users per date of the feed only (``feed``), the messenger only
    (``messages``) and both (``both``), from :func:`daily_totals`."""
    sizes = totals.select("date", "feed", F.col("messenger").alias("messages"), "both")
    return sizes.unpivot("date", ["feed", "messages", "both"], "app", "users").where("users > 0")


def activity_of(totals: DataFrame) -> DataFrame:
    """The totals of :func:`daily_totals` for dates present in both logs, as :func:`daily_activity` gives them."""
    in_both = (F.col("feed") + F.col("both") > 0) & (F.col("messenger") + F.col("both") > 0)
    return totals.where(in_both).select("date", "views", "likes", "messages")


def audience_segments(feed: DataFrame, messages: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Users of one or both services per date; segments are mutually exclusive."""
    return segments_of(daily_totals(feed, messages, as_of, days))


def daily_activity(feed: DataFrame, messages: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Views, likes and messages per date, for dates present in both logs.

    Each log is aggregated to one row per date before the join, so the join
    has at most ``days`` rows a side.
    """
    f = _window(feed, as_of, days).groupBy("date").agg(
        C.count_action("view").alias("views"), C.count_action("like").alias("likes")
    )
    m = _window(messages, as_of, days).groupBy("date").agg(F.count(F.lit(1)).alias("messages"))
    return f.join(m, "date", "inner").select("date", "views", "likes", "messages")


def app_headline(segments: DataFrame, activity: DataFrame) -> DataFrame:
    """The latest segment date: users of one service, all users, activity and text.

    ``users_single_service`` counts feed-only and messenger-only users;
    ``users_total`` adds the users of both.
    """
    per_date = segments.groupBy("date").agg(
        F.sum(F.when(F.col("app").isin("feed", "messages"), F.col("users")).otherwise(F.lit(0))).cast("long").alias("users_single_service"),
        F.sum("users").cast("long").alias("users_total"),
    )
    latest = per_date.orderBy(F.col("date").desc()).limit(1)
    joined = latest.join(activity, "date", "left")
    text = F.concat(
        F.lit("App report for "),
        C.date_text("date"),
        F.lit(": users of one service "),
        F.col("users_single_service").cast("string"),
        F.lit(", all active users "),
        F.col("users_total").cast("string"),
        F.lit(", views "),
        F.coalesce(F.col("views").cast("string"), F.lit("n/a")),
        F.lit(", likes "),
        F.coalesce(F.col("likes").cast("string"), F.lit("n/a")),
        F.lit(", messages "),
        F.coalesce(F.col("messages").cast("string"), F.lit("n/a")),
        F.lit("."),
    )
    return joined.select(
        "date", "users_single_service", "users_total", "views", "likes", "messages", text.alias("text")
    )


def _long(df: DataFrame, chart: str, series: list[str]) -> DataFrame:
    return df.select(
        F.lit(chart).alias("chart"),
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("series"), F.col(s).cast("double").alias("value")) for s in series])
        ).alias("_p"),
        "date",
    ).select("chart", "_p.series", "date", "_p.value")


def report_series(kpis: DataFrame | None, segments: DataFrame | None, activity: DataFrame | None) -> DataFrame:
    """The report charts as one long table ``chart, series, date, value``.

    Chart ``feed`` has users, views, likes and ctr; ``dau`` the feed-only and
    messenger-only segments; ``both`` the users of both; ``activity`` views,
    likes and messages. Any input may be omitted to build only its charts.
    """
    parts = []
    if kpis is not None:
        parts.append(_long(kpis, "feed", ["users", "views", "likes", "ctr"]))
    if segments is not None:
        seg = segments.select(
            F.when(F.col("app") == "both", F.lit("both")).otherwise(F.lit("dau")).alias("chart"),
            F.col("app").alias("series"),
            "date",
            F.col("users").cast("double").alias("value"),
        )
        parts.append(seg)
    if activity is not None:
        parts.append(_long(activity, "activity", ["views", "likes", "messages"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
