"""15-minute metrics and the two-stage alert detectors.

The metrics are six series per 15-minute bucket: distinct feed users, views,
likes, CTR, distinct senders and messages. Each log is reduced to one row per
bucket before the two sides are joined, so the join and every detector run on
buckets, not events: a day is 96 rows per metric whatever the event volume.

Detectors address rows by position within a series (``rowsBetween`` frames
over ``ts``), so a missing bucket is skipped unless the series is gap-filled:

* interquartile check: quartiles of rows ``t-n+1..t`` (the row itself
  included), fences ``q75 + a*IQR`` and ``q25 - a*IQR``, averaged over rows
  ``t-2..t`` (or ``t-2..t+2`` for charts);
* seasonal check: mean and population sigma of rows ``t-n..t-1`` together with
  the ``n`` rows centred on the same bucket a period (a day) earlier.

A series is judged by the first check, and by the second only where the
first is silent. Values and bands are rounded to 9 decimals before comparing
so a flat series never alerts on floating-point noise.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions import columns as C

METRICS = ("feed_users", "message_users", "views", "likes", "ctr", "messages")
BUCKET_COLUMNS = ("ts", "feed_users", "views", "likes", "ctr", "message_users", "messages")


def alert_range(as_of: dt.datetime, history_days: int = 1, bucket_seconds: int = 900) -> tuple[dt.datetime, dt.datetime]:
    """From 00:00 UTC ``history_days`` before ``as_of``'s date to the start of its bucket."""
    as_of = C.as_utc(as_of)
    start = C.utc_midnight(as_of.date() - dt.timedelta(days=history_days))
    return start, C.floor_to_bucket(as_of, bucket_seconds)


def feed_buckets(feed: DataFrame, start: dt.datetime, end: dt.datetime, by: Sequence[str] = (), bucket_seconds: int = 900) -> DataFrame:
    rows = feed.where(C.in_time_range("time", start, end))
    return rows.groupBy(C.bucket_start("time", bucket_seconds).alias("ts"), *by).agg(
        F.count_distinct("user_id").alias("feed_users"),
        C.count_action("view").alias("views"),
        C.count_action("like").alias("likes"),
    )


def message_buckets(messages: DataFrame, start: dt.datetime, end: dt.datetime, by: Sequence[str] = (), bucket_seconds: int = 900) -> DataFrame:
    rows = messages.where(C.in_time_range("time", start, end))
    return rows.groupBy(C.bucket_start("time", bucket_seconds).alias("ts"), *by).agg(
        F.count_distinct("user_id").alias("message_users"),
        F.count(F.lit(1)).alias("messages"),
    )


def bucket_metrics(
    feed: DataFrame,
    messages: DataFrame,
    start: dt.datetime,
    end: dt.datetime,
    by: Sequence[str] = (),
    fill_gaps: bool = False,
    bucket_seconds: int = 900,
) -> DataFrame:
    """The six metrics per bucket in ``[start, end)`` (and per ``by`` columns).

    By default only buckets present in both logs are kept. ``fill_gaps``
    returns every bucket of the range, with zero counts and NULL CTR where a
    log has no rows, so that row positions equal time steps.
    """
    by = list(by)
    if by:
        feed = feed.where(F.col(by[0]).isNotNull()) if len(by) == 1 else feed.dropna(subset=by)
        messages = messages.where(F.col(by[0]).isNotNull()) if len(by) == 1 else messages.dropna(subset=by)
    f = feed_buckets(feed, start, end, by, bucket_seconds)
    m = message_buckets(messages, start, end, by, bucket_seconds)
    if not fill_gaps:
        joined = f.join(m, ["ts", *by], "inner")
    else:
        spark = feed.sparkSession
        first = int(C.as_utc(start).timestamp())
        count = max(0, (int(C.as_utc(end).timestamp()) - first + bucket_seconds - 1) // bucket_seconds)
        slot = F.timestamp_seconds(F.lit(first) + F.col("id") * bucket_seconds).alias("ts")
        if by:
            # Every bucket of the range for every segment seen in either log.
            segments = f.select(*by).unionByName(m.select(*by)).distinct()
            offsets = F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("id")
            grid = segments.select(*by, offsets).select(*by, slot) if count else segments.limit(0).select(*by, F.lit(None).cast("timestamp").alias("ts"))
        else:
            grid = spark.range(count).select(slot)
        joined = grid.join(f, ["ts", *by], "left").join(m, ["ts", *by], "left")
        joined = joined.fillna(0, subset=["feed_users", "views", "likes", "message_users", "messages"])
    return joined.withColumn("ctr", C.ratio("likes", "views")).select(*by, *BUCKET_COLUMNS)


def to_long(metrics: DataFrame, keys: Sequence[str] = (), metrics_order: Sequence[str] = METRICS) -> DataFrame:
    """Unpivot the wide bucket table into ``(*keys, metric, ts, value)`` series."""
    wide = metrics.select(*keys, "ts", *[F.col(m).cast("double").alias(m) for m in metrics_order])
    return wide.unpivot([*keys, "ts"], list(metrics_order), "metric", "value").select(*keys, "metric", "ts", "value")


def _series_window(keys: Sequence[str]):
    return Window.partitionBy(*keys).orderBy("ts")


def _r9(c: Column) -> Column:
    return F.round(c, 9)


def _outside(value: Column, low: Column, up: Column) -> Column:
    return F.coalesce((_r9(value) > _r9(up)) | (_r9(value) < _r9(low)), F.lit(False))


def iqr_bands(series: DataFrame, a: float = 3.0, n: int = 5, keys: Sequence[str] = ("metric",), centred: bool = False) -> DataFrame:
    """Adds ``q25, q75, low, up, is_anomaly`` per row of each series.

    Quartiles are exact, linearly interpolated, over rows ``t-n+1..t`` and
    NULL unless all ``n`` rows exist with values. ``up``/``low`` average the
    non-NULL raw fences of rows ``t-2..t`` (``t-2..t+2`` when ``centred``).
    """
    w = _series_window(keys)
    frame = w.rowsBetween(1 - n, 0)
    full = F.count("value").over(frame) == n
    out = series.withColumn("q25", F.when(full, F.percentile("value", 0.25).over(frame))).withColumn(
        "q75", F.when(full, F.percentile("value", 0.75).over(frame))
    )
    spread = F.col("q75") - F.col("q25")
    out = out.withColumn("_raw_up", F.col("q75") + F.lit(a) * spread).withColumn("_raw_low", F.col("q25") - F.lit(a) * spread)
    smooth = w.rowsBetween(-2, 2 if centred else 0)
    out = out.withColumn("up", F.avg("_raw_up").over(smooth)).withColumn("low", F.avg("_raw_low").over(smooth))
    out = out.withColumn("is_anomaly", _outside(F.col("value"), F.col("low"), F.col("up")))
    return out.select(*series.columns, "q25", "q75", "low", "up", "is_anomaly")


def seasonal_bands(series: DataFrame, a: float = 3.0, n: int = 5, period: int = 96, keys: Sequence[str] = ("metric",)) -> DataFrame:
    """Adds ``mean, sigma, low, up, is_anomaly`` per row of each series.

    The sample is rows ``t-n..t-1`` plus rows ``t-s-n+1..t-s`` with
    ``s = period - n // 2`` (the ``n`` rows centred on the same bucket a
    period earlier). Sigma is the population standard deviation, computed
    in two passes over the ``2n`` values; any missing value voids the band.
    """
    w = _series_window(keys)
    shift = period - n // 2
    recent = F.collect_list("value").over(w.rowsBetween(-n, -1))
    earlier = F.collect_list("value").over(w.rowsBetween(-(shift + n - 1), -shift))
    out = series.withColumn("_recent", recent).withColumn("_earlier", earlier)
    ok = (F.size("_recent") == n) & (F.size("_earlier") == n)
    sample = F.concat("_recent", "_earlier")
    total = F.aggregate(sample, F.lit(0.0), lambda acc, x: acc + x)
    out = out.withColumn("mean", F.when(ok, total / F.lit(2.0 * n)))
    squares = F.aggregate(F.concat("_recent", "_earlier"), F.lit(0.0), lambda acc, x: acc + (x - F.col("mean")) * (x - F.col("mean")))
    out = out.withColumn("sigma", F.when(ok, F.sqrt(squares / F.lit(2.0 * n))))
    out = out.withColumn("low", F.col("mean") - F.lit(a) * F.col("sigma")).withColumn("up", F.col("mean") + F.lit(a) * F.col("sigma"))
    out = out.withColumn("is_anomaly", _outside(F.col("value"), F.col("low"), F.col("up")))
    return out.drop("_recent", "_earlier")


def judge(series: DataFrame, a: float = 3.0, n: int = 5, period: int = 96, keys: Sequence[str] = ("metric",), latest_only: bool = True, with_base: bool = False) -> DataFrame:
    """The two-stage verdict per row: ``detector, value, compared_to, deviation``.

    ``iqr`` fires first and compares with the previous row; ``seasonal`` is
    tried only where ``iqr`` is silent and compares with the row one period
    back. Only firing rows are returned; ``latest_only`` keeps each series'
    last row. Bands look only at rows up to the judged one. ``with_base`` adds
    ``base_ts``, the time of the row that gave ``compared_to``.
    """
    w = _series_window(keys)
    iqr = iqr_bands(series, a, n, keys).select(*keys, "ts", "value", F.col("is_anomaly").alias("_iqr"))
    both = seasonal_bands(iqr, a, n, period, keys).withColumnRenamed("is_anomaly", "_seasonal")
    both = both.withColumn("_prev", F.lag("value", 1).over(w)).withColumn("_day", F.lag("value", period).over(w))
    if with_base:
        both = both.withColumn("_prev_ts", F.lag("ts", 1).over(w)).withColumn("_day_ts", F.lag("ts", period).over(w))
    if latest_only:
        both = both.withColumn("_last", F.max("ts").over(Window.partitionBy(*keys))).where(F.col("ts") == F.col("_last"))
    detector = F.when(F.col("_iqr"), F.lit("iqr")).when(F.col("_seasonal"), F.lit("seasonal"))
    fired = both.withColumn("detector", detector).where(F.col("detector").isNotNull())
    compared = F.when(F.col("detector") == "iqr", F.col("_prev")).otherwise(F.col("_day"))
    fired = fired.withColumn("compared_to", compared)
    deviation = F.when((F.col("compared_to") != 0), F.abs(F.lit(1.0) - F.col("value") / F.col("compared_to")))
    base = [F.when(F.col("detector") == "iqr", F.col("_prev_ts")).otherwise(F.col("_day_ts")).alias("base_ts")] if with_base else []
    return fired.select(*keys, "ts", "detector", "value", "compared_to", deviation.alias("deviation"), *base)


def alert_text(metric: Column = None, link: str | None = None) -> Column:
    """An English alert message naming the metric, value and deviation, then a dashboard ``link`` if given."""
    metric = F.col("metric") if metric is None else metric
    baseline = F.when(F.col("detector") == "iqr", F.lit("the previous 15 minutes")).otherwise(F.lit("the same time yesterday"))
    return F.concat(
        F.lit("Metric "),
        metric,
        F.lit(": current value "),
        F.coalesce(C.fixed("value", 2), F.lit("n/a")),
        F.lit(", deviation "),
        F.coalesce(C.percent("deviation", 2), F.lit("n/a")),
        F.lit(" from "),
        baseline,
        F.lit(f". Dashboard: {link}" if link else "."),
    )


def detect_alerts(series: DataFrame, a: float = 3.0, n: int = 5, period: int = 96, keys: Sequence[str] = ("metric",), latest_only: bool = True, link: str | None = None) -> DataFrame:
    """Alerts with message text; see :func:`judge` and :func:`alert_text`."""
    return judge(series, a, n, period, keys, latest_only).withColumn("text", alert_text(link=link))


def alert_series(series: DataFrame, alerts: DataFrame, a: float = 3.0, n: int = 5, period: int = 96, keys: Sequence[str] = ("metric",)) -> DataFrame:
    """Chart data per alert: the metric's whole series with centred IQR bands
    for ``iqr`` alerts, or with the value one period back for ``seasonal``."""
    picked = series.join(alerts.select(*keys, "detector").distinct(), list(keys), "inner")
    banded = iqr_bands(picked, a, n, keys, centred=True)
    w = _series_window(keys)
    banded = banded.withColumn("_day", F.lag("value", period).over(w))
    is_iqr = F.col("detector") == "iqr"
    return banded.select(
        *keys,
        "detector",
        "ts",
        "value",
        F.when(is_iqr, F.col("up")).alias("up"),
        F.when(is_iqr, F.col("low")).alias("low"),
        F.when(~is_iqr, F.col("_day")).alias("yesterday"),
    )


def alert_breakdown(feed: DataFrame, messages: DataFrame, alerts: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """How much each platform, gender, age and experiment group moved between an alert's two buckets.

    ``alerts`` are verdicts of :func:`judge` with ``base_ts``, on buckets of
    ``[start, end)``. One row per alert, dimension and value seen in either
    bucket: the metric of only that value's rows in ``ts`` (``value``) and in
    ``base_ts`` (``base``). Messages have no experiment group.
    """
    now, before = [F.struct(F.col(c).alias("bucket"), F.lit(c == "ts").alias("is_now")) for c in ("ts", "base_ts")]
    keys = ["metric", "ts", "detector", "base_ts"]
    sides = alerts.select(*keys, F.explode(F.array(now, before)).alias("s")).select(*keys, "s.*")
    # At most one row per bucket of the range, however many events it holds.
    buckets = F.broadcast(sides.select("bucket").distinct())

    def by_value(log: DataFrame, dimensions: Sequence[str]) -> DataFrame:
        text = {"gender": C.gender_label("gender")}
        values = [F.struct(F.lit(d).alias("dimension"), text.get(d, F.col(d).cast("string")).alias("dimension_value")) for d in dimensions]
        rows = log.where(C.in_time_range("time", start, end)).withColumn("bucket", C.bucket_start("time"))
        return rows.join(buckets, "bucket", "left_semi").withColumn("_d", F.explode(F.array(*values))).select("*", "_d.*")

    dimension = ["dimension", "dimension_value"]
    by = ["os", "gender", "age"]
    f = feed_buckets(by_value(feed, [*by, "exp_group"]), start, end, dimension).withColumn("ctr", C.ratio("likes", "views"))
    m = message_buckets(by_value(messages, by), start, end, dimension)
    parts = to_long(f, dimension, ["feed_users", "views", "likes", "ctr"]).unionByName(to_long(m, dimension, ["message_users", "messages"]))
    pairs = sides.join(parts.withColumnRenamed("ts", "bucket"), ["metric", "bucket"]).groupBy(*keys, *dimension)
    moved = pairs.agg(
        F.max(F.when(F.col("is_now"), F.col("value"))).alias("value"), F.max(F.when(~F.col("is_now"), F.col("value"))).alias("base")
    )
    # A count without rows is 0; a rate without views stays unknown.
    absent = F.when(F.col("metric") != "ctr", F.lit(0.0))
    full = moved.withColumn("value", F.coalesce("value", absent)).withColumn("base", F.coalesce("base", absent))
    return full.select("metric", "ts", "detector", "base_ts", *dimension, "value", "base", (F.col("value") - F.col("base")).alias("change"))
