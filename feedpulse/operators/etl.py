"""Daily per-user counters and the long dimension slice table.

One day of each log is reduced to per-user counters keyed by the user's
attributes as recorded on the rows (``os``, ``gender``, ``age``), the two
logs are combined, and the six counters are summed per operating system, per
gender and per age into one long table with one row per
``(event_date, dimension, dimension_value)``.

Grouping treats NULL as a value, so rows with unknown attributes keep their
own groups. Every aggregate here is a count or a sum, so Spark combines it
map-side before the shuffle and a hot account costs one partial row per task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions import columns as C
from feedpulse.operators.audience import calendar
from feedpulse.sources.schemas import COUNTERS

USER_KEYS = ("user_id", "event_date", "os", "gender", "age")
DIMENSIONS = ("os", "gender", "age")


def _days(day) -> list[dt.date]:
    if isinstance(day, (list, tuple, set)):
        return sorted(C.as_date(d) for d in day)
    return [C.as_date(day)]


def _one_day(df: DataFrame, day) -> DataFrame:
    """Rows of the wanted UTC day(s) with their ``event_date``.

    ``day`` is a date or a list of dates; the scan reads one timestamp range
    for each run of adjacent days, and the ranges are pushed to Parquet.
    """
    days = _days(day)
    ends = [d for d, after in zip(days, [*days[1:], None]) if after is None or (after - d).days > 1]
    starts = [d for d, before in zip(days, [None, *days]) if before is None or (d - before).days > 1]
    rows = df.where(reduce(lambda a, b: a | b, [C.on_days("time", a, b) for a, b in zip(starts, ends)]))
    if len(days) == 1:
        return rows.withColumn("event_date", F.lit(days[0]))
    return rows.withColumn("event_date", C.utc_date("time"))


def feed_user_daily(feed: DataFrame, day: dt.date) -> DataFrame:
    """Views and likes of day ``day`` per (user, date, os, gender, age).

    Only exact ``'view'`` and ``'like'`` actions count; a group made only of
    other spellings still appears, with zeros.
    """
    return (
        _one_day(feed, day)
        .groupBy(*USER_KEYS)
        .agg(C.count_action("view").alias("views"), C.count_action("like").alias("likes"))
    )


def approx_distinct(column: str) -> Column:
    """Estimated distinct values, within about 1%; a group's sketch stays as small as the group."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(14))), F.lit(0)).cast("long")


def messages_sent_daily(messages: DataFrame, day: dt.date, approx: bool = False) -> DataFrame:
    """Messages sent and distinct recipients per sender and sender attributes.

    Every row counts as a message, including repeats, self-messages and rows
    without a recipient; ``users_sent`` counts distinct non-null recipients,
    exactly unless ``approx`` asks for an estimate.
    """
    distinct = approx_distinct("receiver_id") if approx else F.count_distinct("receiver_id")
    return (
        _one_day(messages, day)
        .groupBy(*USER_KEYS)
        .agg(F.count(F.lit(1)).alias("messages_sent"), distinct.alias("users_sent"))
    )


def messages_received_daily(messages: DataFrame, day: dt.date, approx: bool = False) -> DataFrame:
    """Messages received and distinct senders per recipient (returned as ``user_id``)."""
    distinct = approx_distinct("user_id") if approx else F.count_distinct("user_id")
    return (
        _one_day(messages, day)
        .where(F.col("receiver_id").isNotNull())
        .groupBy(F.col("receiver_id").alias("user_id"), "event_date")
        .agg(F.count(F.lit(1)).alias("messages_received"), distinct.alias("users_received"))
    )


def _fill_counters(df: DataFrame, names) -> DataFrame:
    return df.fillna(0, subset=list(names))


def null_safe_full_join(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Full outer join on ``keys`` with NULL equal to NULL.

    A full join on a null-safe condition would fall back to a nested loop, so
    NULL keys are first replaced by a sentinel plus a null flag; the join is
    then an ordinary shuffled equi-join.
    """
    def encode(df: DataFrame) -> DataFrame:
        out = df
        for k in keys:
            out = out.withColumn(f"_{k}_null", F.col(k).isNull()).withColumn(
                k, F.coalesce(F.col(k), _sentinel(df, k))
            )
        return out

    flags = [f"_{k}_null" for k in keys]
    joined = encode(left).join(encode(right), [*keys, *flags], "full")
    restored = joined
    for k in keys:
        restored = restored.withColumn(k, F.when(~F.col(f"_{k}_null"), F.col(k)))
    return restored.drop(*flags)


def _sentinel(df: DataFrame, k: str):
    dtype = df.schema[k].dataType.simpleString()
    if dtype == "string":
        return F.lit("")
    if dtype == "date":
        return F.lit(dt.date(1970, 1, 1))
    return F.lit(0).cast(dtype)


def message_user_daily(messages: DataFrame, day: dt.date) -> DataFrame:
    """Sent and received counters per user; recipients who did not send keep
    a row with NULL attributes. A sender with several attribute combinations
    gets the user's full received counters on each row."""
    sent = messages_sent_daily(messages, day)
    received = messages_received_daily(messages, day)
    joined = sent.join(received, ["user_id", "event_date"], "full")
    joined = _fill_counters(joined, ["messages_sent", "users_sent", "messages_received", "users_received"])
    return joined.select(
        *USER_KEYS, "messages_sent", "users_sent", "messages_received", "users_received"
    )


def user_daily_activity(feed: DataFrame, messages: DataFrame, day: dt.date, attribution: str = "sender") -> DataFrame:
    """All six counters per (user, date, os, gender, age) with a known ``os``.

    ``attribution='sender'`` adds a user's received counters to their rows as
    a sender, so a recipient who did not send that day loses them.
    ``attribution='any_activity'`` combines feed and sent counters first and
    then gives every row of a user that user's full received counters, so
    every active recipient keeps them.
    """
    feed_daily, sent = feed_user_daily(feed, day), messages_sent_daily(messages, day)
    received, user_day = messages_received_daily(messages, day), ["user_id", "event_date"]
    if attribution == "sender":
        joined = null_safe_full_join(feed_daily, sent.join(received, user_day, "left"), USER_KEYS)
    elif attribution == "any_activity":
        joined = null_safe_full_join(feed_daily, sent, USER_KEYS).join(received, user_day, "left")
    else:
        raise ValueError(f"unknown attribution {attribution!r}")
    joined = _fill_counters(joined, COUNTERS)
    return joined.where(F.col("os").isNotNull()).select(*USER_KEYS, *COUNTERS)


def slices_audit(feed: DataFrame, messages: DataFrame, first: dt.date, last: dt.date, load_delay: dt.timedelta) -> DataFrame:
    """What the load of each day missed because rows arrived after it.

    One row per date and counter: ``complete`` sums the counter of
    :func:`user_daily_activity` over all rows, ``loaded`` over those inserted
    before the day's load, which runs ``load_delay`` after the day begins. Days
    without rows give zeros. Each log is read once, and every step counts all
    rows and those in time side by side.
    """
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    load_time = F.timestamp_seconds(F.unix_date("event_date").cast("long") * 86400 + int(load_delay.total_seconds()))
    in_time = F.col("inserted_at") < load_time

    def run_sums(**counters: tuple[Column, Column]) -> list[Column]:
        """A struct per counter: its sum over the rows in time, and over all rows."""
        return [F.struct(F.sum(loaded).alias("loaded"), F.sum(complete).alias("complete")).alias(name) for name, (loaded, complete) in counters.items()]

    def action(name: str) -> tuple[Column, Column]:
        found = F.col("action") == name
        return (found & in_time).cast("long"), found.cast("long")

    feed_sums = _one_day(feed, days).where("os is not null").groupBy("event_date").agg(*run_sums(views=action("view"), likes=action("like")))
    message_sums = _message_totals(_one_day(messages, days).withColumn("in_time", in_time)).groupBy("event_date").agg(
        *run_sums(**{name: (F.col(f"{name}_in_time"), F.col(name)) for name in COUNTERS if name not in ("views", "likes")})
    )

    def long(sums: DataFrame) -> DataFrame:
        return sums.unpivot("event_date", [c for c in sums.columns if c != "event_date"], "counter", "sums").select("event_date", "counter", "sums.*")

    every = calendar(feed.sparkSession, first, last).select(
        F.col("date").alias("event_date"), F.explode(F.array(*[F.lit(c) for c in COUNTERS])).alias("counter")
    )
    both = every.join(long(feed_sums).unionByName(long(message_sums)), ["event_date", "counter"], "left").fillna(0, ["loaded", "complete"])
    return both.withColumn("missing_share", 1 - C.ratio("loaded", "complete"))


def _message_totals(messages: DataFrame) -> DataFrame:
    """The four message counters per user and date, summed over the user's rows as a sender, from all rows and from those ``in_time``.

    Received counters stand on each of a sender's attribute rows, so their sum
    is the user's own count times the number of those rows.
    """
    attributes = ["os", "gender", "age"]
    pairs = messages.groupBy("event_date", "user_id", "receiver_id", *attributes).agg(F.count("*").alias("n"), F.count_if("in_time").alias("early"))
    known = F.col("receiver_id").isNotNull()
    no_attributes = [F.lit(None).cast(messages.schema[a].dataType).alias(a) for a in attributes]
    nobody = F.lit(None).cast("long")
    to = [known.cast("long").alias("people"), (known & (F.col("early") > 0)).cast("long").alias("early_people")]
    as_sender = F.struct(F.col("user_id").alias("who"), F.lit(True).alias("sent"), nobody.alias("other"), *attributes, *to)
    as_receiver = F.struct(F.col("receiver_id").alias("who"), F.lit(False).alias("sent"), F.col("user_id").cast("long").alias("other"), *no_attributes, *to)
    sides = pairs.select("event_date", "n", "early", F.explode(F.array(as_sender, as_receiver)).alias("side")).select("event_date", "n", "early", "side.*")
    counted = ["n", "early", "people", "early_people"]
    lines = (
        sides.where((F.col("sent") & F.col("os").isNotNull()) | (~F.col("sent") & F.col("who").isNotNull()))
        .groupBy("event_date", "who", "sent", "other", *attributes)
        .agg(*[F.sum(c).alias(c) for c in counted])
    )
    sent, received, early = F.col("sent"), ~F.col("sent"), F.col("early") > 0

    def total(column: str) -> Column:
        return F.coalesce(F.sum(F.when(sent, F.col(column))), F.lit(0))

    def got(column: str) -> Column:
        return F.coalesce(F.sum(F.when(received, F.col(column))), F.lit(0))

    return lines.groupBy("event_date", "who").agg(
        total("n").alias("messages_sent"),
        total("early").alias("messages_sent_in_time"),
        total("people").alias("users_sent"),
        total("early_people").alias("users_sent_in_time"),
        (got("n") * F.count_if(sent)).alias("messages_received"),
        (got("early") * F.count_if(sent & early)).alias("messages_received_in_time"),
        (F.count_if(received) * F.count_if(sent)).alias("users_received"),
        (F.count_if(received & early) * F.count_if(sent & early)).alias("users_received_in_time"),
    )


def dimension_slices(activity: DataFrame, dimensions=DIMENSIONS) -> DataFrame:
    """Sum the six counters per date and value of each dimension.

    One grouping-sets aggregate computes all dimensions in a single shuffle;
    ``grouping_id`` tells a NULL attribute value from the rolled-up columns.
    ``users_sent`` and ``users_received`` are sums of per-user distinct counts.
    Counters are narrowed to 32 bits and the job fails if one does not fit.
    """
    dims = list(dimensions)
    sets = [["event_date", d] for d in dims]
    agg = activity.groupingSets(sets, "event_date", *dims).agg(
        *[F.sum(c).alias(c) for c in COUNTERS], F.grouping_id().alias("_gid")
    )
    names = [F.when(F.col("_gid") == _grouping_id(dims, d), F.lit(d)) for d in dims]
    values = [
        F.when(F.col("_gid") == _grouping_id(dims, d), C.gender_label(d) if d == "gender" else F.col(d).cast("string"))
        for d in dims
    ]
    return agg.select(
        "event_date",
        F.coalesce(*names).alias("dimension"),
        F.coalesce(*values).alias("dimension_value"),
        *[C.checked_int(c, c).alias(c) for c in COUNTERS],
    )


def _grouping_id(dims, kept: str) -> int:
    """``grouping_id`` of the set keeping ``kept``: a set bit per rolled-up column.

    ``event_date`` is the leading grouping column and never rolled up, so it
    adds no bit.
    """
    return sum(1 << (len(dims) - 1 - j) for j, d in enumerate(dims) if d != kept)
