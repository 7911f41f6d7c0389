"""How users settle in and how they leave."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions import columns as C
from feedpulse.operators.quantiles import exact_quantiles
from feedpulse.sources.sinks import durable


def _dates(start: Column, end: Column) -> Column:
    """One row per UTC date from ``start`` to ``end``; a single null date if either is null."""
    return F.explode_outer(F.sequence(C.utc_date(start), C.utc_date(end)))


def activation_funnel(feed: DataFrame, messages: DataFrame, within: dt.timedelta = dt.timedelta(hours=168)) -> DataFrame:
    """Per date of a user's first view: users who viewed, then liked, then sent a message, and the median hours to the like.

    Both steps count up to ``within`` after the first view, each at or after
    the step before. Users meet the later rows of their week by user and date,
    so rows outside it drop out in the join and a busy account is spread over
    its days.
    """
    viewed = feed.where(F.col("action") == "view").groupBy("user_id").agg(F.min("time").alias("viewed"))
    viewed = viewed.withColumn("until", F.col("viewed") + F.lit(within))
    likes = feed.where(F.col("action") == "like").select("user_id", C.utc_date("time").alias("date"), "time")
    liked_at = F.when(F.col("time").between(F.col("viewed"), F.col("until")), F.col("time"))
    liked = (
        viewed.withColumn("date", _dates(F.col("viewed"), F.col("until")))
        .join(likes, ["user_id", "date"], "left")
        .groupBy("user_id", "viewed", "until")
        .agg(F.min(liked_at).alias("liked"))
    )
    sent = messages.select("user_id", C.utc_date("time").alias("date"), "time")
    users = durable(
        liked.withColumn("date", _dates(F.col("liked"), F.col("until")))
        .join(sent, ["user_id", "date"], "left")
        .groupBy("user_id", "viewed", "liked")
        .agg(F.coalesce(F.bool_or(F.col("time").between(F.col("liked"), F.col("until"))), F.lit(False)).alias("messaged"))
        .select(
            C.utc_date("viewed").alias("cohort_date"),
            "messaged",
            ((F.unix_micros("liked") - F.unix_micros("viewed")) / 3_600_000_000).alias("hours"),
        )
    )
    counts = users.groupBy("cohort_date").agg(F.count("*").alias("viewed"), F.count("hours").alias("liked"), F.count_if("messaged").alias("messaged"))
    medians = exact_quantiles(users, "hours", [0.5], ["median_hours_to_like"], ["cohort_date"]).drop("n")
    return counts.join(medians, "cohort_date", "left")


def _days_in(mask: Column, days: int, ago: int = 0) -> Column:
    """The active dates among the ``days`` that end ``ago`` days before the newest of ``mask``."""
    return F.shiftright(mask, ago).bitwiseAND(F.lit(2**days - 1).cast("long"))


def _habits(mask: Column, window: int) -> list[Column]:
    """What the active dates of a window say about its user."""
    spans = [F.bit_count(_days_in(mask, days)).cast("double").alias(f"of_{days}") for days in (window, window // 2, window // 4)]
    silent = F.round(F.log2(mask.bitwiseAND(-mask).cast("double")))
    return [*spans, silent.alias("silent"), (spans[2] == 0).cast("double").alias("silent_week")]


def churn_scores(logs: Sequence[DataFrame], cutoff: dt.date, horizon: int = 7, window: int = 28, past: int = 2) -> DataFrame:
    """Probability that a user active in the ``window`` days up to ``cutoff`` is silent on all ``horizon`` days after it.

    A logistic model learns from the same question asked ``horizon`` days
    earlier, and up to ``past`` times in all, so only rows up to ``cutoff``
    count. Each user is one number whose bits are their active dates. Users
    with the same habits are counted together, which keeps the training rows
    as few however many users there are. One made-up user of each outcome keeps
    the model defined when nobody left or nobody stayed.
    """
    reach = window + past * horizon
    if reach > 62:
        raise ValueError(f"{reach} days do not fit in one number; shorten the window or learn from fewer weeks")
    start = cutoff - dt.timedelta(days=reach - 1)
    rows = reduce(DataFrame.unionByName, [log.where(C.on_days("time", start, cutoff)).select("user_id", "time") for log in logs])
    active = rows.withColumn("ago", F.datediff(F.lit(cutoff), C.utc_date("time"))).selectExpr("user_id", "shiftleft(1L, ago) AS days")
    users = durable(active.groupBy("user_id").agg(F.bit_or("days").alias("days")))

    asked_before = [
        F.struct(
            _days_in(F.col("days"), window, n * horizon).alias("then"),
            (_days_in(F.col("days"), horizon, (n - 1) * horizon) == 0).cast("double").alias("lost"),
        )
        for n in range(1, past + 1)
    ]
    habits = ["of_window", "of_half", "of_quarter", "silent", "silent_week"]
    known = users.select(F.inline(F.array(*asked_before))).where("then != 0").select("lost", *_habits(F.col("then"), window)).toDF("lost", *habits)
    made_up = users.sparkSession.createDataFrame([(float(lost), *[1.0] * len(habits)) for lost in (0, 1)], known.schema)
    alike = known.unionByName(made_up).groupBy("lost", *habits).agg(F.count("*").cast("double").alias("users"))
    vector = VectorAssembler(inputCols=habits, outputCol="habits")
    model = LogisticRegression(featuresCol="habits", labelCol="lost", weightCol="users", regParam=1e-4).fit(vector.transform(alike))

    now = users.select("user_id", _days_in(F.col("days"), window).alias("now")).where("now != 0")
    asked = vector.transform(now.select("user_id", *_habits(F.col("now"), window)).toDF("user_id", *habits))
    return model.transform(asked).select("user_id", vector_to_array("probability")[1].alias("score"))
