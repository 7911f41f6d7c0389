"""What each user's platform, gender and age were at any time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions import columns as C

ATTRIBUTES = ("os", "gender", "age")


def attribute_history(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Periods (user_id, valid_from, valid_to, os, gender, age) without gaps, in which nothing changes.

    An attribute holds its latest value that is not null; of several at one
    moment, the largest. A user's last period has no end.

    Rows that repeat what the user's day already said are dropped first, day by
    day. Only changes, and the first row of each day, are then put in order for
    the whole user, so a busy account weighs little more than any other.
    """
    columns = ["user_id", "time", *ATTRIBUTES]
    rows = feed.select(columns).unionByName(messages.select(columns)).withColumn("date", C.utc_date("time"))
    moments = rows.repartition("user_id", "date").groupBy("user_id", "date", "time").agg(*[F.max(a).alias(a) for a in ATTRIBUTES])
    day = Window.partitionBy("user_id", "date").orderBy("time")
    earlier = day.rowsBetween(Window.unboundedPreceding, -1)
    news = F.lag("time").over(day).isNull()
    for a in ATTRIBUTES:
        news = news | F.col(a).isNotNull() & ~F.col(a).eqNullSafe(F.last(a, ignorenulls=True).over(earlier))
    changes = moments.withColumn("news", news).where("news").select(columns)

    user = Window.partitionBy("user_id").orderBy("time")
    known = changes.select("user_id", "time", F.struct(*[F.last(a, ignorenulls=True).over(user).alias(a) for a in ATTRIBUTES]).alias("now"))
    starts = known.withColumn("before", F.lag("now").over(user)).where(~F.col("now").eqNullSafe(F.col("before")))
    return starts.select("user_id", F.col("time").alias("valid_from"), F.lead("time").over(user).alias("valid_to"), "now.*")


def attributes_at(rows: DataFrame, periods: DataFrame, user: str, name: str) -> DataFrame:
    """``rows`` with the attributes that column ``user`` had at ``time``, as struct ``name``; null before the first period.

    Each user's periods are first carried to the hours in which they have
    rows. Rows then look back within their hour only, so those of a busy
    account are shared by many tasks.
    """
    changes = periods.select(F.col("user_id").alias("_user"), F.col("valid_from").alias("_at"), F.struct(*ATTRIBUTES).alias("_known"))
    asked = rows.select(F.col(user).alias("_user"), F.col("time").alias("_at"), F.struct(*rows.columns).alias("_row"))
    hours = asked.select("_user", C.bucket_start("_at", 3600).alias("_at")).distinct()
    by_user = Window.partitionBy("_user").orderBy("_at")
    states = changes.unionByName(hours, allowMissingColumns=True).withColumn("_known", F.last("_known", ignorenulls=True).over(by_user))
    # The default frame takes in all rows of one moment, so a period counts from its first.
    by_hour = Window.partitionBy("_user", C.bucket_start("_at", 3600)).orderBy("_at")
    met = states.unionByName(asked, allowMissingColumns=True).withColumn("_known", F.last("_known", ignorenulls=True).over(by_hour))
    return met.where("_row is not null").select("_row.*", F.col("_known").alias(name))


def message_flow(messages: DataFrame, periods: DataFrame) -> DataFrame:
    """Messages, and pairs of people, between the values that sender and recipient have in each attribute.

    Messages without a recipient are left out. Equal conversations are counted
    before the attributes are taken apart, and pairs are grouped before they
    are counted, so no task holds all pairs of two common values.
    """
    sent = messages.where("receiver_id is not null").select("user_id", "receiver_id", "time")
    placed = attributes_at(attributes_at(sent, periods, "user_id", "sender"), periods, "receiver_id", "receiver")
    pairs = placed.groupBy("user_id", "receiver_id", "sender", "receiver").agg(F.count("*").alias("n"))

    def label(who: str, attribute: str) -> Column:
        value = F.col(who)[attribute]
        return C.gender_label(value) if attribute == "gender" else value.cast("string")

    sides = [F.struct(F.lit(a).alias("dimension"), label("sender", a).alias("sender_value"), label("receiver", a).alias("receiver_value")) for a in ATTRIBUTES]
    values = ["dimension", "sender_value", "receiver_value"]
    each = pairs.select("user_id", "receiver_id", "n", F.explode(F.array(*sides)).alias("side")).select("user_id", "receiver_id", "n", "side.*")
    return each.groupBy("user_id", "receiver_id", *values).agg(F.sum("n").alias("n")).groupBy(*values).agg(F.sum("n").alias("messages"), F.count("*").alias("pairs"))
