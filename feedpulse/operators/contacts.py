"""Who writes to whom: answers to messages, and how closely people are knit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions import columns as C


def sent_to_others(messages: DataFrame) -> DataFrame:
    """Messages with a receiver other than the sender."""
    return messages.where(F.col("receiver_id").isNotNull() & (F.col("receiver_id") != F.col("user_id")))


def reply_times(messages: DataFrame) -> DataFrame:
    """Each message with the first later one back from its receiver.

    Messages equal in sender, receiver and time are one. Both directions of a
    pair of users are sorted together, newest first, so one pass carries the
    earliest message seen so far in each direction; there is no range join.
    The log is shuffled once, by pair.
    """
    pair = F.least("user_id", "receiver_id").alias("low"), F.greatest("user_id", "receiver_id").alias("high")
    directed = sent_to_others(messages).select(*pair, (F.col("user_id") < F.col("receiver_id")).alias("upward"), "time")
    distinct = directed.repartition("low", "high").distinct()
    # The frame ends one microsecond before the row: messages of the same moment are no answers.
    later = Window.partitionBy("low", "high").orderBy(F.unix_micros("time").desc()).rangeBetween(Window.unboundedPreceding, -1)
    up, down = (F.min(F.when(F.col("upward") == way, F.col("time"))).over(later) for way in (True, False))
    answered = distinct.withColumn("up", up).withColumn("down", down)
    replied = answered.select(
        F.when(F.col("upward"), F.col("low")).otherwise(F.col("high")).alias("user_id"),
        F.when(F.col("upward"), F.col("high")).otherwise(F.col("low")).alias("receiver_id"),
        "time",
        F.when(F.col("upward"), F.col("down")).otherwise(F.col("up")).alias("reply_time"),
    )
    return replied.withColumn("wait_seconds", (F.unix_micros("reply_time") - F.unix_micros("time")) / F.lit(1e6))


def contact_triangles(messages: DataFrame) -> DataFrame:
    """Contacts, triangles and clustering of every user with a contact.

    Every edge points from the end with fewer contacts to the one with more
    (of equal ones, to the larger id). No user has more than the square root
    of twice all edges pointing away, so the pairs of edges to check stay few
    even around accounts that write to everyone.
    """
    edges = sent_to_others(messages).select(F.least("user_id", "receiver_id").alias("a"), F.greatest("user_id", "receiver_id").alias("b")).distinct()
    degrees = edges.select(F.explode(F.array("a", "b")).alias("user_id")).groupBy("user_id").agg(F.count(F.lit(1)).alias("contacts"))
    ends = [degrees.select(F.col("user_id").alias(end), F.struct("contacts", "user_id").alias(f"{end}_rank")) for end in "ab"]
    ranked = edges.join(ends[0], "a").join(ends[1], "b")
    up = F.col("a_rank") < F.col("b_rank")
    directed = ranked.select(
        F.when(up, F.col("a")).otherwise(F.col("b")).alias("low"), F.when(up, F.col("b")).otherwise(F.col("a")).alias("high"), F.greatest("a_rank", "b_rank").alias("rank")
    )
    one, two = directed.toDF("low", "middle", "middle_rank"), directed.toDF("low", "high", "high_rank")
    open_pairs = one.join(two, "low").where("middle_rank < high_rank").select("low", "middle", "high")
    closed = open_pairs.join(directed.select(F.col("low").alias("middle"), "high"), ["middle", "high"])
    triangles = closed.select(F.explode(F.array("low", "middle", "high")).alias("user_id")).groupBy("user_id").agg(F.count(F.lit(1)).alias("triangles"))
    counted = degrees.join(triangles, "user_id", "left").select("user_id", "contacts", F.coalesce("triangles", F.lit(0)).alias("triangles"))
    return counted.withColumn("clustering", C.ratio(F.col("triangles") * 2, F.col("contacts") * (F.col("contacts") - 1)))
