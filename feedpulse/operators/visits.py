"""Visits to the feed: sessions, and returns after a message."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions import columns as C
from feedpulse.operators.contacts import sent_to_others

HALF_HOUR = 1_800_000_000  # microseconds


def feed_sessions(feed: DataFrame, gap: int = HALF_HOUR) -> DataFrame:
    """One row per visit: a user's rows each at most ``gap`` after the one before, on one UTC date.

    Users are handled by the day, so an account that never pauses is spread
    over as many tasks as it has days. The log is shuffled and sorted once:
    each row that begins a visit knows what the day held before it, and the
    next such row tells where the visit ended and what it added.
    """
    day = Window.partitionBy("user_id", "date").orderBy("time")
    before, whole = (day.rowsBetween(Window.unboundedPreceding, end) for end in (-1, Window.unboundedFollowing))
    rows = feed.select("user_id", C.utc_date("time").alias("date"), "time", "action")
    known = rows.withColumn("ended", F.lag("time").over(day)).withColumn("day_ended", F.max("time").over(whole))
    kinds = {"views": "view", "likes": "like"}
    for name, action in kinds.items():
        known = known.withColumn(f"{name}_before", C.count_action(action).over(before)).withColumn(f"{name}_of_day", C.count_action(action).over(whole))
    begins = F.coalesce(F.unix_micros("time") - F.unix_micros("ended") > gap, F.lit(True))
    visits = known.where(begins).select(
        "user_id",
        F.col("time").alias("session_start"),
        F.coalesce(F.lead("ended").over(day), "day_ended").alias("session_end"),
        *[(F.coalesce(F.lead(f"{name}_before").over(day), f"{name}_of_day") - F.col(f"{name}_before")).alias(name) for name in kinds],
    )
    seconds = (F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(1e6)
    return visits.select("user_id", "session_start", "session_end", seconds.alias("duration_seconds"), "views", "likes")


def feed_return_after_message(feed: DataFrame, messages: DataFrame, reach: int = HALF_HOUR) -> DataFrame:
    """For each message, its receiver's feed rows up to ``reach`` before and after it.

    Time is cut into cells as long as ``reach``. A message asks four times how
    many rows a cell holds up to a moment: where its reach begins and ends, and
    on both sides of the message itself. Rows and questions of one user and
    cell are sorted together and answered by a running count. So the work grows
    with both logs, never with their product, and an account that is always
    active is spread over its cells.
    """
    sent = sent_to_others(messages).select("user_id", "receiver_id", "time").distinct()
    at = F.unix_micros("time")

    def asks(moment: Column, cell: Column, before: int, after: int, rest: bool) -> Column:
        """Count a cell's rows up to ``moment``, or the ``rest``, as rows before or after the message."""
        return F.struct(moment.alias("at"), cell.alias("cell"), F.lit(before).alias("before"), F.lit(after).alias("after"), F.lit(rest).alias("rest"))

    own = F.floor(at / reach)
    questions = F.array(
        asks(at - reach - 1, own - 1, 1, 0, True), asks(at - 1, own, 1, 0, False), asks(at, own, 0, 1, True), asks(at + reach, own + 1, 0, 1, False)
    )
    asked = sent.select(F.col("receiver_id").alias("who"), F.struct("user_id", "receiver_id", "time").alias("message"), F.explode(questions).alias("q")).select("who", "message", "q.*")
    seen = feed.groupBy(F.col("user_id").alias("who"), at.alias("at")).agg(F.count(F.lit(1)).alias("rows")).withColumn("cell", F.floor(F.col("at") / reach))
    cell = Window.partitionBy("who", "cell")
    until = F.coalesce(F.sum("rows").over(cell.orderBy("at").rangeBetween(Window.unboundedPreceding, 0)), F.lit(0))
    counted = asked.unionByName(seen, allowMissingColumns=True).withColumn("until", until).withColumn("all", F.coalesce(F.sum("rows").over(cell), F.lit(0)))
    found = F.when(F.col("rest"), F.col("all") - F.col("until")).otherwise(F.col("until"))
    answers = (
        counted.where("message is not null")
        .groupBy("message")
        .agg(F.sum(found * F.col("before")).alias("actions_before"), F.sum(found * F.col("after")).alias("actions_after"))
    )
    return answers.select("message.*", "actions_before", "actions_after", ((F.col("actions_before") == 0) & (F.col("actions_after") > 0)).alias("returned"))
