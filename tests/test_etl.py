"""Daily counters and slices on a hand-worked example and on odd rows."""

from __future__ import annotations

import datetime as dt

import pytest

from feedpulse.operators import etl

from builders import at, example_a, feed, messages

DAY = dt.date(2022, 12, 8)

# (dimension, value) -> counters views, likes, messages_received, messages_sent, users_received, users_sent
SENDER = {
    ("os", "Android"): (1, 0, 1, 2, 1, 2),
    ("os", "iOS"): (3, 1, 1, 3, 1, 2),
    ("gender", "female"): (2, 0, 0, 0, 0, 0),
    ("gender", "male"): (2, 1, 2, 5, 2, 4),
    ("age", "25"): (2, 1, 2, 5, 2, 4),
    ("age", "30"): (2, 0, 0, 0, 0, 0),
}
ANY = dict(SENDER)
ANY[("os", "Android")] = (1, 0, 3, 2, 2, 2)
ANY[("gender", "female")] = (2, 0, 2, 0, 1, 0)
ANY[("age", "30")] = (2, 0, 2, 0, 1, 0)


def slices(spark, attribution, user5=5):
    f, m = example_a(spark, user5)
    rows = etl.dimension_slices(etl.user_daily_activity(f, m, DAY, attribution)).collect()
    return {(r.dimension, r.dimension_value): tuple(r[c] for c in etl.COUNTERS) for r in rows}


@pytest.mark.parametrize("attribution,expected", [("sender", SENDER), ("any_activity", ANY)])
def test_worked_slices(spark, attribution, expected):
    assert slices(spark, attribution) == expected


def test_user_zero_is_an_ordinary_user(spark):
    assert slices(spark, "sender", user5=0) == SENDER


def test_feed_counts_exact_actions_and_keeps_groups_of_other_spellings(spark):
    d = "2022-12-08"
    f = feed(spark, [(7, at(d), "View", "iOS", 1, 20), (7, at(d), "view", "iOS", 1, 20), (8, at(d), " like", None, None, None)])
    rows = {(r.user_id, r.os): (r.views, r.likes) for r in etl.feed_user_daily(f, DAY).collect()}
    assert rows == {(7, "iOS"): (1, 0), (8, None): (0, 0)}


def test_messages_sent_counts_every_row_and_distinct_receivers(spark):
    d = "2022-12-08"
    m = messages(spark, [(1, None, at(d), "iOS", 1, 20), (1, 1, at(d), "iOS", 1, 20), (1, 1, at(d), "iOS", 1, 20), (1, 2, at(d), "iOS", 1, 20)])
    (row,) = etl.messages_sent_daily(m, DAY).collect()
    assert (row.messages_sent, row.users_sent) == (4, 2)
    received = {r.user_id: (r.messages_received, r.users_received) for r in etl.messages_received_daily(m, DAY).collect()}
    assert received == {1: (2, 1), 2: (1, 1)}


def test_sender_with_two_platforms_gets_full_received_counts_on_each_row(spark):
    d = "2022-12-08"
    m = messages(spark, [(1, 2, at(d), "iOS", 1, 20), (1, 3, at(d), "Android", 1, 20), (2, 1, at(d), "iOS", 0, 30)])
    rows = {r.os: (r.messages_received, r.users_received) for r in etl.message_user_daily(m, DAY).where("user_id = 1").collect()}
    assert rows == {"iOS": (1, 1), "Android": (1, 1)}


def test_null_attributes_make_their_own_slices(spark):
    d = "2022-12-08"
    f = feed(spark, [(1, at(d), "view", "iOS", None, None), (2, at(d), "view", "iOS", 2, 130)])
    m = messages(spark, [])
    got = {(r.dimension, r.dimension_value): r.views for r in etl.dimension_slices(etl.user_daily_activity(f, m, DAY)).collect()}
    assert got == {("os", "iOS"): 2, ("gender", None): 1, ("gender", "2"): 1, ("age", None): 1, ("age", "130"): 1}


def test_slices_fail_rather_than_wrap_32_bits(spark):
    from pyspark.sql import functions as F

    f, m = example_a(spark)
    activity = etl.user_daily_activity(f, m, DAY).withColumn("views", F.lit(2**31).cast("long"))
    with pytest.raises(Exception, match="32 bits"):
        etl.dimension_slices(activity).collect()


def test_dimension_totals_agree_on_odd_data(spark, odd):
    from feedpulse.sources import tables

    f, m = tables.read_feed(spark, odd), tables.read_messages(spark, odd)
    out = etl.dimension_slices(etl.user_daily_activity(f, m, dt.date(2022, 12, 13))).groupBy("dimension").sum(*etl.COUNTERS).collect()
    totals = {tuple(r[1:]) for r in out}
    assert len(out) == 3 and len(totals) == 1


def test_slices_fail_on_overflow_without_ansi_mode(spark):
    from pyspark.sql import functions as F

    f, m = example_a(spark)
    activity = etl.user_daily_activity(f, m, DAY).withColumn("likes", F.lit(-(2**31) - 5).cast("long"))
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="32 bits"):
            etl.dimension_slices(activity).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
