"""Laws checked on generated logs with nulls, odd spellings and repeated rows.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedpulse.operators import etl, hygiene
from feedpulse.sources import schemas

DAY = dt.date(2022, 12, 13)
BASE = dt.datetime(2022, 12, 13, tzinfo=dt.timezone.utc)

times = st.one_of(
    st.integers(0, 86_399).map(lambda s: BASE + dt.timedelta(seconds=s)),
    st.just(dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)),
    st.just(BASE + dt.timedelta(days=400)),
)
feed_rows = st.lists(
    st.tuples(
        st.integers(0, 6),
        times,
        st.sampled_from(["view", "like", "View", "LIKE", " view", "like ", ""]),
        st.sampled_from(["iOS", "Android", "android", None]),
        st.sampled_from([0, 1, 2, None]),
        st.sampled_from([0, 25, 130, None]),
        st.integers(0, 3),
        st.integers(0, 5),
    ),
    max_size=40,
).map(lambda rows: [r[:7] + (r[1] + dt.timedelta(seconds=r[7]),) for r in rows for _ in range(1 + r[7] % 2)])
message_rows = st.lists(
    st.tuples(
        st.integers(0, 6),
        st.one_of(st.none(), st.integers(0, 8)),
        times,
        st.sampled_from(["iOS", "Web", None]),
        st.sampled_from([0, 1, None]),
        st.sampled_from([20, None]),
    ),
    max_size=30,
).map(lambda rows: [r + (r[2],) for r in rows])

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=feed_rows)
def test_dedup_and_validation_laws(spark, rows):
    df = spark.createDataFrame(rows, schemas.FEED_ACTIONS)
    once = hygiene.deduplicate(df, hygiene.FEED_EVENT_COLUMNS)
    twice = hygiene.deduplicate(once, hygiene.FEED_EVENT_COLUMNS)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))
    keys = list(hygiene.FEED_EVENT_COLUMNS)
    assert once.count() == df.select(*keys).distinct().count()
    clean, bad = hygiene.split_valid(df, hygiene.feed_rules())
    assert clean.count() + bad.count() == df.count()
    assert clean.unionByName(bad.drop("reason")).exceptAll(df).count() == 0


@SETTINGS
@given(feed=feed_rows, messages=message_rows)
def test_each_dimension_sums_to_the_same_totals(spark, feed, messages):
    f = spark.createDataFrame(feed, schemas.FEED_ACTIONS)
    m = spark.createDataFrame(messages, schemas.MESSAGE_ACTIONS)
    for attribution in ("sender", "any_activity"):
        activity = etl.user_daily_activity(f, m, DAY, attribution)
        totals = activity.agg(*[F.sum(c).alias(c) for c in etl.COUNTERS]).first()
        per_dim = etl.dimension_slices(activity).groupBy("dimension").agg(*[F.sum(c).alias(c) for c in etl.COUNTERS]).collect()
        for row in per_dim:
            assert all(row[c] == totals[c] for c in etl.COUNTERS)
    sent = etl.messages_sent_daily(m, DAY).agg(F.sum("messages_sent")).first()[0] or 0
    assert sent == m.where(F.col("time") >= F.lit(BASE)).where(F.col("time") < F.lit(BASE + dt.timedelta(days=1))).count()
