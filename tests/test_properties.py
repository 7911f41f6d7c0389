"""Laws the queries must keep on the sf0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedpulse.plans import alerting, daily, experimenting, reporting


def within(approx: int, exact: int) -> bool:
    return abs(approx - exact) <= max(1, 0.05 * exact) and (approx == 0) == (exact == 0)


@pytest.mark.parametrize(
    "approx_job,exact_job,keys,column",
    [
        (daily.messages_sent_daily_approx, daily.messages_sent_daily, ["user_id", "event_date", "os", "gender", "age"], "users_sent"),
        (daily.messages_received_daily_approx, daily.messages_received_daily, ["user_id", "event_date"], "users_received"),
        (reporting.daily_feed_kpis_approx, reporting.daily_feed_kpis, ["date"], "users"),
    ],
)
def test_approximate_counts_stay_within_five_percent(spark, sf001, approx_job, exact_job, keys, column):
    a = approx_job(spark, sf001).withColumnRenamed(column, "approx").alias("a")
    e = exact_job(spark, sf001).alias("e")
    cond = None
    for k in keys:
        c = F.col(f"e.{k}").eqNullSafe(F.col(f"a.{k}"))
        cond = c if cond is None else cond & c
    joined = e.join(a, cond, "full").select(F.col(f"e.{column}").alias("exact"), "approx").collect()
    assert len(joined) == e.count() == a.count()
    assert all(r.exact is not None and within(r.approx, r.exact) for r in joined)


def test_segments_sum_to_distinct_active_users(spark, sf001):
    seg = reporting.audience_segments(spark, sf001).groupBy("date").agg(F.sum("users").alias("total"))
    from feedpulse.sources import tables
    from feedpulse.functions import columns as C

    f = tables.read_feed(spark, sf001).select("user_id", C.utc_date("time").alias("date"))
    m = tables.read_messages(spark, sf001).select("user_id", C.utc_date("time").alias("date"))
    active = f.unionByName(m).distinct().groupBy("date").count()
    rows = seg.join(active, "date").collect()
    assert len(rows) == 7 and all(r.total == r["count"] for r in rows)


def test_feed_kpis_by_group_add_up(spark, sf001):
    by = reporting.daily_feed_kpis_by_group(spark, sf001).groupBy("date").agg(F.sum("views").alias("v"), F.sum("likes").alias("l"))
    total = reporting.daily_feed_kpis(spark, sf001)
    assert all(r.v == r.views and r.l == r.likes for r in by.join(total, "date").collect())


def test_control_linearized_likes_sum_to_zero(spark, sf001):
    (s,) = experimenting.linearize(spark, sf001).where("exp_group = 1").agg(F.sum("linearized_likes")).first()
    assert abs(s) < 1e-6


def test_group_ctr_by_os_adds_up_to_group_ctr(spark, sf001):
    by_os = experimenting.group_ctr_by_os(spark, sf001).groupBy("exp_group").agg(F.sum("likes").alias("l"), F.sum("views").alias("v"))
    pooled = experimenting.group_ctr(spark, sf001)
    assert all(r.l == r.likes and r.v == r.views for r in by_os.join(pooled, "exp_group").collect())


def test_all_bucket_verdicts_agree_with_the_latest_bucket_check(spark, sf001):
    latest = {(r.metric, r.ts, r.detector) for r in alerting.detect_alerts(spark, sf001).collect()}
    every = alerting.detect_alerts_all_buckets(spark, sf001)
    series = alerting.bucket_metrics_long(spark, sf001).groupBy("metric").agg(F.max("ts").alias("ts"))
    at_last = {(r.metric, r.ts, r.detector) for r in every.join(series, ["metric", "ts"]).collect()}
    assert latest == at_last


def test_bootstrap_histogram_counts_every_replicate(spark, sf001):
    hist = experimenting.bootstrap_ctr_histogram(spark, sf001).groupBy("exp_group").agg(F.sum("count").alias("n")).collect()
    assert {r.exp_group: r.n for r in hist} == {1: 2000, 2: 2000}


def ks_statistic(a, b):
    import numpy as np

    a, b = np.sort(a), np.sort(b)
    grid = np.concatenate([a, b])
    return np.max(np.abs(np.searchsorted(a, grid, side="right") / len(a) - np.searchsorted(b, grid, side="right") / len(b)))


def test_aa_replicates_match_an_independent_resampling(spark, sf001):
    import math

    import numpy as np

    from feedpulse.operators import experiments as X

    units = experimenting.user_ctr(spark, sf001, groups=(2, 3))
    got = X.aa_pvalues(units, 2, 3, sample_size=50, replicates=1500, seed=4).toPandas()
    pdf = units.toPandas()
    rng = np.random.default_rng(11)
    ctr2 = pdf[pdf.exp_group == 2].ctr.to_numpy(dtype=float)
    means = []
    for _ in range(1500):
        pick = rng.choice(len(ctr2), 50, replace=False)
        means.append(np.nanmean(ctr2[pick]))
    # Two-sample KS critical value at level 0.001 for n = m = 1500.
    assert ks_statistic(got.mean1.to_numpy(), np.array(means)) < 1.95 * math.sqrt(2 / 1500)
    assert got.p_value.between(0, 1).all()


def test_empty_report_window_gives_no_headline(spark, sf001):
    import datetime as dt

    far = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    assert reporting.feed_headline(spark, sf001, as_of=far).count() == 0
    assert reporting.app_headline(spark, sf001, as_of=far).count() == 0


def test_early_alert_run_has_too_little_history_to_fire_seasonally(spark, sf001):
    import datetime as dt

    early = dt.datetime(2022, 12, 14, 0, 20, tzinfo=dt.timezone.utc)
    alerts = alerting.detect_alerts(spark, sf001, as_of=early).collect()
    assert all(a.detector == "iqr" for a in alerts)


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    def run():
        return (
            sorted(map(repr, reporting.daily_feed_kpis(spark, sf001).collect())),
            sorted(map(repr, daily.dimension_slices(spark, sf001).collect())),
            sorted(map(repr, alerting.bucket_metrics(spark, sf001).collect())),
        )

    before = run()
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after
