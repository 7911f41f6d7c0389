"""The experiment report jobs agree with their building blocks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedpulse.plans import experimenting

from builders import at, feed, messages, write_logs


def test_bootstrap_report_rows_are_the_pooled_rates(spark, sf001, scratch_dir):
    rows = {r.exp_group: r for r in experimenting.ab_bootstrap_report(spark, sf001, folder=f"{scratch_dir}/ab").collect()}
    pooled = {r.exp_group: r for r in experimenting.group_ctr(spark, sf001).collect()}
    assert set(rows) == {1, 2}
    for g, r in rows.items():
        assert (r.users, r.likes, r.views) == (pooled[g].users, pooled[g].likes, pooled[g].views)
        assert r.ctr == pytest.approx(pooled[g].ctr) and "Pooled CTR" in r.text
    assert spark.read.parquet(f"{scratch_dir}/ab/bootstrap").count() == 2 * 2000


def test_linearization_report_carries_the_test_p_values(spark, sf001, scratch_dir):
    report = {r.experiment_id: r for r in experimenting.linearized_likes_report(spark, sf001, folder=f"{scratch_dir}/lin").collect()}
    tests = experimenting.compare_metrics(spark, sf001).collect()
    assert set(report) == {r.experiment_id for r in tests}
    for t in tests:
        got = report[t.experiment_id].p_ctr if t.metric == "ctr" else report[t.experiment_id].p_linearized
        assert got == pytest.approx(t.p_value)


def test_aa_report_on_built_logs(spark, scratch_dir):
    # Twenty made-up users per group over a three-day A/A period.
    rows = []
    for g in (2, 3):
        for u in range(20):
            uid = 100 * g + u
            for d in ("2022-11-01", "2022-11-02", "2022-11-03"):
                rows.append((uid, at(d, 10), "view", "iOS", 1, 30, g))
                if (u + g) % 3 == 0:
                    rows.append((uid, at(d, 11), "like", "iOS", 1, 30, g))
    registry = [(7, "split", "aa", dt.date(2022, 11, 1), dt.date(2022, 11, 3), 2, 3, "ctr", None)]
    logs = write_logs(spark, f"{scratch_dir}/logs", feed(spark, rows), messages(spark, []), registry)
    (r,) = experimenting.aa_test_report(
        spark, logs, experiment_id=7, sample_size=8, replicates=60, folder=f"{scratch_dir}/aa"
    ).collect()
    stored = spark.read.parquet(f"{scratch_dir}/aa/pvalues")
    assert r.replicates == 60 == stored.count()
    assert r.significant == stored.where(F.col("p_value") <= 0.05).count()
    assert r.rate == pytest.approx(r.significant / 60) and "%" in r.text
    hist = spark.read.parquet(f"{scratch_dir}/aa/pvalue_histogram")
    assert hist.agg(F.sum("count")).first()[0] == stored.where(F.col("p_value").isNotNull()).count()
    with pytest.raises(Exception):
        experimenting.aa_test_report(spark, logs, experiment_id=7, sample_size=21, replicates=5, folder=f"{scratch_dir}/aa2")
