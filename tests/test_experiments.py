"""Welch's test, pooled CTR, linearization and resampling."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from feedpulse.operators import experiments as X

from builders import at, feed


def units(spark, rows):
    return spark.createDataFrame(rows, "exp_group int, user_id bigint, likes bigint, views bigint").withColumn(
        "ctr", F.when(F.col("views") != 0, F.col("likes") / F.col("views"))
    )


def test_welch_example_and_symmetry(spark):
    rows = [(1, i, 0, 0) for i in range(5)] + [(2, 10 + i, 0, 0) for i in range(5)]
    df = units(spark, rows).withColumn("x", F.when(F.col("exp_group") == 1, F.col("user_id") + 1).otherwise((F.col("user_id") - 9) * 2).cast("double"))
    (r,) = X.welch_test(df, "x", 1, 2).collect()
    assert (r.t, r.df, r.p_value) == pytest.approx((-1.897367, 5.882353, 0.107531), abs=1e-6)
    (s,) = X.welch_test(df, "x", 2, 1).collect()
    assert s.t == pytest.approx(-r.t) and s.p_value == pytest.approx(r.p_value)


def test_welch_is_null_for_tiny_or_flat_groups(spark):
    df = units(spark, [(1, 1, 1, 2), (2, 2, 1, 2), (2, 3, 1, 2)])
    (r,) = X.welch_test(df, "ctr", 1, 2).collect()
    assert r.t is None and r.p_value is None and r.n1 == 1


EXAMPLE_E = [(1, 1, 1, 4), (1, 2, 2, 6), (1, 3, 3, 10), (2, 4, 2, 4), (2, 5, 1, 5), (2, 6, 4, 10)]


def test_pooled_ctr_and_linearization(spark):
    df = units(spark, EXAMPLE_E)
    pooled = {r.exp_group: r.ctr for r in X.group_ctr(df).collect()}
    assert pooled[1] == pytest.approx(0.3) and pooled[2] == pytest.approx(0.368421, abs=1e-6)
    lin = {r.user_id: r.linearized_likes for r in X.linearize(df, 1).collect()}
    assert [lin[i] for i in range(1, 7)] == pytest.approx([-0.2, 0.2, 0.0, 0.8, -0.5, 1.0])


def test_bootstrap_of_identical_units_keeps_their_rate(spark):
    # All units share (likes, views), so every replicate rate is 3 / 7.
    rows = [(1, i, 3, 7) for i in range(50)] + [(2, 100 + i, 1, 0) for i in range(3)]
    got = X.poisson_bootstrap(units(spark, rows), replicates=200, seed=2).collect()
    assert {round(r.ctr, 12) for r in got if r.exp_group == 1} == {round(3 / 7, 12)}
    assert all(r.ctr is None for r in got if r.exp_group == 2)
    assert len(got) == 400


def ks_statistic(a, b):
    a, b = np.sort(a), np.sort(b)
    grid = np.concatenate([a, b])
    return np.max(np.abs(np.searchsorted(a, grid, side="right") / len(a) - np.searchsorted(b, grid, side="right") / len(b)))


def test_bootstrap_matches_a_numpy_bootstrap_in_distribution(spark):
    rng = np.random.default_rng(5)
    likes = rng.poisson(2, 300)
    views = likes + rng.poisson(8, 300)
    rows = [(1, i, int(l), int(v)) for i, (l, v) in enumerate(zip(likes, views))]
    got = np.array([r.ctr for r in X.poisson_bootstrap(units(spark, rows), replicates=1000, seed=3).collect()])
    w = rng.poisson(1, (1000, 300))
    ref = (w * likes).sum(axis=1) / (w * views).sum(axis=1)
    # Two-sample KS critical value at level 0.001 for n = m = 1000.
    assert ks_statistic(got, ref) < 1.95 * math.sqrt(2 / 1000)


def test_bootstrap_is_repeatable_and_layout_free(spark):
    df = units(spark, EXAMPLE_E)
    a = X.poisson_bootstrap(df, replicates=50, seed=9, partitions=1).orderBy("exp_group", "replicate").collect()
    b = X.poisson_bootstrap(df.repartition(5), replicates=50, seed=9, partitions=7).orderBy("exp_group", "replicate").collect()
    assert a == b


def test_aa_samples_are_uniform_without_replacement(spark):
    rows = [(g, 100 * g + i, i % 3, 5) for g in (2, 3) for i in range(40)]
    df = units(spark, rows)
    indexed = X.dense_index(df, partitions=3)
    got = sorted((r.exp_group, r.idx) for r in indexed.collect())
    assert got == [(g, i) for g in (2, 3) for i in range(40)]
    draws = X.sample_indices(spark, {2: 40, 3: 40}, 10, 400, seed=1).toPandas()
    per = draws.groupby(["replicate", "exp_group"])["idx"]
    assert (per.nunique() == 10).all()
    freq = draws[draws.exp_group == 2].idx.value_counts()
    # Each index is drawn in about 400 * 10 / 40 = 100 replicates.
    assert len(freq) == 40 and freq.min() > 60 and freq.max() < 140
    p = X.aa_pvalues(df, 2, 3, sample_size=10, replicates=30, seed=1)
    again = X.aa_pvalues(df.repartition(4), 2, 3, sample_size=10, replicates=30, seed=1, partitions=5)
    assert p.orderBy("replicate").collect() == again.orderBy("replicate").collect()
    assert {r.n1 for r in p.collect()} <= set(range(11))


def test_aa_fails_when_a_group_is_too_small(spark):
    df = units(spark, [(2, i, 1, 2) for i in range(5)] + [(3, 10 + i, 1, 2) for i in range(20)])
    with pytest.raises(X.GroupTooSmall):
        X.aa_pvalues(df, 2, 3, sample_size=10, replicates=3)


def test_false_positive_rate_counts_null_p_values(spark):
    df = spark.createDataFrame([(0, 0.01), (1, 0.05), (2, None), (3, 0.5)], "replicate int, p_value double")
    (r,) = X.false_positive_rate(df).collect()
    assert (r.replicates, r.significant, r.rate) == (4, 2, 0.5)


def test_dense_index_is_complete_and_repeatable_on_many_units(spark):
    """More units than Spark samples to choose range boundaries."""
    units = spark.range(120_000).selectExpr("cast(id % 2 as int) as exp_group", "id * 7 as user_id", "rand(1) as ctr").repartition(8)
    indexed = X.dense_index(units, partitions=8)
    spans = indexed.groupBy("exp_group").agg(F.count("*"), F.count_distinct("idx"), F.min("idx"), F.max("idx")).collect()
    assert {tuple(r)[1:] for r in spans} == {(60_000, 60_000, 0, 59_999)}
    runs = [X.aa_pvalues(units, 0, 1, sample_size=50, replicates=20).select("replicate", F.round("p_value", 9)).sort("replicate").collect() for _ in range(2)]
    assert runs[0] == runs[1]


def test_reversed_periods_have_no_units(spark):
    registry = spark.createDataFrame([(1, "2022-12-02", "2022-12-01", 1, 2)], "experiment_id long, start_date string, end_date string, control_group int, treatment_group int")
    dated = registry.withColumn("start_date", F.to_date("start_date")).withColumn("end_date", F.to_date("end_date"))
    assert X.complete_experiments(dated).count() == 0


def registry_of(spark, rows):
    names = "experiment_id long, start_date date, end_date date, control_group int, treatment_group int"
    return spark.createDataFrame(rows, names)


def test_metric_comparison_matches_numpy(spark):
    rng = np.random.default_rng(3)
    rows = []
    for group, rate in ((1, 0.2), (2, 0.3)):
        views = rng.poisson(20, 400)
        rows += [(group, 1000 * group + i, int(rng.binomial(v, rate)), int(v)) for i, v in enumerate(views)]
    tagged = units(spark, rows).withColumn("experiment_id", F.lit(5).cast("long"))
    day = dt.date(2022, 12, 1)
    got = {r.metric: r for r in X.compare_metrics(tagged, registry_of(spark, [(5, day, day, 1, 2)])).collect()}
    g, _, likes, views = map(np.array, zip(*rows))
    linear = likes - views * likes[g == 1].sum() / views[g == 1].sum()
    for metric, x in (("ctr", likes / views), ("linearized_likes", linear)):
        a, b = x[g == 1], x[g == 2]
        t = (a.mean() - b.mean()) / math.sqrt(a.var(ddof=1) / len(a) + b.var(ddof=1) / len(b))
        assert got[metric].t == pytest.approx(t, rel=1e-9)
        assert got[metric].var2 == pytest.approx(b.var(ddof=1), rel=1e-9)


def test_linearized_likes_without_spread_have_no_statistic(spark):
    rows = [(g, 10 * g + i, 1 + i, 3 + 3 * i) for g in (1, 2) for i in range(7)]
    tagged = units(spark, rows).withColumn("experiment_id", F.lit(5).cast("long"))
    day = dt.date(2022, 12, 1)
    got = {r.metric: r for r in X.compare_metrics(tagged, registry_of(spark, [(5, day, day, 1, 2)])).collect()}
    assert got["linearized_likes"].var1 == 0 and got["linearized_likes"].p_value is None


def test_ctr_difference_interval_matches_a_numpy_bootstrap(spark):
    rng = np.random.default_rng(8)
    rows = [(g, 1000 * g + i, int(rng.poisson(1 + g)), int(5 + rng.poisson(10))) for g in (1, 2) for i in range(150)]
    tagged = units(spark, rows).withColumn("experiment_id", F.lit(5).cast("long"))
    day = dt.date(2022, 12, 1)
    plans = registry_of(spark, [(5, day, day, 1, 2), (6, day, day, 7, 8)])
    got = {r.experiment_id: r for r in X.ctr_difference(tagged, plans).collect()}
    g, _, likes, views = map(np.array, zip(*rows))

    def rates(group):
        w = rng.poisson(1, (20_000, 150))
        return (w @ likes[g == group]) / (w @ views[g == group])

    drawn = rates(2) - rates(1)
    assert 0.01 <= (drawn < got[5].lo).mean() <= 0.045 and 0.01 <= (drawn > got[5].hi).mean() <= 0.045
    assert got[5].difference == pytest.approx(likes[g == 2].sum() / views[g == 2].sum() - likes[g == 1].sum() / views[g == 1].sum())
    assert tuple(got[6])[3:] == (None,) * 5
    assert got[5] in X.ctr_difference(tagged.repartition(3), plans).collect()


def test_split_balance_of_known_sizes(spark):
    """50 against 70 users; one user of each group is seen under two platforms, one in both groups."""
    day = "2022-12-01"
    people = [(i, at(day), "view", "iOS" if i % 2 else "Android", 0, None, 1) for i in range(50)]
    people += [(100 + i, at(day), "view", "iOS" if i % 3 else "Android", 0, None, 2) for i in range(69)]
    people += [(0, at(day), "like", None, 0, None, 2), (1, at(day), "odd", "Android", 0, None, 1)]
    period = dt.date.fromisoformat(day)
    got = {r.dimension: r for r in X.split_balance(feed(spark, people), registry_of(spark, [(9, period, period, 1, 2)])).collect()}
    assert {(r.control_users, r.treatment_users, r.users_in_both) for r in got.values()} == {(50, 70, 1)}
    assert (got["users"].chi2, got["users"].df, got["users"].p_value) == pytest.approx((10 / 3, 1, 0.067889), abs=1e-6)
    assert got["gender"].chi2 is None and got["age"].p_value is None
    table = np.array([[25, 46], [26, 23], [0, 1]])
    expected = table.sum(1, keepdims=True) * table.sum(0) / table.sum()
    assert got["os"].chi2 == pytest.approx(((table - expected) ** 2 / expected).sum()) and got["os"].df == 2
    assert got["os"].p_value == pytest.approx(math.exp(-got["os"].chi2 / 2))
