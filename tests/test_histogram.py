"""Equal-width histograms and exact distributed quantiles."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from feedpulse.operators.histogram import histogram
from feedpulse.operators.quantiles import exact_quantiles


def frame(spark, values, group=1):
    return spark.createDataFrame([(group, None if v is None else float(v)) for v in values], "g int, v double")


def test_fixed_bins_example(spark):
    rows = histogram(frame(spark, [0, 0.25, 0.5, 0.75, 1, None]), "v", bins=4).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [1, 1, 1, 2] and rows[-1].hi == 1.0


def test_constant_column_gives_one_bin(spark):
    rows = histogram(frame(spark, [3, 3, 3]), "v").collect()
    assert [(r.bin, r["count"]) for r in rows] == [(1, 3)]


@pytest.mark.parametrize("seed", [1, 2])
def test_auto_bins_match_numpy(spark, seed):
    rng = np.random.default_rng(seed)
    values = np.round(rng.gamma(2.0, 1.0, 700), 3)
    rows = histogram(frame(spark, values), "v").orderBy("bin").collect()
    counts, edges = np.histogram(values, bins="auto")
    # numpy's auto rule for this size is the smaller of the FD and Sturges widths.
    assert [r["count"] for r in rows] == list(counts)
    assert [r.lo for r in rows] == pytest.approx(list(edges[:-1]))


def test_shared_bins_across_groups_sum_to_their_counts(spark):
    df = frame(spark, [0, 1, 2, 3, None], 1).unionByName(frame(spark, [2, 4, 6], 2))
    rows = histogram(df, "v", group="g").collect()
    per = {}
    for r in rows:
        per[r.g] = per.get(r.g, 0) + r["count"]
    assert per == {1: 4, 2: 3}
    assert len({(r.lo, r.hi) for r in rows}) == len(rows) // 2


def test_exact_quantiles_match_numpy_with_ties(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.integers(0, 20, 3000), rng.normal(5, 2, 2000)])
    df = spark.createDataFrame([(int(i % 3), float(v)) for i, v in enumerate(values)], "g int, v double")
    got = {r.g: (r.q25, r.q75, r.n) for r in exact_quantiles(df, "v", [0.25, 0.75], ["q25", "q75"], ["g"], accuracy=100).collect()}
    for g in range(3):
        part = values[np.arange(len(values)) % 3 == g]
        assert got[g][:2] == pytest.approx(tuple(np.quantile(part, [0.25, 0.75])))
        assert got[g][2] == len(part)


def auto_bins(values) -> int:
    """The smaller of the Freedman-Diaconis and Sturges widths; some NumPy versions also limit the number of bins."""
    span, (q25, q75) = max(values) - min(values), np.quantile(values, [0.25, 0.75])
    widths = [span / (np.log2(len(values)) + 1)] + [2 * (q75 - q25) * len(values) ** (-1 / 3)] * bool(q75 > q25)
    return int(np.ceil(span / min(widths))) if span else 1


values_lists = st.one_of(
    st.lists(st.integers(0, 40).map(lambda i: i / 4), min_size=1, max_size=60),
    st.lists(st.floats(-1e3, 1e3, allow_nan=False, allow_infinity=False), min_size=1, max_size=60),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=values_lists)
@example(values=[0.0, 0.0, 0.0, 0.0, 1.0])
def test_generated_values_bin_like_numpy(spark, values):
    rows = histogram(frame(spark, values), "v").orderBy("bin").collect()
    counts, edges = np.histogram(np.array(values), bins=auto_bins(values))
    if min(values) == max(values):
        assert [r["count"] for r in rows] == [len(values)]
    else:
        assert [r["count"] for r in rows] == list(counts)
        assert [r.lo for r in rows] == pytest.approx(list(edges[:-1]))


def test_exact_quantiles_of_tiny_groups(spark):
    # Groups of 1 to 37 values, where the sketch's brackets can miss.
    rng = np.random.default_rng(8)
    sizes = {1: 1, 2: 2, 3: 5, 4: 37}
    groups = {g: np.round(rng.normal(0, 1, n), 1) for g, n in sizes.items()}
    rows = [(g, float(v)) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: (r.q25, r.q75) for r in exact_quantiles(df, "v", [0.25, 0.75], ["q25", "q75"], ["g"]).collect()}
    for g, vs in groups.items():
        assert got[g] == pytest.approx(tuple(np.quantile(vs, [0.25, 0.75])))
