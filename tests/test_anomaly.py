"""Interquartile and seasonal detectors on hand-worked series."""

from __future__ import annotations

import datetime as dt

import pytest

from feedpulse.operators import anomaly

T0 = dt.datetime(2022, 12, 1, tzinfo=dt.timezone.utc)


def series(spark, values, metric="views"):
    rows = [(metric, T0 + dt.timedelta(minutes=15 * i), None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "metric string, ts timestamp, value double")


def test_iqr_bands_example(spark):
    values = [10, 12, 11, 13, 12, 11, 12, 50]
    rows = anomaly.iqr_bands(series(spark, values)).orderBy("ts").collect()
    assert [r.up for r in rows[:4]] == [None] * 4
    assert rows[4].up == pytest.approx(15) and rows[7].up == pytest.approx(15.333333, abs=1e-6)
    assert rows[7].low == pytest.approx(8.333333, abs=1e-6) and rows[7].is_anomaly
    centred = anomaly.iqr_bands(series(spark, values), centred=True).orderBy("ts").collect()
    assert [round(r.up, 6) if r.up is not None else None for r in centred] == [None, None, 15, 15, 15, 15.25, 15.25, 15.333333]
    (alert,) = anomaly.judge(series(spark, values)).collect()
    assert alert.detector == "iqr" and alert.deviation == pytest.approx(3.166667, abs=1e-6)


def test_constant_series_never_alerts(spark):
    assert anomaly.judge(series(spark, [7.1] * 120), latest_only=False).count() == 0


def seasonal_values(last=15):
    return [10] * 5 + [100] * 85 + [10] * 7 + [14, last]


def test_seasonal_example_and_cascade(spark):
    rows = anomaly.seasonal_bands(series(spark, seasonal_values())).orderBy("ts").collect()
    assert rows[-1].mean == pytest.approx(10.4) and rows[-1].sigma == pytest.approx(1.2) and rows[-1].is_anomaly
    (alert,) = anomaly.judge(series(spark, seasonal_values())).collect()
    assert alert.detector == "seasonal" and alert.deviation == pytest.approx(0.5)
    (alert,) = anomaly.judge(series(spark, seasonal_values(16))).collect()
    assert alert.detector == "iqr"
    assert anomaly.judge(series(spark, seasonal_values()[1:])).count() == 0


def test_missing_value_voids_both_bands(spark):
    values = seasonal_values()
    values[95] = None
    rows = anomaly.seasonal_bands(series(spark, values)).orderBy("ts").collect()
    assert rows[-1].mean is None and not rows[-1].is_anomaly


def test_gap_filled_metrics_cover_every_bucket(spark):
    from builders import at, feed, messages

    f = feed(spark, [(1, at("2022-12-13", 0, 5), "view", "iOS", 1, 20), (1, at("2022-12-13", 1, 5), "like", "iOS", 1, 20)])
    m = messages(spark, [(1, 2, at("2022-12-13", 1, 7), "iOS", 1, 20)])
    start, end = anomaly.alert_range(dt.datetime(2022, 12, 14, 3, 20, tzinfo=dt.timezone.utc))
    filled = anomaly.bucket_metrics(f, m, start, end, fill_gaps=True).orderBy("ts").collect()
    assert len(filled) == 109 and filled[0].views == 1 and filled[0].messages == 0 and filled[1].ctr is None
    joined = anomaly.bucket_metrics(f, m, start, end).collect()
    assert [(r.ts.hour, r.likes, r.messages) for r in joined] == [(1, 1, 1)]


def test_gap_filled_segments_get_every_bucket(spark):
    from builders import at, feed, messages

    f = feed(spark, [(1, at("2022-12-13", 0, 5), "view", "iOS", 1, 20), (2, at("2022-12-13", 1, 5), "view", "Android", 0, 30)])
    m = messages(spark, [(2, 1, at("2022-12-13", 2, 0), "Android", 0, 30)])
    start = dt.datetime(2022, 12, 13, tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(hours=3)
    rows = anomaly.bucket_metrics(f, m, start, end, by=["os"], fill_gaps=True).collect()
    per_os = {}
    for r in rows:
        per_os.setdefault(r.os, []).append(r)
    assert sorted(per_os) == ["Android", "iOS"] and all(len(v) == 12 for v in per_os.values())
    android = {r.ts.hour * 60 + r.ts.minute: r for r in per_os["Android"]}
    assert android[60].views == 1 and android[120].messages == 1 and android[0].views == 0


def test_alert_text_says_n_a_for_a_missing_deviation(spark):
    df = spark.createDataFrame([("ctr", "iqr", 0.5, None)], "metric string, detector string, value double, deviation double")
    (row,) = df.select(anomaly.alert_text().alias("t")).collect()
    assert row.t == "Metric ctr: current value 0.50, deviation n/a from the previous 15 minutes."
