"""Seven-day reports on the worked example."""

from __future__ import annotations

import datetime as dt

from feedpulse.operators import reports

from builders import example_a

AS_OF = dt.datetime(2022, 12, 9, 11, tzinfo=dt.timezone.utc)


def test_feed_kpis_and_headline(spark):
    f, _ = example_a(spark)
    (row,) = reports.daily_feed_kpis(f, AS_OF).collect()
    assert (row.date, row.users, row.views, row.likes, row.ctr) == (dt.date(2022, 12, 8), 3, 4, 1, 0.25)
    (head,) = reports.feed_headline(reports.daily_feed_kpis(f, AS_OF)).collect()
    assert "2022-12-08" in head.text and "0.25" in head.text and " 3," in head.text


def test_segments_activity_and_app_headline(spark):
    for user5 in (5, 0):
        f, m = example_a(spark, user5)
        segments = reports.audience_segments(f, m, AS_OF)
        assert {r.app: r.users for r in segments.collect()} == {"both": 1, "feed": 2, "messages": 1}
        activity = reports.daily_activity(f, m, AS_OF)
        assert [(r.views, r.likes, r.messages) for r in activity.collect()] == [(4, 1, 5)]
        (head,) = reports.app_headline(segments, activity).collect()
        assert (head.users_single_service, head.users_total, head.messages) == (3, 4, 5)


def test_report_series_has_a_row_per_present_value(spark):
    f, m = example_a(spark)
    series = reports.report_series(
        reports.daily_feed_kpis(f, AS_OF), reports.audience_segments(f, m, AS_OF), reports.daily_activity(f, m, AS_OF)
    )
    got = {(r.chart, r.series): r.value for r in series.collect()}
    assert got[("feed", "ctr")] == 0.25 and got[("both", "both")] == 1.0 and got[("dau", "messages")] == 1.0
    assert len(got) == 10
