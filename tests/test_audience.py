"""Audience growth and retention on made-up days worked out by hand."""

from __future__ import annotations

import datetime as dt

from feedpulse.operators import audience

from builders import at, feed, messages

FIRST, LAST = dt.date(2022, 12, 1), dt.date(2022, 12, 20)


def active(spark):
    f = feed(spark, [(0, at("2022-12-01"), "odd", None, None, None), (0, at("2022-12-01"), "view", None, None, None), (0, at("2022-12-10"), "view", None, None, None), (9, at("2022-11-30"), "view", None, None, None)])
    m = messages(spark, [(1, 7, at("2022-12-10"), None, None, None), (1, 7, at("2022-12-11"), None, None, None)])
    return audience.active_days(f, m, FIRST, LAST)


def test_growth_accounts_for_every_change(spark):
    rows = {r.date.day: r for r in audience.audience_growth(active(spark), FIRST, LAST).collect()}
    assert sorted(rows) == list(range(1, 21))
    assert [tuple(rows[d])[1:] for d in (1, 8, 10, 11, 18)] == [(1, 1, 1, 1, 0, 0), (0, 0, 1, 0, 0, 1), (2, 2, 2, 1, 1, 0), (1, 2, 2, 0, 0, 0), (0, 0, 2, 0, 0, 1)]
    for d in range(2, 21):
        r = rows[d]
        assert r.wau - rows[d - 1].wau == r.new_users + r.returned_users - r.lost_users


def test_retention_lists_every_later_day(spark):
    rows = {(r.cohort_date.day, r.day_number): (r.cohort_users, r.active_users, r.retention) for r in audience.retention_cohorts(active(spark), LAST).collect()}
    assert len(rows) == 20 + 11
    assert rows[1, 0] == rows[1, 9] == rows[10, 1] == (1, 1, 1.0)
    assert rows[1, 1] == rows[10, 10] == (1, 0, 0.0)


def test_no_activity_gives_zero_days_and_no_cohort(spark):
    nobody = active(spark).where("false")
    assert {tuple(r)[1:] for r in audience.audience_growth(nobody, FIRST, LAST).collect()} == {(0,) * 6}
    assert audience.retention_cohorts(nobody, LAST).count() == 0
