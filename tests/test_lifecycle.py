"""First weeks, message flow and churn on worked examples. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from feedpulse.operators import history, lifecycle

from builders import at, feed, messages

DAY = "2022-11-01"
WEEK = dt.timedelta(hours=168)


def test_steps_count_in_order_and_up_to_a_week_after_the_first_view(spark):
    start = at(DAY)
    second = dt.timedelta(seconds=1)
    steps = {  # user: (like, message) after the first view
        1: (WEEK, WEEK),
        2: (WEEK + second, WEEK),
        3: (-second, second),
        4: (dt.timedelta(hours=2), dt.timedelta(hours=1)),
        5: (dt.timedelta(0), WEEK + second),
    }
    rows = [(u, start, "view", "iOS", 1, 20) for u in steps] + [(u, start + like, "like", "iOS", 1, 20) for u, (like, _) in steps.items()]
    rows += [(6, start, "View", "iOS", 1, 20), (7, at("2022-11-02"), "view", "iOS", 1, 20)]
    sent = messages(spark, [(u, 9, start + message, "iOS", 1, 20) for u, (_, message) in steps.items()])
    found = lifecycle.activation_funnel(feed(spark, rows + rows), sent).orderBy("cohort_date")
    assert [tuple(r) for r in found.collect()] == [(dt.date(2022, 11, 1), 5, 3, 1, 2.0), (dt.date(2022, 11, 2), 1, 0, 0, None)]


def test_attributes_are_those_of_the_time_of_each_message(spark):
    pick = random.Random(4)
    moments = [at(DAY, 9) + dt.timedelta(minutes=m) for m in range(0, 300, 10)]
    seen = [(u, pick.choice(moments), "view", pick.choice(["iOS", "Android"]), 1, 20) for u in (1, 2, 3) for _ in range(6)]
    seen = list({r[:2]: r for r in seen}.values())
    sent = [(8, pick.randint(1, 4), pick.choice(moments), "iOS", 0, 30) for _ in range(60)]
    expected: dict = {}
    for _, who, when, *_ in sent:
        known = max((r for r in seen if r[0] == who and r[1] <= when), key=lambda r: r[1], default=(0, 0, 0, None))
        expected.setdefault(known[3], []).append(who)
    log = messages(spark, sent + [(8, None, at(DAY), "iOS", 0, 30)])
    found = history.message_flow(log, history.attribute_history(feed(spark, seen), log)).where("dimension = 'os'").collect()
    assert {tuple(r)[1:] for r in found} == {("iOS", os, len(who), len(set(who))) for os, who in expected.items()}


def test_silent_users_score_higher_and_later_rows_change_nothing(spark):
    cutoff = dt.date(2022, 12, 7)

    def views(user: int, days_ago) -> list[tuple]:
        return [(user, at("2022-12-07") - dt.timedelta(days=d), "view", "iOS", 1, 20) for d in days_ago]

    rows = [r for u in range(30) for r in views(u, range(0, 42))] + [r for u in range(30, 60) for r in views(u, range(u % 20 + 7, 42))]
    rows += views(99, [28])
    scores = {r["user_id"]: r["score"] for r in lifecycle.churn_scores([feed(spark, rows)], cutoff).collect()}
    assert scores.keys() == set(range(60))
    assert max(scores[u] for u in range(30)) < 0.2 < 0.8 < min(scores[u] for u in range(30, 60))
    later = feed(spark, rows + [r for u in range(30, 60) for r in views(u, range(-7, 0))])
    assert {r["user_id"]: r["score"] for r in lifecycle.churn_scores([later], cutoff).collect()} == pytest.approx(scores)


def test_empty_logs(spark):
    none = feed(spark, []), messages(spark, [])
    assert lifecycle.activation_funnel(*none).count() == 0
    assert lifecycle.churn_scores(none, dt.date(2022, 12, 7)).count() == 0
    assert history.message_flow(none[1], history.attribute_history(*none)).count() == 0
