"""Sessions, answers, returns, contacts and attribute periods on worked examples. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedpulse.operators import audience, contacts, experiments, history, visits
from feedpulse.plans import behaviour
from feedpulse.sources import sinks

from builders import at, feed, messages, write_logs

DAY = "2022-12-08"


def clock(hh: int, mm: int = 0, ss: int = 0) -> dt.datetime:
    return at(DAY, hh, mm, ss).replace(tzinfo=None)


def test_an_answer_counts_for_every_message_before_it(spark):
    sent = [(1, 2, at(DAY, 10), "iOS", 1, 25), (1, 2, at(DAY, 10, 5), "iOS", 1, 25), (2, 1, at(DAY, 10, 5), "iOS", 1, 25), (2, 1, at(DAY, 10, 20), "iOS", 1, 25)]
    odd = [(1, None, at(DAY, 9), "iOS", 1, 25), (3, 3, at(DAY, 9), "iOS", 1, 25), sent[0]]
    found = {(r["user_id"], r["time"]): (r["reply_time"], r["wait_seconds"]) for r in contacts.reply_times(messages(spark, sent + odd)).collect()}
    assert found == {
        (1, clock(10)): (clock(10, 5), 300.0),
        (1, clock(10, 5)): (clock(10, 20), 900.0),
        (2, clock(10, 5)): (None, None),
        (2, clock(10, 20)): (None, None),
    }


def test_visits_end_after_a_pause_and_at_midnight(spark):
    times = [at(DAY, 9), at(DAY, 9, 30), at(DAY, 10, 0, 1), at(DAY, 23, 50), at("2022-12-09", 0, 5)]
    rows = [(7, t, action, "iOS", 1, 20) for t, action in zip(times, ["view", "like", "View", "view", "view"])]
    found = sorted(tuple(r)[1:] for r in visits.feed_sessions(feed(spark, rows + rows[:1])).collect())
    assert [(r[0].hour, r[0].minute, r[2], r[3], r[4]) for r in found] == [(9, 0, 1800.0, 2, 1), (10, 0, 0.0, 0, 0), (23, 50, 0.0, 1, 0), (0, 5, 0.0, 1, 0)]


def test_visits_of_random_rows_take_one_shuffle_and_no_grouping(spark, capsys):
    pick = random.Random(4)
    rows = [(pick.randint(1, 3), at(DAY) + dt.timedelta(minutes=pick.randrange(2880)), pick.choice(["view", "like", "View"]), "iOS", 1, 20) for _ in range(300)]
    expected, last = [], None
    for user, time, action, *_ in sorted(rows):
        if last is None or last[0] != user or last[1].date() != time.date() or time - last[1] > dt.timedelta(minutes=30):
            expected.append([user, time.replace(tzinfo=None), None, 0, 0])
        expected[-1][2:] = [time.replace(tzinfo=None), expected[-1][3] + (action == "view"), expected[-1][4] + (action == "like")]
        last = user, time
    found = visits.feed_sessions(feed(spark, rows))
    assert sorted([r[0], r[1], r[2], r[4], r[5]] for r in found.collect()) == expected
    capsys.readouterr()
    visits.feed_sessions(feed(spark, rows)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.count("Sort ") == 1 and "Aggregate" not in plan


def test_returns_count_rows_up_to_exactly_half_an_hour_away(spark):
    pick, minutes = random.Random(1), range(0, 600)
    seen = [(pick.randint(1, 3), at(DAY, 8) + dt.timedelta(minutes=pick.choice(minutes)), "view", "iOS", 1, 20) for _ in range(150)]
    sent = [(9, pick.randint(1, 4), at(DAY, 8) + dt.timedelta(minutes=pick.choice(minutes)), "iOS", 1, 20) for _ in range(80)]
    half = dt.timedelta(minutes=30)
    expected = set()
    for _, who, when, *_ in sent:
        own = [s[1] - when for s in seen if s[0] == who]
        before, after = (sum(dt.timedelta(0) < way * d <= half for d in own) for way in (-1, 1))
        expected.add((9, who, when.replace(tzinfo=None), before, after, before == 0 and after > 0))
    assert {tuple(r) for r in visits.feed_return_after_message(feed(spark, seen), messages(spark, sent)).collect()} == expected


def test_each_attribute_holds_its_latest_known_value(spark):
    rows = [(1, at(DAY, 9), "view", None, 1, None), (1, at(DAY, 10), "view", "iOS", None, 25), (1, at(DAY, 10), "view", "ios", None, 24), (1, at(DAY, 11), "view", "ios", 1, 25), (1, at("2022-12-09"), "view", None, None, None)]
    sent = [(1, 2, at("2022-12-10"), "ios", 0, None)]
    found = [tuple(r)[1:] for r in history.attribute_history(feed(spark, rows), messages(spark, sent)).orderBy("valid_from").collect()]
    changed = at("2022-12-10").replace(tzinfo=None)
    assert found == [(clock(9), clock(10), None, 1, None), (clock(10), changed, "ios", 1, 25), (changed, None, "ios", 0, 25)]


def test_triangles_of_a_small_circle_and_of_random_contacts(spark):
    def rows(pairs):
        return messages(spark, [(a, b, at(DAY), "iOS", 1, 20) for a, b in pairs])

    found = {r["user_id"]: tuple(r)[1:] for r in contacts.contact_triangles(rows([(1, 2), (2, 3), (3, 1), (4, 1), (1, 2), (5, 5)])).collect()}
    assert found == {1: (3, 1, pytest.approx(1 / 3)), 2: (2, 1, 1.0), 3: (2, 1, 1.0), 4: (1, 0, None)}
    pick = random.Random(2)
    pairs = {(pick.randrange(40), pick.randrange(40)) for _ in range(250)} | {(0, i) for i in range(1, 40)}
    linked = np.zeros((40, 40), int)
    for a, b in pairs:
        linked[a, b] = linked[b, a] = a != b
    triangles = np.diag(linked @ linked @ linked) // 2
    assert {r["user_id"]: r["triangles"] for r in contacts.contact_triangles(rows(pairs)).collect()} == dict(enumerate(triangles.tolist()))


def test_ranges_are_answered_from_stored_days_and_days_are_replaced(spark, scratch_dir):
    d9 = "2022-12-09"
    logs = write_logs(spark, f"{scratch_dir}/logs", feed(spark, [(1, at(DAY), "view", "iOS", 1, 25), (1, at(d9), "view", "iOS", 1, 25), (2, at(d9), "view", None, 0, 30)]), messages(spark, [(3, 1, at(DAY), "iOS", 1, 25)]))
    first, last, path = dt.date(2022, 12, 8), dt.date(2022, 12, 9), f"{scratch_dir}/audience"
    found = {tuple(r)[:4]: r["users"] for r in behaviour.active_users_by_range(spark, logs, [(first, last), (last, last)], first, last, path).collect()}
    assert found[(first, last, "all", "all")] == 3 and found[(last, last, "all", "all")] == 2
    assert found[(first, last, "os", None)] == 1 and found[(first, last, "gender", "male")] == 2
    stored = sinks.read_table(spark, path, audience.DAILY_AUDIENCE).count()
    behaviour.store_daily_audience(spark, logs, last, last, path)
    assert sinks.read_table(spark, path, audience.DAILY_AUDIENCE).count() == stored


UNITS = "experiment_id long, exp_group int, user_id long, likes long, views long, ctr double, likes_before long, views_before long"


def test_rank_test_of_a_worked_example(spark):
    rates = {1: [0.1, 0.2, 0.2], 2: [0.2, 0.3, 0.4]}
    rows = [(5, g, i, 1, 1, r, 0, 0) for g, rs in rates.items() for i, r in enumerate(rs)] + [(5, 1, 9, 0, 0, None, 0, 0), (6, 1, 1, 1, 1, 0.5, 0, 0)]
    units = spark.createDataFrame(rows, UNITS)
    for groups in ((1, 2), (2, 1)):
        registry = spark.createDataFrame([(e, *groups) for e in (5, 6)], "experiment_id long, control_group int, treatment_group int")
        found = {r["experiment_id"]: r for r in experiments.rank_test(units, registry).collect()}
        assert found[5]["p_value"] == pytest.approx(0.104571, abs=1e-6) and found[5]["u"] == (8 if groups == (1, 2) else 1)
        assert found[6]["p_value"] is None and found[6]["superiority"] is None


def test_adjusted_test_equals_one_on_adjusted_values(spark):
    rng = np.random.default_rng(3)
    views, before = rng.integers(1, 50, 60), rng.integers(0, 50, 60)
    likes, liked = rng.binomial(views, 0.3), rng.binomial(before, 0.3)
    group = np.arange(60) % 2
    rows = [(5, int(g), i, int(a), int(v), 0.1, int(b), int(w)) for i, (g, a, v, b, w) in enumerate(zip(group, likes, views, liked, before))]
    registry = spark.createDataFrame([(5, 0, 1)], "experiment_id long, control_group int, treatment_group int")
    found = experiments.adjusted_test(spark.createDataFrame(rows, UNITS), registry).first()
    rate = likes[group == 0].sum() / views[group == 0].sum()
    x, y = liked - before * rate, likes - views * rate
    theta = np.cov(x, y)[0, 1] / np.var(x, ddof=1)
    adjusted = y - theta * (x - x.mean())
    expected = [theta, *(adjusted[group == g].mean() for g in (0, 1)), *(adjusted[group == g].var(ddof=1) for g in (0, 1))]
    assert [found[c] for c in ("theta", "mean1", "mean2", "var1", "var2")] == pytest.approx(expected)
    same = spark.createDataFrame([(*r[:6], 0, 0) for r in rows], UNITS)
    unadjusted = experiments.adjusted_test(same, registry).first()
    assert unadjusted["theta"] == 0 and unadjusted["p_value"] == pytest.approx(unadjusted["p_unadjusted"])


def test_accounts_just_above_and_below_the_share(spark):
    rows = [(1, at(DAY, 9, m % 15), "view", "iOS", 1, 20) for m in range(5)] + [(100 + i, at(DAY, 9), "view", "iOS", 1, 20) for i in range(95)]
    found = audience.dominant_accounts({"feed": feed(spark, rows)}, 0.05)
    assert sorted((r["period"], r["user_id"], r["total_rows"], r["account_rows"]) for r in found.collect()) == [("bucket", 1, 100, 5), ("day", 1, 100, 5)]
    assert audience.dominant_accounts({"feed": feed(spark, rows)}, 0.051).where(F.col("user_id") == 1).count() == 0


def test_accounts_are_counted_only_where_rows_pile_up(spark, capsys):
    pick = random.Random(5)
    rows = [(pick.choice([1, 2, *range(3, 900)] + [1] * 90 + [2] * 50), at(DAY) + dt.timedelta(minutes=pick.randrange(60)), "view", "iOS", 1, 20) for _ in range(3000)]
    expected = set()
    for period, minutes in (("bucket", 15), ("day", 1440)):
        start = [r[1] - dt.timedelta(minutes=(r[1].hour * 60 + r[1].minute) % minutes) for r in rows]
        totals, accounts = Counter(start), Counter(zip(start, (r[0] for r in rows)))
        expected |= {(period, s.replace(tzinfo=None), user, totals[s], n) for (s, user), n in accounts.items() if n / totals[s] >= 0.05}
    found = audience.dominant_accounts({"feed": feed(spark, rows)}, 0.05)
    assert {tuple(r)[1:6] for r in found.collect()} == expected
    capsys.readouterr()
    audience.dominant_accounts({"feed": feed(spark, rows)}, 0.05).explain()
    by_account = re.findall(r"keys=\[([^\]]*user_id[^\]]*)\]", capsys.readouterr().out)
    assert by_account and all("total_rows" in keys for keys in by_account)
