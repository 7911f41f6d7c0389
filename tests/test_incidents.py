"""Alerts joined to incidents over several micro-batches. All alerts are made up."""

from __future__ import annotations

import datetime as dt

from feedpulse.streaming import alerts, buckets, incidents

START = dt.datetime(2022, 12, 8)


def moment(minutes: int) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def test_incidents_open_continue_and_close_once_each(spark, scratch_dir):
    table, outbox = f"{scratch_dir}/incidents", f"{scratch_dir}/notices"
    step = incidents.on_alerts(table, outbox)

    def batch(number: int, alerting: dict, closed_until: int | None) -> None:
        rows = [(metric, moment(m), "iqr", 1.0, 1.0, deviation, "") for (metric, m), deviation in alerting.items()]
        closed = [] if closed_until is None else [(moment(closed_until), 1, 1, 1, 1.0, 1, 1)]
        step(spark.createDataFrame(rows, alerts.ALERTS), spark.createDataFrame(closed, buckets.BUCKETS), number)

    batch(0, {("views", 0): 0.2, ("views", 60): None, ("likes", 0): 0.5}, 60)
    batch(1, {("views", 120): 0.9}, 120)  # exactly an hour later: the same incident
    batch(1, {("views", 120): 0.9}, 120)  # replayed after a stop
    batch(2, {}, None)  # a batch that closes no bucket
    batch(3, {("views", 195): 0.1}, 195)  # over an hour later: a new one
    found = {(r["metric"], r["opened_at"]): tuple(r)[2:] for r in incidents.read_incidents(spark, table).collect()}
    assert found == {
        ("likes", moment(0)): (moment(0), 1, 0.5, False),
        ("views", moment(0)): (moment(120), 3, 0.9, False),
        ("views", moment(195)): (moment(195), 1, 0.1, True),
    }
    sent = sorted((r["metric"], r["opened_at"], r["notice"]) for r in spark.read.parquet(outbox).collect())
    assert sent == [("likes", moment(0), "closed"), ("likes", moment(0), "opened"), ("views", moment(0), "closed"), ("views", moment(0), "opened"), ("views", moment(195), "opened")]
