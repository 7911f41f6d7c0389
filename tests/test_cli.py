"""The scheduled entry point runs a job for one run time."""

from __future__ import annotations

from feedpulse.__main__ import main


def test_cli_runs_the_nightly_load(spark, sf0001, capsys):
    main(["daily_slices_load", "--data", sf0001, "--as-of", "2022-12-14T23:00:00"])
    out = capsys.readouterr().out
    assert "event_date" in out and "2022-12-13" in out


def test_cli_runs_a_backfill(spark, sf0001, capsys):
    import datetime as dt

    from feedpulse.plans import daily
    from feedpulse.sources import schemas, sinks

    main(["daily_slices_backfill", "--data", sf0001, "--first", "2022-12-12", "--last", "2022-12-13"])
    assert "event_date" in capsys.readouterr().out
    table = sinks.read_table(spark, daily.slice_table(spark, sf0001), schemas.DIMENSION_SLICES)
    days = {r.event_date for r in table.select("event_date").distinct().collect()}
    assert {dt.date(2022, 12, 12), dt.date(2022, 12, 13)} <= days
