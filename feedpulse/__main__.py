"""Scheduled entry point: run one job for one run time or one range of days.

    python -m feedpulse daily_slices_load --data s3://bucket/logs --as-of 2022-12-14T23:00:00
    python -m feedpulse alert_run --data s3://bucket/logs --as-of 2022-12-14T03:20:00
    python -m feedpulse daily_slices_backfill --data s3://bucket/logs --first 2022-10-24 --last 2022-12-14
    python -m feedpulse slices_reload_late_days --data s3://bucket/logs --cutoff 2022-12-10T00:00:00 --first 2022-10-24

A scheduler calls this with the run time it owns; every job is safe to rerun
with the same arguments. The first result rows are printed. The live alert
stream runs until it is stopped:

    python -m feedpulse alert_stream_live --data s3://bucket/logs --every "15 minutes" --lateness "1 hour"
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from feedpulse.plans import alerting, daily, reporting, streams

RUN_JOBS = {
    "daily_slices_load": daily.daily_slices_load,
    "daily_slices_append": daily.daily_slices_append,
    "feed_daily_report": reporting.feed_daily_report,
    "app_daily_report": reporting.app_daily_report,
    "alert_run": alerting.alert_run,
}
RANGE_JOBS = ("daily_slices_backfill", "slices_reload_late_days")


def _moment(text: str) -> dt.datetime:
    moment = dt.datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="feedpulse", description="Run one scheduled feedpulse job.")
    parser.add_argument("job", choices=sorted([*RUN_JOBS, *RANGE_JOBS, "alert_stream_live"]))
    parser.add_argument("--data", required=True, help="folder holding feed_actions, message_actions and experiments")
    parser.add_argument("--as-of", help="run time, ISO 8601; read as UTC when no offset is given")
    parser.add_argument("--first", type=dt.date.fromisoformat, help="first day of a backfill or reload")
    parser.add_argument("--last", type=dt.date.fromisoformat, help="last day of a backfill")
    parser.add_argument("--cutoff", help="time of the previous load, for a late-day reload")
    parser.add_argument("--every", help="how often a live stream looks for new rows; without it, the stream ends with the stored input")
    parser.add_argument("--lateness", default="1 hour", help="how long a live stream waits for late rows")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"feedpulse-{args.job}").getOrCreate()
    if args.job in RUN_JOBS:
        if not args.as_of:
            parser.error(f"{args.job} needs --as-of")
        result = RUN_JOBS[args.job](spark, args.data, as_of=_moment(args.as_of))
    elif args.job == "alert_stream_live":
        result = streams.alert_stream_live(spark, args.data, args.lateness, every=args.every)
    elif args.job == "daily_slices_backfill":
        if not (args.first and args.last):
            parser.error("daily_slices_backfill needs --first and --last")
        result = daily.daily_slices_backfill(spark, args.data, args.first, args.last)
    else:
        if not (args.cutoff and args.first):
            parser.error("slices_reload_late_days needs --cutoff and --first")
        result = daily.slices_reload_late_days(spark, args.data, _moment(args.cutoff), args.first)
    result.show(truncate=False)


if __name__ == "__main__":
    main()
