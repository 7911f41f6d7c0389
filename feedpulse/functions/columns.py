"""Column expressions shared by the operators.

All time arithmetic works on epoch seconds, so dates and 15-minute buckets are
UTC whatever the session time zone is. Filters are written as timestamp
ranges so that they reach the Parquet scan as pushed predicates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc
INT32_MAX = 2**31 - 1
INT32_MIN = -(2**31)


def utc_midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=UTC)


def as_utc(moment: dt.datetime | str) -> dt.datetime:
    """A timezone-aware UTC datetime; naive values and strings are read as UTC."""
    if isinstance(moment, str):
        moment = dt.datetime.fromisoformat(moment)
    if moment.tzinfo is None:
        return moment.replace(tzinfo=UTC)
    return moment.astimezone(UTC)


def as_date(day: dt.date | str) -> dt.date:
    if isinstance(day, str):
        return dt.date.fromisoformat(day)
    if isinstance(day, dt.datetime):
        return as_utc(day).date()
    return day


def floor_to_bucket(moment: dt.datetime, seconds: int = 900) -> dt.datetime:
    """Start of the fixed-width UTC bucket holding ``moment``."""
    epoch = int(as_utc(moment).timestamp())
    return dt.datetime.fromtimestamp(epoch - epoch % seconds, tz=UTC)


def in_time_range(column: str | Column, start: dt.datetime, end: dt.datetime) -> Column:
    """``start <= column < end`` as literal timestamp bounds (pushed to the scan)."""
    c = F.col(column) if isinstance(column, str) else column
    return (c >= F.lit(as_utc(start))) & (c < F.lit(as_utc(end)))


def on_days(column: str | Column, first: dt.date, last: dt.date) -> Column:
    """Rows whose UTC date lies from ``first`` to ``last``, both included."""
    return in_time_range(column, utc_midnight(first), utc_midnight(last + dt.timedelta(days=1)))


def utc_date(column: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    c = F.col(column) if isinstance(column, str) else column
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def bucket_start(column: str | Column, seconds: int = 900) -> Column:
    """A timestamp floored to its fixed-width UTC bucket (15 minutes by default)."""
    c = F.col(column) if isinstance(column, str) else column
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / seconds) * seconds)


def count_action(name: str, column: str = "action") -> Column:
    """Rows whose action is exactly ``name``; case and white space matter."""
    return F.count_if(F.col(column) == F.lit(name))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def gender_label(column: str | Column) -> Column:
    """0 is 'female', 1 is 'male'; other codes keep their decimal text."""
    c = F.col(column) if isinstance(column, str) else column
    return F.when(c == 0, F.lit("female")).when(c == 1, F.lit("male")).otherwise(c.cast("string"))


def checked_int(column: str | Column, name: str) -> Column:
    """Narrow a counter to 32 bits, failing the job rather than wrapping."""
    c = F.col(column) if isinstance(column, str) else column
    fits = c.between(F.lit(INT32_MIN), F.lit(INT32_MAX))
    return F.when(c.isNull() | fits, c.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"{name} does not fit in 32 bits: "), c.cast("string")))
    ).cast("int")


def fixed(column: str | Column, decimals: int) -> Column:
    """Text of a number with a fixed count of decimals (half-even on the stored value).

    NULL stays NULL (``format_string`` alone would print part of "null").
    """
    c = F.col(column) if isinstance(column, str) else column
    return F.when(c.isNotNull(), F.format_string(f"%.{decimals}f", F.bround(c, decimals)))


def percent(column: str | Column, decimals: int = 2) -> Column:
    """Text of a fraction as a percentage, e.g. 0.1234 -> '12.34%'."""
    c = F.col(column) if isinstance(column, str) else column
    return F.concat(fixed(c * 100, decimals), F.lit("%"))


def significant(column: str | Column, digits: int) -> Column:
    """Text of a number rounded to ``digits`` significant digits, without exponent."""
    c = F.col(column) if isinstance(column, str) else column
    scale = F.lit(digits - 1) - F.floor(F.log10(F.abs(c))).cast("int")
    rounded = F.when(c == 0, F.lit(0.0)).otherwise(_round_to(c, scale))
    text = rounded.cast("decimal(38,18)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(text, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    tiny = (F.abs(c) < F.lit(1e-4)) & (c != 0)
    scientific = F.format_string(f"%.{digits - 1}e", c)
    return F.when(c.isNull() | F.isnan(c), F.lit("n/a")).when(tiny, scientific).otherwise(trimmed)


def _round_to(c: Column, scale: Column) -> Column:
    # round() needs a literal scale, so scale by a power of ten instead.
    factor = F.pow(F.lit(10.0), scale)
    return F.round(c * factor) / factor


def date_text(column: str | Column) -> Column:
    c = F.col(column) if isinstance(column, str) else column
    return F.date_format(c, "yyyy-MM-dd")
