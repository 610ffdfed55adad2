"""Calendar parts of an order time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def calendar_parts(df: DataFrame, ts: str = "created_at") -> DataFrame:
    """Adds date, hour (0-23), dow (Monday 0 .. Sunday 6) and dow_label (Mon..Sun)."""
    t = F.col(ts)
    return df.withColumns(
        {
            "date": F.to_date(t),
            "hour": F.hour(t).cast("int"),
            "dow": F.weekday(t).cast("int"),
            "dow_label": F.dayname(t),
        }
    )


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date."""
    d = F.col(d) if isinstance(d, str) else d
    return F.date_sub(d, F.weekday(d))


def microseconds(c: Column | str) -> Column:
    """Microseconds since 1970 of a time without time zone, whatever the session's zone."""
    since = (F.col(c) if isinstance(c, str) else c) - F.lit("1970-01-01").cast("timestamp_ntz")
    return (since.cast("interval second").cast("decimal(18,6)") * 1_000_000).cast("bigint")
