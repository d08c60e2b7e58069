"""Scalar column functions.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation and work the same on streams.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spend tiers of the mean bid price: below LOW is 'low', from HIGH up is
# 'high', everything else (NULL included) is 'moderate'.
SPEND_TIER_LOW = 0.4
SPEND_TIER_HIGH = 0.7


def interval(duration: str | dt.timedelta) -> Column:
    """A day-time interval literal from text such as ``'2 minutes'``."""
    if isinstance(duration, dt.timedelta):
        return F.lit(duration)
    return F.expr(f"INTERVAL {duration}")


def within_tolerance(
    left_ts: Column,
    right_ts: Column,
    tolerance: str | dt.timedelta = "2 minutes",
    lookback: str | dt.timedelta | None = None,
) -> Column:
    """True when ``right_ts`` is at most ``tolerance`` after ``left_ts``.

    Without ``lookback`` there is no lower bound, so any earlier right time
    qualifies. With it, ``right_ts`` must also be no earlier than
    ``left_ts - lookback``. Both ends are inclusive; NULL times never
    qualify.
    """
    cond = right_ts <= left_ts + interval(tolerance)
    if lookback is not None:
        cond = cond & (right_ts >= left_ts - interval(lookback))
    return cond


def time_features(df: DataFrame, ts: str) -> DataFrame:
    """Add ``hour_of_day`` (0-23), ``day_of_week`` (Sunday 1), ``month``, ``year``.

    Calendar parts are taken in the session time zone, which the jobs set
    to UTC.
    """
    col = F.col(ts)
    return df.withColumns(
        {
            "hour_of_day": F.hour(col),
            "day_of_week": F.dayofweek(col),
            "month": F.month(col),
            "year": F.year(col),
        }
    )


def geo_features(df: DataFrame, col: str = "geo_location", sep: str = "-") -> DataFrame:
    """Add ``country``, ``region`` and ``city``: the first three parts of ``col``.

    The text is split on every ``sep``; a missing part is NULL (``get``
    never raises on a short array, unlike ``getItem`` under ANSI mode) and
    parts after the third are dropped.
    """
    parts = F.split(F.col(col), sep, -1)
    return df.withColumns(
        {
            "country": F.get(parts, 0),
            "region": F.get(parts, 1),
            "city": F.get(parts, 2),
        }
    )


def spend_tier(
    value: Column, low: float = SPEND_TIER_LOW, high: float = SPEND_TIER_HIGH
) -> Column:
    """'low' below ``low``, 'high' from ``high`` up, otherwise 'moderate'."""
    return (
        F.when(value < F.lit(low), F.lit("low"))
        .when(value >= F.lit(high), F.lit("high"))
        .otherwise(F.lit("moderate"))
    )


def rounded_ratio(num: Column, den: Column, scale: int = 3) -> Column:
    """``num / den`` as a double rounded half up; NULL when ``den`` is 0."""
    return F.round(F.try_divide(num.cast("double"), den.cast("double")), scale)


def audit_stamp(df: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Add ``updated_ts``: the given run time, or the query's current time."""
    stamp = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    return df.withColumn("updated_ts", stamp)
