"""Per-trip column expressions: duration, speed, hour buckets, period and rule tests.

All are built-in Spark expressions, so they run inside whole-stage code
generation and filters on the bare pickup column reach the Parquet scan.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabgrid.config import DEFAULT_RULES, KM_PER_MILE, CleaningRules, Period


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ntz(value: datetime) -> Column:
    """A wall-clock literal of the trip stamps' type, folded to a constant."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(T.TimestampNTZType())


def trip_duration(pickup: str | Column = "pickup_ts", dropoff: str | Column = "dropoff_ts") -> Column:
    """Minutes from pickup to drop-off, each stamp first cut to its whole second.

    May be zero or negative; NULL when either stamp is NULL.
    """
    return (F.unix_timestamp(_col(dropoff)) - F.unix_timestamp(_col(pickup))) / F.lit(60.0)


def trip_speed(miles: str | Column = "trip_miles", duration_min: str | Column = "duration_min") -> Column:
    """Kilometres per hour; NULL unless the duration is positive."""
    d = _col(duration_min)
    return F.when(d > 0, _col(miles) * F.lit(KM_PER_MILE) / (d / F.lit(60.0))).otherwise(
        F.lit(None).cast(T.DoubleType())
    )


def hour_bucket(ts: str | Column) -> Column:
    """The stamp cut to the start of its hour, as a TIMESTAMP on the same wall clock."""
    return F.date_trunc("hour", _col(ts))


def pickup_hour(ts: str | Column = "pickup_ts") -> Column:
    return hour_bucket(ts)


def pickup_date(ts: str | Column = "pickup_ts") -> Column:
    """Calendar date of the pickup: a trip counts on its pickup day even if it ends later."""
    return F.to_date(_col(ts))


def in_period(period: Period, ts: str | Column = "pickup_ts") -> Column:
    """``from_dt 00:00 <= ts < (to_dt + 1 day) 00:00``: every day of the period, the last one whole."""
    c = _col(ts)
    return (c >= _ntz(period.start)) & (c < _ntz(period.end_exclusive))


def in_period_literal(lo: datetime, hi: datetime, ts: str | Column = "pickup_ts") -> Column:
    """``lo <= ts <= hi`` with both ends inclusive, as the original job filters."""
    c = _col(ts)
    return (c >= _ntz(lo)) & (c <= _ntz(hi))


def passes_rules(
    rules: CleaningRules = DEFAULT_RULES,
    duration_min: str | Column = "duration_min",
    miles: str | Column = "trip_miles",
    speed: str | Column = "speed_kmh",
) -> Column:
    """Plausible ride: duration within limits (inclusive), positive distance, speed under the cap.

    A NULL in any tested value makes the predicate NULL, which a filter drops.
    """
    d = _col(duration_min)
    return (
        d.between(F.lit(rules.min_minutes), F.lit(rules.max_minutes))
        & (_col(miles) > 0)
        & (_col(speed) < F.lit(rules.max_kmh))
    )


def reject_reason(
    period: Period,
    rules: CleaningRules = DEFAULT_RULES,
    ts: str | Column = "pickup_ts",
    duration_min: str | Column = "duration_min",
    miles: str | Column = "trip_miles",
    speed: str | Column = "speed_kmh",
) -> Column:
    """The first cleaning rule a row fails, or NULL when it passes them all.

    Order: outside_period (NULL pickup included), bad_duration, no_distance, too_fast.
    """
    d = _col(duration_min)
    m = _col(miles)
    s = _col(speed)
    inside = in_period(period, ts)
    good_duration = d.between(F.lit(rules.min_minutes), F.lit(rules.max_minutes))
    return (
        F.when(inside.isNull() | ~inside, F.lit("outside_period"))
        .when(good_duration.isNull() | ~good_duration, F.lit("bad_duration"))
        .when(m.isNull() | (m <= 0), F.lit("no_distance"))
        .when(s.isNull() | (s >= F.lit(rules.max_kmh)), F.lit("too_fast"))
    )


def day_type(date_col: str | Column = "dt") -> Column:
    """'weekend' for Saturday and Sunday, else 'weekday'."""
    return F.when(F.dayofweek(_col(date_col)).isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday"))


def iso_day_of_week(ts: str | Column) -> Column:
    """1 = Monday .. 7 = Sunday."""
    return ((F.dayofweek(_col(ts)) + 5) % 7 + 1).cast(T.IntegerType())


def hour_ranges(hours: list[datetime]) -> list[tuple[datetime, datetime]]:
    """Hour starts merged into half-open ``[start, end)`` ranges of consecutive hours."""
    ranges: list[tuple[datetime, datetime]] = []
    for h in sorted(set(hours)):
        if ranges and ranges[-1][1] == h:
            ranges[-1] = (ranges[-1][0], h + timedelta(hours=1))
        else:
            ranges.append((h, h + timedelta(hours=1)))
    return ranges


def in_time_ranges(ranges: list[tuple[datetime, datetime]], ts: str | Column = "pickup_ts") -> Column:
    """``ts`` inside any of the half-open wall-clock ranges.

    Written as comparisons of the bare column with literals, so the ranges
    reach the Parquet scan and row groups outside them are skipped.
    """
    c = _col(ts)
    cond = F.lit(False)
    for lo, hi in ranges:
        cond = cond | ((c >= _ntz(lo)) & (c < _ntz(hi)))
    return cond
