"""Period filters, plausibility rules and business-key deduplication of trips."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabgrid.config import DEFAULT_RULES, CleaningRules, Period, literal_bounds
from cabgrid.functions.trip import in_period, in_period_literal, passes_rules, trip_duration, trip_speed
from cabgrid.schemas import BUSINESS_KEY, SURVIVOR_ORDER


def filter_period(df: DataFrame, from_dt: str | date | datetime, to_dt: str | date | datetime) -> DataFrame:
    """Keep ``from <= pickup_ts <= to``, a date-only bound meaning its midnight.

    This is the original job's bound: of the last day only pickups at exactly
    00:00:00 remain.  NULL pickups are dropped.
    """
    lo, hi = literal_bounds(from_dt, to_dt)
    return df.where(in_period_literal(lo, hi))


def filter_period_whole_days(df: DataFrame, period: Period) -> DataFrame:
    """Keep pickups on any day of the period, the last day included whole."""
    return df.where(in_period(period))


def with_duration_speed(df: DataFrame) -> DataFrame:
    """Add ``duration_min`` and ``speed_kmh`` to canonical trips."""
    return df.withColumn("duration_min", trip_duration()).withColumn("speed_kmh", trip_speed())


def filter_anomalies(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Add duration and speed, then drop implausible rides.

    Keeps ``min <= duration_min <= max``, ``trip_miles > 0`` and
    ``speed_kmh < max_kmh``; a NULL in any of them drops the row.
    """
    return with_duration_speed(df).where(passes_rules(rules))


def _survivor_struct(columns: list[str]) -> F.Column:
    """Ordering struct: the survivor columns, then every other column, each ascending with NULLs last.

    ``min`` over it picks the survivor.  Each column is in it once, since the struct is what the
    deduplication shuffles.
    """
    fields: list[F.Column] = []
    for c in [c for c in SURVIVOR_ORDER if c in columns] + [c for c in columns if c not in SURVIVOR_ORDER]:
        fields += [F.col(c).isNull().alias(f"_{c}_missing"), F.col(c).alias(c)]
    return F.struct(*fields)


def dedup_trips(df: DataFrame, key: list[str] = BUSINESS_KEY) -> DataFrame:
    """One row per business key, the survivor chosen by a fixed order so reruns agree.

    The survivor is the first row by ``trip_miles, payment_type, vendor_id,
    passenger_count`` (those present), each ascending with NULLs last.  NULL key
    parts compare equal.  Written as a grouped ``min`` over an ordering struct,
    it is combined map-side before the shuffle, so a key repeated on a third of
    all rows never lands whole in one task.  The result does not depend on row
    order or partitioning, and applying it twice changes nothing.
    """
    others = [c for c in df.columns if c not in key]
    picked = df.groupBy(*key).agg(F.min(_survivor_struct(others)).alias("_row"))
    return picked.select(*[F.col(c) if c in key else F.col(f"_row.{c}").alias(c) for c in df.columns])


def clean_trips(
    trips: DataFrame,
    period: Period,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Cleaned trips of a period: whole-day period, plausibility rules, then deduplication.

    Output: the nine canonical columns plus ``duration_min`` and ``speed_kmh``,
    one row per ride.  Amounts and passenger counts are not checked.
    """
    return _dedup_valid(filter_period_whole_days(trips, period), rules)


def _dedup_valid(trips: DataFrame, rules: CleaningRules) -> DataFrame:
    """Plausible rows, deduplicated; duration and speed are recomputed on the survivors
    so the shuffle carries only the canonical columns."""
    valid = filter_anomalies(trips, rules).select(*trips.columns)
    return with_duration_speed(dedup_trips(valid))


def clean_trips_as_written(
    trips: DataFrame,
    from_dt: str | date | datetime,
    to_dt: str | date | datetime,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Cleaning with the original job's literal period bound (see :func:`filter_period`)."""
    return _dedup_valid(filter_period(trips, from_dt, to_dt), rules)
