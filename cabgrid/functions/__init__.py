"""Named column expressions used across the jobs."""

from cabgrid.functions.trip import (
    day_type,
    hour_bucket,
    in_period,
    in_period_literal,
    passes_rules,
    pickup_date,
    pickup_hour,
    reject_reason,
    trip_duration,
    trip_speed,
)

__all__ = [
    "day_type",
    "hour_bucket",
    "in_period",
    "in_period_literal",
    "passes_rules",
    "pickup_date",
    "pickup_hour",
    "reject_reason",
    "trip_duration",
    "trip_speed",
]
