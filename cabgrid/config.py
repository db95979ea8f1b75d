"""Parameters shared by the jobs: the load period, cleaning thresholds and constants."""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import date, datetime, timedelta

# Default load period of the hourly job: January 2025, both ends given as dates.
DEFAULT_FROM_DT = "2025-01-01"
DEFAULT_TO_DT = "2025-01-31"

# Kilometres per statute mile, used for trip speed.
KM_PER_MILE = 1.60934

# Payment code that means cash.
CASH_PAYMENT_TYPE = 2

# Names of the environment variables the hourly job falls back to.
ENV_TRIPS_PATH = "TRIPS_PATH"
ENV_ZONES_PATH = "ZONES_PATH"
ENV_WEATHER_PATH = "WEATHER_PATH"
ENV_FROM_DT = "FROM_DT"
ENV_TO_DT = "TO_DT"


def _as_date(value: str | date | datetime) -> date:
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value).strip()[:10])


def _as_instant(value: str | date | datetime) -> datetime:
    """A bound as a wall-clock instant; a date-only bound means its midnight."""
    if isinstance(value, datetime):
        return value
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    text = str(value).strip()
    if len(text) <= 10:
        return datetime.fromisoformat(text + "T00:00:00")
    return datetime.fromisoformat(text.replace(" ", "T"))


@dataclass(frozen=True)
class Period:
    """An inclusive range of pickup dates, ``from_dt`` to ``to_dt``."""

    from_dt: date
    to_dt: date

    @classmethod
    def of(cls, from_dt: str | date = DEFAULT_FROM_DT, to_dt: str | date = DEFAULT_TO_DT) -> "Period":
        period = cls(_as_date(from_dt), _as_date(to_dt))
        if period.to_dt < period.from_dt:
            raise ValueError(f"period ends before it starts: {period.from_dt} > {period.to_dt}")
        return period

    @classmethod
    def from_env(cls, from_dt: str | date | None = None, to_dt: str | date | None = None) -> "Period":
        """Arguments win; otherwise FROM_DT / TO_DT; otherwise January 2025."""
        return cls.of(
            from_dt if from_dt is not None else os.environ.get(ENV_FROM_DT, DEFAULT_FROM_DT),
            to_dt if to_dt is not None else os.environ.get(ENV_TO_DT, DEFAULT_TO_DT),
        )

    @property
    def start(self) -> datetime:
        return datetime(self.from_dt.year, self.from_dt.month, self.from_dt.day)

    @property
    def end_exclusive(self) -> datetime:
        """Midnight after the last day, so the last day is included whole."""
        nxt = self.to_dt + timedelta(days=1)
        return datetime(nxt.year, nxt.month, nxt.day)

    @property
    def days(self) -> list[date]:
        n = (self.to_dt - self.from_dt).days + 1
        return [self.from_dt + timedelta(days=i) for i in range(n)]

    @property
    def n_days(self) -> int:
        return (self.to_dt - self.from_dt).days + 1

    @property
    def n_hours(self) -> int:
        return self.n_days * 24

    def day_strings(self) -> list[str]:
        return [d.isoformat() for d in self.days]


def literal_bounds(from_dt: str | date | datetime, to_dt: str | date | datetime) -> tuple[datetime, datetime]:
    """Bounds as the original job reads them: each date-only bound is its midnight."""
    return _as_instant(from_dt), _as_instant(to_dt)


@dataclass(frozen=True)
class CleaningRules:
    """Plausibility rules for a ride; a NULL in any tested value rejects it."""

    min_minutes: float = 1.0
    max_minutes: float = 180.0
    max_kmh: float = 120.0


DEFAULT_RULES = CleaningRules()
