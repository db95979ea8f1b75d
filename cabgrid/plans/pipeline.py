"""Building blocks shared by the jobs: cleaned, enriched and hourly trips of a dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cabgrid.config import DEFAULT_RULES, CleaningRules, Period
from cabgrid.operators.cleaning import clean_trips
from cabgrid.operators.enrichment import enrich_trips, enrich_trips_by_zone
from cabgrid.operators.metrics import hourly_zone_metrics_literal_precip, hourly_zone_metrics_observed
from cabgrid.sources.tables import TripTables


# Columns that no hourly measure uses. Rows that differ in them alone give the same measures, so
# they need not be read or take part in deduplication.
UNMEASURED = ("vendor_id", "passenger_count")


def cleaned(
    tables: TripTables,
    period: Period,
    service: str = "yellow",
    rules: CleaningRules = DEFAULT_RULES,
    without: tuple[str, ...] = (),
) -> DataFrame:
    """Cleaned trips of one service for the period, leaving out the columns in ``without``.

    Read from the tables' clean-trip store when one is given (yellow trips,
    default rules); otherwise cleaned and deduplicated from the raw trips.
    """
    if tables.clean_path and service == "yellow" and rules == DEFAULT_RULES:
        from cabgrid.sinks.warehouse import read_clean_trips

        return read_clean_trips(tables.spark, tables.clean_path, period).drop(*without)
    return clean_trips(tables.trips(service).drop(*without), period, rules)


def enriched(tables: TripTables, period: Period, service: str = "yellow") -> DataFrame:
    """Cleaned trips with pickup hour, date, zone and weather."""
    return enrich_trips(cleaned(tables, period, service), tables.zones(), tables.weather())


def zoned(tables: TripTables, period: Period, service: str = "yellow", without: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned trips with pickup hour, date and zone, without weather."""
    return enrich_trips_by_zone(cleaned(tables, period, service, without=without), tables.zones())


def hourly(tables: TripTables, period: Period, service: str = "yellow") -> DataFrame:
    """Hourly zone metrics as the original job computes them (precipitation summed per trip)."""
    return hourly_zone_metrics_literal_precip(zoned(tables, period, service, UNMEASURED), tables.weather())


def hourly_observed(tables: TripTables, period: Period, service: str = "yellow") -> DataFrame:
    """Hourly zone metrics with the hour's observed precipitation."""
    return hourly_zone_metrics_observed(zoned(tables, period, service, UNMEASURED), tables.weather())


def cleaned_by_day(tables: TripTables, period: Period, service: str = "yellow") -> DataFrame:
    """Cleaned trips with pickup hour and date, no dimension joins."""
    from cabgrid.operators.enrichment import with_pickup_buckets

    return with_pickup_buckets(cleaned(tables, period, service))
