"""Readers that bring trip, zone and weather files to the canonical data model."""

from cabgrid.sources.dimensions import normalize_weather, normalize_zones, read_weather, read_zones
from cabgrid.sources.tables import TripTables
from cabgrid.sources.trips import normalize_trips, read_trips

__all__ = [
    "TripTables",
    "normalize_trips",
    "normalize_weather",
    "normalize_zones",
    "read_trips",
    "read_weather",
    "read_zones",
]
