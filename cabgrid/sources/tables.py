"""Access to a folder holding the four trip tables as Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cabgrid.schemas import GREEN_LAYOUT, YELLOW_LAYOUT
from cabgrid.session import use_wall_clock
from cabgrid.sources.dimensions import read_weather, read_weather_raw, read_zones
from cabgrid.sources.trips import read_trips


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in a dataset folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


@dataclass
class TripTables:
    """The tables of one dataset folder: ``yellow_trips``, ``green_trips``,
    ``taxi_zones`` and ``weather_hourly``, each stored as ``<name>.parquet``.

    ``clean_path`` optionally names a store of cleaned yellow trips written by
    :func:`cabgrid.sinks.warehouse.store_clean_trips` for the period being
    reported; the shared pipeline then reads it instead of cleaning and
    deduplicating the raw trips again for every report.
    """

    spark: SparkSession
    folder: str
    clean_path: str | None = None

    def __post_init__(self) -> None:
        self.folder = self.folder.rstrip("/")
        use_wall_clock(self.spark)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def raw(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def yellow(self) -> DataFrame:
        return read_trips(self.spark, self.path("yellow_trips"), YELLOW_LAYOUT)

    def green(self) -> DataFrame:
        return read_trips(self.spark, self.path("green_trips"), GREEN_LAYOUT)

    def trips(self, service: str = "yellow") -> DataFrame:
        return self.yellow() if service == "yellow" else self.green()

    def zones(self) -> DataFrame:
        return read_zones(self.spark, self.path("taxi_zones"))

    def weather(self) -> DataFrame:
        return read_weather(self.spark, self.path("weather_hourly"))

    def weather_raw(self) -> DataFrame:
        return read_weather_raw(self.spark, self.path("weather_hourly"))
