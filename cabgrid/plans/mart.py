"""The hourly zone mart job and its variants.

``load_hourly_mart`` is the production job: it validates the dimensions,
cleans and deduplicates one period of trips, aggregates them per pickup zone
and hour, joins the weather to the hourly rows, and replaces the period's day
partitions of the mart table before publishing the daily top-zones view.
Rerunning a period converges to the same table; days outside it are untouched.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabgrid.config import (
    ENV_TRIPS_PATH,
    ENV_WEATHER_PATH,
    ENV_ZONES_PATH,
    Period,
    literal_bounds,
)
from cabgrid.functions.trip import hour_ranges, in_time_ranges
from cabgrid.operators.cleaning import clean_trips, clean_trips_as_written
from cabgrid.operators.enrichment import enrich_trips, enrich_trips_by_zone, join_weather
from cabgrid.operators.metrics import daily_zone_trips, hourly_zone_metrics, hourly_zone_metrics_observed, to_mart_rows
from cabgrid.operators.quality import require_clean_dimensions
from cabgrid.operators.trends import top_zones_daily
from cabgrid.plans.pipeline import UNMEASURED
from cabgrid.schemas import YELLOW_LAYOUT
from cabgrid.session import fresh_path, small_side, use_wall_clock
from cabgrid.sinks import warehouse
from cabgrid.sources.dimensions import normalize_weather, normalize_zones, read_weather_raw
from cabgrid.sources.trips import read_trips


@dataclass(frozen=True)
class MartTarget:
    """Where the mart lives: database, table and view names, and an optional storage folder."""

    database: str = "dwh"
    table: str = "fact_taxi_hourly"
    view: str = "v_top_zones_daily"
    location: str | None = None

    @property
    def table_name(self) -> str:
        return f"{self.database}.{self.table}"

    @property
    def view_name(self) -> str:
        return f"{self.database}.{self.view}"

    def ensure(self, spark: SparkSession) -> None:
        """Create the database and the mart table if missing."""
        warehouse.create_database(spark, self.database, self.location)
        table_location = f"{self.location}/{self.table}" if self.location else None
        warehouse.create_mart_table(spark, self.table_name, table_location)


@dataclass(frozen=True)
class MartInputs:
    """Input paths of one load; arguments win over the environment variables."""

    trips_path: str | list[str]
    zones_path: str
    weather_path: str

    @classmethod
    def resolve(cls, trips_path: str | list[str] | None, zones_path: str | None, weather_path: str | None) -> "MartInputs":
        def pick(value, env):
            chosen = value if value is not None else os.environ.get(env)
            if not chosen:
                raise ValueError(f"no path given and {env} is not set")
            return chosen

        return cls(pick(trips_path, ENV_TRIPS_PATH), pick(zones_path, ENV_ZONES_PATH), pick(weather_path, ENV_WEATHER_PATH))


def _read_dimensions(spark: SparkSession, inputs: MartInputs) -> tuple[DataFrame, DataFrame]:
    from cabgrid.sources.dimensions import _is_csv, _read_text_table

    zones_raw = _read_text_table(spark, inputs.zones_path) if _is_csv(inputs.zones_path) else spark.read.parquet(
        inputs.zones_path
    )
    weather_raw = read_weather_raw(spark, inputs.weather_path)
    return zones_raw, weather_raw


def build_mart_rows(
    trips: DataFrame, zones: DataFrame, weather: DataFrame, period: Period
) -> DataFrame:
    """Stored mart rows for one period: clean, zone, aggregate, then attach the hour's weather."""
    zoned = enrich_trips_by_zone(clean_trips(trips.drop(*UNMEASURED), period), zones)
    return to_mart_rows(hourly_zone_metrics_observed(zoned, weather))


def load_hourly_mart(
    spark: SparkSession,
    trips_path: str | list[str] | None = None,
    zones_path: str | None = None,
    weather_path: str | None = None,
    from_dt: str | None = None,
    to_dt: str | None = None,
    target: MartTarget = MartTarget(),
    layout: dict[str, str] = YELLOW_LAYOUT,
    base_path: str | None = None,
) -> DataFrame:
    """Load one period into the day-partitioned hourly mart and publish the top-zones view.

    Paths and period come from the arguments, else from TRIPS_PATH,
    ZONES_PATH, WEATHER_PATH, FROM_DT and TO_DT.  Fails before writing when
    the zone ids or weather stamps repeat or a stamp is off the hour.
    Returns the stored mart table.
    """
    use_wall_clock(spark)
    inputs = MartInputs.resolve(trips_path, zones_path, weather_path)
    period = Period.from_env(from_dt, to_dt)
    zones_raw, weather_raw = _read_dimensions(spark, inputs)
    require_clean_dimensions(zones_raw, weather_raw)
    trips = read_trips(spark, inputs.trips_path, layout, base_path)
    rows = build_mart_rows(trips, normalize_zones(zones_raw), normalize_weather(weather_raw), period)
    target.ensure(spark)
    warehouse.overwrite_mart_partitions(rows, target.table_name, period.day_strings())
    warehouse.publish_top_zones_view(spark, target.view_name, target.table_name)
    return spark.table(target.table_name)


def load_hourly_mart_daily(
    spark: SparkSession,
    trips_path: str,
    zones_path: str,
    weather_path: str,
    period: Period,
    target: MartTarget = MartTarget(),
    layout: dict[str, str] = YELLOW_LAYOUT,
) -> DataFrame:
    """Load a period one day at a time, as a daily schedule would; each run writes only its day."""
    for day in period.days:
        load_hourly_mart(spark, trips_path, zones_path, weather_path, day.isoformat(), day.isoformat(), target, layout)
    return spark.table(target.table_name)


def load_hourly_mart_as_written(
    spark: SparkSession,
    trips_path: str | None = None,
    zones_path: str | None = None,
    weather_path: str | None = None,
    from_dt: str | None = None,
    to_dt: str | None = None,
    target: MartTarget = MartTarget(),
    session_view: str = "top_zones_daily",
) -> DataFrame:
    """The original job as its code behaves.

    Literal period bound (the last day only at 00:00:00), weather joined per
    trip so precipitation is summed once per trip, no dimension checks, an
    append-only write (a rerun stores every row again), and the leaderboard
    registered as a session view over the computed rows.
    """
    use_wall_clock(spark)
    inputs = MartInputs.resolve(trips_path, zones_path, weather_path)
    lo, hi = literal_bounds(
        from_dt if from_dt is not None else os.environ.get("FROM_DT", "2025-01-01"),
        to_dt if to_dt is not None else os.environ.get("TO_DT", "2025-01-31"),
    )
    zones_raw, weather_raw = _read_dimensions(spark, inputs)
    trips = read_trips(spark, inputs.trips_path, YELLOW_LAYOUT)
    enriched = enrich_trips(
        clean_trips_as_written(trips, lo, hi), normalize_zones(zones_raw), normalize_weather(weather_raw)
    )
    hourly = hourly_zone_metrics(enriched)
    target.ensure(spark)
    warehouse.append_mart_partitions(to_mart_rows(hourly), target.table_name)
    warehouse.register_session_view(top_zones_daily(daily_zone_trips(hourly)), session_view)
    return spark.table(target.table_name)


def all_services_hourly(
    yellow: DataFrame, green: DataFrame, zones: DataFrame, weather: DataFrame, period: Period
) -> DataFrame:
    """One hourly zone mart over both services, ``service`` kept as a column (measures as doubles).

    Each service is cleaned and deduplicated on its own; the zoned trips are
    then stacked and aggregated in a single pass, and the hour's weather is
    joined to the hourly rows.
    """
    from cabgrid.operators.metrics import HOURLY_OUTPUT, _unpack_percentiles, trip_measures

    stacked = enrich_trips_by_zone(clean_trips(yellow, period), zones).withColumn("service", F.lit("yellow")).unionByName(
        enrich_trips_by_zone(clean_trips(green, period), zones).withColumn("service", F.lit("green"))
    )
    agg = _unpack_percentiles(
        stacked.groupBy("service", "zone_id", "borough", "pickup_hour", "dt").agg(*trip_measures(with_weather=False))
    )
    return join_weather(agg, weather).select("service", *HOURLY_OUTPUT)


def merge_late_trips(
    spark: SparkSession,
    target: MartTarget,
    received: DataFrame,
    late: DataFrame,
    zones: DataFrame,
    weather: DataFrame,
    period: Period,
    staging: str | None = None,
) -> DataFrame:
    """Merge trips that arrived after a load into the stored mart.

    ``received`` holds every raw trip received so far (earlier and late
    batches), ``late`` only the new ones, both canonical.  The zone-hours a
    late row can change are those of its cleaned rows; each is recomputed
    from all received trips, deduplicated across batches.  The merge replaces
    matching (zone_id, pickup_hour) rows, inserts new ones and keeps every
    other stored row; only the days it touches are rewritten.

    Name a ``staging`` folder of this merge's own to be able to repeat it with
    the same folder after a stop: it then completes from the staged days.
    """
    use_wall_clock(spark)
    staging = staging or fresh_path(spark, "late-merge")
    warehouse.merge_days(spark, target.table_name, staging, lambda: _late_days(spark, target, received, late, zones, weather, period))
    return spark.table(target.table_name)


def _late_days(
    spark: SparkSession,
    target: MartTarget,
    received: DataFrame,
    late: DataFrame,
    zones: DataFrame,
    weather: DataFrame,
    period: Period,
) -> DataFrame:
    """The stored days that late trips touch, with the touched zone-hours recomputed."""
    touched = (
        enrich_trips_by_zone(clean_trips(late, period), zones)
        .select("zone_id", "pickup_hour")
        .distinct()
        .checkpoint(eager=True)
    )
    touched_small = small_side(touched)
    # Hours of one period: a bounded list.  Every copy of a business key shares its
    # pickup hour, so narrowing to the touched hours before deduplication keeps the
    # result exact while the shuffle covers those hours only, not the whole period.
    stamps = touched.select(F.date_format("pickup_hour", "yyyy-MM-dd HH:mm:ss").alias("h")).distinct().collect()
    ranges = hour_ranges([datetime.fromisoformat(r.h) for r in stamps])
    zoned = enrich_trips_by_zone(clean_trips(received.where(in_time_ranges(ranges)), period), zones)
    affected = zoned.join(
        touched_small.withColumnRenamed("zone_id", "_z").withColumnRenamed("pickup_hour", "_h"),
        zoned["zone_id"].eqNullSafe(F.col("_z")) & (zoned["pickup_hour"] == F.col("_h")),
        "left_semi",
    )
    recomputed = to_mart_rows(hourly_zone_metrics_observed(affected, weather))
    days = touched.select(F.date_format("pickup_hour", "yyyy-MM-dd").alias("dt")).distinct()
    stored = spark.table(target.table_name).join(small_side(days), "dt", "left_semi")
    kept = stored.join(
        touched_small.withColumnRenamed("zone_id", "_z").withColumnRenamed("pickup_hour", "_h"),
        stored["zone_id"].eqNullSafe(F.col("_z")) & (stored["pickup_hour"] == F.col("_h")),
        "left_anti",
    )
    return kept.unionByName(recomputed.select(*kept.columns))


def backfill_weather(spark: SparkSession, target: MartTarget, weather_raw: DataFrame, staging: str | None = None) -> DataFrame:
    """Set the weather of every stored zone-hour to the hour's reading in ``weather_raw``.

    For readings that arrive after a load: the trips are not read again and all other columns stay as
    stored.  Only days whose weather changes are written.  Fails before writing if a stamp repeats or is not on the
    hour.

    Name a ``staging`` folder of this backfill's own to be able to repeat it with the same folder after a stop: it
    then completes from the staged days, also where the stop left a day half replaced.
    """
    use_wall_clock(spark)
    no_zones = spark.createDataFrame([], "LocationID int")
    require_clean_dimensions(no_zones, weather_raw)

    def filled() -> DataFrame | None:
        stored = spark.table(target.table_name)
        rows = to_mart_rows(join_weather(stored.drop("temp_c", "precip_mm"), normalize_weather(weather_raw)))
        return warehouse.changed_days(stored, rows)

    warehouse.merge_days(spark, target.table_name, staging or fresh_path(spark, "weather-backfill"), filled)
    return spark.table(target.table_name)


def repair_appended_mart(
    spark: SparkSession,
    target: MartTarget,
    trips: DataFrame,
    zones: DataFrame,
    weather_raw: DataFrame,
    last_day: str,
    staging: str | None = None,
) -> DataFrame:
    """Repair a mart that append-only loads with a literal period bound left behind.

    Reruns stored zone-hours several times: one copy stays.  Precipitation was summed over trips: it becomes the
    hour's reading.  Of ``last_day`` only the first instant was loaded: its rows are built anew from ``trips``.
    The trip measures of all other days stay as stored, and only days that change are written, so a second
    repair writes nothing.  ``staging`` works as in :func:`backfill_weather`.
    """
    use_wall_clock(spark)
    require_clean_dimensions(spark.createDataFrame([], "LocationID int"), weather_raw)
    weather = normalize_weather(weather_raw)

    def repaired() -> DataFrame | None:
        stored = spark.table(target.table_name)
        key = ["zone_id", "pickup_hour"]
        others = [c for c in stored.columns if c not in (*key, "precip_mm")]
        one = stored.where(F.col("dt") != last_day).groupBy(*key).agg(F.min(F.struct(*others)).alias("_row"))
        whole = to_mart_rows(join_weather(one.select(*key, "_row.*"), weather, ("precip_mm",)))
        rows = whole.unionByName(build_mart_rows(trips, zones, weather, Period.of(last_day, last_day)))
        return warehouse.changed_days(stored, rows)

    warehouse.merge_days(spark, target.table_name, staging or fresh_path(spark, "mart-repair"), repaired)
    return spark.table(target.table_name)
