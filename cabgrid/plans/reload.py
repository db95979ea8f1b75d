"""Loads a period again after its inputs were delivered anew, writing only the days that change.

Beside the mart lies a table of digests, one for each stored day, of what the day was built from: its clean trips with
their zones and the weather of their hours.  Digests are sums of row hashes, so neither the order of rows nor
resent copies matter, and approximate measures need not come out alike to tell that a day is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabgrid.config import Period
from cabgrid.operators.cleaning import clean_trips
from cabgrid.operators.enrichment import enrich_trips_by_zone, join_weather
from cabgrid.operators.metrics import hourly_zone_metrics_observed, to_mart_rows
from cabgrid.operators.quality import require_clean_dimensions
from cabgrid.plans.mart import MartTarget
from cabgrid.plans.pipeline import UNMEASURED
from cabgrid.session import use_wall_clock, work_root
from cabgrid.sinks import warehouse
from cabgrid.sources.dimensions import normalize_weather, normalize_zones


def _digests(zoned: DataFrame, weather: DataFrame) -> DataFrame:
    """``(dt, trips, digest)`` for each day with trips."""
    rows = join_weather(zoned, weather).select(F.date_format("dt", "yyyy-MM-dd").alias("dt"), F.xxhash64(*_used(zoned, weather)).alias("_h"))
    return rows.groupBy("dt").agg(F.count(F.lit(1)).alias("trips"), F.sum(F.col("_h").cast("decimal(38,0)")).alias("digest"))


def _used(zoned: DataFrame, weather: DataFrame) -> list[str]:
    return sorted({*zoned.columns, "temp_c", "precip_mm"} - {"dt", "zone_name"})


def reload_changed_days(
    spark: SparkSession, target: MartTarget, trips: DataFrame, zones_raw: DataFrame, weather_raw: DataFrame, period: Period
) -> DataFrame:
    """Load the period into the mart, leaving days whose inputs are as at their last load untouched.

    Returns ``(dt, change)`` for each day of the period: ``unchanged``, ``added`` (it had no rows), ``removed`` (it has
    none now) or ``replaced``.  Days that another job loaded have no digest and are written once.  A changed day's
    digest is withdrawn before the day is written and stored afterwards, so after a stop the next run writes it again.
    """
    use_wall_clock(spark)
    work_root(spark)
    require_clean_dimensions(zones_raw, weather_raw)
    weather = normalize_weather(weather_raw)
    target.ensure(spark)
    digests = f"{target.table_name}_inputs"
    where = f" LOCATION '{target.location}/{target.table}_inputs'" if target.location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {digests} (trips BIGINT, digest DECIMAL(38,0), dt STRING) USING parquet PARTITIONED BY (dt){where}"
    )
    zoned = enrich_trips_by_zone(clean_trips(trips.drop(*UNMEASURED), period), normalize_zones(zones_raw)).checkpoint()
    now = _digests(zoned, weather)
    days = spark.createDataFrame([(d,) for d in period.day_strings()], "dt string")
    stored = spark.table(target.table_name).where(F.col("dt").isin(period.day_strings())).groupBy("dt").agg(F.lit(True).alias("_stored"))
    before = spark.table(digests).select("dt", F.struct("trips", "digest").alias("_before"))
    change = (
        F.when(F.col("_now").isNull() & F.col("_stored").isNull(), "unchanged")
        .when(F.col("_now").isNull(), "removed")
        .when(F.col("_stored").isNull(), "added")
        .when(F.col("_now") == F.col("_before"), "unchanged")
        .otherwise("replaced")
    )
    found = (
        days.join(now.select("dt", F.struct("trips", "digest").alias("_now")), "dt", "left")
        .join(stored, "dt", "left")
        .join(before, "dt", "left")
        .select("dt", change.alias("change"), "_now")
        .checkpoint()
    )
    changed = [r["dt"] for r in found.where("change != 'unchanged'").select("dt").collect()]  # days of one period
    if changed:
        none = found.where("false").select("_now.trips", "_now.digest", "dt")
        warehouse.overwrite_mart_partitions(none, digests, changed)
        rows = hourly_zone_metrics_observed(zoned.where(F.date_format("dt", "yyyy-MM-dd").isin(changed)), weather)
        warehouse.overwrite_mart_partitions(to_mart_rows(rows), target.table_name, changed)
        loaded = found.where(F.col("dt").isin(changed) & F.col("_now").isNotNull())
        warehouse.overwrite_mart_partitions(loaded.select("_now.trips", "_now.digest", "dt"), digests)
    return found.select("dt", "change")


def with_stored_totals(changes: DataFrame, target: MartTarget) -> DataFrame:
    """``changes`` with each day's stored zone-hours, trips and revenue; 0 where nothing is stored."""
    stored = changes.sparkSession.table(target.table_name)
    totals = stored.groupBy("dt").agg(
        F.count(F.lit(1)).alias("zone_hours"), F.sum("trips_cnt").alias("trips"), F.sum("revenue_usd").cast("double").alias("revenue_usd")
    )
    return changes.join(totals, "dt", "left").fillna(0, ["zone_hours", "trips", "revenue_usd"])
