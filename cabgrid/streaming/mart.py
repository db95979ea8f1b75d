"""Keep the hourly zone mart current from trip files as they land.

Each micro-batch's valid rows (period and plausibility rules) are written to
a store of clean trips in a folder of their own, ``batch=<id>/dt=<day>``.  A
manifest for each batch lists the folders in use after it, by day; the next
batch starts from there and opens only the folders of the days it touches.
When a day has many folders they are merged into one, which takes effect with
the batch's manifest: a stop before that changes nothing, and a replayed batch
starts from the manifest before it and writes all of its folders again.
Folders that a merge has replaced stay on disk until someone removes them.

Only the pickup hours the batch touches are recomputed: their rows are read
from the store (the hour ranges reach the Parquet scan), deduplicated across
batches, aggregated, and merged into the mart, whose touched days are replaced
whole.  The work of a batch therefore follows the hours it touches, not the size
of the days stored, and late rows still count on their pickup hour.  The new
days are staged in a folder of the batch, from which a replay after a stop
writes them again, so no trip is lost or counts twice, and progress lives in the
stream checkpoint.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabgrid.config import DEFAULT_RULES, CleaningRules, Period
from cabgrid.functions.trip import hour_ranges, in_period, in_time_ranges, passes_rules
from cabgrid.operators.cleaning import dedup_trips, with_duration_speed
from cabgrid.operators.enrichment import enrich_trips_by_zone
from cabgrid.operators.metrics import hourly_zone_metrics_observed, to_mart_rows
from cabgrid.plans.mart import MartTarget
from cabgrid.schemas import TRIP_COLUMN_NAMES, YELLOW_LAYOUT
from cabgrid.sinks import warehouse
from cabgrid.streaming.sources import read_trip_stream, start


# A day whose trips lie in more folders than this gets them merged into one.
MOST_FOLDERS = 16
MANIFEST = "dt string, place int, folder string"


class TripStore:
    """Clean trips in folders by batch and day, with a manifest after each batch of those in use."""

    def __init__(self, spark: SparkSession, path: str, most_folders: int = MOST_FOLDERS) -> None:
        self._spark, self._path, self._most = spark, path, most_folders
        self._last = -1  # the newest manifest written from here

    def folders(self, batch_id: int) -> dict[str, list[str]]:
        """The folders in use after a batch, by day: at most some ``most_folders`` for each day of the period."""
        found = warehouse.read_if_present(self._spark, f"{self._path}/manifest/{batch_id}", MANIFEST)
        rows = sorted(tuple(r) for r in found.collect()) if found else []
        days: dict[str, list[str]] = {}
        for day, _, folder in rows:
            days.setdefault(day, []).append(folder)
        return days

    def add(self, trips: DataFrame, batch_id: int) -> tuple[DataFrame | None, list[datetime]]:
        """Store a batch's trips; returns all stored trips of the days that it touches, and the hours it touches."""
        self._write(trips.withColumn("dt", F.to_date("pickup_ts")).sortWithinPartitions("pickup_ts"), f"batch={batch_id}")
        written = warehouse.read_if_present(self._spark, f"{self._path}/batch={batch_id}")
        # Hours of one period: a bounded list, at most the period's hours.
        stamps = written.select(F.date_format("pickup_ts", "yyyy-MM-dd HH:00:00").alias("h")).distinct().collect() if written else []
        hours = sorted(datetime.fromisoformat(r.h) for r in stamps)
        touched = sorted({h.date().isoformat() for h in hours})
        days = self.folders(max(batch_id - 1, self._last))
        for day in touched:
            own = f"batch={batch_id}/dt={day}"
            days[day] = [*(f for f in days.get(day, []) if f != own), own]
        stored = self._read([f for day in touched for f in days[day]]) if touched else None
        if self._last >= batch_id:  # a batch given again after later ones, whose manifests know its rows
            return stored, hours
        if full := [day for day in touched if len(days[day]) > self._most]:
            trips = self._read([f for day in full for f in days[day]]).withColumn("dt", F.to_date("pickup_ts"))
            self._write(trips.repartitionByRange("pickup_ts").sortWithinPartitions("pickup_ts"), f"merged={batch_id}")
            days |= {day: [f"merged={batch_id}/dt={day}"] for day in full}
        rows = [(day, place, folder) for day, folders in days.items() for place, folder in enumerate(folders)]
        manifest = self._spark.createDataFrame(rows, MANIFEST).coalesce(1)
        manifest.write.mode("overwrite").parquet(f"{self._path}/manifest/{batch_id}")
        self._last = batch_id
        return stored, hours

    def _read(self, folders: list[str]) -> DataFrame:
        return self._spark.read.parquet(*(f"{self._path}/{f}" for f in folders)).select(*TRIP_COLUMN_NAMES)

    def _write(self, trips: DataFrame, folder: str) -> None:
        trips.write.mode("overwrite").partitionBy("dt").parquet(f"{self._path}/{folder}")


class MartBatchWriter:
    """``foreachBatch`` handler that folds one micro-batch into the clean store and the mart."""

    def __init__(
        self,
        zones: DataFrame,
        weather: DataFrame,
        period: Period,
        target: MartTarget,
        store_path: str,
        staging_root: str,
        rules: CleaningRules = DEFAULT_RULES,
        most_folders: int = MOST_FOLDERS,
    ):
        self.zones = zones
        self.weather = weather
        self.period = period
        self.target = target
        self.store_path = store_path.rstrip("/")
        self.store = TripStore(zones.sparkSession, self.store_path, most_folders)
        self.staging_root = staging_root.rstrip("/")
        self.rules = rules

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staging = f"{self.staging_root}/mart-{batch_id}"
        warehouse.merge_days(spark, self.target.table_name, staging, lambda: self._merged_days(batch, batch_id))

    def _merged_days(self, batch: DataFrame, batch_id: int) -> DataFrame | None:
        """Store the batch's clean rows; returns the mart days they touch, with the touched hours recomputed."""
        spark = batch.sparkSession
        fresh = with_duration_speed(batch.where(in_period(self.period))).where(passes_rules(self.rules))
        stored, hours = self.store.add(fresh.select(*TRIP_COLUMN_NAMES), batch_id)
        if stored is None:
            return None
        ranges = hour_ranges(hours)
        days = sorted({h.date() for h in hours})
        touched = stored.where(in_time_ranges(ranges))
        clean = with_duration_speed(dedup_trips(touched))
        fresh_rows = to_mart_rows(hourly_zone_metrics_observed(enrich_trips_by_zone(clean, self.zones), self.weather))
        # The touched hours are replaced; every other stored row of their days stays.
        mart = spark.table(self.target.table_name).where(F.col("dt").isin([d.isoformat() for d in days]))
        hour_text = [h.strftime("%Y-%m-%d %H:%M:%S") for h in hours]
        kept = mart.where(~F.date_format("pickup_hour", "yyyy-MM-dd HH:mm:ss").isin(hour_text))
        return kept.unionByName(fresh_rows.select(*kept.columns))


def start_hourly_mart_stream(
    spark: SparkSession,
    landing: str,
    zones: DataFrame,
    weather: DataFrame,
    period: Period,
    target: MartTarget,
    work_folder: str,
    layout: dict[str, str] = YELLOW_LAYOUT,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Start the streaming mart load and publish the daily top-zones view over its table; ``work_folder`` keeps the checkpoint, clean store and staging.

    Restarting with the same ``work_folder`` resumes after the last committed
    micro-batch.
    """
    target.ensure(spark)
    warehouse.publish_top_zones_view(spark, target.view_name, target.table_name)
    work = work_folder.rstrip("/")
    handler = MartBatchWriter(zones, weather, period, target, f"{work}/clean_store", f"{work}/staging")
    stream = read_trip_stream(spark, landing, layout, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", f"{work}/checkpoint")
    return start(writer, trigger)
