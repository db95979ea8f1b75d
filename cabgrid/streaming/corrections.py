"""Rides that a live feed corrects after they were published.

Each micro-batch writes its choice of versions to a store, in a folder of its own that a replay overwrites.  What is
published is the same choice over the whole store, so a ride appears with its first version and is replaced or removed
by later ones.  The choice is a minimum by a fixed order: neither the order of delivery nor batch boundaries matter, and
the stream ends with the versions that a batch job picks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabgrid.config import Period
from cabgrid.operators.cleaning import dedup_trips, with_duration_speed
from cabgrid.schemas import TRIP_COLUMN_NAMES, YELLOW_LAYOUT
from cabgrid.session import use_wall_clock
from cabgrid.sources.trips import normalize_trips
from cabgrid.streaming.sources import read_trip_stream, start
from cabgrid.streaming.trips import valid_trips

VERSION_COLUMNS = ["record_id", "revision", "received_at", "withdrawn"]
# Which of several rows of one revision and moment counts: the first by these.
TIE_ORDER = [
    "pickup_ts", "dropoff_ts", "pu_location_id", "do_location_id", "total_amount",
    "trip_miles", "payment_type", "vendor_id", "passenger_count", "withdrawn",
]
FEED_SCHEMA = (
    "record_id long, revision int, received_at timestamp_ntz, withdrawn boolean, VendorID int, "
    "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count long, trip_distance double, "
    "PULocationID int, DOLocationID int, payment_type long, total_amount double"
)


def version_order() -> Column:
    """A struct whose minimum over a ride's rows is its current version.

    That is the row with the highest revision, then the latest delivery, then the first by ``TIE_ORDER``.
    """
    fields = [(-F.col("revision")).alias("_revision"), (-F.unix_micros(F.col("received_at").cast("timestamp"))).alias("_received")]
    for name in TIE_ORDER:
        fields += [F.col(name).isNull().alias(f"_no_{name}"), F.col(name).alias(name)]
    return F.struct(*fields, "revision", "received_at")


def current_versions(versions: DataFrame) -> DataFrame:
    """The current version of each ``record_id``.

    A grouped minimum, so the copies of a ride are combined before the shuffle.
    """
    first = versions.groupBy("record_id").agg(F.min(version_order()).alias("_row"))
    return first.select("record_id", *[F.col(f"_row.{c}").alias(c) for c in versions.columns if c != "record_id"])


class VersionWriter:
    """``foreachBatch`` handler that stores what ``choose`` picks of a micro-batch under the batch's id."""

    def __init__(self, store: str, choose: Callable[[DataFrame], DataFrame]) -> None:
        self.store, self.choose = store, choose

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.choose(batch).write.mode("overwrite").parquet(f"{self.store}/batch={batch_id}")


def start_correction_stream(
    spark: SparkSession, feed: str, work_folder: str, trigger: dict | None = None, max_files_per_trigger: int | None = None
):
    """Start storing the versions of rides that land in ``feed``; the same ``work_folder`` resumes after a stop."""
    use_wall_clock(spark)
    reader = spark.readStream.schema(FEED_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    versions = normalize_trips(reader.load(feed), YELLOW_LAYOUT, keep=VERSION_COLUMNS)
    work = work_folder.rstrip("/")
    writer = versions.writeStream.foreachBatch(VersionWriter(f"{work}/versions", current_versions))
    return start(writer.option("checkpointLocation", f"{work}/checkpoint"), trigger)


def published_trips(spark: SparkSession, work_folder: str) -> DataFrame:
    """The current version of every ride that isn't withdrawn."""
    stored = spark.read.parquet(f"{work_folder.rstrip('/')}/versions").drop("batch")
    return current_versions(stored).where(~F.coalesce("withdrawn", F.lit(False))).select(
        "record_id", "revision", "received_at", *TRIP_COLUMN_NAMES
    )


def start_clean_trip_stream(
    spark: SparkSession,
    landing: str,
    period: Period,
    work_folder: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Start keeping the period's clean trips, one row per business key, from trip files without record ids.

    A resent trip that the survivor rule prefers replaces the one published before.
    """
    valid = valid_trips(read_trip_stream(spark, landing, YELLOW_LAYOUT, max_files_per_trigger), period).select(*TRIP_COLUMN_NAMES)
    work = work_folder.rstrip("/")
    writer = valid.writeStream.foreachBatch(VersionWriter(f"{work}/versions", dedup_trips))
    return start(writer.option("checkpointLocation", f"{work}/checkpoint"), trigger)


def published_clean_trips(spark: SparkSession, work_folder: str) -> DataFrame:
    """The clean trips of all batches so far, as a batch job over the same files has them."""
    stored = spark.read.parquet(f"{work_folder.rstrip('/')}/versions")
    return with_duration_speed(dedup_trips(stored.select(*TRIP_COLUMN_NAMES)))
