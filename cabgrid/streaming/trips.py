"""Streaming jobs over raw trip records: counts, deduplication, quarantine, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabgrid.config import DEFAULT_RULES, CleaningRules, Period
from cabgrid.functions.trip import in_period, passes_rules, pickup_date, reject_reason
from cabgrid.operators.cleaning import with_duration_speed
from cabgrid.schemas import BUSINESS_KEY, TRIP_COLUMN_NAMES, YELLOW_LAYOUT
from cabgrid.streaming.sources import read_trip_stream, start


def valid_trips(stream: DataFrame, period: Period, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows inside the period that pass the plausibility rules (no deduplication)."""
    return with_duration_speed(stream.where(in_period(period))).where(passes_rules(rules))


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep large operator state (seen keys, open windows) in RocksDB on local disk,
    checkpointed with the stream, instead of in executor memory."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(key):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


# Hourly counts ----------------------------------------------------------------------------------


def hourly_zone_counts(valid: DataFrame, max_lateness: str | None = None) -> DataFrame:
    """Trips per pickup location in one-hour event-time windows.

    Without ``max_lateness`` there is no watermark: a row is counted in its
    window however late it arrives, and the state holds one entry per
    (location, hour), bounded by locations × hours of the period.  With it
    (for example ``"3 days"``) windows older than the watermark are closed
    and dropped from the state, which bounds it for an endless feed at the
    price of ignoring rows later than that.
    """
    event = F.col("pickup_ts").cast(T.TimestampType())
    if max_lateness:
        valid = valid.withColumn("_event", event).withWatermark("_event", max_lateness)
        event = F.col("_event")
    w = F.window(event, "1 hour")
    return valid.groupBy("pu_location_id", w.alias("w")).agg(F.count(F.lit(1)).alias("trips")).select(
        "pu_location_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "trips",
    )


class KeyedSnapshotWriter:
    """``foreachBatch`` handler that keeps the latest value of every key of an updating aggregate.

    Each batch of updated rows is stored under its batch id; readers take, per
    key, the row of the highest batch id.  A replayed batch rewrites the same
    rows under the same id, so the latest-per-key view is unchanged.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast(T.LongType())).write.mode("append").parquet(
            f"{self.path}/updates"
        )


def latest_per_key(spark: SparkSession, path: str, key: list[str]) -> DataFrame:
    """The newest row of every key written by :class:`KeyedSnapshotWriter`."""
    updates = spark.read.parquet(f"{path.rstrip('/')}/updates")
    value_cols = [c for c in updates.columns if c not in key and c != "_batch"]
    latest = updates.groupBy(*key).agg(F.max(F.struct("_batch", *value_cols)).alias("_v"))
    return latest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def start_hourly_zone_counts_stream(
    spark: SparkSession,
    landing: str,
    period: Period,
    work_folder: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    max_lateness: str | None = None,
):
    """Start the live hourly counts; results accumulate under ``work_folder``/counts.

    ``max_lateness`` bounds the state as in :func:`hourly_zone_counts`.
    """
    use_disk_backed_state(spark)
    work = work_folder.rstrip("/")
    valid = valid_trips(read_trip_stream(spark, landing, YELLOW_LAYOUT, max_files_per_trigger), period)
    counts = hourly_zone_counts(valid, max_lateness)
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(KeyedSnapshotWriter(f"{work}/counts"))
        .option("checkpointLocation", f"{work}/checkpoint")
    )
    return start(writer, trigger)


def read_hourly_zone_counts(spark: SparkSession, work_folder: str) -> DataFrame:
    return latest_per_key(spark, f"{work_folder.rstrip('/')}/counts", ["pu_location_id", "window_start"]).select(
        "pu_location_id", "window_start", "window_end", "trips"
    )


# Deduplication ----------------------------------------------------------------------------------


def start_dedup_stream(
    spark: SparkSession,
    landing: str,
    period: Period,
    work_folder: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    max_lateness: str | None = None,
):
    """Start a stream that appends each valid trip key once to a Parquet sink.

    Seen keys live in the checkpointed state, so a key arriving again in a
    later file or after a restart is not emitted again.  Without
    ``max_lateness`` every key is remembered for the life of the stream;
    with it (for example ``"3 days"``) keys older than the watermark are
    forgotten, bounding the state for an endless feed.
    """
    use_disk_backed_state(spark)
    work = work_folder.rstrip("/")
    valid = valid_trips(read_trip_stream(spark, landing, YELLOW_LAYOUT, max_files_per_trigger), period).select(
        *TRIP_COLUMN_NAMES
    )
    if max_lateness:
        valid = valid.withColumn("_event", F.col("pickup_ts").cast(T.TimestampType())).withWatermark("_event", max_lateness)
        unique = valid.dropDuplicatesWithinWatermark(BUSINESS_KEY).drop("_event")
    else:
        unique = valid.dropDuplicates(BUSINESS_KEY)
    writer = (
        unique.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{work}/unique")
        .option("checkpointLocation", f"{work}/checkpoint")
    )
    return start(writer, trigger)


def read_unique_trips(spark: SparkSession, work_folder: str) -> DataFrame:
    """Rows committed by the dedup stream (the file sink's log hides uncommitted files)."""
    return spark.read.parquet(f"{work_folder.rstrip('/')}/unique").select(*TRIP_COLUMN_NAMES)


# Quarantine ---------------------------------------------------------------------------------------


def start_quarantine_streams(
    spark: SparkSession,
    landing: str,
    period: Period,
    work_folder: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    rules: CleaningRules = DEFAULT_RULES,
):
    """Start two streams that split raw rows: invalid ones with a reason to the quarantine sink,
    valid ones to the clean sink.

    Each sink is a file sink with its own checkpoint, which commits every
    micro-batch exactly once; the two predicates are complements, so every
    raw row lands in exactly one of them.
    """
    work = work_folder.rstrip("/")
    annotated = with_duration_speed(read_trip_stream(spark, landing, YELLOW_LAYOUT, max_files_per_trigger))
    annotated = annotated.withColumn("reason", reject_reason(period, rules)).withColumn("dt", pickup_date())
    bad = annotated.where(F.col("reason").isNotNull())
    good = annotated.where(F.col("reason").isNull()).drop("reason")
    q_bad = start(
        bad.writeStream.format("parquet")
        .partitionBy("reason")
        .option("path", f"{work}/quarantine")
        .option("checkpointLocation", f"{work}/checkpoint_quarantine"),
        trigger,
    )
    q_good = start(
        good.writeStream.format("parquet")
        .option("path", f"{work}/clean")
        .option("checkpointLocation", f"{work}/checkpoint_clean"),
        trigger,
    )
    return q_bad, q_good


def read_quarantine_counts(spark: SparkSession, work_folder: str) -> DataFrame:
    """Quarantined rows per reason and pickup date."""
    stored = spark.read.parquet(f"{work_folder.rstrip('/')}/quarantine")
    return stored.groupBy("reason", "dt").agg(F.count(F.lit(1)).alias("rows"))


# Late arrivals ------------------------------------------------------------------------------------


class LatenessBatchWriter:
    """``foreachBatch`` handler recording how late each micro-batch's records are.

    Lateness is measured against event time: how far a record's pickup lies
    behind the newest pickup seen in earlier batches (the stream's high-water
    mark), which is what a watermark would have to tolerate.  Only pickups within
    ``period`` move that mark, so a clock set years ahead does not make all later
    rows late.  Arrival lag is
    the file's modification time minus the pickup.  One row per batch id; a
    replayed batch whose row already exists is skipped.
    """

    def __init__(self, path: str, period: Period):
        self.path = path.rstrip("/")
        self.period = period

    def _previous(self, spark: SparkSession):
        from pyspark.errors import AnalysisException

        try:
            return spark.read.parquet(self.path)
        except AnalysisException:
            return None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = self._previous(spark)
        high_water = None
        if previous is not None:
            if previous.where(F.col("batch_id") == batch_id).limit(1).count() > 0:
                return
            high_water = previous.where(F.col("batch_id") < batch_id).agg(F.max("newest_in_period")).first()[0]
        pickup = F.col("pickup_ts").cast(T.TimestampType())
        hw = F.lit(high_water).cast(T.TimestampType()) if high_water is not None else F.lit(None).cast(T.TimestampType())
        behind_h = (F.unix_seconds(hw) - F.unix_seconds(pickup)) / F.lit(3600.0)
        arrival_h = (F.unix_seconds(F.col("_arrival")) - F.unix_seconds(pickup)) / F.lit(3600.0)
        stats = batch.agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("_file").alias("files"),
            F.min("pickup_ts").alias("min_pickup"),
            F.max("pickup_ts").alias("max_pickup"),
            F.max(F.when(in_period(self.period), F.col("pickup_ts"))).alias("newest_in_period"),
            F.count_if(behind_h > 0).alias("rows_behind_high_water"),
            F.max(F.when(behind_h > 0, behind_h)).alias("max_hours_behind"),
            F.percentile_approx(F.when(behind_h > 0, behind_h), 0.95, 1000).alias("p95_hours_behind"),
            F.avg(arrival_h).alias("avg_arrival_lag_hours"),
            F.max(arrival_h).alias("max_arrival_lag_hours"),
        )
        stats.select(
            F.lit(batch_id).cast(T.LongType()).alias("batch_id"),
            hw.alias("high_water_before"),
            "*",
        ).write.mode("append").parquet(self.path)


def start_late_arrival_monitor(
    spark: SparkSession,
    landing: str,
    period: Period,
    work_folder: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Start the lateness monitor over the raw trip stream."""
    work = work_folder.rstrip("/")
    stream = read_trip_stream(spark, landing, YELLOW_LAYOUT, max_files_per_trigger, file_info=True).select(
        "pickup_ts", "_arrival", "_file"
    )
    writer = stream.writeStream.foreachBatch(LatenessBatchWriter(f"{work}/lateness", period)).option(
        "checkpointLocation", f"{work}/checkpoint"
    )
    return start(writer, trigger)


def read_lateness(spark: SparkSession, work_folder: str) -> DataFrame:
    return spark.read.parquet(f"{work_folder.rstrip('/')}/lateness")
