"""Data-quality checks and reports: dimension keys, rejects, duplicates, feed health.

Everything is a grouped aggregate over the raw rows, so each report costs one
scan plus small shuffles of partial aggregates.  Row-level duplicate marking
works on *versions* (distinct full rows with a copy count) rather than on
single rows, which keeps a business key repeated on millions of rows from
landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabgrid.config import DEFAULT_RULES, CleaningRules, Period
from cabgrid.functions.trip import in_period, passes_rules, pickup_date, reject_reason
from cabgrid.operators.cleaning import _survivor_struct, with_duration_speed
from cabgrid.schemas import BUSINESS_KEY, TRIP_COLUMN_NAMES
from cabgrid.session import small_side

_PROBLEM_COLUMNS = ["dimension", "problem", "key_value", "rows"]


def _key_problems(df: DataFrame, dimension: str, key: str, off_hour: bool) -> DataFrame:
    k = F.col(key)
    text = k.cast(T.StringType())
    null_rows = df.where(k.isNull()).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 0).select(
        F.lit(dimension).alias("dimension"),
        F.lit("null_key").alias("problem"),
        F.lit(None).cast(T.StringType()).alias("key_value"),
        "rows",
    )
    per_key = df.where(k.isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    repeated = per_key.where(F.col("rows") > 1).select(
        F.lit(dimension).alias("dimension"), F.lit("repeated_key").alias("problem"), text.alias("key_value"), "rows"
    )
    out = null_rows.unionByName(repeated)
    if off_hour:
        off = per_key.where(F.date_trunc("hour", k.cast(T.TimestampType())) != k.cast(T.TimestampType())).select(
            F.lit(dimension).alias("dimension"), F.lit("off_hour").alias("problem"), text.alias("key_value"), "rows"
        )
        out = out.unionByName(off)
    return out


def check_dimension_keys(zones_raw: DataFrame, weather_raw: DataFrame) -> DataFrame:
    """One row per problem of the zone lookup and weather series; no rows means a load may run.

    Problems: ``null_key`` (also one that can't be read as a number or a time), ``repeated_key`` (a key on more than one row) and,
    for weather, ``off_hour`` (a stamp with nonzero minutes, seconds or fraction).
    """
    # Keys are compared as the joins see them: in a CSV file, 161 and 0161 are one zone.
    zones = _key_problems(
        zones_raw.select(F.col("LocationID").try_cast("int").alias("LocationID")), "zones", "LocationID", off_hour=False
    )
    weather = _key_problems(
        weather_raw.select(F.col("time").try_cast(T.TimestampNTZType()).alias("time")), "weather", "time", off_hour=True
    )
    return zones.unionByName(weather).select(*_PROBLEM_COLUMNS)


class DimensionCheckError(ValueError):
    """Raised when the zone lookup or the weather series would corrupt a load."""


def require_clean_dimensions(zones_raw: DataFrame, weather_raw: DataFrame, show: int = 20) -> None:
    """Fail before any write when the dimension keys have problems.

    Only the first ``show`` problems are brought to the driver for the message.
    """
    problems = check_dimension_keys(zones_raw, weather_raw).limit(show).collect()
    if problems:
        listed = "; ".join(f"{r.dimension} {r.problem} {r.key_value} x{r.rows}" for r in problems)
        raise DimensionCheckError(f"dimension keys are not usable: {listed}")


def trip_versions(valid: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct rows of ``valid`` with ``_copies`` and ``_duplicates``.

    ``_duplicates`` counts the copies deduplication drops: all copies of a
    version that is not its key's survivor, and all but one of the survivor.
    """
    cols = columns or [c for c in valid.columns]
    versions = valid.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    others = [c for c in cols if c not in BUSINESS_KEY]
    survivors = versions.groupBy(*BUSINESS_KEY).agg(F.min(_survivor_struct(others)).alias("_kept"))
    joined = versions.join(
        survivors.select(*[F.col(k).alias(f"_k_{k}") for k in BUSINESS_KEY], "_kept"),
        [versions[k].eqNullSafe(F.col(f"_k_{k}")) for k in BUSINESS_KEY],
        "inner",
    )
    is_kept = F.lit(True)
    for c in others:
        is_kept = is_kept & F.col(c).eqNullSafe(F.col(f"_kept.{c}"))
    return joined.select(
        *cols,
        "_copies",
        (F.col("_copies") - F.when(is_kept, F.lit(1)).otherwise(F.lit(0))).alias("_duplicates"),
    )


def annotate_rejects(raw: DataFrame, period: Period, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Canonical rows with duration, speed, pickup date and the first failing rule (``reason``)."""
    return with_duration_speed(raw).withColumn("dt", pickup_date()).withColumn("reason", reject_reason(period, rules))


def rejected_rows(raw: DataFrame, period: Period, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Every row the cleaning drops, with its reason; ``duplicate`` for rows deduplication removes."""
    annotated = annotate_rejects(raw, period, rules)
    failing = annotated.where(F.col("reason").isNotNull())
    cols = TRIP_COLUMN_NAMES + ["duration_min", "speed_kmh", "dt"]
    versions = trip_versions(annotated.where(F.col("reason").isNull()).select(*cols), cols)
    return failing.select(*cols, "reason").unionByName(_dropped_copies(versions, cols))


# Most dropped copies one generated row may stand for before it is split further.
COPY_CHUNK = 10_000


def _dropped_copies(versions: DataFrame, cols: list[str]) -> DataFrame:
    """One row, reason ``duplicate``, for each copy deduplication drops.

    A version's ``_duplicates`` copies are first cut into chunks of at most
    ``COPY_CHUNK``; the chunk rows (one per chunk, few) are spread over tasks
    by their key and chunk number, and only then expanded.  A trip resent
    millions of times therefore never becomes one huge array or one
    overloaded task.
    """
    n = F.col("_duplicates")
    chunks = versions.where(n > 0).select(
        *cols,
        n.alias("_n"),
        F.explode(F.sequence(F.lit(0).cast(T.LongType()), ((n - 1) / COPY_CHUNK).cast(T.LongType()))).alias("_chunk"),
    )
    spread = chunks.repartition(*BUSINESS_KEY, "_chunk")
    in_chunk = F.least(F.lit(COPY_CHUNK).cast(T.LongType()), F.col("_n") - F.col("_chunk") * COPY_CHUNK)
    return spread.select(
        *cols,
        F.lit("duplicate").alias("reason"),
        F.explode(F.array_repeat(F.lit(0), in_chunk.cast(T.IntegerType()))).alias("_copy"),
    ).drop("_copy")


def rejects_by_reason(rejected: DataFrame) -> DataFrame:
    """Counts of rejected rows per reason and pickup date."""
    return rejected.groupBy("reason", "dt").agg(F.count(F.lit(1)).alias("rows")).select("reason", "dt", "rows")


def out_of_period_trips(raw: DataFrame, period: Period) -> DataFrame:
    """Raw rows picked up outside the period, per pickup date; NULL pickups form one row."""
    inside = in_period(period)
    outside = raw.where(inside.isNull() | ~inside)
    return outside.groupBy(pickup_date().alias("dt")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.min("pickup_ts").alias("min_pickup"),
        F.max("pickup_ts").alias("max_pickup"),
        F.sum("total_amount").alias("total_amount"),
    )


def duplicate_trip_groups(raw: DataFrame) -> DataFrame:
    """Business keys held by two or more raw rows, with copies and distinct versions."""
    versions = raw.groupBy(*TRIP_COLUMN_NAMES).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = versions.groupBy(*BUSINESS_KEY).agg(
        F.sum("_copies").cast(T.LongType()).alias("copies"),
        F.count(F.lit(1)).alias("distinct_versions"),
    )
    return per_key.where(F.col("copies") > 1)


def data_quality_daily(raw: DataFrame, period: Period, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Per pickup day of the period: raw rows, rows passing the rules, rows after deduplication,
    and counts of NULL drop-offs, negative amounts and NULL passenger counts."""
    rows = with_duration_speed(raw.where(in_period(period)))
    # Copies of a ride share their business key and so their day: counting by key first takes one pass.
    by_key = rows.groupBy(*BUSINESS_KEY).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.coalesce(passes_rules(rules), F.lit(False))).alias("valid_rows"),
        F.count_if(F.col("passenger_count").isNull()).alias("null_passenger_count"),
    )
    copies = F.col("raw_rows")
    return by_key.groupBy(pickup_date().alias("dt")).agg(
        F.sum("raw_rows").alias("raw_rows"),
        F.sum("valid_rows").alias("valid_rows"),
        F.count_if(F.col("valid_rows") > 0).alias("clean_rows"),
        F.sum(F.when(F.col("dropoff_ts").isNull(), copies).otherwise(0)).cast(T.LongType()).alias("null_dropoff"),
        F.sum(F.when(F.col("total_amount") < 0, copies).otherwise(0)).cast(T.LongType()).alias("negative_amount"),
        F.sum("null_passenger_count").alias("null_passenger_count"),
    )


def unmatched_location_trips(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Clean trips per pickup or drop-off location id that the zone lookup lacks (NULL ids included)."""
    sides = clean.select(
        F.explode(
            F.array(
                F.struct(F.lit("pickup").alias("side"), F.col("pu_location_id").alias("location_id")),
                F.struct(F.lit("dropoff").alias("side"), F.col("do_location_id").alias("location_id")),
            )
        ).alias("_s"),
        "total_amount",
    ).select("_s.side", "_s.location_id", "total_amount")
    per_location = sides.groupBy("side", "location_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue_usd")
    )
    known = small_side(zones.select(F.col("zone_id")).where(F.col("zone_id").isNotNull()).distinct())
    return per_location.join(known, per_location["location_id"] == known["zone_id"], "left_anti")


def vendor_daily_feed_quality(raw_with_flag: DataFrame, period: Period, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Per vendor and pickup day: rows received, rejected by the rules, dropped as duplicates,
    stored before sending (flag 'Y') and with NULL passenger count."""
    rows = with_duration_speed(raw_with_flag.where(in_period(period)))
    valid = F.coalesce(passes_rules(rules), F.lit(False))
    others = [c for c in TRIP_COLUMN_NAMES if c not in BUSINESS_KEY]
    # One pass: a ride's rows are counted by vendor, then its few vendors are compared for the row that stays.
    by_vendor = rows.groupBy("vendor_id", *BUSINESS_KEY).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(valid).alias("_valid"),
        F.count_if(F.col("store_and_fwd_flag") == F.lit("Y")).alias("stored_forward_rows"),
        F.count_if(F.col("passenger_count").isNull()).alias("null_field_rows"),
        F.min(F.when(valid, _survivor_struct(others))).alias("_best"),
    )
    stays = (F.col("_valid") > 0) & F.col("_best").eqNullSafe(F.min("_best").over(Window.partitionBy(*BUSINESS_KEY)))
    counted = by_vendor.withColumn("_dropped", F.col("_valid") - stays.cast("int"))
    return counted.groupBy("vendor_id", pickup_date().alias("dt")).agg(
        F.sum("raw_rows").alias("raw_rows"),
        F.sum(F.col("raw_rows") - F.col("_valid")).alias("rejected_rows"),
        F.sum("_dropped").alias("duplicate_rows"),
        F.sum("stored_forward_rows").alias("stored_forward_rows"),
        F.sum("null_field_rows").alias("null_field_rows"),
    )


def mart_integrity_daily(stored: DataFrame, clean: DataFrame) -> DataFrame:
    """Checks of the stored hourly mart, one row per day, to run after each load.

    ``stored`` is the mart table (``dt`` a 'yyyy-MM-dd' string), ``clean`` the
    cleaned trips the load was built from.  Per day: stored rows and distinct
    zone-hours (equal unless a key repeats), stored trips against clean trips,
    rows whose percentiles are missing or out of order, rows whose cash share
    is missing or outside 0..1, and rows without a temperature reading.
    ``passed`` holds when keys are unique, trips agree and no row breaks a
    rule; a day present on one side only fails.  Every input is first
    reduced per day (the mart holds at most zones × 24 rows a day), so the
    checks cost one pass over the trips.
    """
    keyed = stored.groupBy("dt", "zone_id", "pickup_hour").agg(F.count(F.lit(1)).alias("_rows"))
    keys = keyed.groupBy(F.col("dt").cast(T.DateType()).alias("dt")).agg(
        F.sum("_rows").cast(T.LongType()).alias("mart_rows"),
        F.count(F.lit(1)).alias("zone_hours"),
    )
    p50, p95, share = F.col("p50_duration_min"), F.col("p95_duration_min"), F.col("cash_share")
    rules = stored.groupBy(F.col("dt").cast(T.DateType()).alias("dt")).agg(
        F.sum("trips_cnt").cast(T.LongType()).alias("mart_trips"),
        F.count_if(p50.isNull() | p95.isNull() | (p50 > p95)).alias("percentile_violations"),
        F.count_if(share.isNull() | (share < 0) | (share > 1)).alias("share_violations"),
        F.count_if(F.col("temp_c").isNull()).alias("missing_weather_rows"),
    )
    trips = clean.groupBy(pickup_date().alias("dt")).agg(F.count(F.lit(1)).alias("clean_trips"))
    mart_side = keys.join(rules, "dt")
    joined = mart_side.join(trips, "dt", "full")
    zero = F.lit(0).cast(T.LongType())
    out = joined.select(
        "dt",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("mart_rows", "zone_hours", "mart_trips", "clean_trips")],
        *[
            F.coalesce(F.col(c), zero).alias(c)
            for c in ("percentile_violations", "share_violations", "missing_weather_rows")
        ],
    )
    passed = (
        (F.col("mart_rows") == F.col("zone_hours"))
        & (F.col("mart_trips") == F.col("clean_trips"))
        & (F.col("percentile_violations") == 0)
        & (F.col("share_violations") == 0)
        & (F.col("mart_rows") > 0)
    )
    return out.withColumn("passed", passed)
