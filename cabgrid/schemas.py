"""Column names, layouts and types of the trip data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine canonical trip columns, in output order, with their types.
TRIP_COLUMNS: list[tuple[str, T.DataType]] = [
    ("vendor_id", T.IntegerType()),
    ("pickup_ts", T.TimestampNTZType()),
    ("dropoff_ts", T.TimestampNTZType()),
    ("passenger_count", T.IntegerType()),
    ("trip_miles", T.DoubleType()),
    ("pu_location_id", T.IntegerType()),
    ("do_location_id", T.IntegerType()),
    ("total_amount", T.DoubleType()),
    ("payment_type", T.IntegerType()),
]
TRIP_COLUMN_NAMES = [name for name, _ in TRIP_COLUMNS]

# Source column for each canonical column in the yellow-cab file layout.
YELLOW_LAYOUT: dict[str, str] = {
    "vendor_id": "VendorID",
    "pickup_ts": "tpep_pickup_datetime",
    "dropoff_ts": "tpep_dropoff_datetime",
    "passenger_count": "passenger_count",
    "trip_miles": "trip_distance",
    "pu_location_id": "PULocationID",
    "do_location_id": "DOLocationID",
    "total_amount": "total_amount",
    "payment_type": "payment_type",
}

# The green-cab (street-hail) layout differs only in its pickup and drop-off names.
GREEN_LAYOUT: dict[str, str] = {
    **YELLOW_LAYOUT,
    "pickup_ts": "lpep_pickup_datetime",
    "dropoff_ts": "lpep_dropoff_datetime",
}

# A ride has no id; its identity is this business key.  NULLs compare equal.
BUSINESS_KEY = ["pickup_ts", "dropoff_ts", "pu_location_id", "do_location_id", "total_amount"]

# Among rows sharing a business key the survivor is the first by these columns,
# each ascending with NULLs last.
SURVIVOR_ORDER = ["trip_miles", "payment_type", "vendor_id", "passenger_count"]

# Derived per-trip columns added by cleaning.
CLEAN_TRIP_COLUMN_NAMES = TRIP_COLUMN_NAMES + ["duration_min", "speed_kmh"]

# Zone lookup after normalisation.
ZONE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("zone_id", T.IntegerType()),
    ("borough", T.StringType()),
    ("zone_name", T.StringType()),
]

# Weather after normalisation: the hour it describes and the two readings the mart uses.
WEATHER_COLUMNS: list[tuple[str, T.DataType]] = [
    ("pickup_hour", T.TimestampType()),
    ("temp_c", T.DoubleType()),
    ("precip_mm", T.DoubleType()),
]

# The eight stored measures of the hourly mart.
MART_MEASURES = [
    "avg_duration_min",
    "p50_duration_min",
    "p95_duration_min",
    "avg_speed_kmh",
    "revenue_usd",
    "cash_share",
    "temp_c",
    "precip_mm",
]

# Stored hourly mart, in table (insert) order; dt is the string partition column.
MART_COLUMNS = ["zone_id", "borough", "pickup_hour", "trips_cnt"] + MART_MEASURES + ["dt"]

MART_DECIMAL = T.DecimalType(18, 4)

MART_DDL_COLUMNS = (
    "zone_id INT, borough STRING, pickup_hour TIMESTAMP, trips_cnt BIGINT, "
    + ", ".join(f"{m} DECIMAL(18,4)" for m in MART_MEASURES)
    + ", dt STRING"
)


def trip_stream_schema(layout: dict[str, str], source_types: dict[str, T.DataType] | None = None) -> T.StructType:
    """A declared schema for reading raw trip files as a stream.

    Only the mapped source columns are declared, with the physical types the
    monthly files carry; file readers drop the rest.
    """
    physical = {
        "vendor_id": T.IntegerType(),
        "pickup_ts": T.TimestampNTZType(),
        "dropoff_ts": T.TimestampNTZType(),
        "passenger_count": T.LongType(),
        "trip_miles": T.DoubleType(),
        "pu_location_id": T.IntegerType(),
        "do_location_id": T.IntegerType(),
        "total_amount": T.DoubleType(),
        "payment_type": T.LongType(),
    }
    if source_types:
        physical.update(source_types)
    return T.StructType([T.StructField(layout[c], physical[c], True) for c in TRIP_COLUMN_NAMES])
