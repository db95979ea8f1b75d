"""Readers for the zone lookup and the hourly weather series (CSV or Parquet)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _is_csv(path: str) -> bool:
    return path.rstrip("/").lower().endswith((".csv", ".csv.gz"))


def _read_text_table(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV read with every field as a string, so types are decided explicitly."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def normalize_zones(raw: DataFrame) -> DataFrame:
    """LocationID, Borough, Zone → zone_id int, borough, zone_name; service_zone is dropped.

    Strings are kept exactly as stored.  An id that is not an integer gives NULL.
    """
    return raw.select(
        F.col("LocationID").try_cast(T.IntegerType()).alias("zone_id"),
        F.col("Borough").cast(T.StringType()).alias("borough"),
        F.col("Zone").cast(T.StringType()).alias("zone_name"),
    )


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup from a quoted CSV file with a header, or from Parquet."""
    raw = _read_text_table(spark, path) if _is_csv(path) else spark.read.parquet(path)
    return normalize_zones(raw)


def _as_timestamp(col: F.Column, dtype: T.DataType) -> F.Column:
    if isinstance(dtype, T.StringType):
        # Wall-clock text; with a UTC session the clock is kept unchanged.
        return F.try_to_timestamp(F.trim(col))
    return col.cast(T.TimestampType())


def normalize_weather(raw: DataFrame) -> DataFrame:
    """time, temperature, amount_of_precipitation → pickup_hour, temp_c, precip_mm.

    The stamp is neither truncated nor shifted; unparsable readings give NULL.
    """
    types = {f.name: f.dataType for f in raw.schema.fields}
    return raw.select(
        _as_timestamp(F.col("time"), types["time"]).alias("pickup_hour"),
        F.col("temperature").try_cast(T.DoubleType()).alias("temp_c"),
        F.col("amount_of_precipitation").try_cast(T.DoubleType()).alias("precip_mm"),
    )


def read_weather_raw(spark: SparkSession, path: str) -> DataFrame:
    """The weather file as stored (all six columns), from CSV or Parquet."""
    return _read_text_table(spark, path) if _is_csv(path) else spark.read.parquet(path)


def read_weather(spark: SparkSession, path: str) -> DataFrame:
    """Read the hourly weather series from a headed CSV file or from Parquet."""
    return normalize_weather(read_weather_raw(spark, path))
