"""Trip files read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabgrid.schemas import YELLOW_LAYOUT, trip_stream_schema
from cabgrid.session import use_wall_clock
from cabgrid.sources.trips import normalize_trips


def read_trip_stream(
    spark: SparkSession,
    folder: str,
    layout: dict[str, str] = YELLOW_LAYOUT,
    max_files_per_trigger: int | None = None,
    file_info: bool = False,
) -> DataFrame:
    """Canonical trips from the Parquet files landing in ``folder``.

    The schema is declared, not inferred, so a file with unexpected columns
    cannot change the stream's shape.  ``max_files_per_trigger`` bounds the
    size of a micro-batch.  With ``file_info`` each row also carries its
    file's modification time (``_arrival``) and path (``_file``).
    """
    use_wall_clock(spark)
    reader = spark.readStream.schema(trip_stream_schema(layout)).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    raw = reader.load(folder)
    keep: list[str] = []
    if file_info:
        raw = raw.withColumn("_arrival", F.col("_metadata.file_modification_time")).withColumn(
            "_file", F.col("_metadata.file_path")
        )
        keep = ["_arrival", "_file"]
    return normalize_trips(raw, layout, keep=keep)


def start(writer, trigger: dict | None):
    """Start a stream writer with a trigger given as keyword arguments (default: every minute)."""
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()
