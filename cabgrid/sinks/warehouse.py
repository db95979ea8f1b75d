"""Stored outputs: the cleaned-trip store, the hourly mart table and its views."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabgrid.config import Period
from cabgrid.schemas import BUSINESS_KEY, CLEAN_TRIP_COLUMN_NAMES
from cabgrid.session import work_root


def store_clean_trips(clean: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write cleaned trips as Parquet partitioned by pickup date and return the stored rows.

    Rows are range-partitioned on the business key, pickup stamp first,
    before the write, so each task holds a contiguous slice of time and
    writes one or two day folders.  Unlike hashing on the day, a day holding
    a third of all trips is still split over many tasks, and since cleaned
    rows are unique per key even a single busy pickup instant can be split.
    A dynamic partition overwrite replaces only the days present in ``clean``.
    """
    spark = clean.sparkSession
    out = clean.repartitionByRange(*BUSINESS_KEY).withColumn("dt", F.to_date("pickup_ts"))
    with dynamic_overwrite(spark):
        out.write.mode(mode).partitionBy("dt").parquet(path)
    return spark.read.parquet(path).select(*CLEAN_TRIP_COLUMN_NAMES)


def read_clean_trips(spark, path: str, period: Period) -> DataFrame:
    """Stored clean trips of the period's days, as :func:`store_clean_trips` wrote them.

    The day filter prunes partitions, so only the period's folders are read,
    and no deduplication runs again: reports over a stored month cost a scan
    and their own aggregation.  The store must cover the whole period.
    """
    days = (F.col("dt") >= F.lit(period.from_dt)) & (F.col("dt") <= F.lit(period.to_dt))
    return spark.read.parquet(path).where(days).select(*CLEAN_TRIP_COLUMN_NAMES)


@contextmanager
def _settings(spark, **values: str):
    """Session settings, dots written as ``__``, that hold within the block only."""
    names = {key: f"spark.sql.{key.replace('__', '.')}" for key in values}
    before = {name: spark.conf.get(name) for name in names.values()}
    try:
        for key, name in names.items():
            spark.conf.set(name, values[key])
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def dynamic_overwrite(spark):
    """Within the block, an overwrite replaces only the partitions it writes."""
    return _settings(spark, sources__partitionOverwriteMode="dynamic")


def _snappy(spark):
    """Within the block, Parquet is written with Snappy; an insert takes the codec from the session alone."""
    return _settings(spark, parquet__compression__codec="snappy")


def store_quarantine(rejected: DataFrame, path: str) -> DataFrame:
    """Write rejected trip rows to a folder partitioned by reason and return the stored rows."""
    rejected.write.mode("errorifexists").partitionBy("reason").parquet(path)
    return rejected.sparkSession.read.parquet(path)


# Hourly mart table -------------------------------------------------------------------------------


def create_database(spark, name: str, location: str | None = None) -> None:
    """Create the warehouse namespace if it is missing."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{where}")


def create_mart_table(spark, table: str, location: str | None = None) -> None:
    """Create the day-partitioned Parquet mart table if it is missing.

    Twelve columns plus the string partition column ``dt``; the eight
    measures are DECIMAL(18,4).
    """
    from cabgrid.schemas import MART_DDL_COLUMNS

    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({MART_DDL_COLUMNS}) USING parquet PARTITIONED BY (dt){where}")


def _in_table_order(rows: DataFrame, table: str) -> DataFrame:
    """Select the table's columns in its order: inserts bind by position, not by name."""
    spark = rows.sparkSession
    columns = [f.name for f in spark.table(table).schema.fields]
    return rows.select(*columns)


def append_mart_partitions(rows: DataFrame, table: str) -> None:
    """Append mart rows, routing each to its ``dt`` partition, Snappy-compressed.

    Appending a period twice stores its rows twice.
    """
    ordered = _in_table_order(rows, table).repartition("dt")
    with _snappy(rows.sparkSession):
        ordered.write.mode("append").insertInto(table)


def overwrite_mart_partitions(rows: DataFrame, table: str, days: list[str] | None = None) -> None:
    """Replace the ``dt`` partitions present in ``rows``, and empty those of ``days`` that have no rows.

    Other days stay as stored.  At commit Spark removes a day's old folder before it moves the new one in,
    so the day can be absent for a moment; a rerun after a stop there writes it again.  Mart rows per day
    are bounded by zones × 24, so one task per day writes one file.  ``rows`` are checkpointed first if
    ``days`` are given, so that finding their days does not compute them twice.
    """
    spark = rows.sparkSession
    if days is not None:
        work_root(spark)
        rows = rows.checkpoint()
    ordered = _in_table_order(rows, table).repartition("dt")
    with dynamic_overwrite(spark), _snappy(spark):
        ordered.write.mode("overwrite").insertInto(table, overwrite=True)
    if days is not None:
        stored = {row["dt"] for row in spark.table(table).where(F.col("dt").isin(days)).select("dt").distinct().collect()}
        present = {row["dt"] for row in rows.select("dt").distinct().collect()}
        fields = [f for f in spark.table(table).schema if f.name != "dt"]
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in fields)
        for day in sorted(stored - present):
            spark.sql(f"INSERT OVERWRITE {table} PARTITION (dt = '{day}') SELECT {nothing} WHERE false")


def read_if_present(spark, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet data at ``path``, or None before anything was written there."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException:
        return None


def changed_days(stored: DataFrame, rows: DataFrame) -> DataFrame | None:
    """``rows`` of those days on which they differ from ``stored``, in whatever order; None if there are none.

    Days are compared by the number of their rows and the sum of the rows' hashes.  ``rows`` are checkpointed, so that
    comparing them does not compute them twice.
    """
    work_root(rows.sparkSession)
    rows = rows.select(*stored.columns).checkpoint()

    def digests(days: DataFrame, name: str) -> DataFrame:
        each = F.xxhash64(*days.columns).cast("decimal(38,0)")
        return days.groupBy("dt").agg(F.struct(F.count(F.lit(1)), F.sum(each)).alias(name))

    both = digests(rows, "_new").join(digests(stored, "_old"), "dt", "left").where(~F.col("_new").eqNullSafe(F.col("_old")))
    changed = [r["dt"] for r in both.select("dt").collect()]  # a day each
    return rows.where(F.col("dt").isin(changed)) if changed else None


def merge_days(spark, table: str, staging: str, merged: Callable[[], DataFrame | None]) -> None:
    """Replace whole days of the mart by ``merged()``, which may read those same days.

    ``staging`` is this merge's own folder.  The new days are written there first, and notes say when they
    are complete and when the table has them.  A replay after a stop between the two writes the same days
    again instead of computing them from a table that may have lost a day half-way through the
    replacement.  None means there is nothing to merge.
    """

    def note(path: str, stored: bool) -> None:
        spark.range(1).select(F.lit(path).alias("path"), F.lit(stored).alias("stored")).write.mode("append").parquet(f"{staging}/notes")

    notes = read_if_present(spark, f"{staging}/notes")
    open_ = notes and notes.groupBy("path").agg(F.max("stored").alias("stored")).where("not stored").first()
    if open_:
        path = open_["path"]
    else:
        rows = merged()
        if rows is None:
            return
        path = f"{staging}/days-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(path)
        note(path, stored=False)
    overwrite_mart_partitions(spark.read.parquet(path), table)
    note(path, stored=True)


def top_zones_view_sql(view: str, table: str, k: int = 10) -> str:
    """SQL of the daily top-``k`` zones view over the stored mart (dt back to a DATE)."""
    return f"""CREATE OR REPLACE VIEW {view} AS
SELECT zone_id, borough, dt, trips_day, rank FROM (
  SELECT zone_id, borough, dt, trips_day, rank() OVER (PARTITION BY dt ORDER BY trips_day DESC) AS rank
  FROM (SELECT zone_id, borough, CAST(dt AS DATE) AS dt, CAST(sum(trips_cnt) AS BIGINT) AS trips_day
        FROM {table} GROUP BY zone_id, borough, dt) daily) ranked
WHERE rank <= {int(k)}"""


def publish_top_zones_view(spark, view: str, table: str, k: int = 10) -> DataFrame:
    """Create or replace the persistent catalog view of the daily top zones over the mart table.

    It reads the stored table, so it covers every day loaded so far, and it
    lives in the catalog rather than the session.
    """
    spark.sql(top_zones_view_sql(view, table, k))
    return spark.table(view)


def register_session_view(df: DataFrame, name: str) -> None:
    """Expose a DataFrame to SQL within this session only."""
    df.createOrReplaceTempView(name)
