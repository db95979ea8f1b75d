"""Trip file readers for the yellow and green layouts."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

import pandas as pd
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabgrid.schemas import TRIP_COLUMNS, YELLOW_LAYOUT


def _convert(col: F.Column, source_type: T.DataType, target: T.DataType) -> F.Column:
    if source_type == target:
        return col
    if isinstance(target, T.TimestampNTZType):
        # Keep the wall clock: a zoned stamp is read back in the (UTC) session zone.
        return col.cast(target) if isinstance(source_type, (T.TimestampType,)) else col.try_cast(target)
    # try_cast: a value that does not fit the type becomes NULL instead of failing.
    return col.try_cast(target)


def normalize_trips(
    raw: DataFrame, layout: dict[str, str] = YELLOW_LAYOUT, keep: list[str] | None = None
) -> DataFrame:
    """Project raw trip rows onto the nine canonical columns with fixed types.

    ``layout`` maps each canonical name to its source column.  One output row per
    input row; other source columns are dropped unless named in ``keep``.  A
    missing source column is an error rather than a silent NULL column.
    """
    keep = list(keep or [])
    present = {f.name: f.dataType for f in raw.schema.fields}
    missing = sorted(({layout[c] for c, _ in TRIP_COLUMNS} | set(keep)) - set(present))
    if missing:
        raise ValueError(f"trip data lacks required columns: {', '.join(missing)}")
    return raw.select(
        *[
            _convert(F.col(layout[name]), present[layout[name]], dtype).alias(name)
            for name, dtype in TRIP_COLUMNS
        ],
        *[F.col(c) for c in keep],
    )


def _columns_of(files: Iterable[pd.DataFrame], columns: list[str]) -> Iterator[pd.DataFrame]:
    """The types of ``columns`` in each Parquet file, from its footer; empty where files can't be opened from here."""
    for part in files:
        found = []
        for name in part["file"]:
            try:
                system, path = fs.FileSystem.from_uri(name)
            except (ValueError, ImportError, OSError):  # a store that only Spark can read
                found.append(None)
                continue
            with system.open_input_file(path) as file:
                schema = pq.read_schema(file)
            kinds = {field.name: str(field.type) for field in schema}
            found.append(json.dumps({c: kinds.get(c) for c in columns}))
        yield part.assign(columns=found)


def _layouts(spark: SparkSession, files: list[str], columns: list[str]) -> list[tuple[dict[str, str | None], list[str]]]:
    """Files grouped by the types of ``columns``, which are None where a file lacks one.

    Tasks read the footers, so the driver does not open each file.  Only files in a store that Python cannot reach are
    looked at from the driver.
    """
    tasks = min(len(files), 4 * spark.sparkContext.defaultParallelism)
    named = spark.createDataFrame([(f,) for f in files], "file string").repartition(tasks)
    found = named.mapInPandas(lambda parts: _columns_of(parts, columns), "file string, columns string")
    groups = {r["columns"]: sorted(r["files"]) for r in found.groupBy("columns").agg(F.collect_list("file").alias("files")).collect()}
    if hidden := groups.pop(None, None):

        def look(name: str) -> str:
            kinds = {f.name: f.dataType.simpleString() for f in spark.read.parquet(unquote(name)).schema}
            return json.dumps({c: kinds.get(c) for c in columns})

        with ThreadPoolExecutor(16) as pool:
            for name, kinds in zip(hidden, pool.map(look, hidden)):
                groups.setdefault(kinds, []).append(name)
    return [(json.loads(kinds), names) for kinds, names in sorted(groups.items())]


def read_trips(
    spark: SparkSession,
    path: str | list[str],
    layout: dict[str, str] = YELLOW_LAYOUT,
    base_path: str | None = None,
) -> DataFrame:
    """Read trip Parquet files (a file, a folder of monthly files, or a list) as canonical trips.

    Files may differ in column order, number types and further columns; one that lacks a required
    column is an error that names it.  ``base_path`` is the dataset root when ``path`` points inside a partitioned
    folder tree, so partition columns are still discovered.
    """
    reader = spark.read
    if base_path:
        reader = reader.option("basePath", base_path)
    found = reader.parquet(*([path] if isinstance(path, str) else path))
    files = sorted(found.inputFiles())
    if len(files) < 2:
        return normalize_trips(found, layout)
    # Months differ in columns and number types, so files are read together only with others like them.
    groups = _layouts(spark, files, sorted(set(layout.values())))
    for kinds, names in groups:
        if missing := [c for c, kind in kinds.items() if kind is None]:
            raise ValueError(f"trip data lacks required columns: {', '.join(missing)} in {unquote(names[0])}")
    if len(groups) == 1:
        return normalize_trips(found, layout)
    parts = (reader.parquet(*map(unquote, names)) for _, names in groups)
    return reduce(DataFrame.unionByName, (normalize_trips(part, layout) for part in parts))
