"""Session-level helpers: wall-clock time zone, shared work folder, bounded broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimensions larger than this many rows are joined by shuffle instead of broadcast.
DEFAULT_BROADCAST_ROW_LIMIT = 1_000_000


def use_wall_clock(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Trip and weather stamps are wall-clock values without an offset.  Spark
    attaches the session zone when such a value becomes a TIMESTAMP (for
    example through ``date_trunc``); with UTC the wall clock is kept as is.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, staging data and job-owned tables.

    Uses ``spark.checkpoint.dir`` or the context's checkpoint folder when the
    cluster names one.  Only a local-mode session without either gets a fresh
    folder of its own (and it becomes the checkpoint folder); on a cluster a
    machine-local folder would be lost with its executor, so that is an error.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if conf_dir:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        # The context appends a unique child folder; its parent is the shared root.
        return ctx_dir.rstrip("/").rsplit("/", 1)[0]
    master = spark.sparkContext.master or ""
    if master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="cabgrid-")
        spark.sparkContext.setCheckpointDir(folder + "/checkpoints")
        return folder
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder every executor can reach (HDFS, S3, ...)"
    )


def fresh_path(spark: SparkSession, kind: str) -> str:
    """A new, unique folder name under the work root for one run of a job."""
    return f"{work_root(spark)}/{kind}-{uuid.uuid4().hex[:12]}"


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most that many plus one."""
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a dimension for a broadcast join only after checking its size.

    A dimension over the limit is returned unhinted, so Spark falls back to a
    shuffled (sort-merge) join instead of shipping a large table to every task.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df
