"""Reproducible stratified sampling of trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabgrid.schemas import BUSINESS_KEY

_BUCKETS = 1_000_000


def stratified_sample(df: DataFrame, fraction: float, seed: int = 42, key: list[str] = BUSINESS_KEY) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a seeded hash of its key.

    Every stratum (borough and day, or any other) is then sampled at the same
    rate, each row independently, so a stratum of ``n`` rows yields about
    ``fraction * n`` rows.  The decision depends only on the row's key and the
    seed, never on partitioning or task order, so the same seed on the same
    input returns the same rows, and it needs no shuffle.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key]), F.lit(_BUCKETS))
    return df.where(bucket < F.lit(int(round(fraction * _BUCKETS))))
