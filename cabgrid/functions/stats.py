"""Exact nearest-rank percentiles that stay distributed on skewed groups.

The p-th percentile of n values is the ceil(p * n)-th smallest, an observed
value, never interpolated.  Instead of sorting each group's rows in one task,
the values are first counted per (group, value) with a map-side combined
aggregate; a window then runs over the distinct values of a group only.  Trip
durations are whole seconds, so a group has at most a few thousand distinct
values however many trips it holds, and a hot zone cannot overload a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SCALE = 10_000


def nearest_rank(p: float, n: str | Column) -> Column:
    """ceil(p * n) in integer arithmetic, so 0.95 * 20 is exactly 19."""
    n_col = F.col(n) if isinstance(n, str) else n
    basis = int(round(p * _SCALE))
    return ((n_col * F.lit(basis) + F.lit(_SCALE - 1)) / F.lit(_SCALE)).cast(T.LongType())


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: dict[str, float],
    count_col: str | None = None,
    parts: Sequence[Column] = (),
    totals: Sequence[Column] = (),
    weight: Column | None = None,
) -> DataFrame:
    """One row per group with the exact nearest-rank percentile for each name in ``probs``.

    NULL values are ignored, as a percentile aggregate does.  Grouping treats
    NULL keys as one group.  With ``count_col`` the group's number of non-NULL
    values is returned too.  ``parts`` are aggregates taken per distinct value and
    ``totals`` combine them to further measures of the group, so that these and
    the percentiles come from one pass over ``df``.  With ``weight`` a row stands for so many values.
    """
    g = list(group_cols)
    each = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counts = df.where(F.col(value_col).isNotNull()).groupBy(*g, value_col).agg(each.alias("_cnt"), *parts)
    by_group = Window.partitionBy(*g)
    running = by_group.orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select(
        "*",
        F.sum("_cnt").over(running).alias("_cum"),
        F.sum("_cnt").over(by_group).alias("_n"),
    )
    aggs = [
        F.min(F.when(F.col("_cum") >= nearest_rank(p, "_n"), F.col(value_col))).alias(name)
        for name, p in probs.items()
    ]
    if count_col:
        aggs.append(F.max("_n").alias(count_col))
    return ranked.groupBy(*g).agg(*aggs, *totals)


BANDS_PER_DOUBLING = 64


def exact_percentiles_by_band(
    df: DataFrame, group_cols: Sequence[str], value_col: str, probs: dict[str, float], count_col: str
) -> DataFrame:
    """As :func:`exact_percentiles`, for positive values that hardly repeat, such as ratios.

    Values are first counted in bands, 64 for each doubling, which tells the band that holds each percentile.  Only the
    values in those bands are then put in order, a few in a hundred of a group's.  ``df`` is read twice.
    """
    g = list(group_cols)
    band = F.floor(F.log2(value_col) * BANDS_PER_DOUBLING)
    banded = df.select(F.struct(*g).alias("_group"), F.col(value_col).alias("_value"), band.alias("_band")).where("_value > 0")
    group = Window.partitionBy("_group")
    counts = banded.groupBy("_group", "_band").agg(F.count(F.lit(1)).alias("_cnt"))
    ranked = counts.withColumn("_n", F.sum("_cnt").over(group)).withColumn("_cum", F.sum("_cnt").over(group.orderBy("_band")))
    ranks = F.array(*(F.struct(F.lit(name).alias("_name"), nearest_rank(p, "_n").alias("_rank")) for name, p in probs.items()))
    found = ranked.select("*", F.inline(ranks)).where("_rank > _cum - _cnt and _rank <= _cum")
    wanted = found.select(
        F.col("_group").alias("_g"), F.col("_band").alias("_b"), "_name", "_n", (F.col("_rank") - F.col("_cum") + F.col("_cnt")).alias("_place")
    )
    inside = banded.join(wanted, banded["_group"].eqNullSafe(wanted["_g"]) & (banded["_band"] == wanted["_b"]))
    values = inside.groupBy("_group", "_name", "_n", "_place", "_value").agg(F.count(F.lit(1)).alias("_cnt"))
    so_far = F.sum("_cnt").over(Window.partitionBy("_group", "_name").orderBy("_value"))
    reached = values.withColumn("_cum", so_far).where("_cum >= _place")
    each = [F.min(F.when(F.col("_name") == name, F.col("_value"))).alias(name) for name in probs]
    return reached.groupBy("_group").agg(*each, F.max("_n").alias(count_col)).select("_group.*", *probs, count_col)
