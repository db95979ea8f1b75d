"""How complete and how final a day's figures are, from a feed that delivers rides late and corrects them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabgrid.config import Period
from cabgrid.functions.trip import in_period
from cabgrid.streaming.corrections import current_versions, version_order


def trip_day_completeness(versions: DataFrame, period: Period) -> DataFrame:
    """Per pickup day, how many of its rides had arrived by its end, a day later and three days later.

    A ride has arrived with the first row about it.  ``complete_99_at`` is the moment by which 99 % of the day's rides had
    arrived.  Rides are counted by second of arrival first, so a busy day's rides are never put in order one by one.
    """
    arrivals = versions.groupBy("record_id").agg(F.min("received_at").alias("_at"))
    rides = current_versions(versions).where(~F.coalesce("withdrawn", F.lit(False))).where(in_period(period))
    dated = rides.select("record_id", F.to_date("pickup_ts").alias("dt")).join(arrivals, "record_id")
    moments = dated.groupBy("dt", "_at").agg(F.count(F.lit(1)).alias("_n"))
    day = Window.partitionBy("dt")
    ranked = moments.withColumn("rides", F.sum("_n").over(day)).withColumn("_cum", F.sum("_n").over(day.orderBy("_at")))
    arrived = lambda days: F.sum(F.when(F.to_date("_at") < F.date_add("dt", days), F.col("_n")).otherwise(0)).cast(T.LongType())
    return ranked.groupBy("dt").agg(
        F.max("rides").alias("rides"),
        arrived(1).alias("arrived_same_day"),
        arrived(2).alias("arrived_1_day"),
        arrived(4).alias("arrived_3_days"),
        F.min(F.when(F.col("_cum") >= F.col("rides") - F.floor(F.col("rides") / 100), F.col("_at"))).alias("complete_99_at"),
        F.max("_at").alias("last_arrival_at"),
    )


def revenue_restatement_history(versions: DataFrame, period: Period) -> DataFrame:
    """Each date on which a pickup day's trips or revenue changed, with the new figures and the changes.

    Every ride's current version is followed from one date of delivery to the next.  Where it changes, the old version's
    share is taken from the day it was picked up on and the new one's is added to its own.
    """
    as_of = F.to_date("received_at").alias("as_of")
    by_date = versions.groupBy("record_id", as_of).agg(F.min(version_order()).alias("_best"))
    ride = Window.partitionBy("record_id").orderBy("as_of")
    known = by_date.select("record_id", "as_of", F.min("_best").over(ride).alias("_new"))
    known = known.withColumn("_old", F.lag("_new").over(ride)).where(~F.col("_new").eqNullSafe(F.col("_old")))

    def share(version: str, sign: int) -> F.Column:
        row = F.col(version)
        counts = row.isNotNull() & ~F.coalesce(row["withdrawn"], F.lit(False)) & in_period(period, row["pickup_ts"])
        usd = F.coalesce(row["total_amount"], F.lit(0.0)).cast("decimal(20,6)") * sign
        return F.when(counts, F.struct(F.to_date(row["pickup_ts"]).alias("dt"), F.lit(sign).alias("_trips"), usd.alias("_usd")))

    shares = known.select("as_of", F.explode(F.array(share("_new", 1), share("_old", -1))).alias("_s")).where("_s is not null")
    changes = shares.groupBy("_s.dt", "as_of").agg(F.sum("_s._trips").alias("trips_change"), F.sum("_s._usd").alias("_usd"))
    day = Window.partitionBy("dt").orderBy("as_of")
    totals = changes.withColumn("trips", F.sum("trips_change").over(day)).withColumn("_cents", F.round(F.sum("_usd").over(day), 2))
    change = F.col("_cents") - F.coalesce(F.lag("_cents").over(day), F.lit(0))
    return totals.withColumn("_change", change).where("trips_change != 0 or _change != 0").select(
        "dt",
        "as_of",
        "trips",
        F.col("_cents").cast(T.DoubleType()).alias("revenue_usd"),
        "trips_change",
        F.col("_change").cast(T.DoubleType()).alias("revenue_change_usd"),
    )
