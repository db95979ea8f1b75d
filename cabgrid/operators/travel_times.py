"""Travel times between any two zones, by the fastest chain of well-travelled legs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabgrid.functions.stats import exact_percentiles
from cabgrid.session import small_side, work_root

NO_PLACE = ("Unknown", "N/A")  # boroughs of zones that stand for no place
PAIR = ["from_location_id", "to_location_id"]


def travelled_legs(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and median duration in seconds of each ordered pair of different known locations."""
    known = small_side(zones.where(~F.col("borough").isin(*NO_PLACE)).select("zone_id"))
    trips = clean.where("pu_location_id != do_location_id").select(
        F.col("pu_location_id").alias(PAIR[0]),
        F.col("do_location_id").alias(PAIR[1]),
        F.round(F.col("duration_min") * 60).cast(T.LongType()).alias("travel_s"),
    )
    for end in PAIR:
        trips = trips.join(known, trips[end] == known["zone_id"], "left_semi")
    return exact_percentiles(trips, PAIR, "travel_s", {"travel_s": 0.5}, "direct_trips")


def fastest_chains(legs: DataFrame) -> DataFrame:
    """``(from_location_id, to_location_id, travel_s, legs)`` for all pairs that a chain of ``legs`` joins.

    Each round puts a leg behind the chains that the last round found or made faster and keeps every pair's fastest,
    of equally fast ones that with fewest legs, until no pair gets faster.  The work follows the number of location
    pairs, not of trips.  Chains are written to the checkpoint folder after each round.
    """
    work_root(legs.sparkSession)
    more = legs.select(F.col(PAIR[0]).alias("_via"), F.col(PAIR[1]).alias("_end"), F.col("travel_s").alias("_s")).checkpoint()
    best = legs.select(*PAIR, F.struct("travel_s", F.lit(1).alias("legs")).alias("best"), F.lit(True).alias("new")).checkpoint()
    while best.where("new").limit(1).count():
        longer = (
            best.where("new")
            .join(more, F.col(PAIR[1]) == F.col("_via"))
            .where(F.col(PAIR[0]) != F.col("_end"))
            .select(
                PAIR[0],
                F.col("_end").alias(PAIR[1]),
                F.struct((F.col("best.travel_s") + F.col("_s")).alias("travel_s"), (F.col("best.legs") + 1).alias("legs")).alias("best"),
                F.lit(True).alias("new"),
            )
        )
        # Of equal chains the one known already sorts first, since false comes before true.
        both = best.withColumn("new", F.lit(False)).union(longer)
        best = both.groupBy(*PAIR).agg(F.min(F.struct("best", "new")).alias("_row")).select(*PAIR, "_row.*").checkpoint()
    return best.select(*PAIR, "best.*")


def zone_travel_times(clean: DataFrame, zones: DataFrame, min_trips: int = 5) -> DataFrame:
    """The fastest chain of legs with at least ``min_trips`` trips between any two locations, and their direct trips."""
    work_root(clean.sparkSession)
    pairs = travelled_legs(clean, zones).checkpoint()
    chains = fastest_chains(pairs.where(F.col("direct_trips") >= min_trips))
    return chains.join(pairs.select(*PAIR, "direct_trips"), PAIR, "left").select(
        *PAIR, "travel_s", "legs", F.coalesce("direct_trips", F.lit(0)).cast(T.LongType()).alias("direct_trips")
    )
