"""Weather as trips met it: the last station reading before a pickup, and the minutes driven in a spell of rain."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabgrid.functions.trip import hour_bucket
from cabgrid.schemas import BUSINESS_KEY
from cabgrid.session import small_side

READING = ["reading_id", "observed_at", "temp_c", "precip_mm_h"]


def borough_readings(stations: DataFrame, zones: DataFrame) -> DataFrame:
    """Station readings with the borough that their station stands in; those of unknown locations are left out."""
    own = zones.select("zone_id", "borough").where(F.col("borough").isNotNull())
    return stations.join(small_side(own), stations["LocationID"] == own["zone_id"]).select(
        "borough",
        "reading_id",
        F.col("observed_at").cast(T.TimestampNTZType()).alias("observed_at"),
        F.col("temperature").alias("temp_c"),
        F.col("precipitation_rate").alias("precip_mm_h"),
    )


def trip_local_weather(zoned: DataFrame, readings: DataFrame, max_age_minutes: int = 120) -> DataFrame:
    """Each trip with the latest reading of its pickup borough that is at most ``max_age_minutes`` old.

    A reading holds from its moment until the borough's next one or until it is too old.  It is listed under each
    hour it holds in, so trips find theirs by an equal join on borough and hour, without sorting them.  Of several
    readings at one moment the lowest ``reading_id`` counts.  Trips without a reading stay, with NULLs.
    """
    at, age = F.col("observed_at"), F.expr(f"interval {int(max_age_minutes)} minutes")
    one = readings.groupBy("borough", "observed_at").agg(F.min(F.struct("reading_id", "temp_c", "precip_mm_h")).alias("_r"))
    following = F.lead("observed_at").over(Window.partitionBy("borough").orderBy("observed_at"))
    hours = F.sequence(hour_bucket(at), hour_bucket(F.least(at + age, F.coalesce("_next", at + age))), F.expr("interval 1 hour"))
    held = one.withColumn("_next", following).select(
        F.col("borough").alias("_borough"), "observed_at", "_next", "_r.*", F.explode(hours).alias("_hour")
    )
    pickup = F.col("pickup_ts")
    holds = (pickup >= at) & (pickup <= at + age) & (F.col("_next").isNull() | (pickup < F.col("_next")))
    met = (F.col("borough") == F.col("_borough")) & (hour_bucket("pickup_ts") == F.col("_hour")) & holds
    return zoned.join(small_side(held), met, "left").select(*BUSINESS_KEY, "borough", *READING)


def rain_spells(weather: DataFrame) -> DataFrame:
    """``(hour, spell_start, spell_end, precip_mm)`` for each hour of rain.

    A spell is a longest run of hours in a row with rain; a missing hour or reading ends it.  The series has one row
    an hour, however many trips there are, so one task puts it in order.
    """
    wet = weather.where(F.col("precip_mm") > 0).select(F.col("pickup_hour").alias("hour"), "precip_mm")
    in_order = Window.partitionBy(F.lit(0)).orderBy("hour")
    opens = F.coalesce((F.col("hour") != F.lag("hour").over(in_order) + F.expr("interval 1 hour")).cast("int"), F.lit(1))
    runs = wet.withColumn("_opens", opens).withColumn("_run", F.sum("_opens").over(in_order))
    spell = Window.partitionBy("_run")
    return runs.select(
        "hour",
        F.min("hour").over(spell).alias("spell_start"),
        (F.max("hour").over(spell) + F.expr("interval 1 hour")).alias("spell_end"),
        F.sum("precip_mm").over(spell).alias("precip_mm"),
    )


def rain_spell_traffic(clean: DataFrame, weather: DataFrame) -> DataFrame:
    """Per spell of rain, the trips under way in it, their minutes in the rain, and their speed weighted by these.

    A trip is under way from its pickup, included, to its drop-off, excluded, both cut to the second.  It is listed
    under each hour it touches, a handful since durations are bounded, and joined to the hours of rain.
    """
    hours = rain_spells(weather)
    start, end = F.date_trunc("second", "pickup_ts"), F.date_trunc("second", "dropoff_ts")
    last = hour_bucket(F.col("_end") - F.expr("interval 1 second"))
    trips = clean.select(start.alias("_start"), end.alias("_end"), "speed_kmh").where("_end > _start")
    trips = trips.withColumn("hour", F.explode(F.sequence(hour_bucket("_start"), last, F.expr("interval 1 hour"))))
    met = trips.join(small_side(hours), "hour")
    until = F.least("_end", F.col("hour") + F.expr("interval 1 hour"))
    minutes = (F.unix_timestamp(until) - F.unix_timestamp(F.greatest("_start", "hour"))) / F.lit(60.0)
    first = F.col("hour") == F.greatest(hour_bucket("_start"), "spell_start")  # counts a trip once in each spell
    traffic = met.withColumn("_min", minutes).groupBy("spell_start").agg(
        F.count_if(first).alias("trips"),
        F.sum("_min").alias("wet_min"),
        (F.sum(F.col("speed_kmh") * F.col("_min")) / F.sum("_min")).alias("avg_speed_kmh"),
    )
    spells = hours.select("spell_start", "spell_end", "precip_mm").distinct()
    return spells.join(traffic, "spell_start", "left").select(
        F.col("spell_start").cast(T.TimestampNTZType()).alias("spell_start"),
        F.col("spell_end").cast(T.TimestampNTZType()).alias("spell_end"),
        "precip_mm",
        F.coalesce("trips", F.lit(0)).cast(T.LongType()).alias("trips"),
        F.coalesce("wet_min", F.lit(0.0)).alias("wet_min"),
        "avg_speed_kmh",
    )
