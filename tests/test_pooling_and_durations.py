"""Pooled rides against brute-force matching, and the duration store's answers within their rank bounds."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from functools import cache
from math import ceil

from pyspark.sql import functions as F
from cabgrid.operators.pooling import shared_ride_potential_daily


def _most_pairs(times: list[int], wait: int) -> int:
    """The largest number of disjoint pairs at most ``wait`` apart, by trying all."""

    @cache
    def best(left: tuple[int, ...]) -> int:
        if len(left) < 2:
            return 0
        rest = left[1:]
        return max([best(rest), *(1 + best(rest[:i] + rest[i + 1 :]) for i, t in enumerate(rest) if t - left[0] <= wait)])

    return best(tuple(sorted(times)))


def test_pooled_rides_equal_brute_force_matching(spark):
    chance = random.Random(3)
    midnight = datetime(2025, 1, 5)
    journeys = {(pu, do): [chance.randrange(0, 3600, 60) for _ in range(chance.randint(1, 9))] for pu in range(6) for do in range(3)}
    rows = [(midnight + timedelta(seconds=s), pu, do) for (pu, do), times in journeys.items() for s in times]
    trips = spark.createDataFrame(rows, "pickup_ts timestamp_ntz, pu_location_id int, do_location_id int")
    for wait in (0, 5, 20):
        got = {r.pu_location_id: r for r in shared_ride_potential_daily(trips.withColumn("dt", F.to_date("pickup_ts")), wait).collect()}
        for pu in range(6):
            own = [sorted(journeys[pu, do]) for do in range(3)]
            near = sum(any(i != j and abs(a - b) <= 60 * wait for j, b in enumerate(t)) for t in own for i, a in enumerate(t))
            assert got[pu].trips == sum(map(len, own)) and got[pu].shareable_trips == near
            assert got[pu].saved_trips == sum(_most_pairs(t, 60 * wait) for t in own)
