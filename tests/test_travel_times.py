"""Fastest chains of legs against a plain shortest-path run on a small graph."""

from __future__ import annotations

import random
from math import ceil

from cabgrid.operators.travel_times import zone_travel_times


def test_travel_times_equal_plain_shortest_paths(spark):
    chance = random.Random(7)
    places = range(1, 13)
    trips = []
    for a in places:
        for b in chance.sample([p for p in [*places, 99, 98] if p != a], 4):
            trips += [(a, b, chance.randint(60, 4000) / 60.0) for _ in range(chance.randint(1, 6))]
    trips += [(3, 3, 1.0)] * 5 + [(None, 1, 1.0)] * 5
    zones = spark.createDataFrame([*((p, "Made Up") for p in places), (99, "Unknown")], "zone_id int, borough string")
    table = spark.createDataFrame(trips, "pu_location_id int, do_location_id int, duration_min double")
    direct, best = {}, {}
    for a in places:
        for b in places:
            own = sorted(round(60 * m) for p, d, m in trips if (p, d) == (a, b))
            if a != b and own:
                direct[a, b] = len(own)
                if len(own) >= 3:
                    best[a, b] = (own[ceil(len(own) / 2) - 1], 1)
    for via in places:
        for a in places:
            for b in places:
                if a != b and (a, via) in best and (via, b) in best:
                    one, two = best[a, via], best[via, b]
                    best[a, b] = min(best.get((a, b), (10**9, 0)), (one[0] + two[0], one[1] + two[1]))
    got = {(r[0], r[1]): tuple(r)[2:] for r in zone_travel_times(table, zones, min_trips=3).collect()}
    assert got == {pair: (*time, direct.get(pair, 0)) for pair, time in best.items()}
    assert max(legs for _, legs in best.values()) > 2
