"""Deduplication against a brute-force version on random small inputs with NULLs, ties and repeats.

All trip rows here are made up for the test.
"""

from __future__ import annotations

from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from cabgrid.operators import cleaning
from cabgrid.schemas import TRIP_COLUMNS

SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_COLUMNS])
STAMPS = [datetime(2025, 1, 5, 8, 0, 0), datetime(2025, 1, 5, 8, 30, 0), None]

row = st.tuples(
    st.sampled_from([1, 2, None]),  # vendor_id
    st.sampled_from(STAMPS),  # pickup_ts
    st.sampled_from(STAMPS[:2]),  # dropoff_ts
    st.sampled_from([0, 1, 2, None]),  # passenger_count
    st.sampled_from([0.5, 1.0, 2.0, None]),  # trip_miles
    st.sampled_from([1, 2, None]),  # pu_location_id
    st.sampled_from([1, None]),  # do_location_id
    st.sampled_from([10.0, -10.0, None]),  # total_amount
    st.sampled_from([1, 2, None]),  # payment_type
)

KEY = [1, 2, 5, 6, 7]  # positions of the business key in a row


def brute_force(rows):
    """One survivor per key (NULLs equal): least trip_miles, payment_type, vendor_id,
    passenger_count in that order, NULLs last."""
    def order(r):
        return tuple(x for i in (4, 8, 0, 3) for x in (r[i] is None, r[i] if r[i] is not None else 0))

    best = {}
    for r in rows:
        k = tuple(r[i] for i in KEY)
        if k not in best or order(r) < order(best[k]):
            best[k] = r
    return sorted(best.values(), key=repr)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=40), parts=st.integers(min_value=1, max_value=5))
def test_dedup_matches_brute_force(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    got = sorted((tuple(r) for r in cleaning.dedup_trips(df).collect()), key=repr)
    assert got == brute_force(rows)
