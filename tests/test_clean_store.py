"""Reports read a stored clean-trip set instead of cleaning the raw trips again."""

from __future__ import annotations

import contextlib
import io

from cabgrid.config import Period
from cabgrid.plans import pipeline
from cabgrid.session import fresh_path
from cabgrid.sinks.warehouse import store_clean_trips
from cabgrid.sources.tables import TripTables
from tests.compare import assert_same_rows

JANUARY = Period.of("2025-01-01", "2025-01-31")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_reports_from_the_store_equal_reports_from_raw_trips(spark, small_dir):
    raw = TripTables(spark, small_dir)
    store = fresh_path(spark, "clean-store")
    store_clean_trips(pipeline.cleaned(raw, JANUARY), store)
    stored = TripTables(spark, small_dir, clean_path=store)
    assert_same_rows(pipeline.enriched(stored, JANUARY).toPandas(), pipeline.enriched(raw, JANUARY).toPandas())
    week = Period.of("2025-01-10", "2025-01-16")
    assert_same_rows(pipeline.cleaned(stored, week).toPandas(), pipeline.cleaned(raw, week).toPandas())
    plan = _plan(pipeline.cleaned(stored, week))
    assert "partial_min" not in plan  # no second deduplication
    assert "PartitionFilters" in plan and "2025-01-10" in plan
