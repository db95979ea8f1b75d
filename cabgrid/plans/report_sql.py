"""DuckDB SQL stating what each report query returns, used to test the Spark queries.

Each constant is a complete query over the raw tables registered under their
own names (``yellow_trips``, ``green_trips``, ``taxi_zones``,
``weather_hourly``).  They are written independently of the Spark code, row by
row and with plain window functions, and serve as the tests' ground truth.
Percentiles use the nearest rank: the smallest value whose 1-based position
``rn`` satisfies ``rn * 100 >= p * n`` for ``p`` in percent.
"""

from __future__ import annotations


def _canon(table: str, pickup: str, dropoff: str, extra: str = "") -> str:
    return f"""
  SELECT TRY_CAST(VendorID AS INTEGER) AS vendor_id,
         {pickup} AS pickup_ts,
         {dropoff} AS dropoff_ts,
         TRY_CAST(passenger_count AS INTEGER) AS passenger_count,
         TRY_CAST(trip_distance AS DOUBLE) AS trip_miles,
         TRY_CAST(PULocationID AS INTEGER) AS pu_location_id,
         TRY_CAST(DOLocationID AS INTEGER) AS do_location_id,
         TRY_CAST(total_amount AS DOUBLE) AS total_amount,
         TRY_CAST(payment_type AS INTEGER) AS payment_type{extra}
  FROM {table}"""


YELLOW_CANON = _canon("yellow_trips", "tpep_pickup_datetime", "tpep_dropoff_datetime")
GREEN_CANON = _canon("green_trips", "lpep_pickup_datetime", "lpep_dropoff_datetime")

_TIMED = """
  SELECT *, CASE WHEN duration_min > 0
                 THEN trip_miles * CAST(1.60934 AS DOUBLE) / (duration_min / CAST(60 AS DOUBLE)) END AS speed_kmh
  FROM (SELECT *, (epoch(date_trunc('second', dropoff_ts)) - epoch(date_trunc('second', pickup_ts)))
                  / CAST(60 AS DOUBLE) AS duration_min
        FROM {src})"""

_IN_JANUARY = "pickup_ts >= TIMESTAMP '2025-01-01 00:00:00' AND pickup_ts < TIMESTAMP '2025-02-01 00:00:00'"
_RULES = "duration_min BETWEEN 1 AND 180 AND trip_miles > 0 AND speed_kmh < 120"
_KEY = "pickup_ts, dropoff_ts, pu_location_id, do_location_id, total_amount"
_SURVIVOR = (
    "trip_miles ASC NULLS LAST, payment_type ASC NULLS LAST, vendor_id ASC NULLS LAST, passenger_count ASC NULLS LAST"
)


def _clean_ctes(canon: str, prefix: str = "") -> str:
    """CTEs ``{prefix}canon``, ``{prefix}timed``, ``{prefix}valid`` and ``{prefix}clean``."""
    return f"""
{prefix}canon AS ({canon}),
{prefix}timed AS ({_TIMED.format(src=prefix + 'canon')}),
{prefix}valid AS (SELECT * FROM {prefix}timed WHERE {_IN_JANUARY} AND {_RULES}),
{prefix}clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY {_SURVIVOR}) AS rn FROM {prefix}valid)
  WHERE rn = 1)"""


_DIMS = """
zones AS (SELECT TRY_CAST(LocationID AS INTEGER) AS zone_id, Borough AS borough, Zone AS zone_name FROM taxi_zones),
weather AS (SELECT time AS pickup_hour, TRY_CAST(temperature AS DOUBLE) AS temp_c,
                   TRY_CAST(amount_of_precipitation AS DOUBLE) AS precip_mm,
                   TRY_CAST(humidity AS DOUBLE) AS humidity
            FROM weather_hourly)"""

_ENRICHED = """
enriched AS (
  SELECT c.*, date_trunc('hour', c.pickup_ts) AS pickup_hour, CAST(c.pickup_ts AS DATE) AS dt,
         z.zone_id, z.borough, z.zone_name, w.temp_c, w.precip_mm
  FROM clean c
  LEFT JOIN zones z ON c.pu_location_id = z.zone_id
  LEFT JOIN weather w ON w.pickup_hour = date_trunc('hour', c.pickup_ts))"""

# Cleaned, enriched yellow trips of January 2025 and the per-zone hourly counts.
YELLOW_BASE = "WITH " + _clean_ctes(YELLOW_CANON) + "," + _DIMS + "," + _ENRICHED + """,
hourly AS (
  SELECT zone_id, borough, pickup_hour, dt, count(*) AS trips_cnt FROM enriched GROUP BY ALL),
daily AS (
  SELECT zone_id, borough, dt, CAST(sum(trips_cnt) AS BIGINT) AS trips_day FROM hourly GROUP BY ALL)
"""

_CANON_COLS = (
    "vendor_id, pickup_ts, dropoff_ts, passenger_count, trip_miles, pu_location_id, do_location_id, "
    "total_amount, payment_type"
)

READ_YELLOW_TRIPS_SQL = "WITH canon AS (" + YELLOW_CANON + ") SELECT * FROM canon"

READ_GREEN_TRIPS_SQL = "WITH canon AS (" + GREEN_CANON + ") SELECT * FROM canon"

FILTER_PERIOD_SQL = (
    "WITH canon AS (" + YELLOW_CANON + ") SELECT * FROM canon "
    "WHERE pickup_ts >= TIMESTAMP '2025-01-01 00:00:00' AND pickup_ts <= TIMESTAMP '2025-01-31 00:00:00'"
)

FILTER_PERIOD_WHOLE_DAYS_SQL = "WITH canon AS (" + YELLOW_CANON + ") SELECT * FROM canon WHERE " + _IN_JANUARY

FILTER_ANOMALIES_SQL = (
    "WITH canon AS (" + YELLOW_CANON + "), timed AS (" + _TIMED.format(src="canon") + ") "
    "SELECT * FROM timed WHERE " + _RULES
)

DEDUP_TRIPS_SQL = (
    "WITH canon AS (" + YELLOW_CANON + ") "
    f"SELECT {_CANON_COLS} FROM (SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY {_SURVIVOR}) AS rn "
    "FROM canon) WHERE rn = 1"
)

CLEAN_TRIPS_SQL = "WITH " + _clean_ctes(YELLOW_CANON) + " SELECT * FROM clean"

ENRICH_TRIPS_SQL = YELLOW_BASE + """
SELECT pickup_ts, dropoff_ts, pu_location_id, do_location_id, trip_miles, total_amount, payment_type,
       duration_min, speed_kmh, pickup_hour, dt, zone_id, borough, zone_name, temp_c, precip_mm
FROM enriched"""

HOURLY_DURATION_PERCENTILES_EXACT_SQL = YELLOW_BASE + """
SELECT zone_id, pickup_hour, CAST(max(n) AS BIGINT) AS trips_cnt,
       min(duration_min) FILTER (WHERE rn * 100 >= 50 * n) AS p50_duration_min,
       min(duration_min) FILTER (WHERE rn * 100 >= 95 * n) AS p95_duration_min
FROM (SELECT zone_id, pickup_hour, duration_min,
             row_number() OVER (PARTITION BY zone_id, pickup_hour ORDER BY duration_min) AS rn,
             count(*) OVER (PARTITION BY zone_id, pickup_hour) AS n
      FROM enriched)
GROUP BY zone_id, pickup_hour"""

DAILY_ZONE_TRIPS_SQL = YELLOW_BASE + "SELECT zone_id, borough, dt, trips_day FROM daily"

TOP_ZONES_DAILY_SQL = YELLOW_BASE + """
SELECT zone_id, borough, dt, trips_day, rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY dt ORDER BY trips_day DESC) AS INTEGER) AS rank FROM daily)
WHERE rank <= 10"""

ROLLING_7D_ROWS_SQL = YELLOW_BASE + """
SELECT zone_id, pickup_hour, trips_cnt,
       avg(trips_cnt) OVER (PARTITION BY zone_id ORDER BY pickup_hour
                            ROWS BETWEEN 168 PRECEDING AND CURRENT ROW) AS trips_cnt_roll7d
FROM hourly"""

ROLLING_7D_RANGE_SQL = YELLOW_BASE + """
SELECT zone_id, pickup_hour, trips_cnt,
       avg(trips_cnt) OVER (PARTITION BY zone_id ORDER BY pickup_hour
                            RANGE BETWEEN INTERVAL 167 HOUR PRECEDING AND CURRENT ROW) AS trips_cnt_roll7d
FROM hourly"""

ROLLING_7D_DENSE_SQL = YELLOW_BASE + """,
grid AS (
  SELECT z.zone_id, h.pickup_hour
  FROM (SELECT DISTINCT zone_id FROM hourly) z,
       (SELECT unnest(range(TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '2025-02-01 00:00:00', INTERVAL 1 HOUR))
               AS pickup_hour) h),
dense AS (
  SELECT g.zone_id, g.pickup_hour, CAST(coalesce(sum(h.trips_cnt), 0) AS BIGINT) AS trips_cnt
  FROM grid g LEFT JOIN hourly h ON g.zone_id IS NOT DISTINCT FROM h.zone_id AND g.pickup_hour = h.pickup_hour
  GROUP BY g.zone_id, g.pickup_hour)
SELECT zone_id, pickup_hour, trips_cnt,
       sum(trips_cnt) OVER w / CAST(count(*) OVER w AS DOUBLE) AS trips_cnt_roll7d
FROM dense
WINDOW w AS (PARTITION BY zone_id ORDER BY pickup_hour ROWS BETWEEN 167 PRECEDING AND CURRENT ROW)"""

DAILY_RANK_CHANGE_SQL = YELLOW_BASE + """,
ranked AS (SELECT dt, zone_id, trips_day,
                  CAST(rank() OVER (PARTITION BY dt ORDER BY trips_day DESC) AS INTEGER) AS rank FROM daily)
SELECT r.dt, r.zone_id, r.trips_day, r.rank, p.rank AS prev_rank, p.rank - r.rank AS rank_change
FROM ranked r LEFT JOIN ranked p
  ON p.dt + 1 = r.dt AND p.zone_id IS NOT DISTINCT FROM r.zone_id"""

PEAK_HOUR_PER_ZONE_DAY_SQL = YELLOW_BASE + """
SELECT zone_id, dt, pickup_hour, trips_cnt, trips_cnt / CAST(day_total AS DOUBLE) AS share_of_day
FROM (SELECT *, max(trips_cnt) OVER (PARTITION BY zone_id, dt) AS peak,
                sum(trips_cnt) OVER (PARTITION BY zone_id, dt) AS day_total FROM hourly)
WHERE trips_cnt = peak"""

_ZONES_RAW_KEYS = "SELECT LocationID AS k FROM taxi_zones"
_WEATHER_RAW_KEYS = "SELECT CAST(time AS TIMESTAMP) AS k FROM weather_hourly"

CHECK_DIMENSION_KEYS_SQL = f"""
WITH zk AS ({_ZONES_RAW_KEYS}), wk AS ({_WEATHER_RAW_KEYS})
SELECT 'zones' AS dimension, 'null_key' AS problem, CAST(NULL AS VARCHAR) AS key_value, count(*) AS rows
FROM zk WHERE k IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'zones', 'repeated_key', CAST(k AS VARCHAR), count(*) FROM zk WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1
UNION ALL
SELECT 'weather', 'null_key', CAST(NULL AS VARCHAR), count(*) FROM wk WHERE k IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'weather', 'repeated_key', CAST(k AS VARCHAR), count(*) FROM wk WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1
UNION ALL
SELECT 'weather', 'off_hour', CAST(k AS VARCHAR), count(*) FROM wk
WHERE k IS NOT NULL AND date_trunc('hour', k) <> k GROUP BY k"""

_REASONED = (
    "WITH canon AS (" + YELLOW_CANON + "), timed AS (" + _TIMED.format(src="canon") + """),
reasoned AS (
  SELECT *, CAST(pickup_ts AS DATE) AS dt,
         CASE WHEN pickup_ts IS NULL OR NOT (""" + _IN_JANUARY + """) THEN 'outside_period'
              WHEN duration_min IS NULL OR NOT (duration_min BETWEEN 1 AND 180) THEN 'bad_duration'
              WHEN trip_miles IS NULL OR trip_miles <= 0 THEN 'no_distance'
              WHEN speed_kmh IS NULL OR speed_kmh >= 120 THEN 'too_fast' END AS reason
  FROM timed),
marked AS (
  SELECT *, CASE WHEN reason IS NULL AND row_number() OVER (PARTITION BY reason IS NULL, """ + _KEY + " ORDER BY " + _SURVIVOR + """) > 1
                 THEN 'duplicate' ELSE reason END AS final_reason
  FROM reasoned)
"""
)

TRIP_REJECTS_BY_REASON_SQL = _REASONED + """
SELECT final_reason AS reason, dt, count(*) AS rows FROM marked WHERE final_reason IS NOT NULL GROUP BY ALL"""

OUT_OF_PERIOD_TRIPS_SQL = "WITH canon AS (" + YELLOW_CANON + ") " + """
SELECT CAST(pickup_ts AS DATE) AS dt, count(*) AS trips, min(pickup_ts) AS min_pickup, max(pickup_ts) AS max_pickup,
       sum(total_amount) AS total_amount
FROM canon WHERE pickup_ts IS NULL OR NOT (""" + _IN_JANUARY + """)
GROUP BY ALL"""

DUPLICATE_TRIP_GROUPS_SQL = "WITH canon AS (" + YELLOW_CANON + ") " + f"""
SELECT {_KEY}, CAST(sum(c) AS BIGINT) AS copies, count(*) AS distinct_versions
FROM (SELECT {_CANON_COLS}, count(*) AS c FROM canon GROUP BY ALL)
GROUP BY {_KEY} HAVING sum(c) > 1"""

DATA_QUALITY_DAILY_SQL = (
    "WITH canon AS (" + YELLOW_CANON + "), timed AS (" + _TIMED.format(src="canon") + """),
inside AS (SELECT *, CAST(pickup_ts AS DATE) AS dt,
                  coalesce(""" + _RULES + """, false) AS ok FROM timed WHERE """ + _IN_JANUARY + """),
clean_days AS (SELECT dt, count(*) AS clean_rows FROM (SELECT DISTINCT """ + _KEY + """, dt FROM inside WHERE ok) GROUP BY dt)
SELECT i.dt, count(*) AS raw_rows, count(*) FILTER (WHERE ok) AS valid_rows,
       CAST(coalesce(max(c.clean_rows), 0) AS BIGINT) AS clean_rows,
       count(*) FILTER (WHERE dropoff_ts IS NULL) AS null_dropoff,
       count(*) FILTER (WHERE total_amount < 0) AS negative_amount,
       count(*) FILTER (WHERE passenger_count IS NULL) AS null_passenger_count
FROM inside i LEFT JOIN clean_days c ON c.dt = i.dt
GROUP BY i.dt"""
)

UNMATCHED_LOCATION_TRIPS_SQL = "WITH " + _clean_ctes(YELLOW_CANON) + "," + _DIMS + """,
sides AS (SELECT 'pickup' AS side, pu_location_id AS location_id, total_amount FROM clean
          UNION ALL SELECT 'dropoff', do_location_id, total_amount FROM clean)
SELECT side, location_id, count(*) AS trips, sum(total_amount) AS revenue_usd
FROM sides WHERE location_id IS NULL OR location_id NOT IN (SELECT zone_id FROM zones WHERE zone_id IS NOT NULL)
GROUP BY ALL"""

VENDOR_DAILY_FEED_QUALITY_SQL = (
    "WITH canon AS ("
    + _canon("yellow_trips", "tpep_pickup_datetime", "tpep_dropoff_datetime", ", store_and_fwd_flag")
    + """),
timed AS (""" + _TIMED.format(src="canon") + """),
inside AS (SELECT *, CAST(pickup_ts AS DATE) AS dt, coalesce(""" + _RULES + """, false) AS ok
           FROM timed WHERE """ + _IN_JANUARY + """),
marked AS (SELECT *, CASE WHEN ok AND row_number() OVER (PARTITION BY ok, """ + _KEY + " ORDER BY " + _SURVIVOR + """) > 1
                          THEN 1 ELSE 0 END AS dup
           FROM inside)
SELECT vendor_id, dt, count(*) AS raw_rows, count(*) FILTER (WHERE NOT ok) AS rejected_rows,
       CAST(sum(dup) AS BIGINT) AS duplicate_rows,
       count(*) FILTER (WHERE store_and_fwd_flag = 'Y') AS stored_forward_rows,
       count(*) FILTER (WHERE passenger_count IS NULL) AS null_field_rows
FROM marked GROUP BY ALL"""
)

# Hourly rows with the measures the analytic reports need (revenue and duration means).
_HOURLY_FULL = YELLOW_BASE + """,
hourly_full AS (
  SELECT zone_id, borough, pickup_hour, dt, count(*) AS trips_cnt, avg(duration_min) AS avg_duration_min,
         sum(total_amount) AS revenue_usd
  FROM enriched GROUP BY ALL)
"""

RUSH_HOUR_DURATION_SQL = _HOURLY_FULL + """
SELECT borough, CAST(sum(trips_cnt) AS BIGINT) AS trips,
       sum(avg_duration_min * trips_cnt) / sum(trips_cnt) AS avg_duration_min
FROM hourly_full WHERE hour(pickup_hour) >= 17 AND hour(pickup_hour) < 19
GROUP BY borough"""

RAIN_P95_UPLIFT_SQL = YELLOW_BASE + """,
sets AS (SELECT precip_mm > 0 AS wet, duration_min,
                row_number() OVER (PARTITION BY precip_mm > 0 ORDER BY duration_min) AS rn,
                count(*) OVER (PARTITION BY precip_mm > 0) AS n
         FROM enriched WHERE precip_mm IS NOT NULL),
p AS (SELECT
  count(*) FILTER (WHERE wet) AS wet_trips,
  count(*) FILTER (WHERE NOT wet) AS dry_trips,
  min(duration_min) FILTER (WHERE wet AND rn * 100 >= 95 * n) AS p95_wet,
  min(duration_min) FILTER (WHERE NOT wet AND rn * 100 >= 95 * n) AS p95_dry
  FROM sets)
SELECT wet_trips, dry_trips, p95_wet, p95_dry, p95_wet / p95_dry - 1 AS uplift FROM p"""

TOP_NAMED_ZONES_SQL = YELLOW_BASE + """
SELECT CAST(row_number() OVER (ORDER BY avg_trips_day DESC, t.zone_id) AS INTEGER) AS rank_pos,
       t.zone_id, z.zone_name, avg_trips_day
FROM (SELECT zone_id, sum(trips_day) / CAST(31 AS DOUBLE) AS avg_trips_day FROM daily
      WHERE zone_id IS NOT NULL GROUP BY zone_id ORDER BY avg_trips_day DESC, zone_id LIMIT 5) t
LEFT JOIN zones z ON z.zone_id = t.zone_id"""

TRIP_DISTANCE_HISTOGRAM_SQL = YELLOW_BASE + """
SELECT borough,
       CASE WHEN trip_miles >= 50 THEN 50.0 WHEN trip_miles >= 20 THEN 20.0 WHEN trip_miles >= 10 THEN 10.0
            WHEN trip_miles >= 5 THEN 5.0 WHEN trip_miles >= 3 THEN 3.0 WHEN trip_miles >= 2 THEN 2.0
            WHEN trip_miles >= 1 THEN 1.0 WHEN trip_miles >= 0 THEN 0.0 END::DOUBLE AS bin_lower_miles,
       count(*) AS trips, avg(duration_min) AS avg_duration_min, avg(total_amount) AS avg_total_amount
FROM enriched GROUP BY ALL"""

PAYMENT_MIX_DAILY_SQL = YELLOW_BASE + """
SELECT dt, borough, payment_type, trips, trips / CAST(sum(trips) OVER (PARTITION BY dt, borough) AS DOUBLE) AS trip_share,
       revenue_usd
FROM (SELECT dt, borough, payment_type, count(*) AS trips, sum(total_amount) AS revenue_usd FROM enriched GROUP BY ALL)"""

REVENUE_REFUNDS_DAILY_SQL = YELLOW_BASE + """
SELECT dt, zone_id, count(*) AS trips,
       coalesce(sum(total_amount) FILTER (WHERE total_amount > 0), 0)::DOUBLE AS charged_usd,
       coalesce(sum(total_amount) FILTER (WHERE total_amount < 0), 0)::DOUBLE AS refunded_usd,
       count(*) FILTER (WHERE total_amount < 0) AS refund_trips,
       count(*) FILTER (WHERE total_amount IS NULL) AS null_amount_trips,
       (coalesce(sum(total_amount) FILTER (WHERE total_amount > 0), 0)
        + coalesce(sum(total_amount) FILTER (WHERE total_amount < 0), 0))::DOUBLE AS net_usd
FROM enriched GROUP BY ALL"""

OD_DAILY_MATRIX_SQL = YELLOW_BASE + """
SELECT dt, pu_location_id, do_location_id, count(*) AS trips, avg(duration_min) AS avg_duration_min,
       avg(trip_miles) AS avg_trip_miles, sum(total_amount) AS revenue_usd
FROM enriched GROUP BY ALL"""

DROPOFF_HOURLY_COUNTS_SQL = "WITH " + _clean_ctes(YELLOW_CANON) + "," + _DIMS + """
SELECT z.zone_id, z.borough, date_trunc('hour', c.dropoff_ts) AS dropoff_hour, count(*) AS arrivals,
       avg(c.duration_min) AS avg_duration_min
FROM clean c LEFT JOIN zones z ON c.do_location_id = z.zone_id
GROUP BY ALL"""

ZONE_HOUR_OF_WEEK_PROFILE_SQL = YELLOW_BASE + """,
days AS (SELECT unnest(range(DATE '2025-01-01', DATE '2025-02-01', INTERVAL 1 DAY))::DATE AS d),
occ AS (SELECT isodow(d) AS day_of_week, count(*) AS occurrences FROM days GROUP BY 1),
grid AS (SELECT z.zone_id, o.day_of_week, h.hour_of_day, o.occurrences
         FROM (SELECT DISTINCT zone_id FROM hourly) z, occ o,
              (SELECT unnest(range(0, 24)) AS hour_of_day) h),
tot AS (SELECT zone_id, isodow(pickup_hour) AS day_of_week, hour(pickup_hour) AS hour_of_day, sum(trips_cnt) AS total
        FROM hourly GROUP BY ALL)
SELECT g.zone_id, CAST(g.day_of_week AS INTEGER) AS day_of_week, CAST(g.hour_of_day AS INTEGER) AS hour_of_day,
       CAST(g.occurrences AS INTEGER) AS occurrences, CAST(coalesce(t.total, 0) AS BIGINT) AS total_trips,
       coalesce(t.total, 0) / CAST(g.occurrences AS DOUBLE) AS avg_trips
FROM grid g LEFT JOIN tot t ON t.zone_id IS NOT DISTINCT FROM g.zone_id
  AND t.day_of_week = g.day_of_week AND t.hour_of_day = g.hour_of_day"""

WEATHER_BUCKET_DEMAND_SQL = YELLOW_BASE + """
SELECT temp_band, wet, hours, trips, trips / CAST(hours AS DOUBLE) AS trips_per_hour, avg_duration_min, avg_speed_kmh
FROM (SELECT floor(temp_c / 5) * 5 AS temp_band, precip_mm > 0 AS wet, count(DISTINCT pickup_hour) AS hours,
             count(*) AS trips, avg(duration_min) AS avg_duration_min, avg(speed_kmh) AS avg_speed_kmh
      FROM enriched WHERE temp_c IS NOT NULL AND precip_mm IS NOT NULL GROUP BY ALL)"""

YELLOW_GREEN_DAILY_ZONE_SQL = "WITH " + _clean_ctes(YELLOW_CANON) + "," + _clean_ctes(GREEN_CANON, "g_") + "," + _DIMS + """,
both_services AS (
  SELECT CAST(pickup_ts AS DATE) AS dt, z.zone_id, total_amount, true AS yellow
  FROM clean c LEFT JOIN zones z ON c.pu_location_id = z.zone_id
  UNION ALL
  SELECT CAST(pickup_ts AS DATE), z.zone_id, total_amount, false
  FROM g_clean c LEFT JOIN zones z ON c.pu_location_id = z.zone_id)
SELECT dt, zone_id, count(*) FILTER (WHERE yellow) AS yellow_count, count(*) FILTER (WHERE NOT yellow) AS green_count,
       count(*) FILTER (WHERE NOT yellow) / CAST(count(*) AS DOUBLE) AS green_share,
       coalesce(sum(total_amount) FILTER (WHERE yellow), 0)::DOUBLE AS yellow_revenue,
       coalesce(sum(total_amount) FILTER (WHERE NOT yellow), 0)::DOUBLE AS green_revenue
FROM both_services GROUP BY ALL"""

ZONE_MONTHLY_SUMMARY_SQL = YELLOW_BASE + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY duration_min) AS rn,
                  count(*) OVER (PARTITION BY zone_id) AS n FROM enriched)
SELECT zone_id, borough, zone_name, count(*) AS trips, count(DISTINCT dt) AS active_days,
       min(duration_min) FILTER (WHERE rn * 100 >= 50 * n) AS p50_duration_min,
       min(duration_min) FILTER (WHERE rn * 100 >= 95 * n) AS p95_duration_min,
       avg(speed_kmh) AS avg_speed_kmh, sum(total_amount) AS revenue_usd,
       count(*) FILTER (WHERE payment_type = 2) / CAST(count(*) AS DOUBLE) AS cash_share
FROM ranked GROUP BY zone_id, borough, zone_name"""

WEATHER_GAP_HOURS_SQL = "WITH " + _clean_ctes(YELLOW_CANON) + "," + _DIMS + """,
per_hour AS (SELECT date_trunc('hour', pickup_ts) AS pickup_hour, count(*) AS trips FROM clean GROUP BY 1)
SELECT p.pickup_hour, CASE WHEN NOT EXISTS (SELECT 1 FROM weather w WHERE w.pickup_hour = p.pickup_hour) THEN 'missing'
                           ELSE 'null_reading' END AS gap, p.trips
FROM per_hour p
WHERE NOT EXISTS (SELECT 1 FROM weather w WHERE w.pickup_hour = p.pickup_hour)
   OR EXISTS (SELECT 1 FROM weather w WHERE w.pickup_hour = p.pickup_hour AND (w.temp_c IS NULL OR w.precip_mm IS NULL))"""

BOROUGH_SPEED_BY_HOUR_SQL = YELLOW_BASE + """
SELECT borough, CASE WHEN isodow(dt) IN (6, 7) THEN 'weekend' ELSE 'weekday' END AS day_type,
       CAST(hour(pickup_hour) AS INTEGER) AS hour_of_day, count(*) AS trips, avg(speed_kmh) AS avg_speed_kmh,
       avg(duration_min) AS avg_duration_min, avg(trip_miles) AS avg_trip_miles
FROM enriched GROUP BY ALL"""

ZONE_DAILY_SHARE_SQL = _HOURLY_FULL + """
SELECT dt, zone_id, trips_day, trips_day / CAST(sum(trips_day) OVER (PARTITION BY dt) AS DOUBLE) AS trip_share,
       revenue_day,
       CASE WHEN sum(revenue_day) OVER (PARTITION BY dt) <> 0
            THEN revenue_day / sum(revenue_day) OVER (PARTITION BY dt) END AS revenue_share
FROM (SELECT dt, zone_id, CAST(sum(trips_cnt) AS BIGINT) AS trips_day, sum(revenue_usd) AS revenue_day
      FROM hourly_full GROUP BY ALL)"""

CITY_HOURLY_DEMAND_WEATHER_SQL = "WITH " + _clean_ctes(YELLOW_CANON) + "," + _DIMS + """,
hours AS (SELECT unnest(range(TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '2025-02-01 00:00:00', INTERVAL 1 HOUR))
                 AS pickup_hour),
per_hour AS (SELECT date_trunc('hour', pickup_ts) AS pickup_hour, count(*) AS trips, avg(duration_min) AS d,
                    sum(total_amount) AS r FROM clean GROUP BY 1)
SELECT h.pickup_hour, CAST(coalesce(p.trips, 0) AS BIGINT) AS trips, p.d AS avg_duration_min,
       coalesce(p.r, 0)::DOUBLE AS revenue_usd, w.temp_c, w.precip_mm, w.humidity
FROM hours h LEFT JOIN per_hour p ON p.pickup_hour = h.pickup_hour LEFT JOIN weather w ON w.pickup_hour = h.pickup_hour"""

TOP_ROUTES_DAILY_SQL = "WITH " + _clean_ctes(YELLOW_CANON) + "," + _DIMS + """,
pairs AS (SELECT CAST(pickup_ts AS DATE) AS dt, pu_location_id, do_location_id, count(*) AS trips,
                 avg(duration_min) AS avg_duration_min
          FROM clean WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY dt ORDER BY trips DESC) AS INTEGER) AS rank FROM pairs)
SELECT r.dt, r.pu_location_id, r.do_location_id, pz.zone_name AS pu_zone_name, dz.zone_name AS do_zone_name,
       r.trips, r.avg_duration_min, r.rank
FROM ranked r LEFT JOIN zones pz ON pz.zone_id = r.pu_location_id LEFT JOIN zones dz ON dz.zone_id = r.do_location_id
WHERE r.rank <= 10"""

DEMAND_SPIKE_HOURS_SQL = YELLOW_BASE + """,
grid AS (
  SELECT z.zone_id, h.pickup_hour
  FROM (SELECT DISTINCT zone_id FROM hourly) z,
       (SELECT unnest(range(TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '2025-02-01 00:00:00', INTERVAL 1 HOUR))
               AS pickup_hour) h),
dense AS (
  SELECT g.zone_id, g.pickup_hour, CAST(coalesce(sum(h.trips_cnt), 0) AS BIGINT) AS trips_cnt
  FROM grid g LEFT JOIN hourly h ON g.zone_id IS NOT DISTINCT FROM h.zone_id AND g.pickup_hour = h.pickup_hour
  GROUP BY g.zone_id, g.pickup_hour),
stats AS (
  SELECT *, count(*) OVER w AS n, sum(CAST(trips_cnt AS DOUBLE)) OVER w AS s,
         sum(CAST(trips_cnt AS DOUBLE) * CAST(trips_cnt AS DOUBLE)) OVER w AS q
  FROM dense WINDOW w AS (PARTITION BY zone_id, isodow(pickup_hour), hour(pickup_hour))),
others AS (
  SELECT *, (s - trips_cnt) / CAST(n - 1 AS DOUBLE) AS m FROM stats WHERE n > 1),
spread AS (
  SELECT *, sqrt(greatest((q - CAST(trips_cnt AS DOUBLE) * trips_cnt) / CAST(n - 1 AS DOUBLE) - m * m, 0)) AS sd
  FROM others)
SELECT zone_id, pickup_hour, trips_cnt, m AS expected_trips, CASE WHEN sd > 0 THEN (trips_cnt - m) / sd END AS z_score
FROM spread WHERE trips_cnt >= 5 AND (n - 1) * trips_cnt > s - trips_cnt
  -- trips_cnt > m + 3 * sd, in whole numbers
  AND ((n - 1) * trips_cnt - (s - trips_cnt)) ** 2
      > 9 * ((n - 1) * (q - CAST(trips_cnt AS DOUBLE) * trips_cnt) - (s - trips_cnt) ** 2)"""

WEEKDAY_WEEKEND_DURATION_SQL = YELLOW_BASE + """,
typed AS (SELECT borough, CASE WHEN isodow(dt) IN (6, 7) THEN 'weekend' ELSE 'weekday' END AS day_type, duration_min
          FROM enriched),
ranked AS (SELECT *, row_number() OVER (PARTITION BY borough, day_type ORDER BY duration_min) AS rn,
                  count(*) OVER (PARTITION BY borough, day_type) AS n FROM typed)
SELECT borough, day_type, count(*) AS trips, avg(duration_min) AS avg_duration_min,
       min(duration_min) FILTER (WHERE rn * 100 >= 50 * n) AS p50_duration_min
FROM ranked GROUP BY ALL"""

BOROUGH_HOURLY_METRICS_SQL = YELLOW_BASE + """
SELECT borough, pickup_hour, count(*) AS trips_cnt, avg(duration_min) AS avg_duration_min,
       avg(speed_kmh) AS avg_speed_kmh, sum(total_amount) AS revenue_usd,
       count(*) FILTER (WHERE payment_type = 2) / CAST(count(*) AS DOUBLE) AS cash_share,
       count(DISTINCT zone_id) AS zones
FROM enriched GROUP BY ALL"""

# Hourly zone rows with every measure; the percentile columns give the band an
# approximate percentile may fall in: the values at ranks ceil(p*n) -/+ max(1, ceil(n/100)).
HOURLY_ZONE_METRICS_BANDS_SQL = YELLOW_BASE + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY zone_id, pickup_hour ORDER BY duration_min) AS rn,
                  count(*) OVER (PARTITION BY zone_id, pickup_hour) AS n FROM enriched),
banded AS (SELECT *, greatest(1, CAST(ceil(n / 100.0) AS BIGINT)) AS tol,
                  CAST(ceil(n * 50 / 100.0) AS BIGINT) AS r50, CAST(ceil(n * 95 / 100.0) AS BIGINT) AS r95 FROM ranked)
SELECT zone_id, borough, pickup_hour, dt, count(*) AS trips_cnt, avg(duration_min) AS avg_duration_min,
       min(duration_min) FILTER (WHERE rn >= r50 - tol) AS p50_lo, max(duration_min) FILTER (WHERE rn <= r50 + tol) AS p50_hi,
       min(duration_min) FILTER (WHERE rn >= r95 - tol) AS p95_lo, max(duration_min) FILTER (WHERE rn <= r95 + tol) AS p95_hi,
       avg(speed_kmh) AS avg_speed_kmh, sum(total_amount) AS revenue_usd,
       count(*) FILTER (WHERE payment_type = 2) / CAST(count(*) AS DOUBLE) AS cash_share,
       avg(temp_c) AS temp_c, sum(precip_mm) AS precip_mm, max(precip_mm) AS precip_reading
FROM banded GROUP BY zone_id, borough, pickup_hour, dt"""

# After a correct load every stored day passes: one mart row per zone-hour of the
# day's clean trips, stored trips equal to clean trips, no percentile or share
# breaches; only hours without a temperature reading are counted.
MART_INTEGRITY_DAILY_SQL = YELLOW_BASE + """,
zone_hours AS (SELECT dt, zone_id, pickup_hour, count(*) AS trips_cnt, max(temp_c) AS temp_c FROM enriched GROUP BY ALL)
SELECT CAST(dt AS DATE) AS dt, CAST(count(*) AS BIGINT) AS mart_rows, CAST(count(*) AS BIGINT) AS zone_hours,
       CAST(sum(trips_cnt) AS BIGINT) AS mart_trips, CAST(sum(trips_cnt) AS BIGINT) AS clean_trips,
       CAST(0 AS BIGINT) AS percentile_violations, CAST(0 AS BIGINT) AS share_violations,
       CAST(count(*) FILTER (WHERE temp_c IS NULL) AS BIGINT) AS missing_weather_rows, true AS passed
FROM zone_hours GROUP BY dt"""

ZONE_PAIR_DURATION_PERCENTILES_SQL = "WITH " + _clean_ctes(YELLOW_CANON) + """
SELECT pu_location_id, do_location_id, CAST(count(*) AS BIGINT) AS trips, avg(trip_miles) AS avg_trip_miles,
       avg(duration_min) AS avg_duration_min,
       min(duration_min) FILTER (WHERE rn * 100 >= 50 * n) AS p50_duration_min,
       min(duration_min) FILTER (WHERE rn * 100 >= 90 * n) AS p90_duration_min
FROM (SELECT *, row_number() OVER (PARTITION BY pu_location_id, do_location_id ORDER BY duration_min) AS rn,
             count(*) OVER (PARTITION BY pu_location_id, do_location_id) AS n
      FROM clean)
GROUP BY pu_location_id, do_location_id"""

# The rolling series of the whole month, kept from 8 January on.
ROLLING_7D_FROM_MART_SQL = (
    "SELECT * FROM (" + ROLLING_7D_RANGE_SQL + ") WHERE pickup_hour >= TIMESTAMP '2025-01-08 00:00:00'"
)

# Exact per-day counts the distinct-route estimates are compared with (within 5%).
DAILY_DISTINCT_ROUTES_EXACT_SQL = YELLOW_BASE + """
SELECT dt, count(*) AS trips,
       count(DISTINCT CASE WHEN pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
                           THEN (pu_location_id, do_location_id) END) AS distinct_routes,
       count(DISTINCT pu_location_id) AS distinct_pickup_zones
FROM enriched GROUP BY dt"""

# Per day and quantile, the smallest and largest duration whose rank lies within
# max(1, ceil(n/100)) of the nearest rank ceil(p * n): the band an estimate must fall in.
DAILY_DURATION_QUANTILE_BANDS_SQL = YELLOW_BASE + """,
ranked AS (SELECT dt, duration_min, row_number() OVER (PARTITION BY dt ORDER BY duration_min) AS rn,
                  count(*) OVER (PARTITION BY dt) AS n FROM enriched),
banded AS (SELECT *, greatest(1, CAST(ceil(n / 100.0) AS BIGINT)) AS tol,
                  CAST(ceil(n * 50 / 100.0) AS BIGINT) AS r50, CAST(ceil(n * 90 / 100.0) AS BIGINT) AS r90,
                  CAST(ceil(n * 99 / 100.0) AS BIGINT) AS r99 FROM ranked)
SELECT dt, max(n) AS trips,
       min(duration_min) FILTER (WHERE rn >= r50 - tol) AS p50_lo, max(duration_min) FILTER (WHERE rn <= r50 + tol) AS p50_hi,
       min(duration_min) FILTER (WHERE rn >= r90 - tol) AS p90_lo, max(duration_min) FILTER (WHERE rn <= r90 + tol) AS p90_hi,
       min(duration_min) FILTER (WHERE rn >= r99 - tol) AS p99_lo, max(duration_min) FILTER (WHERE rn <= r99 + tol) AS p99_hi
FROM banded GROUP BY dt"""

# The weekly borough figures computed from the trips themselves; the rollup of the stored mart
# equals them up to the mart's 4-place rounding (at most 0.00005 per stored value).
BOROUGH_WEEKLY_FROM_TRIPS_SQL = YELLOW_BASE + """
SELECT borough, CAST(date_trunc('week', dt) AS DATE) AS week_start, count(DISTINCT dt) AS days,
       count(*) AS trips, sum(total_amount) AS revenue_usd, avg(duration_min) AS avg_duration_min,
       avg(speed_kmh) AS avg_speed_kmh,
       count(*) FILTER (WHERE payment_type = 2) / CAST(count(*) AS DOUBLE) AS cash_share
FROM enriched GROUP BY ALL"""

SHARED_RIDE_POTENTIAL_DAILY_SQL = "WITH " + _clean_ctes(YELLOW_CANON) + """,
ordered AS (
  SELECT CAST(pickup_ts AS DATE) AS dt, pu_location_id, do_location_id, pickup_ts,
         lag(pickup_ts) OVER (PARTITION BY CAST(pickup_ts AS DATE), pu_location_id, do_location_id
                              ORDER BY pickup_ts) AS before
  FROM clean),
runs AS (
  SELECT *, sum(CASE WHEN before IS NULL OR pickup_ts - before > INTERVAL 5 MINUTE THEN 1 ELSE 0 END) OVER (
              PARTITION BY dt, pu_location_id, do_location_id ORDER BY pickup_ts ROWS UNBOUNDED PRECEDING) AS run
  FROM ordered),
sizes AS (SELECT dt, pu_location_id, do_location_id, run, count(*) AS n FROM runs GROUP BY ALL)
SELECT dt, pu_location_id, CAST(sum(n) AS BIGINT) AS trips,
       CAST(sum(CASE WHEN n > 1 THEN n ELSE 0 END) AS BIGINT) AS shareable_trips,
       CAST(sum(n // 2) AS BIGINT) AS saved_trips
FROM sizes GROUP BY ALL"""

TRIP_LOCAL_WEATHER_SQL = YELLOW_BASE + """,
readings AS (
  SELECT z.borough, s.* FROM station_weather s JOIN zones z ON s.LocationID = z.zone_id),
matched AS (
  SELECT e.pickup_ts, e.dropoff_ts, e.pu_location_id, e.do_location_id, e.total_amount, e.borough,
         r.reading_id, r.observed_at, r.temperature AS temp_c, r.precipitation_rate AS precip_mm_h,
         row_number() OVER (PARTITION BY e.pickup_ts, e.dropoff_ts, e.pu_location_id, e.do_location_id, e.total_amount
                            ORDER BY r.observed_at DESC NULLS LAST, r.reading_id) AS rn
  FROM enriched e LEFT JOIN readings r
    ON e.borough = r.borough AND r.observed_at <= e.pickup_ts AND r.observed_at >= e.pickup_ts - INTERVAL 120 MINUTE)
SELECT * EXCLUDE (rn) FROM matched WHERE rn = 1"""

RAIN_SPELL_TRAFFIC_SQL = YELLOW_BASE + """,
wet AS (
  SELECT pickup_hour AS h, precip_mm, pickup_hour - to_hours(row_number() OVER (ORDER BY pickup_hour)) AS run
  FROM weather WHERE precip_mm > 0),
spells AS (
  SELECT min(h) AS spell_start, max(h) + INTERVAL 1 HOUR AS spell_end, sum(precip_mm) AS precip_mm FROM wet GROUP BY run),
met AS (
  SELECT s.spell_start, c.speed_kmh,
         (epoch(least(s.spell_end, date_trunc('second', c.dropoff_ts)))
          - epoch(greatest(s.spell_start, date_trunc('second', c.pickup_ts)))) / 60 AS minutes
  FROM spells s JOIN clean c
    ON date_trunc('second', c.pickup_ts) < s.spell_end AND date_trunc('second', c.dropoff_ts) > s.spell_start)
SELECT s.spell_start, s.spell_end, s.precip_mm, count(m.minutes) AS trips, coalesce(sum(m.minutes), 0) AS wet_min,
       sum(m.speed_kmh * m.minutes) / sum(m.minutes) AS avg_speed_kmh
FROM spells s LEFT JOIN met m USING (spell_start) GROUP BY ALL"""


def _level(level: str, borough: str, zone: str, day: str) -> str:
    group = ", ".join(c for c in (borough, zone, day) if c != "NULL")
    return f"""
SELECT '{level}' AS level, CAST({borough} AS VARCHAR) AS borough, CAST({zone} AS INTEGER) AS zone_id,
       CAST({day} AS DATE) AS dt, count(*) AS trips, sum(total_amount) AS revenue_usd,
       count(*) FILTER (payment_type = 2) / count(*) AS cash_share,
       list_sort(list(duration_min))[(count(*) * 50 + 99) // 100] AS p50_duration_min,
       list_sort(list(duration_min))[(count(*) * 95 + 99) // 100] AS p95_duration_min
FROM enriched {'GROUP BY ' + group if group else ''}"""


DEMAND_REPORT_ALL_LEVELS_SQL = YELLOW_BASE + " UNION ALL ".join(
    _level(level, borough, zone, day)
    for level, borough, zone in (("zone", "borough", "zone_id"), ("borough", "borough", "NULL"), ("city", "NULL", "NULL"))
    for day in ("dt", "NULL")
)

_VERSION_ORDER = (
    "revision DESC, received_at DESC, tpep_pickup_datetime NULLS LAST, tpep_dropoff_datetime NULLS LAST, "
    "PULocationID NULLS LAST, DOLocationID NULLS LAST, total_amount NULLS LAST, trip_distance NULLS LAST, "
    "payment_type NULLS LAST, VendorID NULLS LAST, passenger_count NULLS LAST, withdrawn NULLS LAST"
)

TRIP_DAY_COMPLETENESS_SQL = f"""
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY {_VERSION_ORDER}) AS rn,
         min(received_at) OVER (PARTITION BY record_id) AS arrived
  FROM trip_feed),
rides AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS dt, arrived FROM numbered
  WHERE rn = 1 AND NOT withdrawn AND {_IN_JANUARY.replace("pickup_ts", "tpep_pickup_datetime")})
SELECT dt, count(*) AS rides,
       count(*) FILTER (arrived < dt + INTERVAL 1 DAY) AS arrived_same_day,
       count(*) FILTER (arrived < dt + INTERVAL 2 DAY) AS arrived_1_day,
       count(*) FILTER (arrived < dt + INTERVAL 4 DAY) AS arrived_3_days,
       list_sort(list(arrived))[count(*) - count(*) // 100] AS complete_99_at,
       max(arrived) AS last_arrival_at
FROM rides GROUP BY dt"""

REVENUE_RESTATEMENT_HISTORY_SQL = f"""
WITH dates AS (SELECT DISTINCT CAST(received_at AS DATE) AS as_of FROM trip_feed),
numbered AS (
  SELECT d.as_of, f.*, row_number() OVER (PARTITION BY d.as_of, record_id ORDER BY {_VERSION_ORDER}) AS rn
  FROM dates d JOIN trip_feed f ON f.received_at < d.as_of + INTERVAL 1 DAY),
figures AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS dt, as_of, count(*) AS trips,
         round(sum(CAST(coalesce(total_amount, 0) AS DECIMAL(20, 6))), 2) AS usd
  FROM numbered WHERE rn = 1 AND NOT withdrawn AND {_IN_JANUARY.replace("pickup_ts", "tpep_pickup_datetime")} GROUP BY ALL),
every AS (
  SELECT days.dt, dates.as_of, coalesce(trips, 0) AS trips, coalesce(usd, 0) AS usd
  FROM (SELECT DISTINCT dt FROM figures) days CROSS JOIN dates LEFT JOIN figures USING (dt, as_of)),
changes AS (
  SELECT *, trips - lag(trips, 1, 0) OVER w AS trips_change, usd - lag(usd, 1, 0) OVER w AS usd_change
  FROM every WINDOW w AS (PARTITION BY dt ORDER BY as_of))
SELECT dt, as_of, CAST(trips AS BIGINT) AS trips, CAST(usd AS DOUBLE) AS revenue_usd,
       CAST(trips_change AS BIGINT) AS trips_change, CAST(usd_change AS DOUBLE) AS revenue_change_usd
FROM changes WHERE trips_change <> 0 OR usd_change <> 0"""
