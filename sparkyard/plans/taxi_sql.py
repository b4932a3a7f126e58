"""Reference SQL (DuckDB) stating the results of the taxi ride and fare jobs.

Views: ``taxi_rides``, ``taxi_fares``, ``pickup_requests``. DuckDB's session
time zone is UTC. The grid, box and distance formulas are generated as SQL
expressions by the helpers below.
"""

from sparkyard.plans.bikeshare_sql import _with


def in_box(lon: str, lat: str) -> str:
    return (f"({lon} IS NOT NULL AND {lat} IS NOT NULL AND NOT isnan({lon}) AND NOT isnan({lat}) "
            f"AND {lon} BETWEEN -74.05 AND -73.7 AND {lat} BETWEEN 40.5 AND 41.0)")


def gx(lon: str) -> str:
    return f"least(greatest(floor(({lon} + 74.05) / 0.0014), 0), 249)"


def gy(lat: str) -> str:
    return f"least(greatest(floor((41.0 - {lat}) / 0.00125), 0), 399)"


def cell(lon: str, lat: str) -> str:
    return f"CAST(CASE WHEN {in_box(lon, lat)} THEN {gx(lon)} + 250 * {gy(lat)} END AS INTEGER)"


def center_lon(c: str) -> str:
    return f"(-74.05::DOUBLE + ({c} % 250 + 0.5::DOUBLE) * 0.0014::DOUBLE)"


def center_lat(c: str) -> str:
    return f"(41.0::DOUBLE - ({c} // 250 + 0.5::DOUBLE) * 0.00125::DOUBLE)"


def planar(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return f"(110.25 * sqrt(pow({lat1} - {lat2}, 2) + pow(({lon1} - {lon2}) * cos(radians({lat2})), 2)))"


def angle(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return f"(CAST(trunc(degrees(atan2({lat2} - {lat1}, ({lon2} - {lon1}) * cos(radians({lat1}))))) AS INTEGER) + 179)"


ALL_IN_BOX = f"({in_box('start_lon', 'start_lat')} AND {in_box('end_lon', 'end_lat')})"
EVENT_CELL = f"CASE WHEN is_start THEN {cell('start_lon', 'start_lat')} ELSE {cell('end_lon', 'end_lat')} END"

# Repeated deliveries: the earliest ingest_time wins; on a tie, the copy that
# sorts first column by column with nulls last.
RIDE_CTES = """
rides AS (SELECT *, CASE WHEN is_start THEN start_time ELSE end_time END AS event_time FROM taxi_rides),
events AS (SELECT DISTINCT ON (ride_id, is_start) * FROM rides ORDER BY ride_id, is_start, ingest_time,
  start_time NULLS LAST, end_time NULLS LAST, start_lon NULLS LAST, start_lat NULLS LAST, end_lon NULLS LAST,
  end_lat NULLS LAST, passenger_cnt NULLS LAST, taxi_id NULLS LAST, driver_id NULLS LAST),
starts AS (SELECT * FROM events WHERE is_start),
ends AS (SELECT * FROM events WHERE NOT is_start),
fares AS (SELECT DISTINCT ON (ride_id) * FROM taxi_fares ORDER BY ride_id, ingest_time, taxi_id NULLS LAST,
  driver_id NULLS LAST, start_time NULLS LAST, payment_type NULLS LAST, tip NULLS LAST, tolls NULLS LAST,
  total_fare NULLS LAST)
"""

LATE_CTE = """
tagged AS (
  SELECT *, CASE WHEN event_time < max(event_time) OVER (ORDER BY ingest_time
                 RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) - INTERVAL 60 SECOND
            THEN 'late' ELSE 'on_time' END AS status
  FROM rides)
"""

FEATURE_CTE = f"""
feats AS (
  SELECT *, {cell('end_lon', 'end_lat')} AS cell,
         {angle('end_lat', 'end_lon', 'start_lat', 'start_lon')} // 45 AS sector,
         {planar('start_lat', 'start_lon', 'end_lat', 'end_lon')} AS x_km,
         (epoch_ms(end_time) - epoch_ms(start_time)) / 60000.0 AS y_min
  FROM events WHERE {ALL_IN_BOX})
"""

RIDE_COLS = ("ride_id, is_start, start_time, end_time, start_lon, start_lat, end_lon, end_lat, passenger_cnt, "
             "taxi_id, driver_id")

Q = _with

MAX_TOTAL_FARE_SQL = "SELECT max(total_fare) FILTER (WHERE NOT isnan(total_fare)) AS max_total_fare FROM taxi_fares"

MEAN_TIP_SQL = Q(RIDE_CTES) + "SELECT count(tip) AS n, avg(tip) AS mean_tip FROM fares"

TIPS_BY_PAYMENT_TYPE_SQL = Q(RIDE_CTES) + """
SELECT payment_type, count(*) AS fares, coalesce(sum(tip), 0.0) AS total_tip, max(tip) AS max_tip
FROM fares GROUP BY payment_type"""

FARE_NET_AMOUNTS_SQL = """
SELECT ride_id AS fare_id, payment_type AS paid_by, total_fare - tip - tolls AS net_fare,
       CASE WHEN total_fare <> 0 THEN tip / total_fare END AS tip_share FROM taxi_fares"""

LARGE_FARES_SQL = """
SELECT DISTINCT ride_id, driver_id, payment_type, total_fare FROM taxi_fares
WHERE total_fare > 50 AND NOT isnan(total_fare)"""

DISTINCT_FARES_SQL = "SELECT DISTINCT * FROM taxi_fares"

RIDE_FARE_NATURAL_JOIN_SQL = """
SELECT r.ride_id, r.taxi_id, r.driver_id, r.start_time, r.passenger_cnt, f.payment_type, f.total_fare
FROM taxi_rides r JOIN taxi_fares f ON r.ride_id = f.ride_id AND r.taxi_id = f.taxi_id
  AND r.driver_id = f.driver_id AND r.start_time = f.start_time
WHERE r.is_start"""

RIDES_WITHOUT_FARE_SQL = """
SELECT ride_id, is_start, taxi_id, ingest_time FROM taxi_rides
WHERE ride_id NOT IN (SELECT ride_id FROM taxi_fares)"""

TOP_TAXIS_BY_RIDES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rides DESC, taxi_id DESC) AS INTEGER) AS rank, taxi_id, rides
FROM (SELECT taxi_id, count(DISTINCT ride_id) AS rides FROM taxi_rides GROUP BY taxi_id) QUALIFY rank <= 10"""

FIRST_RIDE_EVENTS_SQL = Q(RIDE_CTES) + """
SELECT CAST(row_number() OVER (ORDER BY event_time, ride_id, is_start DESC, ingest_time) AS INTEGER) AS pos,
       ride_id, is_start, event_time FROM rides QUALIFY pos <= 100"""

FIRST_ROWS_PER_DAY_SQL = Q(RIDE_CTES) + """
SELECT CAST(event_time AS DATE) AS shard,
       CAST(row_number() OVER (PARTITION BY CAST(event_time AS DATE) ORDER BY ingest_time, ride_id, is_start DESC)
            AS INTEGER) AS pos, ride_id, is_start, ingest_time
FROM rides QUALIFY pos <= 1000"""

RIDE_GRID_CELLS_SQL = f"SELECT ride_id, is_start, {EVENT_CELL} AS cell FROM taxi_rides"

GRID_CELL_CENTERS_SQL = f"""
SELECT cell, {center_lon('cell')} AS center_lon, {center_lat('cell')} AS center_lat, count(*) AS events
FROM (SELECT {EVENT_CELL} AS cell FROM taxi_rides) WHERE cell IS NOT NULL GROUP BY cell"""

VALID4 = ("start_lon IS NOT NULL AND start_lat IS NOT NULL AND end_lon IS NOT NULL AND end_lat IS NOT NULL "
          "AND NOT isnan(start_lon) AND NOT isnan(start_lat) AND NOT isnan(end_lon) AND NOT isnan(end_lat)")

RIDE_PLANAR_DISTANCE_SQL = Q(RIDE_CTES) + f"""
SELECT ride_id, CASE WHEN {VALID4} THEN {planar('start_lat', 'start_lon', 'end_lat', 'end_lon')} END AS km FROM ends"""

RIDE_DIRECTION_SQL = Q(RIDE_CTES) + f"""
SELECT ride_id, angle, angle // 45 AS sector FROM (
  SELECT ride_id, CASE WHEN {VALID4} AND NOT (start_lon = end_lon AND start_lat = end_lat)
                  THEN {angle('start_lat', 'start_lon', 'end_lat', 'end_lon')} END AS angle FROM ends)"""

RIDE_ELAPSED_SQL = Q(RIDE_CTES) + """
SELECT ride_id, epoch_ms(end_time) - epoch_ms(start_time) AS elapsed_ms,
       (epoch_ms(end_time) - epoch_ms(start_time)) / 60000.0 AS elapsed_minutes FROM ends"""

RIDES_PER_HOUR_SQL = Q(RIDE_CTES) + """
SELECT date_trunc('hour', event_time) AS window_start, is_start, count(*) AS rides FROM events GROUP BY 1, 2"""

HOURLY_TIPS_CTE = """
hourly AS (SELECT date_trunc('hour', start_time) + INTERVAL 1 HOUR AS window_end, driver_id,
                  sum(CAST(coalesce(tip, 0) AS DECIMAL(38, 10))) AS tips FROM fares GROUP BY 1, 2)
"""

HOURLY_TIPS_SQL = Q(RIDE_CTES, HOURLY_TIPS_CTE) + "SELECT window_end, driver_id, CAST(tips AS DOUBLE) AS tips FROM hourly"

HOURLY_TOP_DRIVER_SQL = Q(RIDE_CTES, HOURLY_TIPS_CTE) + """
SELECT DISTINCT ON (window_end) window_end, driver_id, CAST(tips AS DOUBLE) AS tips FROM hourly
ORDER BY window_end, tips DESC, driver_id"""

POPULAR_CTE = f"""
slid AS (
  SELECT is_start, {EVENT_CELL} AS cell,
         to_timestamp(floor(epoch(event_time) / 300) * 300 - k * 300) AS ws
  FROM events, unnest([0, 1, 2]) AS t(k) WHERE {ALL_IN_BOX}),
popular AS (SELECT ws, ws + INTERVAL 15 MINUTE AS we, cell, is_start, count(*) AS popularity FROM slid GROUP BY 1, 2, 3, 4)
"""

POPULAR_PLACES_SQL = Q(RIDE_CTES, POPULAR_CTE) + f"""
SELECT {center_lon('cell')} AS center_lon, {center_lat('cell')} AS center_lat, we AS window_end, is_start, popularity
FROM popular WHERE popularity >= 20"""

POPULAR_PLACES_SQL_SQL = Q(RIDE_CTES, POPULAR_CTE) + f"""
SELECT {center_lon('cell')} AS center_lon, {center_lat('cell')} AS center_lat, ws AS window_start,
       we AS window_end, is_start, popularity
FROM popular WHERE popularity > 20"""

RIDE_REVENUE_BY_PICKUP_CELL_HOUR_SQL = Q(RIDE_CTES) + f"""
SELECT {cell('s.start_lon', 's.start_lat')} AS cell, date_trunc('hour', s.start_time) AS window_start,
       count(*) AS rides, CAST(sum(CAST(f.total_fare AS DECIMAL(38, 10))) AS DOUBLE) AS revenue
FROM starts s JOIN fares f ON s.ride_id = f.ride_id
WHERE {in_box('s.start_lon', 's.start_lat')} GROUP BY 1, 2"""

LATEST_CTE = """
latest AS (SELECT DISTINCT ON (taxi_id) * FROM events ORDER BY taxi_id, event_time DESC, is_start, ride_id)
"""

LATEST_PER_TAXI_SQL = Q(RIDE_CTES, LATEST_CTE) + (
    "SELECT taxi_id, ride_id, is_start, event_time, end_lon, end_lat FROM latest")

ONGOING_RIDES_SQL = Q(RIDE_CTES.replace("FROM taxi_rides)", """FROM taxi_rides
  WHERE CASE WHEN is_start THEN start_time ELSE end_time END <= TIMESTAMPTZ '2024-03-05 12:00:00+00')""")) + """
, latest AS (SELECT DISTINCT ON (taxi_id) * FROM events WHERE event_time <= TIMESTAMPTZ '2024-03-05 12:00:00+00'
             ORDER BY taxi_id, event_time DESC, is_start, ride_id)
SELECT taxi_id, ride_id, start_time,
       CAST(floor((epoch_ms(TIMESTAMPTZ '2024-03-05 12:00:00+00') - epoch_ms(start_time)) / 60000.0) AS BIGINT)
         AS elapsed_minutes
FROM latest WHERE is_start
  AND floor((epoch_ms(TIMESTAMPTZ '2024-03-05 12:00:00+00') - epoch_ms(start_time)) / 60000.0) >= 60"""

LONG_RIDE_ALERTS_SQL = Q(RIDE_CTES) + """
SELECT s.ride_id, s.taxi_id, s.driver_id, s.start_time FROM starts s LEFT JOIN ends e ON s.ride_id = e.ride_id
WHERE e.ride_id IS NULL OR epoch_us(e.end_time) - epoch_us(s.start_time) > 7200000000"""

LONG_RIDE_TIMEOUTS_SQL = Q(RIDE_CTES) + """
SELECT s.ride_id, s.taxi_id, s.start_time FROM starts s LEFT JOIN ends e ON s.ride_id = e.ride_id
WHERE e.ride_id IS NULL OR e.end_time < s.start_time OR epoch_us(e.end_time) - epoch_us(s.start_time) >= 7200000000"""

JOIN_RIDES_FARES_SQL = Q(RIDE_CTES) + """
SELECT s.ride_id, s.taxi_id, s.driver_id, s.start_time, s.passenger_cnt, f.payment_type, f.tip, f.tolls, f.total_fare
FROM starts s JOIN fares f ON s.ride_id = f.ride_id"""

RIDE_FARE_MATCH_STATUS_SQL = Q(RIDE_CTES) + """
SELECT coalesce(s.ride_id, f.ride_id) AS ride_id, coalesce(s.start_time, f.start_time) AS start_time,
       CASE WHEN s.ride_id IS NOT NULL AND f.ride_id IS NOT NULL THEN 'matched'
            WHEN s.ride_id IS NOT NULL THEN 'ride_only' ELSE 'fare_only' END AS status,
       s.taxi_id, s.passenger_cnt, f.total_fare
FROM starts s FULL OUTER JOIN fares f ON s.ride_id = f.ride_id AND s.start_time = f.start_time"""

RUNNING_RIDE_COUNT_SQL = Q(RIDE_CTES) + """
SELECT driver_id, ride_id, is_start, event_time,
       row_number() OVER (PARTITION BY driver_id ORDER BY event_time, ride_id, is_start DESC) AS count_so_far
FROM events"""

ROUTE_LATE_RIDES_SQL = Q(RIDE_CTES, LATE_CTE) + "SELECT ride_id, is_start, event_time, ingest_time, status FROM tagged"

LATE_RIDE_COUNTS_SQL = Q(RIDE_CTES, LATE_CTE) + """
SELECT date_trunc('second', ingest_time) AS window_start, count(*) AS late_rows FROM tagged
WHERE status = 'late' GROUP BY 1"""

RIDE_EVENT_SORT_SQL = Q(RIDE_CTES, LATE_CTE) + """
SELECT row_number() OVER (ORDER BY event_time, ride_id, is_start DESC, ingest_time) AS seq,
       ride_id, is_start, event_time, ingest_time FROM tagged WHERE status = 'on_time'"""

FARES_SORTED_SQL = """
SELECT row_number() OVER (ORDER BY total_fare DESC NULLS LAST, ride_id, ingest_time) AS pos,
       ride_id, total_fare, ingest_time FROM taxi_fares"""

FARE_RANGE_BUCKETS_SQL = """
SELECT bucket, row_number() OVER (PARTITION BY bucket ORDER BY total_fare, ride_id, ingest_time) AS pos,
       ride_id, total_fare
FROM (SELECT *, CAST(least(greatest(ceil(total_fare / 10.0) - 1, 0), 9) AS INTEGER) AS bucket FROM taxi_fares
      WHERE total_fare IS NOT NULL AND NOT isnan(total_fare))"""

FIT_TRAVEL_TIME_SQL = Q(RIDE_CTES, FEATURE_CTE.replace("FROM events", "FROM ends")) + """
SELECT cell, sector, count(*) AS n, sum(x_km * y_min) AS sxy, sum(x_km * x_km) AS sxx,
       CASE WHEN count(*) >= 2 AND sum(x_km * x_km) <> 0 THEN sum(x_km * y_min) / sum(x_km * x_km) END AS slope
FROM feats GROUP BY cell, sector"""

PREDICT_TRAVEL_TIME_SQL = Q(RIDE_CTES, FEATURE_CTE) + """
SELECT s.ride_id, s.cell, s.sector,
       CASE WHEN count(e.ride_id) >= 2 AND sum(e.x_km * e.x_km) <> 0
            THEN CAST(trunc(s.x_km * sum(e.x_km * e.y_min) / sum(e.x_km * e.x_km)) AS INTEGER) ELSE -1 END
         AS prediction
FROM feats s LEFT JOIN feats e ON NOT e.is_start AND e.cell = s.cell AND e.sector = s.sector
  AND e.end_time < s.start_time
WHERE s.is_start GROUP BY s.ride_id, s.cell, s.sector, s.x_km"""

END_POINTS_CTE = """
end_points AS (SELECT * FROM ends WHERE end_lon IS NOT NULL AND end_lat IS NOT NULL
               AND NOT isnan(end_lon) AND NOT isnan(end_lat))
"""

NEAREST_TAXI_SQL = Q(RIDE_CTES, END_POINTS_CTE) + f"""
SELECT DISTINCT ON (q.query_id) q.query_id, e.ride_id, e.taxi_id, {planar('q.lat', 'q.lon', 'e.end_lat', 'e.end_lon')} AS km
FROM pickup_requests q JOIN end_points e ON e.end_time >= q.query_time
ORDER BY q.query_id, km, e.ride_id"""

NEAREST_TAXI_UPDATES_SQL = Q(RIDE_CTES, END_POINTS_CTE) + f"""
, cand AS (
  SELECT q.query_id, e.ride_id, e.taxi_id, e.end_time, {planar('q.lat', 'q.lon', 'e.end_lat', 'e.end_lon')} AS km
  FROM pickup_requests q JOIN end_points e ON q.lon <> 0 AND e.end_time >= q.query_time
    AND e.end_time < q.query_time + INTERVAL 15 MINUTE)
SELECT query_id, ride_id, taxi_id, end_time, km FROM (
  SELECT *, min(km) OVER (PARTITION BY query_id ORDER BY end_time, ride_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before FROM cand)
WHERE best_before IS NULL OR km < best_before"""

DYNAMIC_RIDE_FILTER_SQL = Q(RIDE_CTES) + """
, q AS (SELECT * FROM (VALUES ('q1', TIMESTAMPTZ '2024-03-04 00:00:00+00'),
                              ('q2', TIMESTAMPTZ '2024-03-05 00:00:00+00')) AS t(query_id, eff))
SELECT query_id, 'QUERY' AS status, CAST(NULL AS BIGINT) AS ride_id, CAST(NULL AS BOOLEAN) AS is_start, eff AS event_time
FROM q
UNION ALL
SELECT 'q1', 'PBE', ride_id, is_start, event_time FROM (
  SELECT DISTINCT ON (taxi_id) * FROM events WHERE event_time < TIMESTAMPTZ '2024-03-04 00:00:00+00'
  ORDER BY taxi_id, event_time DESC, is_start, ride_id) WHERE coalesce(is_start, false)
UNION ALL
SELECT 'q2', 'PBE', ride_id, is_start, event_time FROM (
  SELECT DISTINCT ON (taxi_id) * FROM events WHERE event_time < TIMESTAMPTZ '2024-03-05 00:00:00+00'
  ORDER BY taxi_id, event_time DESC, is_start, ride_id) WHERE coalesce(passenger_cnt >= 4, false)
UNION ALL
SELECT 'q1', 'PE', ride_id, is_start, event_time FROM events
WHERE event_time >= TIMESTAMPTZ '2024-03-04 00:00:00+00' AND event_time < TIMESTAMPTZ '2024-03-05 00:00:00+00'
  AND coalesce(is_start, false)
UNION ALL
SELECT 'q2', 'PE', ride_id, is_start, event_time FROM events
WHERE event_time >= TIMESTAMPTZ '2024-03-05 00:00:00+00' AND coalesce(passenger_cnt >= 4, false)"""

CLEANSE_RIDES_SQL = f"SELECT * FROM taxi_rides WHERE {ALL_IN_BOX}"

CLEANSE_WITH_COUNTERS_SQL = f"""
SELECT count(*) AS rows_read, count(*) FILTER (WHERE coalesce({ALL_IN_BOX}, false)) AS rows_kept,
       count(*) FILTER (WHERE NOT coalesce({ALL_IN_BOX}, false)) AS rows_dropped,
       count(*) FILTER (WHERE NOT ({VALID4})) AS null_coordinate_rows
FROM taxi_rides"""

RIDE_SQL_FUNCTIONS_SQL = Q(RIDE_CTES) + f"""
SELECT ride_id, {ALL_IN_BOX} AS in_box,
       CASE WHEN {ALL_IN_BOX} THEN {cell('end_lon', 'end_lat')} END AS end_cell,
       CASE WHEN {ALL_IN_BOX} THEN {center_lon(cell('end_lon', 'end_lat'))} END AS center_lon,
       CASE WHEN {ALL_IN_BOX} THEN {center_lat(cell('end_lon', 'end_lat'))} END AS center_lat,
       (epoch_ms(end_time) - epoch_ms(start_time)) / 60000.0 AS minutes
FROM ends"""

RIDE_STREAM_TABLE_SQL = "SELECT *, CASE WHEN is_start THEN start_time ELSE end_time END AS event_time FROM taxi_rides"

DRIVER_DAILY_EARNINGS_SQL = Q(RIDE_CTES) + """
SELECT driver_id, CAST(start_time AS DATE) AS day, count(*) AS fares, sum(total_fare) AS total_fare, sum(tip) AS tips
FROM fares GROUP BY driver_id, CAST(start_time AS DATE)"""

FARE_MATCH_LATENCY_SQL = Q(RIDE_CTES) + """
, waits AS (SELECT date_trunc('hour', s.ingest_time) AS window_start,
                   greatest(epoch_us(f.ingest_time) - epoch_us(s.ingest_time), 0) / 1e6 AS w, f.ride_id AS found
            FROM starts s LEFT JOIN fares f USING (ride_id))
SELECT window_start, count(found) AS matched, count(*) - count(found) AS unmatched,
       avg(w) FILTER (WHERE found IS NOT NULL) AS mean_wait,
       quantile_disc(w, 0.99) FILTER (WHERE found IS NOT NULL) AS p99_wait,
       max(w) FILTER (WHERE found IS NOT NULL) AS max_wait
FROM waits GROUP BY 1"""

TAXI_BUSY_TIME_BY_HOUR_SQL = Q(RIDE_CTES) + """
, busy AS (SELECT taxi_id, epoch_us(start_time) AS a, epoch_us(end_time) AS b FROM ends WHERE end_time > start_time),
marked AS (SELECT *, coalesce(a > max(b) OVER (PARTITION BY taxi_id ORDER BY a, b
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS fresh FROM busy),
numbered AS (SELECT *, count_if(fresh) OVER (PARTITION BY taxi_id ORDER BY a, b ROWS UNBOUNDED PRECEDING) AS g FROM marked),
islands AS (SELECT taxi_id, min(a) AS a, max(b) AS b FROM numbered GROUP BY taxi_id, g),
hours AS (SELECT *, unnest(range(a // 3600000000, (b - 1) // 3600000000 + 1)) AS h FROM islands)
SELECT taxi_id, make_timestamptz(h * 3600000000) AS window_start,
       sum(least(b, (h + 1) * 3600000000) - greatest(a, h * 3600000000)) / 1e6 AS busy_seconds
FROM hours GROUP BY 1, 2"""

REFERENCE_SQL = {
    "fare_match_latency": FARE_MATCH_LATENCY_SQL,
    "taxi_busy_time_by_hour": TAXI_BUSY_TIME_BY_HOUR_SQL,
    "driver_daily_earnings": DRIVER_DAILY_EARNINGS_SQL,
    "max_total_fare": MAX_TOTAL_FARE_SQL,
    "mean_tip": MEAN_TIP_SQL,
    "tips_by_payment_type": TIPS_BY_PAYMENT_TYPE_SQL,
    "fare_net_amounts": FARE_NET_AMOUNTS_SQL,
    "large_fares": LARGE_FARES_SQL,
    "distinct_fares": DISTINCT_FARES_SQL,
    "ride_fare_natural_join": RIDE_FARE_NATURAL_JOIN_SQL,
    "rides_without_fare": RIDES_WITHOUT_FARE_SQL,
    "top_taxis_by_rides": TOP_TAXIS_BY_RIDES_SQL,
    "first_ride_events": FIRST_RIDE_EVENTS_SQL,
    "first_rows_per_day": FIRST_ROWS_PER_DAY_SQL,
    "ride_grid_cells": RIDE_GRID_CELLS_SQL,
    "grid_cell_centers": GRID_CELL_CENTERS_SQL,
    "ride_planar_distance": RIDE_PLANAR_DISTANCE_SQL,
    "ride_direction": RIDE_DIRECTION_SQL,
    "ride_elapsed": RIDE_ELAPSED_SQL,
    "rides_per_hour": RIDES_PER_HOUR_SQL,
    "hourly_tips": HOURLY_TIPS_SQL,
    "hourly_top_driver": HOURLY_TOP_DRIVER_SQL,
    "popular_places": POPULAR_PLACES_SQL,
    "popular_places_sql": POPULAR_PLACES_SQL_SQL,
    "ride_revenue_by_pickup_cell_hour": RIDE_REVENUE_BY_PICKUP_CELL_HOUR_SQL,
    "latest_per_taxi": LATEST_PER_TAXI_SQL,
    "ongoing_rides": ONGOING_RIDES_SQL,
    "long_ride_alerts": LONG_RIDE_ALERTS_SQL,
    "resumable_long_ride_alerts": LONG_RIDE_ALERTS_SQL,
    "long_ride_timeouts": LONG_RIDE_TIMEOUTS_SQL,
    "join_rides_fares": JOIN_RIDES_FARES_SQL,
    "ride_fare_match_status": RIDE_FARE_MATCH_STATUS_SQL,
    "running_ride_count": RUNNING_RIDE_COUNT_SQL,
    "route_late_rides": ROUTE_LATE_RIDES_SQL,
    "late_ride_counts": LATE_RIDE_COUNTS_SQL,
    "ride_event_sort": RIDE_EVENT_SORT_SQL,
    "fares_sorted": FARES_SORTED_SQL,
    "fare_range_buckets": FARE_RANGE_BUCKETS_SQL,
    "fit_travel_time": FIT_TRAVEL_TIME_SQL,
    "predict_travel_time": PREDICT_TRAVEL_TIME_SQL,
    "nearest_taxi": NEAREST_TAXI_SQL,
    "nearest_taxi_updates": NEAREST_TAXI_UPDATES_SQL,
    "dynamic_ride_filter": DYNAMIC_RIDE_FILTER_SQL,
    "cleanse_rides": CLEANSE_RIDES_SQL,
    "cleanse_with_counters": CLEANSE_WITH_COUNTERS_SQL,
    "ride_sql_functions": RIDE_SQL_FUNCTIONS_SQL,
    "ride_stream_table": RIDE_STREAM_TABLE_SQL,
}

# The batch (backfill) forms of the stream jobs return the same rows.
REFERENCE_SQL.update({f"{name}_batch": REFERENCE_SQL[name] for name in (
    "cleanse_rides", "rides_per_hour", "hourly_tips", "hourly_top_driver", "join_rides_fares",
    "ride_fare_match_status", "long_ride_alerts", "latest_per_taxi", "ongoing_rides", "popular_places")})
