"""Reference SQL (DuckDB) stating the results of the bike-share jobs.

The tables are views named after the line tables (``trip_csv``,
``station_csv``). Each constant is a complete query; the shared parsing
steps are common table expressions composed below.
"""

TRIP_CTES = r"""
trip_text AS (
  SELECT line_id, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM trip_csv),
trip_fields AS (SELECT line_id, text, string_split(text, ',') AS f FROM trip_text),
trip_parsed AS (
  SELECT line_id, text, len(f) AS n_fields, f[1] = 'id' AS is_header,
    CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS trip_id,
    CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN try_cast(f[2] AS INTEGER) END AS duration,
    CASE WHEN regexp_full_match(f[3], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
         THEN try_strptime(f[3], '%m/%d/%Y %H:%M') END AS start_date,
    f[4] AS start_station_name,
    CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN try_cast(f[5] AS INTEGER) END AS start_station_id,
    CASE WHEN regexp_full_match(f[6], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
         THEN try_strptime(f[6], '%m/%d/%Y %H:%M') END AS end_date,
    f[7] AS end_station_name,
    CASE WHEN regexp_full_match(f[8], '-?[0-9]+') THEN try_cast(f[8] AS INTEGER) END AS end_station_id,
    CASE WHEN regexp_full_match(f[9], '-?[0-9]+') THEN try_cast(f[9] AS BIGINT) END AS bike_id,
    f[10] AS subscription_type, f[11] AS zip_code
  FROM trip_fields),
trip_checked AS (
  SELECT *, coalesce(n_fields = 11 AND trip_id IS NOT NULL AND duration IS NOT NULL AND start_date IS NOT NULL
         AND start_station_id IS NOT NULL AND end_date IS NOT NULL AND end_station_id IS NOT NULL
         AND bike_id IS NOT NULL, false) AS ok
  FROM trip_parsed),
trip_lines AS (SELECT * FROM trip_checked WHERE ok),
trips AS (SELECT DISTINCT ON (text) * FROM trip_lines ORDER BY text)
"""

STATION_CTES = r"""
station_text AS (
  SELECT line_id, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM station_csv),
station_fields AS (SELECT line_id, text, string_split(text, ',') AS f FROM station_text),
station_parsed AS (
  SELECT line_id, text, len(f) AS n_fields, f[1] = 'id' AS is_header,
    len(list_filter(f, lambda x: regexp_full_match(x, '\s*'))) > 0 AS has_blank,
    CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN try_cast(f[1] AS INTEGER) END AS station_id,
    f[2] AS name,
    CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(f[3] AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(f[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(f[4] AS DOUBLE) END AS lon,
    CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN try_cast(f[5] AS INTEGER) END AS dock_count,
    f[6] AS city,
    CASE WHEN regexp_full_match(f[7], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime(f[7], '%m/%d/%Y') AS DATE) END AS installation_date
  FROM station_fields),
station_checked AS (
  SELECT *, coalesce(n_fields = 7 AND NOT has_blank AND station_id IS NOT NULL AND lat IS NOT NULL
         AND lon IS NOT NULL AND dock_count IS NOT NULL AND installation_date IS NOT NULL, false) AS ok
  FROM station_parsed),
station_lines AS (SELECT * FROM station_checked WHERE ok),
stations AS (SELECT DISTINCT ON (text) * FROM station_lines ORDER BY text),
current_stations AS (
  SELECT DISTINCT ON (station_id) * FROM station_lines ORDER BY station_id, installation_date DESC, line_id)
"""

TRIP_COLS = ("trip_id, duration, start_date, start_station_name, start_station_id, end_date, "
             "end_station_name, end_station_id, bike_id, subscription_type, zip_code")


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip().rstrip(",") for c in ctes) + "\n"


def haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (f"pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
         f"* pow(sin(radians({lon2} - {lon1}) / 2), 2)")
    return f"(6371.0088 * 2 * atan2(sqrt({a}), sqrt(1 - ({a}))))"


INGEST_TRIPS_SQL = _with(TRIP_CTES) + f"SELECT {TRIP_COLS} FROM trips"

INGEST_STATIONS_SQL = _with(STATION_CTES) + (
    "SELECT station_id, name, lat, lon, dock_count, city, installation_date FROM stations")

INGEST_AUDIT_SQL = _with(TRIP_CTES, STATION_CTES) + """
SELECT 'trips' AS input, count(*) FILTER (WHERE ok) AS valid_lines,
       count(*) FILTER (WHERE NOT ok AND NOT coalesce(is_header, false)) AS skipped_lines FROM trip_checked
UNION ALL
SELECT 'stations', count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok AND NOT coalesce(is_header, false))
FROM station_checked"""

FLEET_SIZE_SQL = _with(TRIP_CTES) + "SELECT count(DISTINCT bike_id) AS bike_count FROM trip_lines"

BUSIEST_BIKE_SQL = _with(TRIP_CTES) + """
SELECT bike_id, CAST(sum(duration) AS BIGINT) AS total_seconds FROM trips
GROUP BY bike_id ORDER BY total_seconds DESC, bike_id LIMIT 1"""

HEAVY_USERS_SQL = _with(TRIP_CTES) + """
SELECT CAST(row_number() OVER (ORDER BY total_seconds DESC, subscription_type, zip_code) AS INTEGER) AS rank,
       subscription_type, zip_code, total_seconds
FROM (SELECT subscription_type, zip_code, CAST(sum(duration) AS BIGINT) AS total_seconds FROM trips
      WHERE NOT regexp_full_match(zip_code, '\\s*') GROUP BY subscription_type, zip_code)
WHERE total_seconds > 10800"""

FARTHEST_STATION_PAIR_SQL = _with(STATION_CTES) + f"""
SELECT a.station_id AS id_a, a.name AS name_a, b.station_id AS id_b, b.name AS name_b,
       {haversine('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS km
FROM stations a JOIN stations b ON a.station_id < b.station_id
ORDER BY km DESC, id_a, id_b, name_a, name_b LIMIT 1"""

AVG_DURATION_BY_STATION_SQL = _with(TRIP_CTES) + """
SELECT start_station_name, avg(duration) AS mean_duration, count(*) AS trips FROM trips
GROUP BY start_station_name"""

FIRST_TRIP_PER_STATION_SQL = _with(TRIP_CTES) + """
SELECT DISTINCT ON (start_station_name) start_station_name, trip_id, duration, start_date, start_station_id,
       end_date, end_station_name, end_station_id, bike_id, subscription_type, zip_code
FROM trips ORDER BY start_station_name, start_date, trip_id, duration, start_station_id, end_date,
       end_station_name, end_station_id, bike_id, subscription_type, zip_code"""

TOP_STATIONS_BY_MEAN_DURATION_SQL = _with(TRIP_CTES) + """
SELECT CAST(row_number() OVER (ORDER BY mean_duration DESC, start_station_name) AS INTEGER) AS rank,
       start_station_name, mean_duration
FROM (SELECT start_station_name, avg(duration) AS mean_duration FROM trips GROUP BY 1)
QUALIFY rank <= 10"""

STATION_DURATION_REPORT_SQL = _with(TRIP_CTES) + """
SELECT CAST(row_number() OVER (ORDER BY mean_duration DESC, start_station_name) AS INTEGER) AS rank,
       start_station_name, mean_duration
FROM (SELECT start_station_name, avg(duration) AS mean_duration FROM trips GROUP BY 1)"""

TRIPS_WITH_STATIONS_SQL = _with(TRIP_CTES, STATION_CTES) + """
SELECT t.trip_id, t.start_date, t.bike_id, t.start_station_id, s.name AS start_name, s.city AS start_city,
       s.lat AS start_lat, s.lon AS start_lon, t.end_station_id, e.name AS end_name, e.lat AS end_lat,
       e.lon AS end_lon
FROM trips t JOIN current_stations s ON t.start_station_id = s.station_id
JOIN current_stations e ON t.end_station_id = e.station_id"""

TRIP_DISTANCES_SQL = _with(TRIP_CTES, STATION_CTES) + f"""
SELECT t.trip_id, t.start_station_id, t.end_station_id, {haversine('s.lat', 's.lon', 'e.lat', 'e.lon')} AS km
FROM trips t JOIN current_stations s ON t.start_station_id = s.station_id
JOIN current_stations e ON t.end_station_id = e.station_id"""

BIKE_STATION_VISITS_SQL = _with(TRIP_CTES, STATION_CTES) + """
SELECT DISTINCT s.station_id, s.name, s.lat, s.lon
FROM trips t JOIN current_stations s ON t.start_station_id = s.station_id
WHERE t.bike_id = 8888 AND t.start_date > TIMESTAMP '2024-01-01 00:00:00'
  AND t.start_date < TIMESTAMP '2024-03-01 00:00:00'"""

TRIPS_IN_TIME_RANGE_SQL = _with(TRIP_CTES) + """
SELECT trip_id, start_date, start_station_id, end_station_id, bike_id, duration FROM trip_lines
WHERE start_date > TIMESTAMP '2024-01-01 00:00:00' AND start_date < TIMESTAMP '2024-03-01 00:00:00'"""

STATION_TRIP_TIMELINES_SQL = _with(TRIP_CTES) + """
SELECT start_station_id, count(*) AS trips, list(trip_id ORDER BY start_date, trip_id) AS trip_ids
FROM trips GROUP BY start_station_id"""

TRIP_PROFILE_SQL = _with(TRIP_CTES) + """
, longform AS (
  SELECT 'trip_id' AS column_name, CAST(trip_id AS DOUBLE) AS v FROM trips
  UNION ALL SELECT 'duration', CAST(duration AS DOUBLE) FROM trips
  UNION ALL SELECT 'start_station_id', CAST(start_station_id AS DOUBLE) FROM trips
  UNION ALL SELECT 'end_station_id', CAST(end_station_id AS DOUBLE) FROM trips
  UNION ALL SELECT 'bike_id', CAST(bike_id AS DOUBLE) FROM trips)
SELECT column_name, count(v) AS n, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS stddev,
       min(v) AS min, max(v) AS max
FROM longform GROUP BY column_name"""

COMPLETE_TRIPS_SQL = _with(TRIP_CTES) + """
SELECT trip_id, bike_id, subscription_type, zip_code FROM trip_lines
WHERE NOT regexp_full_match(start_station_name, '\\s*') AND NOT regexp_full_match(end_station_name, '\\s*')
  AND NOT regexp_full_match(subscription_type, '\\s*') AND NOT regexp_full_match(zip_code, '\\s*')"""

STATION_PAIRS_USED_SQL = _with(TRIP_CTES) + "SELECT DISTINCT start_station_id, end_station_id FROM trip_lines"

STATIONS_TOUCHED_SQL = _with(TRIP_CTES) + (
    "SELECT start_station_id AS station_id FROM trip_lines UNION SELECT end_station_id FROM trip_lines")

STATION_VISITS_BAG_SQL = _with(TRIP_CTES) + (
    "SELECT start_station_id AS station_id, 'start' AS role FROM trip_lines "
    "UNION ALL SELECT end_station_id, 'end' FROM trip_lines")

TWO_WAY_STATIONS_SQL = _with(TRIP_CTES) + (
    "SELECT start_station_id AS station_id FROM trip_lines INTERSECT SELECT end_station_id FROM trip_lines")

START_ONLY_STATIONS_SQL = _with(TRIP_CTES) + (
    "SELECT start_station_id AS station_id FROM trip_lines EXCEPT SELECT end_station_id FROM trip_lines")

SUBSCRIBER_MEAN_DURATION_BY_HOUR_SQL = _with(TRIP_CTES) + """
SELECT CAST(hour(start_date) AS INTEGER) AS start_hour, count(*) AS trips, avg(duration) AS mean_duration
FROM trips WHERE subscription_type = 'Subscriber' GROUP BY 1"""

FLOWS_CTE = "flows AS (SELECT start_station_id AS i, end_station_id AS j, count(*) AS v FROM trips GROUP BY 1, 2)"

STATION_FLOW_MATVEC_SQL = _with(TRIP_CTES, STATION_CTES, FLOWS_CTE) + """
SELECT f.i, CAST(sum(f.v * s.dock_count) AS DOUBLE) AS y
FROM flows f JOIN current_stations s ON f.j = s.station_id GROUP BY f.i"""

FLOW_MATVEC_SPARSE_SQL = _with(TRIP_CTES, FLOWS_CTE) + """
, departures AS (SELECT start_station_id AS j, count(*) AS s FROM trips GROUP BY 1)
SELECT f.i, CAST(sum(f.v * coalesce(d.s, 0)) AS DOUBLE) AS y
FROM flows f LEFT JOIN departures d ON f.j = d.j GROUP BY f.i"""

TWO_HOP_STATION_FLOWS_SQL = _with(TRIP_CTES, FLOWS_CTE) + """
SELECT a.i, b.j AS k, CAST(sum(a.v * b.v) AS BIGINT) AS p FROM flows a JOIN flows b ON a.j = b.i
GROUP BY a.i, b.j"""

TRIP_FLOWS_BY_CITY_SQL = _with(TRIP_CTES, STATION_CTES, FLOWS_CTE) + """
SELECT f.i, s.city, CAST(sum(f.v) AS BIGINT) AS p FROM flows f JOIN current_stations s ON f.j = s.station_id
GROUP BY f.i, s.city HAVING sum(f.v) <> 0"""

MEDIAN_DURATION_BY_BIKE_SQL = _with(TRIP_CTES) + """
SELECT bike_id, count(*) AS trips, CAST(median(duration) AS DOUBLE) AS median_duration FROM trips GROUP BY bike_id"""

STATION_DURATION_STATS_SQL = _with(TRIP_CTES) + """
SELECT start_station_id, count(*) AS trips, CAST(sum(duration) AS BIGINT) AS total_seconds,
       min(duration) AS min_seconds, max(duration) AS max_seconds, sum(duration) / count(*) AS mean_seconds
FROM trips GROUP BY start_station_id"""

BIKE_PATH_SQL = _with(TRIP_CTES) + """
, busiest AS (SELECT bike_id FROM trips GROUP BY bike_id ORDER BY sum(duration) DESC, bike_id LIMIT 1),
walk AS (
  SELECT t.bike_id, t.start_station_name, t.end_station_name,
         row_number() OVER (ORDER BY t.start_date, t.trip_id) AS k,
         lag(t.end_station_name) OVER (ORDER BY t.start_date, t.trip_id) AS prev_end
  FROM trips t JOIN busiest b ON t.bike_id = b.bike_id),
emitted AS (
  SELECT bike_id, k, 0 AS part, start_station_name AS station_name FROM walk
  WHERE k = 1 OR start_station_name <> prev_end
  UNION ALL SELECT bike_id, k, 1, end_station_name FROM walk)
SELECT bike_id, CAST(row_number() OVER (ORDER BY k, part) AS INTEGER) AS step, station_name FROM emitted"""

BIKE_SHARE_REPORT_SQL = _with(TRIP_CTES, STATION_CTES) + f"""
, audit_t AS (SELECT count(*) FILTER (WHERE ok) AS v, count(*) FILTER (WHERE NOT ok AND NOT coalesce(is_header, false)) AS s
              FROM trip_checked),
audit_s AS (SELECT count(*) FILTER (WHERE ok) AS v, count(*) FILTER (WHERE NOT ok AND NOT coalesce(is_header, false)) AS s
            FROM station_checked),
busy AS (SELECT bike_id, CAST(sum(duration) AS BIGINT) AS total FROM trips GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1),
far AS (SELECT a.station_id AS a_id, b.station_id AS b_id, {haversine('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS km
        FROM stations a JOIN stations b ON a.station_id < b.station_id
        ORDER BY km DESC, a_id, b_id, a.name, b.name LIMIT 1),
heavy AS (SELECT count(*) AS n FROM (SELECT 1 FROM trips WHERE NOT regexp_full_match(zip_code, '\\s*')
          GROUP BY subscription_type, zip_code HAVING sum(duration) > 10800))
SELECT audit_t.v AS valid_trips, audit_t.s AS skipped_trips, audit_s.v AS valid_stations, audit_s.s AS skipped_stations,
       (SELECT count(DISTINCT bike_id) FROM trips) AS bike_count, busy.bike_id AS busiest_bike_id,
       busy.total AS busiest_seconds, far.a_id AS far_a, far.b_id AS far_b, far.km AS far_km, heavy.n AS heavy_groups
FROM audit_t CROSS JOIN audit_s CROSS JOIN heavy LEFT JOIN busy ON true LEFT JOIN far ON true"""

SPLIT_STATION_FIELDS_SQL = """
SELECT line_id, CAST(len(string_split(t, ',')) AS INTEGER) AS n_fields, string_split(t, ',') AS fields
FROM (SELECT line_id, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
      FROM station_csv WHERE line_id <> (SELECT min(line_id) FROM station_csv))"""

TRIP_QUARANTINE_SQL = _with(TRIP_CTES) + "SELECT line_id, text AS line FROM trip_checked WHERE NOT ok"

STATION_QUARANTINE_SQL = _with(STATION_CTES) + "SELECT line_id, text AS line FROM station_checked WHERE NOT ok"

STATION_NET_FLOW_BY_HOUR_SQL = _with(TRIP_CTES) + """
SELECT station_id, hour, sum(d) AS departures, sum(a) AS arrivals, sum(d) - sum(a) AS net FROM (
  SELECT start_station_id AS station_id, date_trunc('hour', start_date) AS hour, 1 AS d, 0 AS a FROM trips
  UNION ALL
  SELECT end_station_id, date_trunc('hour', end_date), 0, 1 FROM trips)
GROUP BY station_id, hour"""

BIKE_RELOCATIONS_SQL = _with(TRIP_CTES) + """
, once AS (SELECT DISTINCT ON (text) * FROM trip_lines ORDER BY text, line_id),
walked AS (SELECT bike_id, start_station_id AS t,
                  lag(end_station_id) OVER (PARTITION BY bike_id ORDER BY start_date, trip_id, line_id) AS f FROM once)
SELECT f AS from_station_id, t AS to_station_id, count(*) AS moves, count(DISTINCT bike_id) AS bikes
FROM walked WHERE f <> t GROUP BY 1, 2"""

REFERENCE_SQL = {
    "bike_relocations": BIKE_RELOCATIONS_SQL,
    "station_net_flow_by_hour": STATION_NET_FLOW_BY_HOUR_SQL,
    "trip_quarantine": TRIP_QUARANTINE_SQL,
    "station_quarantine": STATION_QUARANTINE_SQL,
    "ingest_trips": INGEST_TRIPS_SQL,
    "ingest_stations": INGEST_STATIONS_SQL,
    "ingest_audit": INGEST_AUDIT_SQL,
    "fleet_size": FLEET_SIZE_SQL,
    "busiest_bike": BUSIEST_BIKE_SQL,
    "heavy_users": HEAVY_USERS_SQL,
    "farthest_station_pair": FARTHEST_STATION_PAIR_SQL,
    "avg_duration_by_station": AVG_DURATION_BY_STATION_SQL,
    "first_trip_per_station": FIRST_TRIP_PER_STATION_SQL,
    "top_stations_by_mean_duration": TOP_STATIONS_BY_MEAN_DURATION_SQL,
    "station_duration_report": STATION_DURATION_REPORT_SQL,
    "trips_with_stations": TRIPS_WITH_STATIONS_SQL,
    "trip_distances": TRIP_DISTANCES_SQL,
    "bike_station_visits": BIKE_STATION_VISITS_SQL,
    "trips_in_time_range": TRIPS_IN_TIME_RANGE_SQL,
    "station_trip_timelines": STATION_TRIP_TIMELINES_SQL,
    "trip_profile": TRIP_PROFILE_SQL,
    "complete_trips": COMPLETE_TRIPS_SQL,
    "station_pairs_used": STATION_PAIRS_USED_SQL,
    "stations_touched": STATIONS_TOUCHED_SQL,
    "station_visits_bag": STATION_VISITS_BAG_SQL,
    "two_way_stations": TWO_WAY_STATIONS_SQL,
    "start_only_stations": START_ONLY_STATIONS_SQL,
    "subscriber_mean_duration_by_hour": SUBSCRIBER_MEAN_DURATION_BY_HOUR_SQL,
    "station_flow_matvec": STATION_FLOW_MATVEC_SQL,
    "flow_matvec_sparse": FLOW_MATVEC_SPARSE_SQL,
    "two_hop_station_flows": TWO_HOP_STATION_FLOWS_SQL,
    "trip_flows_by_city": TRIP_FLOWS_BY_CITY_SQL,
    "median_duration_by_bike": MEDIAN_DURATION_BY_BIKE_SQL,
    "station_duration_stats": STATION_DURATION_STATS_SQL,
    "bike_path": BIKE_PATH_SQL,
    "bike_share_report": BIKE_SHARE_REPORT_SQL,
    "split_station_fields": SPLIT_STATION_FIELDS_SQL,
}
