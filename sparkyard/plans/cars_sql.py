"""Reference SQL (DuckDB) stating the results of the car, trade and shape jobs."""

from sparkyard.plans.bikeshare_sql import _with

NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def _num(i: int) -> str:
    return f"CASE WHEN f[{i}] = '' THEN 0.0 WHEN regexp_full_match(f[{i}], '{NUM}') THEN try_cast(f[{i}] AS DOUBLE) END"


CAR_CTES = f"""
car_fields AS (SELECT line_id, line, string_split_regex(line, '[,;]\\s*') AS f FROM car_event_lines),
car_parsed AS (
  SELECT line_id, len(f) AS n, f[2] AS id, f[1] AS car_id,
    CASE WHEN regexp_full_match(f[23], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[+-][0-9]{{4}}')
         THEN try_strptime(f[23], '%Y-%m-%dT%H:%M:%S%z') END AS ts,
    {_num(21)} AS lon, {_num(22)} AS lat, {_num(8)} AS consumption, {_num(10)} AS speed, {_num(13)} AS throttle,
    {_num(20)} AS engine_load
  FROM car_fields),
car_lines AS (
  SELECT * FROM car_parsed WHERE n = 23 AND ts IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
    AND consumption IS NOT NULL AND speed IS NOT NULL AND throttle IS NOT NULL AND engine_load IS NOT NULL),
car_events AS (SELECT DISTINCT ON (car_id, id) * FROM car_lines ORDER BY car_id, id, line_id)
"""

LABEL = "CASE WHEN erraticness < 2.5 THEN 'calm' WHEN erraticness < 5 THEN 'busy' WHEN erraticness IS NOT NULL THEN 'crazy' END"

INGEST_CAR_EVENTS_SQL = _with(CAR_CTES) + (
    "SELECT line_id, id, car_id, ts, lon, lat, consumption, speed, throttle, engine_load FROM car_lines")

DRIVING_SESSIONS_SQL = _with(CAR_CTES) + f"""
, gaps AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY car_id ORDER BY ts) IS NULL
                          OR ts - lag(ts) OVER (PARTITION BY car_id ORDER BY ts) > INTERVAL 15 SECOND
                     THEN 1 ELSE 0 END AS new_session FROM car_events),
numbered AS (SELECT *, sum(new_session) OVER (PARTITION BY car_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS s FROM gaps),
sessions AS (SELECT car_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
                    CAST(trunc(max(speed)) AS INTEGER) AS max_speed, stddev_pop(throttle) AS erraticness
             FROM numbered GROUP BY car_id, s)
SELECT *, {LABEL} AS label FROM sessions"""


def _segments(need_stop_before: bool) -> str:
    extra = " AND stops_before > 0" if need_stop_before else ""
    return _with(CAR_CTES) + f"""
, counted AS (
  SELECT *, coalesce(sum(CASE WHEN speed = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY car_id ORDER BY ts, id
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS stops_before,
         sum(CASE WHEN speed = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY car_id) AS stops_total
  FROM car_events),
segs AS (
  SELECT car_id, min(ts) AS segment_start, count(*) AS events, CAST(trunc(max(speed)) AS INTEGER) AS max_speed,
         stddev_pop(throttle) AS erraticness
  FROM counted WHERE speed <> 0 AND stops_before < stops_total{extra} GROUP BY car_id, stops_before)
SELECT *, {LABEL} AS label FROM segs"""


STOP_SEGMENTS_SQL = _segments(False)
BOUNDED_SEGMENTS_SQL = _segments(True)

DRIVING_SEGMENTS_PER_CAR_HOUR_SQL = f"""
SELECT car_id, date_trunc('hour', segment_start) AS window_start, count(*) AS segments, avg(events) AS mean_length
FROM ({STOP_SEGMENTS_SQL}) GROUP BY 1, 2"""

CAR_EVENT_SORT_SQL = _with(CAR_CTES) + """
, tagged AS (SELECT *, max(ts) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
             FROM car_lines)
SELECT car_id, row_number() OVER (PARTITION BY car_id ORDER BY ts, id, line_id) AS seq, line_id, id, ts
FROM tagged WHERE wm IS NULL OR ts >= wm - INTERVAL 30 SECOND"""

CAR_EVENTS_PER_SECOND_SQL = _with(CAR_CTES) + """
SELECT date_trunc('second', ts) AS window_start, car_id, count(*) AS events FROM car_events GROUP BY 1, 2"""

TRADE_CTE = ("t AS (SELECT DISTINCT ON (trade_id) * FROM trades ORDER BY trade_id, ingest_time, "
             "customer_id NULLS LAST, trade_time NULLS LAST, trade_info NULLS LAST)")

ASOF_PROFILE_JOIN_SQL = _with(TRADE_CTE) + """
SELECT DISTINCT ON (t.trade_id) t.trade_id, t.customer_id, t.trade_time, t.trade_info, p.version_id, p.customer_info
FROM t LEFT JOIN trader_profiles p ON p.customer_id = t.customer_id AND p.valid_from <= t.trade_time
ORDER BY t.trade_id, p.valid_from DESC NULLS LAST, p.ingest_time DESC, p.version_id DESC"""

LATEST_PROFILE_JOIN_SQL = _with(TRADE_CTE) + """
SELECT DISTINCT ON (t.trade_id) t.trade_id, t.customer_id, t.trade_time, p.version_id, p.customer_info
FROM t LEFT JOIN trader_profiles p ON p.customer_id = t.customer_id AND p.ingest_time <= t.ingest_time
ORDER BY t.trade_id, p.ingest_time DESC NULLS LAST, p.version_id DESC"""

MATCH_PAIR_RULES_SQL = """
SELECT r.color, 1 AS rule_id, r.seq AS first_seq, min(t.seq) AS second_seq
FROM shape_stream r JOIN shape_stream t ON r.color IS NOT DISTINCT FROM t.color AND t.seq > r.seq
  AND t.shape = 'triangle'
WHERE r.shape = 'rectangle' GROUP BY r.color, r.seq"""

CAR_QUARANTINE_SQL = _with(CAR_CTES) + """
SELECT f.line_id, f.line FROM car_fields f
WHERE f.line_id NOT IN (SELECT line_id FROM car_lines)"""

REFERENCE_SQL = {
    "car_quarantine": CAR_QUARANTINE_SQL,
    "ingest_car_events": INGEST_CAR_EVENTS_SQL,
    "driving_sessions": DRIVING_SESSIONS_SQL,
    "stop_segments": STOP_SEGMENTS_SQL,
    "bounded_segments": BOUNDED_SEGMENTS_SQL,
    "driving_segments_per_car_hour": DRIVING_SEGMENTS_PER_CAR_HOUR_SQL,
    "car_event_sort": CAR_EVENT_SORT_SQL,
    "car_events_per_second": CAR_EVENTS_PER_SECOND_SQL,
    "asof_profile_join": ASOF_PROFILE_JOIN_SQL,
    "latest_profile_join": LATEST_PROFILE_JOIN_SQL,
    "match_pair_rules": MATCH_PAIR_RULES_SQL,
}
