"""The jobs' results restated as plain SQL over the stored tables.

Each constant is a query for DuckDB over views named like the tables
(``state_vectors``, ``airports``, ``airlines``) and states what the Spark job of
the same name returns. The test suite runs both and compares them; the SQL
compares every pair of airport and aircraft and sorts whole groups, which is
fine for test-sized tables and is exactly what the Spark jobs avoid.
"""

# Staged history: units and blank codes to null.
STAGED = """
SELECT icao24, nullif(callsign, '') AS callsign, origin_country, longitude, latitude, baro_altitude,
       CAST(round(baro_altitude * 3.28084) AS BIGINT) AS altitude_ft, on_ground, velocity,
       CAST(round(velocity * 1.94384) AS BIGINT) AS speed_kts, vertical_rate,
       CAST(round(vertical_rate * 196.85) AS BIGINT) AS vertical_rate_fpm,
       nullif(squawk, '') AS squawk, batch_time
FROM state_vectors
"""

LATEST_SNAPSHOT = """
SELECT * FROM state_vectors WHERE batch_time = (SELECT max(batch_time) FROM state_vectors)
"""

STAGING_NORMALIZE = STAGED

EMERGENCY_LABEL = """
SELECT icao24, batch_time, squawk,
       CASE squawk WHEN '7500' THEN 'Hijack (7500)' WHEN '7600' THEN 'Radio failure (7600)'
                   WHEN '7700' THEN 'General emergency (7700)' END AS alert
FROM state_vectors
"""

_AIRLINE_DIM = "(SELECT icao, min(name) AS name FROM airlines WHERE icao IS NOT NULL GROUP BY icao)"
_PREFIX = "CASE WHEN length(nullif({c}, '')) >= 3 THEN upper(substr({c}, 1, 3)) END"

AIRLINE_LOOKUP = f"""
SELECT s.icao24, s.batch_time, s.callsign, d.name AS airline
FROM state_vectors s LEFT JOIN {_AIRLINE_DIM} d ON d.icao = {_PREFIX.format(c='s.callsign')}
"""

_KM = """CAST(round(6371 * acos(greatest(-1, least(1,
    cos(radians(p.latitude)) * cos(radians(a.latitude)) * cos(radians(a.longitude) - radians(p.longitude))
    + sin(radians(p.latitude)) * sin(radians(a.latitude)))))) AS BIGINT)"""
_AIRPORTS = "(SELECT iata, latitude, longitude FROM airports WHERE latitude IS NOT NULL AND longitude IS NOT NULL)"


def _nearest(points: str, key: str) -> str:
    """Nearest airport per point by brute force over every pair."""
    return f"""(SELECT p.*, a.iata AS nearest_airport, {_KM} AS nearest_airport_km
       FROM ({points}) p, {_AIRPORTS} a
       QUALIFY row_number() OVER (PARTITION BY {key}
                                  ORDER BY nearest_airport_km, a.iata ASC NULLS LAST) = 1)"""


NEAREST_AIRPORT = f"""
SELECT icao24, nearest_airport, nearest_airport_km
FROM {_nearest(LATEST_SNAPSHOT, 'p.icao24')}
"""

HISTORY_NEAREST_AIRPORT = f"""
SELECT icao24, batch_time, nearest_airport, nearest_airport_km
FROM {_nearest('SELECT icao24, batch_time, latitude, longitude FROM state_vectors', 'p.icao24, p.batch_time')}
"""


def _current(snapshot_filter: str) -> str:
    staged = f"SELECT * FROM ({STAGED}) WHERE {snapshot_filter}"
    return f"""
SELECT n.icao24, n.callsign, n.origin_country, n.longitude, n.latitude, n.baro_altitude, n.altitude_ft,
       n.on_ground, n.velocity, n.speed_kts, n.vertical_rate, n.vertical_rate_fpm, n.squawk, n.batch_time,
       d.name AS airline,
       CASE n.squawk WHEN '7500' THEN 'Hijack (7500)' WHEN '7600' THEN 'Radio failure (7600)'
                     WHEN '7700' THEN 'General emergency (7700)' END AS alert,
       n.nearest_airport, n.nearest_airport_km
FROM {_nearest(staged, 'p.icao24')} n
LEFT JOIN {_AIRLINE_DIM} d ON d.icao = {_PREFIX.format(c='n.callsign')}
"""


FLIGHTS_CURRENT = _current("batch_time = (SELECT max(batch_time) FROM state_vectors)")
MART_REFRESH = FLIGHTS_CURRENT
MARTS_TRANSFORM = FLIGHTS_CURRENT
FLIGHTS_AS_OF = _current(
    "batch_time = (SELECT max(batch_time) FROM state_vectors WHERE batch_time <= 1793620800)")

FLIGHT_LISTING = f"""
SELECT icao24, callsign, airline, origin_country, altitude_ft, speed_kts, vertical_rate_fpm, on_ground,
       squawk, alert, nearest_airport, nearest_airport_km
FROM ({FLIGHTS_CURRENT})
"""

ACTIVE_ALERTS = f"""
SELECT icao24, alert, coalesce(callsign, icao24) AS ident, coalesce(airline, origin_country) AS operator,
       nearest_airport, nearest_airport_km
FROM ({FLIGHTS_CURRENT}) WHERE alert IS NOT NULL
"""

_RULES = [
    ("Steep descent", "Steep descent (< -2500 fpm)", "vertical_rate_fpm <= -2500"),
    ("Steep climb", "Steep climb (> 3000 fpm)", "vertical_rate_fpm >= 3000"),
    ("Overspeed", "Overspeed (≥ 650 kts)", "speed_kts >= 650"),
    ("Extreme altitude", "Extreme altitude (≥ 50000 ft)", "altitude_ft >= 50000"),
]

ANOMALY_FLAGS = "\nUNION ALL\n".join(
    f"""SELECT '{label}' AS anomaly, icao24, callsign, airline, origin_country, altitude_ft, speed_kts,
       vertical_rate_fpm, on_ground, nearest_airport FROM ({FLIGHTS_CURRENT}) WHERE {pred}"""
    for _, label, pred in _RULES)

ANOMALY_COUNTS = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS rule, CAST(count(*) FILTER (WHERE {pred}) AS BIGINT) AS aircraft
       FROM ({STAGED}) WHERE batch_time = (SELECT max(batch_time) FROM state_vectors)"""
    for name, _, pred in _RULES)

ANOMALY_HISTORY = "\nUNION ALL\n".join(
    f"""SELECT '{label}' AS anomaly, icao24, batch_time, callsign, altitude_ft, speed_kts, vertical_rate_fpm,
       on_ground FROM ({STAGED}) WHERE {pred}"""
    for _, label, pred in _RULES)

ANOMALY_TREND = "\nUNION ALL\n".join(
    f"""SELECT batch_time, '{name}' AS rule, CAST(count(*) FILTER (WHERE {pred}) AS BIGINT) AS aircraft
       FROM ({STAGED}) GROUP BY batch_time"""
    for name, _, pred in _RULES)

MAP_POINTS = f"""
WITH c AS ({FLIGHTS_CURRENT})
SELECT 'all' AS layer, icao24, latitude AS lat, longitude AS lon FROM c
UNION ALL SELECT 'alert', icao24, latitude, longitude FROM c WHERE alert IS NOT NULL
""" + "".join(f"\nUNION ALL SELECT 'anomaly', icao24, latitude, longitude FROM c WHERE {pred}"
              for _, _, pred in _RULES)


def _top(select_key: str, source: str, key: str) -> str:
    return f"""
SELECT {key}, CAST(count(*) AS BIGINT) AS aircraft FROM (SELECT {select_key} AS {key} FROM ({source}))
WHERE {key} IS NOT NULL GROUP BY {key} ORDER BY aircraft DESC, {key} ASC LIMIT 10
"""


TOP_AIRLINES = _top("coalesce(airline, 'Other / GA')", FLIGHTS_CURRENT, "airline")
BUSIEST_HUBS = _top("nearest_airport", FLIGHTS_CURRENT, "nearest_airport")
TOP_COUNTRIES = _top("origin_country", LATEST_SNAPSHOT, "origin_country")

TRAFFIC_DENSITY_GRID = f"""
SELECT CAST(floor(latitude) AS INTEGER) AS cell_lat, CAST(floor(longitude) AS INTEGER) AS cell_lon,
       CAST(count(*) AS BIGINT) AS aircraft, CAST(count(*) FILTER (WHERE NOT on_ground) AS BIGINT) AS airborne
FROM ({LATEST_SNAPSHOT}) GROUP BY ALL
"""

_EMERGENCY = "squawk IN ('7500', '7600', '7700')"

METRICS_BACKFILL = f"""
SELECT batch_time, make_timestamp(batch_time * 1000000) AS snapshot_ts,
       CAST(count(*) AS BIGINT) AS total_aircraft,
       CAST(count(*) FILTER (WHERE NOT on_ground) AS BIGINT) AS airborne,
       CAST(count(*) FILTER (WHERE on_ground) AS BIGINT) AS on_ground,
       CAST(count(DISTINCT origin_country) AS BIGINT) AS countries,
       CAST(round(avg(altitude_ft)) AS BIGINT) AS avg_altitude_ft,
       CAST(round_even(round(quantile_cont(altitude_ft, 0.95), 6), 0) AS BIGINT) AS p95_altitude_ft,
       CAST(round(avg(speed_kts)) AS BIGINT) AS avg_speed_kts,
       CAST(count(*) FILTER (WHERE {_EMERGENCY}) AS BIGINT) AS emergencies
FROM ({STAGED}) GROUP BY batch_time
"""
METRICS_APPEND = METRICS_BACKFILL

ACTIVITY_METRICS = f"""
SELECT * FROM ({METRICS_BACKFILL}) WHERE batch_time = (SELECT max(batch_time) FROM state_vectors)
"""

LATEST_KPIS = f"""
SELECT total_aircraft, airborne, on_ground, countries, coalesce(avg_altitude_ft, 0) AS avg_altitude_ft,
       coalesce(emergencies, 0) AS emergencies
FROM ({ACTIVITY_METRICS})
"""

ACTIVITY_TREND = f"SELECT snapshot_ts, airborne, avg_altitude_ft FROM ({METRICS_BACKFILL})"


def _pct(k: str) -> str:
    return f"CAST((2000 * ({k}) + count(*)) // (2 * count(*)) AS DOUBLE) / 10"


QUALITY_REPORT = f"""
SELECT batch_time, make_timestamp(batch_time * 1000000) AS snapshot_ts, CAST(count(*) AS BIGINT) AS rows,
       {_pct("count(*) FILTER (WHERE baro_altitude IS NOT NULL)")} AS altitude_cov,
       {_pct("count(*) FILTER (WHERE callsign IS NOT NULL AND callsign <> '')")} AS callsign_cov,
       {_pct("count(*) FILTER (WHERE squawk IS NOT NULL)")} AS squawk_cov,
       {_pct("count(*) FILTER (WHERE time_position IS NOT NULL AND batch_time - time_position <= 30)")}
         AS fresh_pos_pct
FROM state_vectors GROUP BY batch_time
"""

FIELD_COVERAGE = f"""
SELECT batch_time, snapshot_ts, rows, altitude_cov, callsign_cov, squawk_cov FROM ({QUALITY_REPORT})
"""
POSITION_FRESHNESS = f"SELECT batch_time, fresh_pos_pct FROM ({QUALITY_REPORT})"
QUALITY_TREND = f"SELECT batch_time, snapshot_ts, altitude_cov, fresh_pos_pct, rows FROM ({QUALITY_REPORT})"

RECENT_BATCHES = f"""
SELECT snapshot_ts, rows, altitude_cov, callsign_cov, squawk_cov, fresh_pos_pct,
       altitude_cov < 90 AS below_threshold
FROM ({QUALITY_REPORT}) ORDER BY batch_time DESC LIMIT 20
"""

BATCH_AGE = """
SELECT age_s, printf('%dm %ds', age_s // 60, age_s - 60 * (age_s // 60)) AS age_text
FROM (SELECT CAST(1793664600 - max(batch_time) AS BIGINT) AS age_s FROM state_vectors)
WHERE age_s IS NOT NULL
"""

QUALITY_GATE = f"""
WITH q AS (SELECT *, CAST(1793664600 - batch_time AS BIGINT) AS age_s FROM ({QUALITY_REPORT})
           WHERE batch_time = (SELECT max(batch_time) FROM state_vectors)),
p AS (SELECT *, list_filter([
        CASE WHEN age_s > 900 THEN printf('latest batch is %dm old (> 15m)', age_s // 60) END,
        CASE WHEN altitude_cov < 90 THEN printf('altitude coverage %.1f%% (< 90%%)', altitude_cov) END],
        lambda x: x IS NOT NULL) AS problems FROM q)
SELECT batch_time, age_s, rows, altitude_cov, fresh_pos_pct, len(problems) = 0 AS healthy, problems FROM p
"""

HOURLY_ACTIVITY = f"""
WITH s AS (SELECT batch_time, batch_time - batch_time % 3600 AS hour, count(*) AS n,
                  count(*) FILTER (WHERE {_EMERGENCY}) AS em
           FROM state_vectors GROUP BY batch_time),
h AS (SELECT hour, count(*) AS snapshots, avg(n) AS avg_aircraft, max(n) AS max_aircraft, sum(em) AS em
      FROM s GROUP BY hour),
d AS (SELECT batch_time - batch_time % 3600 AS hour, count(DISTINCT icao24) AS distinct_aircraft
      FROM state_vectors GROUP BY 1)
SELECT make_timestamp(h.hour * 1000000) AS hour_start, CAST(snapshots AS BIGINT) AS snapshots,
       CAST(avg_aircraft AS DOUBLE) AS avg_aircraft, CAST(max_aircraft AS BIGINT) AS max_aircraft,
       CAST(distinct_aircraft AS BIGINT) AS distinct_aircraft, CAST(em AS BIGINT) AS emergency_rows
FROM h JOIN d USING (hour)
"""

AIRCRAFT_LAST_SEEN = """
WITH g AS (SELECT icao24, min(batch_time) AS first_seen, max(batch_time) AS last_seen,
                  CAST(count(*) AS BIGINT) AS snapshots FROM state_vectors GROUP BY icao24)
SELECT g.*, s.callsign, s.longitude, s.latitude, s.baro_altitude, s.on_ground
FROM g JOIN state_vectors s ON s.icao24 = g.icao24 AND s.batch_time = g.last_seen
"""

_STEP_KM = """6371 * acos(greatest(-1, least(1,
    cos(radians(plat)) * cos(radians(latitude)) * cos(radians(longitude) - radians(plon))
    + sin(radians(plat)) * sin(radians(latitude)))))"""
_W = "WINDOW w AS (PARTITION BY icao24 ORDER BY batch_time)"
_RUN = "OVER (PARTITION BY icao24 ORDER BY batch_time ROWS UNBOUNDED PRECEDING)"

FLIGHT_SEGMENTS = f"""
WITH r AS (SELECT icao24, batch_time, latitude, longitude, nullif(callsign, '') AS callsign,
                  CAST(round(baro_altitude * 3.28084) AS BIGINT) AS altitude_ft,
                  lag(batch_time) OVER w AS pbt, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
           FROM state_vectors {_W}),
b AS (SELECT *, (pbt IS NULL OR batch_time - pbt > 900) AS brk FROM r),
s AS (SELECT *, sum(CASE WHEN brk THEN 1 ELSE 0 END) {_RUN} AS seg,
             CASE WHEN NOT brk THEN {_STEP_KM} END AS step FROM b)
SELECT icao24, min(batch_time) AS segment_start, max(batch_time) AS segment_end,
       CAST(count(*) AS BIGINT) AS rows,
       (array_agg(callsign ORDER BY batch_time) FILTER (WHERE callsign IS NOT NULL))[1] AS callsign,
       max(altitude_ft) AS max_altitude_ft, coalesce(sum(step), 0.0) AS distance_km
FROM s GROUP BY icao24, seg
"""

POSITION_JUMPS = f"""
WITH r AS (SELECT icao24, batch_time, latitude, longitude, lag(batch_time) OVER w AS pbt,
                  lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon FROM state_vectors {_W}),
d AS (SELECT icao24, pbt AS from_batch_time, batch_time AS to_batch_time, {_STEP_KM} AS distance_km
      FROM r WHERE pbt IS NOT NULL),
k AS (SELECT *, distance_km / ((to_batch_time - from_batch_time) / 3600.0) AS implied_kmh FROM d)
SELECT * FROM k WHERE implied_kmh > 2000
"""

EMERGENCY_EPISODES = f"""
WITH r AS (SELECT icao24, batch_time, squawk, lag(batch_time) OVER w AS pbt, lag(squawk) OVER w AS psq
           FROM state_vectors {_W}),
f AS (SELECT *, coalesce({_EMERGENCY}, false) AS em FROM r),
g AS (SELECT *, sum(CASE WHEN em AND (pbt IS NULL OR psq IS DISTINCT FROM squawk OR batch_time - pbt > 900)
                    THEN 1 ELSE 0 END) {_RUN} AS ep FROM f)
SELECT icao24, squawk,
       CASE squawk WHEN '7500' THEN 'Hijack (7500)' WHEN '7600' THEN 'Radio failure (7600)'
                   WHEN '7700' THEN 'General emergency (7700)' END AS alert,
       min(batch_time) AS start_batch_time, max(batch_time) AS end_batch_time, CAST(count(*) AS BIGINT) AS rows
FROM g WHERE em GROUP BY icao24, ep, squawk
"""

_BEFORE = "OVER (PARTITION BY icao24, seg ORDER BY batch_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_AFTER = "OVER (PARTITION BY icao24, seg ORDER BY batch_time ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)"

ALTITUDE_GAP_FILL = f"""
WITH r AS (SELECT icao24, batch_time, baro_altitude, on_ground, lag(batch_time) OVER w AS pbt
           FROM state_vectors {_W}),
s AS (SELECT *, sum(CASE WHEN pbt IS NULL OR batch_time - pbt > 900 THEN 1 ELSE 0 END) {_RUN} AS seg FROM r),
k AS (SELECT *,
        last_value(CASE WHEN baro_altitude IS NOT NULL THEN batch_time END IGNORE NULLS) {_BEFORE} AS tp,
        last_value(baro_altitude IGNORE NULLS) {_BEFORE} AS ap,
        first_value(CASE WHEN baro_altitude IS NOT NULL THEN batch_time END IGNORE NULLS) {_AFTER} AS tq,
        first_value(baro_altitude IGNORE NULLS) {_AFTER} AS aq
      FROM s)
SELECT icao24, batch_time, ap + (aq - ap) * ((batch_time - tp) / (tq - tp)) AS baro_altitude_filled
FROM k WHERE baro_altitude IS NULL AND on_ground = false AND tp IS NOT NULL AND tq IS NOT NULL
"""

SNAPSHOT_GAPS = """
WITH s AS (SELECT DISTINCT batch_time FROM state_vectors),
p AS (SELECT lag(batch_time) OVER (ORDER BY batch_time) AS a, batch_time AS b FROM s)
SELECT a AS gap_start, b AS gap_end, b - a AS gap_s, CAST(round((b - a) / 300.0) AS BIGINT) - 1 AS missing
FROM p WHERE b - a > 450
"""

SNAPSHOT_ARRIVALS = """
WITH s AS (SELECT batch_time, min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested,
                  CAST(count(*) AS BIGINT) AS rows FROM state_vectors GROUP BY batch_time),
l AS (SELECT s.*, (SELECT CAST(count(*) AS BIGINT) FROM state_vectors v
                   WHERE v.batch_time = s.batch_time AND v.ingested_at > s.first_ingested) AS rows_added_later
      FROM s)
SELECT batch_time, first_ingested, last_ingested, rows, rows_added_later,
       coalesce(min(first_ingested) OVER (ORDER BY batch_time DESC ROWS BETWEEN UNBOUNDED PRECEDING
                                          AND 1 PRECEDING) < first_ingested, false) AS arrived_late,
       CAST(trunc((epoch_us(first_ingested) - batch_time * 1000000) / 1000000.0) AS BIGINT) AS delay_s
FROM l
"""

SNAPSHOT_CHANGES = """
WITH b AS (SELECT max(batch_time) AS b1 FROM state_vectors),
c AS (SELECT max(batch_time) AS b0 FROM state_vectors, b WHERE batch_time < b1),
n AS (SELECT DISTINCT icao24 FROM state_vectors, b WHERE batch_time = b1),
o AS (SELECT DISTINCT icao24 FROM state_vectors, c WHERE batch_time = b0)
SELECT icao24, 'appeared' AS change, (SELECT b1 FROM b) AS batch_time FROM n
WHERE icao24 NOT IN (SELECT icao24 FROM o) AND (SELECT b0 FROM c) IS NOT NULL
UNION ALL
SELECT icao24, 'disappeared', (SELECT b0 FROM c) FROM o WHERE icao24 NOT IN (SELECT icao24 FROM n)
"""

HUB_TRAFFIC_BY_SNAPSHOT = f"""
SELECT batch_time, nearest_airport, CAST(count(*) AS BIGINT) AS aircraft,
       CAST(count(*) FILTER (WHERE NOT on_ground) AS BIGINT) AS airborne
FROM {_nearest('SELECT icao24, batch_time, latitude, longitude, on_ground FROM state_vectors',
               'p.icao24, p.batch_time')}
WHERE nearest_airport IS NOT NULL GROUP BY batch_time, nearest_airport
"""

AIRLINE_ACTIVITY_BY_SNAPSHOT = f"""
SELECT s.batch_time, coalesce(d.name, 'Other / GA') AS airline, CAST(count(*) AS BIGINT) AS aircraft,
       CAST(count(*) FILTER (WHERE NOT s.on_ground) AS BIGINT) AS airborne
FROM state_vectors s LEFT JOIN {_AIRLINE_DIM} d ON d.icao = {_PREFIX.format(c='s.callsign')}
GROUP BY 1, 2
"""

COUNTRY_ACTIVITY_BY_SNAPSHOT = f"""
SELECT batch_time, origin_country, CAST(count(*) AS BIGINT) AS aircraft,
       CAST(count(*) FILTER (WHERE NOT on_ground) AS BIGINT) AS airborne,
       CAST(count(*) FILTER (WHERE {_EMERGENCY}) AS BIGINT) AS emergencies
FROM state_vectors WHERE origin_country IS NOT NULL GROUP BY batch_time, origin_country
"""

UNMATCHED_CALLSIGN_PREFIXES = """
WITH r AS (SELECT upper(substr(callsign, 1, 3)) AS prefix, icao24 FROM state_vectors WHERE length(callsign) >= 3)
SELECT prefix, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT icao24) AS BIGINT) AS aircraft
FROM r WHERE regexp_full_match(prefix, '[A-Z]{3}')
  AND prefix NOT IN (SELECT icao FROM airlines WHERE icao IS NOT NULL)
GROUP BY prefix
"""

HUB_RADIUS_TRAFFIC = f"""
WITH p AS ({LATEST_SNAPSHOT}),
a AS (SELECT iata, latitude, longitude FROM airports
      WHERE iata IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
d AS (SELECT a.iata, p.icao24, p.on_ground, {_KM} AS km FROM p, a)
SELECT iata, CAST(count(DISTINCT icao24) AS BIGINT) AS aircraft,
       CAST(count(DISTINCT icao24) FILTER (WHERE NOT on_ground) AS BIGINT) AS airborne
FROM d WHERE km <= 50 GROUP BY iata
"""

_BLANK = "({c} IS NULL OR regexp_full_match({c}, '\\s*'))"

SEED_VALIDATION = f"""
WITH ap AS (SELECT 'airports' AS dim, iata AS code, name, latitude, longitude FROM airports),
al AS (SELECT 'airlines' AS dim, icao AS code, name, 0.0 AS latitude, 0.0 AS longitude FROM airlines),
u AS (SELECT * FROM ap UNION ALL SELECT * FROM al)
SELECT dim, NULL AS code, 'missing_code' AS issue, CAST(count(*) AS BIGINT) AS rows FROM u
WHERE {_BLANK.format(c='code')} GROUP BY dim
UNION ALL
SELECT dim, code, 'duplicate_code', CAST(count(*) AS BIGINT) FROM u WHERE code IS NOT NULL
GROUP BY dim, code HAVING count(*) > 1
UNION ALL
SELECT dim, code, 'missing_coordinates', CAST(count(*) AS BIGINT) FROM ap
WHERE latitude IS NULL OR longitude IS NULL GROUP BY dim, code
UNION ALL
SELECT dim, code, 'missing_name', CAST(count(*) AS BIGINT) FROM u WHERE {_BLANK.format(c='name')}
GROUP BY dim, code
"""

WAREHOUSE_INIT = """
SELECT 'state_vectors' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM state_vectors
UNION ALL SELECT 'airports', CAST(count(*) AS BIGINT) FROM airports
UNION ALL SELECT 'airlines', CAST(count(*) AS BIGINT) FROM airlines
UNION ALL SELECT 'flights_current', CAST(0 AS BIGINT)
UNION ALL SELECT 'activity_metrics', CAST(0 AS BIGINT)
"""

SEED_LOAD = """
SELECT 'airports' AS dim, iata AS code, name, country, latitude, longitude FROM airports
UNION ALL
SELECT 'airlines', icao, name, CAST(NULL AS VARCHAR), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM airlines
"""

SCHEMA_EVOLVE = "SELECT * FROM state_vectors"

LATEST_STATE_MERGE = """
SELECT icao24, batch_time, callsign, origin_country, longitude, latitude, baro_altitude, on_ground, velocity, squawk
FROM state_vectors QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY batch_time DESC) = 1
"""

EMERGENCY_ALERT_STREAM = f"""
SELECT icao24, squawk,
       CASE squawk WHEN '7500' THEN 'Hijack (7500)' WHEN '7600' THEN 'Radio failure (7600)'
                   WHEN '7700' THEN 'General emergency (7700)' END AS alert,
       min(ingested_at) AS first_ingested_at, min(batch_time) AS first_batch_time
FROM state_vectors WHERE {_EMERGENCY} GROUP BY icao24, squawk
"""

LOST_CONTACT_STREAM = """
WITH times AS (SELECT DISTINCT batch_time FROM state_vectors),
due AS (SELECT a.batch_time, min(b.batch_time) AS alert_batch_time
        FROM times a JOIN times b ON b.batch_time > a.batch_time + 900 GROUP BY a.batch_time)
SELECT DISTINCT icao24, batch_time AS last_batch_time, alert_batch_time, callsign, longitude, latitude
FROM state_vectors s JOIN due USING (batch_time)
WHERE on_ground = false AND NOT EXISTS (
    SELECT 1 FROM state_vectors n
    WHERE n.icao24 = s.icao24 AND n.batch_time > s.batch_time AND n.batch_time <= due.alert_batch_time)
"""

STREAM_QUALITY_ALERTS = f"""
SELECT batch_time, rows, altitude_cov FROM ({QUALITY_REPORT}) WHERE altitude_cov < 90
"""

# -- landed documents -------------------------------------------------------------
# Decoding rules in DuckDB's JSON functions: a slot ``s`` of a state array.


def _str(s: str) -> str:
    return (f"CASE WHEN {s} IS NULL OR json_type({s}) = 'NULL' THEN NULL "
            f"WHEN json_type({s}) = 'VARCHAR' THEN nullif(regexp_replace({s} ->> '$', '^\\s+|\\s+$', '', 'g'), '') "
            f"ELSE nullif(regexp_replace(CAST({s} AS VARCHAR), '^\\s+|\\s+$', '', 'g'), '') END")


def _long(s: str) -> str:
    return (f"CASE WHEN json_type({s}) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(CAST({s} AS VARCHAR) AS BIGINT) "
            f"WHEN json_type({s}) = 'DOUBLE' THEN TRY_CAST(trunc(CAST(CAST({s} AS VARCHAR) AS DOUBLE)) AS BIGINT) "
            f"WHEN json_type({s}) = 'VARCHAR' AND regexp_full_match({s} ->> '$', '\\s*[+-]?[0-9]+\\s*') "
            f"THEN TRY_CAST(trim({s} ->> '$') AS BIGINT) END")


def _double(s: str) -> str:
    d = (f"CASE WHEN json_type({s}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(CAST({s} AS VARCHAR) AS DOUBLE) "
         f"WHEN json_type({s}) = 'VARCHAR' AND regexp_full_match({s} ->> '$', "
         f"'\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
         f"THEN TRY_CAST(trim({s} ->> '$') AS DOUBLE) END")
    return f"CASE WHEN isfinite({d}) THEN {d} END"


def _bool(s: str) -> str:
    return (f"CASE WHEN {s} IS NULL OR json_type({s}) = 'NULL' THEN NULL "
            f"WHEN json_type({s}) = 'BOOLEAN' THEN CAST(CAST({s} AS VARCHAR) AS BOOLEAN) "
            f"WHEN json_type({s}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(CAST({s} AS VARCHAR) AS DOUBLE) <> 0 "
            f"WHEN json_type({s}) = 'VARCHAR' THEN ({s} ->> '$') <> '' ELSE true END")


_SLOT_SQL = [(0, "icao24", _str), (1, "callsign", _str), (2, "origin_country", _str),
             (3, "time_position", _long), (4, "last_contact", _long), (5, "longitude", _double),
             (6, "latitude", _double), (7, "baro_altitude", _double), (8, "on_ground", _bool),
             (9, "velocity", _double), (10, "true_track", _double), (11, "vertical_rate", _double),
             (14, "squawk", _str)]
_DECODED_COLS = ", ".join(name for _, name, _ in _SLOT_SQL)

_DOCS = """
v AS (SELECT file_name, landed_at, CAST(body AS JSON) AS j FROM snapshot_docs WHERE json_valid(body)),
p AS (SELECT file_name, landed_at,
             CASE WHEN json_type(j -> '$.time') IN ('BIGINT', 'UBIGINT') THEN CAST(j ->> '$.time' AS BIGINT) END
               AS batch_time,
             CASE WHEN json_type(j -> '$.states') = 'ARRAY' THEN j -> '$.states' END AS states
      FROM v),
ok AS (SELECT * FROM p WHERE batch_time IS NOT NULL),
e AS (SELECT file_name, landed_at, batch_time, CAST(i AS INTEGER) AS pos, states -> i AS st
      FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(states), 0) AS BIGINT))) AS i FROM ok)),
dec AS (SELECT file_name, landed_at, batch_time, pos, coalesce(json_type(st) = 'ARRAY', false) AS is_state,
               """ + ", ".join(f"{fn(f'(st -> {slot})')} AS {name}" for slot, name, fn in _SLOT_SQL) + """
        FROM e)
"""

STATE_DECODE = f"""
WITH {_DOCS}
SELECT file_name, pos, batch_time, {_DECODED_COLS} FROM dec WHERE is_state
"""

POSITION_FILTER = f"""
WITH {_DOCS}
SELECT file_name, pos, batch_time, {_DECODED_COLS} FROM dec
WHERE is_state AND latitude IS NOT NULL AND longitude IS NOT NULL
"""

_WINNERS = f"""
w AS (SELECT * FROM dec WHERE is_state AND icao24 IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY icao24, batch_time ORDER BY landed_at, file_name, pos) = 1)
"""

FIRST_PER_KEY = f"""
WITH {_DOCS}, {_WINNERS}
SELECT file_name, pos, batch_time, {_DECODED_COLS} FROM w
"""

_POSITION_COLS = ("batch_time, icao24, callsign, origin_country, time_position, last_contact, longitude, latitude, "
                  "baro_altitude, on_ground, velocity, true_track, vertical_rate, squawk")

SNAPSHOT_LOAD = f"""
WITH {_DOCS}, {_WINNERS}
SELECT {_POSITION_COLS} FROM w
WHERE NOT EXISTS (SELECT 1 FROM state_vectors s WHERE s.icao24 = w.icao24 AND s.batch_time = w.batch_time)
"""

HISTORY_APPEND = f"""
SELECT {_POSITION_COLS} FROM state_vectors
UNION ALL
({SNAPSHOT_LOAD})
"""
STREAM_INGEST = HISTORY_APPEND

DECODE_QUARANTINE = f"""
WITH {_DOCS}
SELECT file_name, CAST(NULL AS INTEGER) AS pos, 'invalid_json' AS reason FROM snapshot_docs WHERE NOT json_valid(body)
UNION ALL
SELECT file_name, CAST(NULL AS INTEGER), 'missing_time' FROM p WHERE batch_time IS NULL
UNION ALL
SELECT file_name, pos, CASE WHEN NOT is_state THEN 'null_state' ELSE 'missing_icao24' END FROM dec
WHERE NOT is_state OR icao24 IS NULL
"""

LANDING_INVENTORY = f"""
WITH {_DOCS},
u AS (SELECT file_name, count(*) FILTER (WHERE is_state AND icao24 IS NOT NULL AND latitude IS NOT NULL
                                          AND longitude IS NOT NULL) AS usable,
             count(DISTINCT icao24) FILTER (WHERE is_state AND icao24 IS NOT NULL AND latitude IS NOT NULL
                                             AND longitude IS NOT NULL) AS keys
      FROM dec GROUP BY file_name)
SELECT d.file_name, d.landed_at,
       CASE WHEN NOT json_valid(d.body) THEN 'invalid_json' WHEN p.batch_time IS NULL THEN 'missing_time'
            WHEN coalesce(json_array_length(p.states), 0) = 0 THEN 'no_states' ELSE 'ok' END AS status,
       p.batch_time,
       CAST(CASE WHEN coalesce(json_array_length(p.states), 0) > 0 AND p.batch_time IS NOT NULL
                 THEN json_array_length(p.states) ELSE 0 END AS BIGINT) AS states,
       CAST(coalesce(u.usable, 0) AS BIGINT) AS usable,
       CAST(coalesce(u.usable - u.keys, 0) AS BIGINT) AS duplicate_keys
FROM snapshot_docs d LEFT JOIN p USING (file_name) LEFT JOIN u USING (file_name)
"""


def _metrics_over(source: str) -> str:
    """Activity metrics per snapshot over the rows of ``source`` (history columns)."""
    staged = STAGED.replace("FROM state_vectors", f"FROM ({source})")
    return METRICS_BACKFILL.replace(f"FROM ({STAGED})", f"FROM ({staged})")


STREAM_ACTIVITY_METRICS = f"""
WITH {_DOCS}
SELECT * FROM ({_metrics_over(HISTORY_APPEND)})
WHERE batch_time IN (SELECT batch_time FROM dec WHERE is_state AND icao24 IS NOT NULL
                     AND latitude IS NOT NULL AND longitude IS NOT NULL)
"""

ELT_CYCLE = f"""
WITH {_DOCS},
h AS ({HISTORY_APPEND}),
newest AS (SELECT max(batch_time) AS bt FROM h)
SELECT CAST((SELECT count(*) FROM snapshot_docs) AS BIGINT) AS docs_read,
       CAST((SELECT count(*) FROM snapshot_docs WHERE NOT json_valid(body))
            + (SELECT count(*) FROM p WHERE batch_time IS NULL) AS BIGINT) AS docs_rejected,
       CAST((SELECT count(*) FROM dec) AS BIGINT) AS states_seen,
       CAST((SELECT count(*) FROM dec WHERE is_state AND icao24 IS NOT NULL AND latitude IS NOT NULL
                                        AND longitude IS NOT NULL) AS BIGINT) AS rows_offered,
       CAST((SELECT count(*) FROM ({SNAPSHOT_LOAD})) AS BIGINT) AS rows_inserted,
       (SELECT bt FROM newest) AS newest_batch_time,
       CAST((SELECT count(*) FROM h WHERE batch_time = (SELECT bt FROM newest)) AS BIGINT) AS current_aircraft
"""

_EXACT_SEGMENTS = FLIGHT_SEGMENTS.replace(
    _STEP_KM, f"CASE WHEN latitude = plat AND longitude = plon THEN 0 ELSE {_STEP_KM} END")

FLIGHT_SEGMENTS_BY_AIRLINE = f"""
SELECT CAST(make_timestamp(g.segment_start * 1000000) AS DATE) AS day, coalesce(d.name, 'Other / GA') AS airline,
       CAST(count(*) AS BIGINT) AS segments, CAST(sum(g.segment_end - g.segment_start) AS DOUBLE) / 3600 AS hours,
       sum(g.distance_km) AS distance_km
FROM ({_EXACT_SEGMENTS}) g LEFT JOIN {_AIRLINE_DIM} d ON d.icao = {_PREFIX.format(c='g.callsign')}
GROUP BY ALL
"""

STALE_POSITIONS = """
WITH r AS (SELECT icao24, batch_time, time_position, last_contact,
                  CASE WHEN time_position IS NOT NULL
                       THEN greatest(batch_time - time_position, last_contact - time_position) END AS lag_s
           FROM state_vectors),
c AS (SELECT *, CAST(count(*) FILTER (WHERE coalesce(lag_s > 30, true)) OVER (PARTITION BY icao24) AS BIGINT) AS aircraft_stale_rows,
             CAST(count(*) OVER (PARTITION BY icao24) AS BIGINT) AS aircraft_rows FROM r)
SELECT * FROM c WHERE coalesce(lag_s > 30, true)
"""

ANOMALY_THRESHOLD_SWEEP = "\nUNION ALL\n".join(
    f"""SELECT '{rule}' AS rule, t.t AS threshold, CAST(count(s.icao24) AS BIGINT) AS positions,
       CAST(count(DISTINCT s.icao24) AS BIGINT) AS aircraft
FROM range({first}, {last} + 1, {step}) t(t) LEFT JOIN ({STAGED}) s ON {value} >= t.t GROUP BY t.t"""
    for rule, value, first, last, step in (
        ("Steep descent", "-vertical_rate_fpm", 1000, 6000, 250), ("Steep climb", "vertical_rate_fpm", 1000, 6000, 250),
        ("Overspeed", "speed_kts", 400, 800, 10), ("Extreme altitude", "altitude_ft", 40000, 60000, 1000)))

_VALUES = [c for c in _POSITION_COLS.split(", ") if c not in ("batch_time", "icao24")]

DELIVERY_CONFLICTS = f"""
WITH {_DOCS}, {_WINNERS},
o AS (SELECT d.*, s.icao24 IS NOT NULL AS stored, {", ".join(f"CASE WHEN s.icao24 IS NOT NULL THEN s.{c} ELSE w.{c} END AS kept_{c}" for c in _VALUES)}
      FROM dec d JOIN w ON w.icao24 = d.icao24 AND w.batch_time = d.batch_time
      LEFT JOIN state_vectors s ON s.icao24 = d.icao24 AND s.batch_time = d.batch_time
      WHERE d.is_state AND d.latitude IS NOT NULL AND d.longitude IS NOT NULL),
c AS (SELECT file_name, pos, icao24, batch_time, stored,
             list_filter([{", ".join(f"CASE WHEN {c} IS DISTINCT FROM kept_{c} THEN '{c}' END" for c in _VALUES)}], lambda x: x IS NOT NULL) AS changed
      FROM o)
SELECT * FROM c WHERE len(changed) > 0
"""

# Reports of a known state, each with the one before and after it.
_STATES = """SELECT *, lag(batch_time) OVER w AS pbt, lag(on_ground) OVER w AS pground, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon,
       lead(batch_time) OVER w AS nbt, lead(on_ground) OVER w AS nground, lead(latitude) OVER w AS nlat, lead(longitude) OVER w AS nlon
FROM state_vectors WHERE on_ground IS NOT NULL WINDOW w AS (PARTITION BY icao24 ORDER BY batch_time)"""


def _nearest_coded(points: str) -> str:
    """Nearest airport with a code for each distinct place."""
    return f"""(SELECT p.latitude, p.longitude, a.iata, {_KM} AS km
       FROM (SELECT DISTINCT latitude, longitude FROM ({points})) p, {_AIRPORTS} a WHERE a.iata IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY p.latitude, p.longitude ORDER BY km, a.iata) = 1)"""


FLIGHT_LOG = f"""
WITH s AS ({_STATES}),
a AS (SELECT *, CASE WHEN pbt IS NULL OR pground OR batch_time - pbt > 900 THEN 1 ELSE 0 END AS begins FROM s WHERE NOT on_ground),
n AS (SELECT *, sum(begins) OVER (PARTITION BY icao24 ORDER BY batch_time) AS flight FROM a),
f AS (SELECT icao24, min(batch_time) AS start_batch_time, max(batch_time) AS end_batch_time,
             (array_agg(callsign ORDER BY batch_time) FILTER (WHERE callsign <> ''))[1] AS callsign,
             max(CASE WHEN pground AND batch_time - pbt <= 900 THEN plat END) AS olat,
             max(CASE WHEN pground AND batch_time - pbt <= 900 THEN plon END) AS olon,
             max(CASE WHEN nground AND nbt - batch_time <= 900 THEN nlat END) AS dlat,
             max(CASE WHEN nground AND nbt - batch_time <= 900 THEN nlon END) AS dlon
      FROM n GROUP BY icao24, flight),
near AS {_nearest_coded('SELECT olat AS latitude, olon AS longitude FROM f WHERE olat IS NOT NULL UNION ALL SELECT dlat, dlon FROM f WHERE dlat IS NOT NULL')}
SELECT f.icao24, start_batch_time, end_batch_time, f.callsign, l.name AS airline,
       o.iata AS origin, o.km AS origin_km, d.iata AS destination, d.km AS destination_km
FROM f LEFT JOIN {_AIRLINE_DIM} l ON l.icao = {_PREFIX.format(c='f.callsign')}
LEFT JOIN near o ON o.latitude = olat AND o.longitude = olon LEFT JOIN near d ON d.latitude = dlat AND d.longitude = dlon
"""

AIRPORT_TRAFFIC_HISTORY = f"""
WITH s AS ({_STATES}),
m AS (SELECT batch_time, on_ground, CASE WHEN on_ground THEN latitude ELSE plat END AS latitude,
             CASE WHEN on_ground THEN longitude ELSE plon END AS longitude
      FROM s WHERE pground <> on_ground AND batch_time - pbt <= 900),
near AS {_nearest_coded('SELECT * FROM m')}
SELECT iata, make_timestamp((batch_time - batch_time % 3600) * 1000000) AS hour_start,
       count(*) FILTER (WHERE on_ground) AS arrivals, count(*) FILTER (WHERE NOT on_ground) AS departures
FROM m JOIN near USING (latitude, longitude) WHERE km <= 50 GROUP BY ALL
"""
