"""DuckDB SQL that states what the core jobs return.

Each constant is one complete query over the source tables registered as
views under their own names (``vehicle_events``, ``landing_files``,
``load_runs``).  They are written independently of the Spark plans and serve
as the tests' second opinion: same rows, same keys.
"""

AS_OF = "TIMESTAMP '2025-05-10 00:00:00'"
NULL_TOKEN = "'_surrogate_key_null_'"


def _key(*parts: str) -> str:
    return "md5(concat_ws('-', " + ", ".join(f"coalesce(CAST({p} AS VARCHAR), {NULL_TOKEN})" for p in parts) + "))"


def _ts(c: str) -> str:
    return f"strftime({c}, '%Y-%m-%d %H:%M:%S.%f')"


def _coord(c: str) -> str:
    return f"CAST(CAST({c} AS DECIMAL(18,7)) AS VARCHAR)"


def _parsed(source: str = "vehicle_events") -> str:
    return f"""parsed AS (
  SELECT event, "on" AS event_on, CAST("at" AS TIMESTAMP) AS event_at,
         p->>'$.id' AS data_id,
         CAST(p->>'$.location.lat' AS DOUBLE) AS data_location_lat,
         CAST(p->>'$.location.lng' AS DOUBLE) AS data_location_lng,
         CAST(p->>'$.location.at' AS TIMESTAMP) AS data_location_at,
         CAST(p->>'$.start' AS TIMESTAMP) AS data_start,
         CAST(p->>'$.finish' AS TIMESTAMP) AS data_finish,
         organization_id
  FROM (SELECT *, json(data->>'$') AS p FROM {source}) src
)"""


SESSIONS_CTE = f"""reg AS (
  SELECT data_id, event_at, organization_id, lower(event) = 'register' AS is_register
  FROM parsed WHERE lower(event) IN ('register', 'deregister')
),
sessions AS (
  SELECT data_id, event_at AS register_event_at, next_at AS deregister_event_at, organization_id,
         {_key('data_id', _ts('event_at'))} AS _unique_key
  FROM (SELECT *, lead(event_at) OVER (PARTITION BY data_id
          ORDER BY event_at ASC NULLS LAST, is_register ASC, organization_id ASC NULLS FIRST) AS next_at
        FROM reg) ordered
  WHERE is_register
)"""

PERIODS_CTE = f"""periods AS (
  SELECT {_key('c.data_id')} AS operating_period_key,
         c.data_id AS operating_period_source_id,
         c.data_start AS operating_period_start_time,
         c.data_finish AS operating_period_finish_time,
         d.data_id IS NOT NULL AS operating_period_is_deleted,
         d.event_at AS operating_period_deletion_time
  FROM (SELECT * FROM parsed WHERE lower(event_on) = 'operating_period' AND lower(event) = 'create') c
  LEFT JOIN (SELECT data_id, event_at FROM parsed
             WHERE lower(event_on) = 'operating_period' AND lower(event) = 'delete') d
    ON c.data_id = d.data_id
)"""

FACT_REGISTRATION_CTE = f"""fact_registration AS (
  SELECT {_key('s.data_id', _ts('s.register_event_at'))} AS registration_key,
         p.operating_period_key,
         {_key('s.organization_id')} AS organization_key,
         s.register_event_at AS registration_time
  FROM sessions s LEFT JOIN periods p
    ON s.register_event_at BETWEEN p.operating_period_start_time AND p.operating_period_finish_time
)"""

FACT_DEREGISTRATION_CTE = f"""fact_deregistration AS (
  SELECT {_key('s.data_id', _ts('s.deregister_event_at'))} AS deregistration_key,
         p.operating_period_key,
         {_key('s.organization_id')} AS organization_key,
         s.deregister_event_at AS deregistration_time
  FROM sessions s LEFT JOIN periods p
    ON s.register_event_at BETWEEN p.operating_period_start_time AND p.operating_period_finish_time
  WHERE s.deregister_event_at IS NOT NULL
)"""

PINGS_CTE = """pings AS (SELECT * FROM parsed WHERE lower(event) = 'update')"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_ALL = (_parsed(), SESSIONS_CTE, PERIODS_CTE, FACT_REGISTRATION_CTE, FACT_DEREGISTRATION_CTE,
        PINGS_CTE)

PARSE_EVENTS = _with(_parsed()) + "SELECT * FROM parsed"
SESSIONS = _with(_parsed(), SESSIONS_CTE) + "SELECT * FROM sessions"
DIM_VEHICLE = _with(_parsed()) + f"""SELECT {_key('data_id')} AS vehicle_key, data_id AS vehicle_source_id
FROM (SELECT DISTINCT data_id FROM parsed WHERE lower(event_on) = 'vehicle') ids"""
DIM_ORGANIZATION = _with(_parsed()) + f"""SELECT {_key('organization_id')} AS organization_key,
       organization_id AS organization_source_id
FROM (SELECT DISTINCT organization_id FROM parsed) ids"""
DIM_OPERATING_PERIOD = _with(_parsed(), PERIODS_CTE) + "SELECT * FROM periods"
FACT_REGISTRATION = _with(*_ALL) + "SELECT * FROM fact_registration"
FACT_DEREGISTRATION = _with(*_ALL) + "SELECT * FROM fact_deregistration"


def _secs(a: str, b: str) -> str:
    """``b - a`` in seconds with the microsecond fraction."""
    return f"(epoch_us({b}) - epoch_us({a})) / 1000000.0"


_BASE = (_parsed(), SESSIONS_CTE, PERIODS_CTE, PINGS_CTE)

VEHICLE_DAILY_ACTIVITY = _with(*_BASE) + """SELECT data_id, CAST(data_location_at AS DATE) AS day,
       count(*) AS pings, min(data_location_at) AS first_ping_at, max(data_location_at) AS last_ping_at,
       count(*) FILTER (WHERE data_location_lat IS NOT NULL AND data_location_lng IS NOT NULL) AS located_pings
FROM pings WHERE data_id IS NOT NULL AND data_location_at IS NOT NULL
GROUP BY 1, 2"""

SESSION_DURATIONS = _with(*_BASE) + f"""SELECT s.data_id, s.register_event_at, s.deregister_event_at,
       {_secs('s.register_event_at', 's.deregister_event_at')} AS duration_seconds,
       (SELECT count(*) FROM pings p WHERE p.data_id = s.data_id
          AND p.data_location_at BETWEEN s.register_event_at AND s.deregister_event_at) AS pings
FROM sessions s WHERE s.register_event_at IS NOT NULL AND s.deregister_event_at IS NOT NULL"""

PING_LAG_STATS = _with(*_BASE) + f"""SELECT CAST(event_at AS DATE) AS day, count(*) AS pings,
       avg(lag) AS mean_lag, min(lag) AS min_lag, max(lag) AS max_lag,
       count(*) FILTER (WHERE lag < 0) AS negative_lags, count(*) FILTER (WHERE lag > 3600) AS over_hour
FROM (SELECT event_at, {_secs('data_location_at', 'event_at')} AS lag FROM pings
      WHERE event_at IS NOT NULL AND data_location_at IS NOT NULL) l
GROUP BY 1"""

TOP_VEHICLES_BY_PINGS = _with(*_BASE) + """SELECT CAST(row_number() OVER (ORDER BY pings DESC, data_id) AS INTEGER) AS rank,
       data_id, pings
FROM (SELECT data_id, count(*) AS pings FROM pings WHERE data_id IS NOT NULL GROUP BY 1) c
ORDER BY pings DESC, data_id LIMIT 10"""

DAILY_REGISTRATIONS_BY_ORGANIZATION = _with(*_BASE) + """SELECT CAST(register_event_at AS DATE) AS day, organization_id,
       count(*) AS sessions, count(DISTINCT data_id) AS vehicles, count(deregister_event_at) AS closed
FROM sessions WHERE register_event_at IS NOT NULL GROUP BY 1, 2"""

UNPAIRED_DEREGISTERS = _with(*_BASE) + """SELECT d.data_id, d.event_at, d.organization_id
FROM parsed d WHERE lower(d.event) = 'deregister'
  AND NOT EXISTS (SELECT 1 FROM sessions s WHERE s.data_id = d.data_id AND s.deregister_event_at = d.event_at)"""

OPEN_SESSIONS = _with(*_BASE) + f"""SELECT data_id, register_event_at, organization_id,
       (epoch_us({AS_OF}) - epoch_us(register_event_at)) / 3600000000.0 AS open_hours
FROM sessions WHERE deregister_event_at IS NULL"""

ORGANIZATION_SWITCHES = _with(*_BASE) + """SELECT data_id, count(DISTINCT organization_id) AS organizations, count(*) AS sessions
FROM sessions WHERE data_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT organization_id) > 1"""

ORPHAN_PINGS = _with(*_BASE) + f"""SELECT data_id, count(*) AS pings, count(*) FILTER (WHERE orphan) AS orphan_pings
FROM (SELECT p.data_id, NOT EXISTS (SELECT 1 FROM sessions s WHERE s.data_id = p.data_id
        AND p.data_location_at BETWEEN s.register_event_at AND COALESCE(s.deregister_event_at, {AS_OF})) AS orphan
      FROM pings p WHERE p.data_id IS NOT NULL AND p.data_location_at IS NOT NULL) o
GROUP BY 1 HAVING count(*) FILTER (WHERE orphan) > 0"""

VEHICLE_LAST_LOCATION = _with(*_BASE) + f"""SELECT data_id, max(data_location_at) AS location_at,
       arg_max(data_location_lat, (data_location_at, data_location_lat, data_location_lng)) AS lat,
       arg_max(data_location_lng, (data_location_at, data_location_lat, data_location_lng)) AS lng
FROM pings WHERE data_id IS NOT NULL AND data_location_at IS NOT NULL AND data_location_lat IS NOT NULL
  AND data_location_lng IS NOT NULL AND data_location_at <= {AS_OF}
GROUP BY 1"""

HOURLY_FLEET_SIZE = _with(*_BASE) + f"""SELECT h.hour, count(DISTINCT s.data_id) AS vehicles
FROM (SELECT unnest(generate_series(TIMESTAMP '2025-04-01 00:00:00', TIMESTAMP '2025-04-30 23:00:00',
                                    INTERVAL 1 HOUR)) AS hour) h
LEFT JOIN sessions s ON s.data_id IS NOT NULL
  AND h.hour BETWEEN s.register_event_at AND COALESCE(s.deregister_event_at, {AS_OF})
GROUP BY 1"""

OVERLAPPING_PERIODS = _with(*_BASE) + """SELECT DISTINCT a.id AS period_id_a, b.id AS period_id_b,
       greatest(a.s, b.s) AS overlap_start, least(a.f, b.f) AS overlap_end
FROM (SELECT DISTINCT operating_period_source_id AS id, operating_period_start_time AS s,
             operating_period_finish_time AS f FROM periods
      WHERE operating_period_source_id IS NOT NULL AND operating_period_start_time <= operating_period_finish_time) a
JOIN (SELECT DISTINCT operating_period_source_id AS id, operating_period_start_time AS s,
             operating_period_finish_time AS f FROM periods
      WHERE operating_period_source_id IS NOT NULL AND operating_period_start_time <= operating_period_finish_time) b
  ON a.id < b.id AND a.s <= b.f AND b.s <= a.f"""

LATE_EVENT_REPORT = """SELECT CAST(substr(file_name, 1, 10) AS DATE) AS file_date, count(*) AS rows,
       count(*) FILTER (WHERE ev < CAST(substr(file_name, 1, 10) AS DATE)) AS late_rows,
       CAST(max(CAST(substr(file_name, 1, 10) AS DATE) - ev)
            FILTER (WHERE ev < CAST(substr(file_name, 1, 10) AS DATE)) AS INTEGER) AS max_days_late,
       count(*) FILTER (WHERE ev IS NULL) AS null_at
FROM (SELECT file_name, CAST(CAST("at" AS TIMESTAMP) AS DATE) AS ev FROM vehicle_events) t
GROUP BY 1"""

DUPLICATE_EVENTS = """SELECT event, "on", "at", data, organization_id, count(*) AS copies,
       count(DISTINCT file_name) AS files
FROM vehicle_events GROUP BY ALL HAVING count(*) > 1"""

MISSED_BY_SCHEDULE = """WITH runs AS (
  SELECT run_at, CASE WHEN load_date IS NULL THEN CAST(run_at AS DATE) - INTERVAL 1 DAY
                      WHEN regexp_full_match(load_date, '\\d{4}-\\d{2}-\\d{2}') THEN TRY_CAST(load_date AS DATE)
                 END AS day
  FROM load_runs WHERE NOT stopped
), last AS (SELECT CAST(day AS DATE) AS day, max(run_at) AS last_run_at FROM runs WHERE day IS NOT NULL GROUP BY 1)
SELECT f.file_name, CAST(substr(f.file_name, 1, 10) AS DATE) AS file_date, f.landed_at, l.last_run_at
FROM landing_files f LEFT JOIN last l ON l.day = CAST(substr(f.file_name, 1, 10) AS DATE)
WHERE l.last_run_at IS NULL OR l.last_run_at < f.landed_at"""

CHECK_NOT_NULL = _with(*_ALL) + "SELECT * FROM fact_registration WHERE operating_period_key IS NULL"

_USABLE = """usable AS (
  SELECT DISTINCT operating_period_start_time AS s, operating_period_finish_time AS f FROM periods
  WHERE operating_period_start_time <= operating_period_finish_time
)"""


def _gaps(last_day: str) -> str:
    """Stretches between neighbouring period bounds and midnights that lie in no period."""
    return f"""days AS (
  SELECT unnest(generate_series(date_trunc('day', min(register_event_at)), {last_day}, INTERVAL 1 DAY)) AS day FROM sessions
),
bounds AS (
  SELECT day, day AS b FROM days UNION SELECT day, day + INTERVAL 1 DAY FROM days
  UNION SELECT day, s FROM days JOIN usable ON s BETWEEN day AND day + INTERVAL 1 DAY
  UNION SELECT day, f FROM days JOIN usable ON f BETWEEN day AND day + INTERVAL 1 DAY
),
gaps AS (
  SELECT * FROM (SELECT day, b AS gap_start, lead(b) OVER (PARTITION BY day ORDER BY b) AS gap_end FROM bounds) neighbours
  WHERE gap_end IS NOT NULL AND NOT EXISTS (SELECT 1 FROM usable WHERE s <= gap_start AND f >= gap_end)
)"""


PERIOD_COVERAGE_GAPS = _with(*_BASE, _USABLE, _gaps("date_trunc('day', max(register_event_at))")) + """
SELECT CAST(day AS DATE) AS day, gap_start, gap_end, epoch_us(gap_end - gap_start) / 3.6e9 AS gap_hours,
       (SELECT count(*) FROM sessions WHERE register_event_at >= gap_start AND register_event_at < gap_end
          AND NOT EXISTS (SELECT 1 FROM usable WHERE register_event_at BETWEEN s AND f)) AS registrations
FROM gaps"""

ORGANIZATION_DAILY_USAGE = _with(*_BASE, _USABLE, _gaps(AS_OF), f"""parts AS (
  SELECT day, organization_id, data_id, greatest(register_event_at, day) AS lo,
         least(coalesce(deregister_event_at, {AS_OF}), day + INTERVAL 1 DAY) AS hi
  FROM sessions JOIN days ON register_event_at < day + INTERVAL 1 DAY AND coalesce(deregister_event_at, {AS_OF}) > day
  WHERE data_id IS NOT NULL AND register_event_at < coalesce(deregister_event_at, {AS_OF})
),
lengths AS (
  SELECT day, organization_id, data_id, epoch_us(hi - lo) AS registered,
         coalesce((SELECT sum(epoch_us(least(hi, gap_end) - greatest(lo, gap_start))) FROM gaps g
                   WHERE g.day = parts.day AND gap_end > lo AND gap_start < hi), 0) AS uncovered
  FROM parts
)""") + """SELECT CAST(day AS DATE) AS day, organization_id, count(DISTINCT data_id) AS vehicles,
       CAST(sum(registered) AS DOUBLE) / 3.6e9 AS registered_hours, CAST(sum(registered - uncovered) AS DOUBLE) / 3.6e9 AS covered_hours
FROM lengths GROUP BY 1, 2"""

SESSION_DISTANCE = _with(*_BASE, """legs AS (
  SELECT s.data_id, s.register_event_at AS a, s.deregister_event_at AS b,
         radians(data_location_lat) AS lat, radians(data_location_lng) AS lng,
         lag(radians(data_location_lat)) OVER w AS lat0, lag(radians(data_location_lng)) OVER w AS lng0
  FROM (SELECT DISTINCT data_id, register_event_at, deregister_event_at FROM sessions) s
  JOIN pings p ON p.data_id = s.data_id AND data_location_at BETWEEN register_event_at AND deregister_event_at
  WHERE abs(data_location_lat) <= 90 AND abs(data_location_lng) <= 180 AND (data_location_lat <> 0 OR data_location_lng <> 0)
  WINDOW w AS (PARTITION BY s.data_id, register_event_at, deregister_event_at
               ORDER BY data_location_at, data_location_lat, data_location_lng)
),
sums AS (
  SELECT data_id, a, b, count(*) AS pings, sum(CASE WHEN lat0 IS NULL THEN 0 ELSE 12742 * asin(least(1, sqrt(
           sin((lat - lat0) / 2) ** 2 + cos(lat) * cos(lat0) * sin((lng - lng0) / 2) ** 2))) END) AS km
  FROM legs GROUP BY 1, 2, 3
)""") + """SELECT s.data_id, register_event_at, deregister_event_at, organization_id,
       coalesce(pings, 0) AS pings, coalesce(km, 0) AS distance_km
FROM sessions s LEFT JOIN sums ON s.data_id = sums.data_id AND register_event_at = a AND deregister_event_at = b
WHERE register_event_at IS NOT NULL AND deregister_event_at IS NOT NULL"""

VEHICLE_ORGANIZATION_HISTORY = _with(*_BASE, f"""owners AS (
  SELECT data_id, register_event_at AS since, max(organization_id) AS owner FROM sessions
  WHERE data_id IS NOT NULL AND register_event_at IS NOT NULL AND organization_id IS NOT NULL GROUP BY 1, 2
),
changes AS (
  SELECT * FROM owners o WHERE owner IS DISTINCT FROM
    (SELECT arg_max(owner, since) FROM owners earlier WHERE earlier.data_id = o.data_id AND earlier.since < o.since)
)""") + f"""SELECT {_key('data_id')} AS vehicle_key, data_id AS vehicle_source_id, {_key('owner')} AS organization_key,
       owner AS organization_source_id, since AS valid_from,
       (SELECT min(since) FROM changes later WHERE later.data_id = c.data_id AND later.since > c.since) AS valid_to
FROM changes c"""
