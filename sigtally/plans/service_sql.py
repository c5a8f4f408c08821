"""Expected results of the service-log jobs, as DuckDB SQL over
``count_updates``, ``api_calls`` and ``signal_lines``."""

from sigtally.plans.lines_sql import COUNT_BY_LOCATION_STATUS_SQL, ENCODE_VALUE, LOCATION_STATUS_SQL

# Percent-decoding as the service does it: '+' is a space; NULL when an
# escape is malformed.
DECODE = (
    "CASE WHEN {x} IS NOT NULL AND NOT contains(regexp_replace({x}, '%[0-9A-Fa-f]{{2}}', '', 'g'), '%') "
    "THEN url_decode(replace({x}, '+', ' ')) END"
)


def _first(pairs: str, name: str) -> str:
    return f"list_filter({pairs}, lambda p: p.k = '{name}')[1].v"


_PAIRS = (
    "list_transform(list_filter(string_split(q, '&'), lambda x: instr(x, '=') > 0), "
    "lambda x: {'k': split_part(x, '=', 1), 'v': substr(x, instr(x, '=') + 1)})"
)

# Every update request decoded, with its validity.
UPDATES_CTE = f"""
u AS (
  SELECT *, CASE WHEN instr(target, '?') > 0 THEN substr(target, instr(target, '?') + 1) END AS q,
         split_part(target, '?', 1) AS path
  FROM count_updates),
r AS (
  SELECT *, {_PAIRS} AS pairs FROM u),
d AS (
  SELECT received_at, batch_id, method, path, q,
         {DECODE.format(x=_first('pairs', 'id_location'))} AS loc,
         {DECODE.format(x=_first('pairs', 'id_detected'))} AS det,
         {DECODE.format(x=_first('pairs', 'count'))} AS cnt
  FROM r),
parsed AS (
  SELECT received_at, batch_id,
         coalesce(method = 'POST' AND path = '/api/updateaggregation'
                  AND NOT contains(regexp_replace(q, '%[0-9A-Fa-f]{{2}}', '', 'g'), '%')
                  AND loc IS NOT NULL AND det IS NOT NULL
                  AND regexp_full_match(cnt, '[+-]?[0-9]+') AND TRY_CAST(cnt AS BIGINT) IS NOT NULL, false) AS valid,
         loc, det, TRY_CAST(cnt AS BIGINT) AS cnt
  FROM d),
valid AS (
  SELECT received_at, batch_id, loc AS id_location, det AS id_detected, cnt AS "count" FROM parsed WHERE valid)"""

# Every distinct user call with its route and decoded lookup location.
CALLS_CTE = f"""
c0 AS (
  SELECT call_id, any_value(called_at) AS called_at, any_value(target) AS target FROM api_calls GROUP BY call_id),
c1 AS (
  SELECT call_id, called_at,
         CASE split_part(target, '?', 1) WHEN '/api/' THEN 'lookup' WHEN '/api/all' THEN 'all'
              WHEN '/api/eventscount' THEN 'eventscount' WHEN '/api/clearallaggregations' THEN 'reset'
              ELSE 'other' END AS route,
         CASE WHEN instr(target, '?') > 0 THEN substr(target, instr(target, '?') + 1) END AS q
  FROM c0),
calls AS (
  SELECT call_id, called_at, route,
         CASE WHEN route = 'lookup' THEN {DECODE.format(x=_first(_PAIRS, 'id_location'))} END AS id_location
  FROM c1)"""


def _status_from(rows: str) -> str:
    return f"""
win AS (
  SELECT * FROM {rows}
  QUALIFY row_number() OVER (PARTITION BY id_location, id_detected
                             ORDER BY batch_id DESC, received_at DESC, "count" DESC) = 1),
status AS (
  SELECT id_location,
         CAST(coalesce(max("count") FILTER (WHERE id_detected = 'None'), 0) AS BIGINT) AS functional,
         CAST(coalesce(max("count") FILTER (WHERE id_detected = 'Nan'), 0) AS BIGINT) AS failed
  FROM win GROUP BY id_location)"""


PARSE_UPDATE_REQUEST_SQL = f"""WITH {UPDATES_CTE}
SELECT received_at, batch_id, valid,
       CASE WHEN valid THEN loc END AS id_location, CASE WHEN valid THEN det END AS id_detected,
       CASE WHEN valid THEN cnt END AS "count"
FROM parsed"""

PARSE_API_CALL_SQL = f"""WITH {CALLS_CTE}
SELECT call_id, called_at, route, id_location FROM calls"""

LATEST_COUNTS_SQL = f"""WITH {UPDATES_CTE}
SELECT id_location, id_detected, "count", batch_id FROM valid
QUALIFY row_number() OVER (PARTITION BY id_location, id_detected
                           ORDER BY batch_id DESC, received_at DESC, "count" DESC) = 1"""

PUBLISH_STATUS_FROM_UPDATES_SQL = f"""WITH {UPDATES_CTE}, {_status_from('valid')}
SELECT * FROM status"""

PUBLISHED_TOTAL_EVENTS_SQL = f"""WITH {UPDATES_CTE}, {_status_from('valid')}
SELECT CAST(coalesce(sum(functional + failed), 0) AS BIGINT) AS total_events FROM status"""

STATUS_AFTER_API_RESETS_SQL = f"""WITH {UPDATES_CTE}, {CALLS_CTE},
after_reset AS (
  SELECT * FROM valid
  WHERE received_at > coalesce((SELECT max(called_at) FROM calls WHERE route = 'reset'), TIMESTAMP '0001-01-01')),
{_status_from('after_reset')}
SELECT * FROM status"""

STATUS_AS_OF_SQL = f"""WITH {UPDATES_CTE}, {CALLS_CTE},
as_of AS (
  SELECT * FROM valid
  WHERE received_at <= TIMESTAMP '2026-03-18 12:00:00'
    AND received_at > coalesce((SELECT max(called_at) FROM calls
                                WHERE route = 'reset' AND called_at <= TIMESTAMP '2026-03-18 12:00:00'),
                               TIMESTAMP '0001-01-01')),
{_status_from('as_of')}
SELECT * FROM status"""

LOOKUP_LOCATION_SQL = f"""WITH {UPDATES_CTE}, {CALLS_CTE}, {_status_from('valid')}
SELECT c.call_id, c.id_location,
       CASE WHEN s.id_location IS NOT NULL
            THEN 'Functional: ' || s.functional || ', failed: ' || s.failed
            ELSE 'No aggregations found for ''' || c.id_location || '''' END AS message
FROM calls c LEFT JOIN status s ON c.id_location = s.id_location
WHERE c.route = 'lookup' AND c.id_location IS NOT NULL"""

RECONCILE_PUBLISHED_STATUS_SQL = (
    f"""WITH {UPDATES_CTE}, {_status_from('valid')},
counted AS ({LOCATION_STATUS_SQL})
SELECT coalesce(p.id_location, c.id_location) AS id_location,
       p.functional AS published_functional, p.failed AS published_failed,
       c.functional AS counted_functional, c.failed AS counted_failed
FROM status p FULL OUTER JOIN counted c ON p.id_location = c.id_location
WHERE p.id_location IS NULL OR c.id_location IS NULL
   OR p.functional <> c.functional OR p.failed <> c.failed"""
)

RESOLVE_SETTINGS_SQL = """
WITH s AS (
  SELECT run_name, line_no, CASE WHEN NOT starts_with(prop_key, '#') THEN prop_key END AS k, prop_value
  FROM source_settings),
w AS (
  SELECT run_name,
         arg_max_null(prop_value, line_no) FILTER (WHERE k = 'events') AS ev,
         arg_max_null(prop_value, line_no) FILTER (WHERE k = 'maxLocations') AS ml,
         arg_max_null(prop_value, line_no) FILTER (WHERE k = 'maxIntervalMs') AS mi,
         arg_max_null(prop_value, line_no) FILTER (WHERE k = 'appName') AS ep,
         count(*) FILTER (WHERE k = 'appName') AS has_ep
  FROM s GROUP BY run_name)
SELECT run_name,
       coalesce(CASE WHEN regexp_full_match(ev, '[+-]?[0-9]+') THEN TRY_CAST(ev AS INTEGER) END, 16) AS events,
       coalesce(CASE WHEN regexp_full_match(ml, '[+-]?[0-9]+') THEN TRY_CAST(ml AS INTEGER) END, 3) AS max_locations,
       coalesce(CASE WHEN regexp_full_match(mi, '[+-]?[0-9]+') THEN TRY_CAST(mi AS INTEGER) END, 0) AS max_interval_ms,
       CASE WHEN has_ep > 0 THEN ep ELSE 'http://localhost:8080/api/' END AS endpoint
FROM w"""

UPDATE_DELIVERY_GAPS_SQL = f"""WITH {UPDATES_CTE},
latest AS (
  SELECT id_location, id_detected, "count" FROM valid
  QUALIFY row_number() OVER (PARTITION BY id_location, id_detected
                             ORDER BY batch_id DESC, received_at DESC, "count" DESC) = 1),
counted AS ({COUNT_BY_LOCATION_STATUS_SQL})
SELECT coalesce(p.id_location, c.id_location) AS id_location, coalesce(p.id_detected, c.id_detected) AS id_detected,
       p."count" AS published_count, c."count" AS counted_count
FROM latest p FULL OUTER JOIN counted c ON p.id_location = c.id_location AND p.id_detected = c.id_detected
WHERE p."count" IS NULL OR c."count" IS NULL OR p."count" <> c."count"
"""

REPLAY_API_CALLS_SQL = f"""WITH {UPDATES_CTE}, {CALLS_CTE},
cr AS (
  SELECT c.*, (SELECT max(r.called_at) FROM calls r WHERE r.route = 'reset' AND r.called_at <= c.called_at) AS cut
  FROM calls c),
seen AS (
  SELECT cr.call_id, v.*
  FROM cr JOIN valid v ON v.received_at <= cr.called_at AND (cr.cut IS NULL OR v.received_at > cr.cut)),
win AS (
  SELECT * FROM seen
  QUALIFY row_number() OVER (PARTITION BY call_id, id_location, id_detected
                             ORDER BY batch_id DESC, received_at DESC, "count" DESC) = 1),
st AS (
  SELECT call_id, id_location,
         coalesce(max("count") FILTER (WHERE id_detected = 'None'), 0) AS f,
         coalesce(max("count") FILTER (WHERE id_detected = 'Nan'), 0) AS x
  FROM win GROUP BY call_id, id_location),
agg AS (SELECT call_id, sum(f + x) AS total, count(*) AS locs FROM st GROUP BY call_id)
SELECT cr.call_id, cr.called_at, cr.route, cr.id_location,
       CASE WHEN cr.route = 'lookup' AND cr.id_location IS NOT NULL
            THEN coalesce('Functional: ' || s.f || ', failed: ' || s.x,
                          'No aggregations found for ''' || cr.id_location || '''') END AS message,
       CASE WHEN cr.route IN ('eventscount', 'all') THEN CAST(coalesce(a.total, 0) AS BIGINT) END AS total_events,
       CASE WHEN cr.route IN ('eventscount', 'all') THEN CAST(coalesce(a.locs, 0) AS BIGINT) END AS locations
FROM cr LEFT JOIN st s ON s.call_id = cr.call_id AND s.id_location = cr.id_location
        LEFT JOIN agg a ON a.call_id = cr.call_id"""

REPAIR_PUBLISHED_STATUS_SQL = f"""WITH {UPDATES_CTE}, {_status_from('valid')},
counted AS ({LOCATION_STATUS_SQL}),
counters AS (
  SELECT coalesce(p.id_location, c.id_location) AS id_location, unnest(['None', 'Nan']) AS id_detected,
         unnest([p.functional, p.failed]) AS held, unnest([coalesce(c.functional, 0), coalesce(c.failed, 0)]) AS "count"
  FROM status p FULL OUTER JOIN counted c ON p.id_location = c.id_location)
SELECT id_location, id_detected, "count",
       '/api/updateaggregation?id_location=' || {ENCODE_VALUE.format(x='id_location')}
       || '&id_detected=' || id_detected || '&count=' || "count" AS url
FROM counters WHERE held IS DISTINCT FROM "count" AND id_location IS NOT NULL"""
