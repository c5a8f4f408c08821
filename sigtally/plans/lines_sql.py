"""Expected results of the landed-line jobs, as DuckDB SQL over the
``signal_lines`` table.

These statements restate each job's definition independently of Spark; the
tests run both on small tables and compare.  The parse follows the signal
schema rules: only one JSON object counts, the last of repeated keys wins,
numbers and nested values become their compact JSON text.
"""

FIELDS = ("id_sample", "num_id", "id_location", "id_signal_par", "id_detected", "id_class_det")

# Every landed line with its six parsed fields and whether it is one JSON object.
PARSED_LINES_CTE = (
    """
obj AS (
  SELECT file_path, line_no, file_modified, value,
         CASE WHEN (CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END) THEN value END AS o
  FROM signal_lines),
kv AS (
  SELECT obj.file_path, obj.line_no, e.key, e.id, json_extract_string(e.value, '$') AS v
  FROM obj, json_each(obj.o) AS e),
fields AS (
  SELECT file_path, line_no, """
    + ",\n         ".join(f"arg_max_null(v, id) FILTER (WHERE key = '{f}') AS {f}" for f in FIELDS)
    + """
  FROM kv GROUP BY file_path, line_no),
signals AS (
  SELECT obj.file_path, obj.line_no, obj.file_modified, obj.value, obj.o IS NOT NULL AS is_object, """
    + ", ".join(f"fields.{f}" for f in FIELDS)
    + """
  FROM obj LEFT JOIN fields ON obj.file_path = fields.file_path AND obj.line_no = fields.line_no)"""
)

# Flush time written in a landed file's name.
NAME_TIME = (
    "try_strptime(regexp_extract(file_path, '(\\d{4}-\\d{2}-\\d{2}-\\d{2}-\\d{2}-\\d{2})\\.txt$', 1), "
    "'%Y-%m-%d-%H-%M-%S')"
)


def _with(body: str, extra: str = "") -> str:
    return "WITH " + PARSED_LINES_CTE + extra + "\n" + body


PARSE_SIGNAL_JSON_SQL = _with("SELECT file_path, line_no, " + ", ".join(FIELDS) + " FROM signals")

FLATTEN_SIGNAL_SQL = _with("SELECT " + ", ".join(FIELDS) + " FROM signals")

CLASSIFY_STATUS_SQL = _with(
    "SELECT file_path, line_no, CASE id_detected WHEN 'None' THEN 'functional' "
    "WHEN 'Nan' THEN 'failed' END AS status FROM signals"
)

COUNT_BY_LOCATION_STATUS_SQL = _with(
    'SELECT id_location, id_detected, count(*) AS "count" FROM signals GROUP BY id_location, id_detected'
)

LOCATION_STATUS_SQL = _with(
    "SELECT id_location, count(*) FILTER (WHERE id_detected = 'None') AS functional, "
    "count(*) FILTER (WHERE id_detected = 'Nan') AS failed FROM signals GROUP BY id_location"
)

TOTAL_EVENTS_SQL = _with(
    "SELECT count(*) FILTER (WHERE id_detected IN ('None', 'Nan')) AS total_events FROM signals"
)

STATUS_COVERAGE_SQL = _with(
    """SELECT id_location,
       count(*) FILTER (WHERE id_detected = 'None') AS functional,
       count(*) FILTER (WHERE id_detected = 'Nan') AS failed,
       count(*) FILTER (WHERE id_detected IS NULL OR id_detected NOT IN ('None', 'Nan')) AS other,
       count(*) AS lines
FROM signals GROUP BY id_location"""
)

UNRECOGNISED_STATUSES_SQL = _with(
    """SELECT id_detected, count(*) AS lines, count(DISTINCT id_location) AS locations
FROM signals WHERE id_detected IS NULL OR id_detected NOT IN ('None', 'Nan')
GROUP BY id_detected"""
)

FAILURES_BY_CLASS_SQL = _with(
    "SELECT id_location, id_class_det, count(*) AS failed FROM signals "
    "WHERE id_detected = 'Nan' GROUP BY id_location, id_class_det"
)

SIGNALS_BY_SENSOR_SQL = _with(
    """SELECT id_signal_par,
       count(*) FILTER (WHERE id_detected = 'None') AS functional,
       count(*) FILTER (WHERE id_detected = 'Nan') AS failed,
       count(DISTINCT id_location) AS locations
FROM signals GROUP BY id_signal_par"""
)

_STATUS_CTE = (
    ",\nstatus AS (SELECT id_location, count(*) FILTER (WHERE id_detected = 'None') AS functional, "
    "count(*) FILTER (WHERE id_detected = 'Nan') AS failed FROM signals GROUP BY id_location)"
)

TOP_FAILING_LOCATIONS_SQL = _with(
    """SELECT CAST(row_number() OVER (ORDER BY failed DESC, id_location) AS INTEGER) AS rank,
       id_location, failed, functional
FROM status WHERE id_location IS NOT NULL
QUALIFY rank <= 20""",
    _STATUS_CTE,
)

DAILY_LOCATION_STATUS_SQL = _with(
    f"""SELECT CAST({NAME_TIME} AS DATE) AS day, id_location,
       count(*) FILTER (WHERE id_detected = 'None') AS functional,
       count(*) FILTER (WHERE id_detected = 'Nan') AS failed
FROM signals GROUP BY ALL"""
)

LOCATION_FIRST_LAST_SEEN_SQL = _with(
    f"""SELECT id_location, min({NAME_TIME}) AS first_seen, max({NAME_TIME}) AS last_seen,
       count(DISTINCT file_path) AS files, count(*) AS lines
FROM signals WHERE id_location IS NOT NULL GROUP BY id_location"""
)

FILE_BATCH_SUMMARY_SQL = _with(
    """SELECT file_path, max(file_modified) AS file_modified, count(*) AS lines,
       count(*) FILTER (WHERE NOT is_object) AS corrupt,
       count(*) FILTER (WHERE id_detected = 'None') AS functional,
       count(*) FILTER (WHERE id_detected = 'Nan') AS failed
FROM signals GROUP BY file_path"""
)

LATE_FILE_REPORT_SQL = f"""
WITH f AS (SELECT file_path, {NAME_TIME} AS named_at, max(file_modified) AS file_modified, count(*) AS lines
           FROM signal_lines GROUP BY file_path)
SELECT file_path, named_at, file_modified,
       CAST(floor(date_diff('microsecond', named_at, file_modified) / 1000000) AS BIGINT) AS delay_seconds, lines
FROM f WHERE date_diff('microsecond', named_at, file_modified) >= 60 * 1000000"""

REPEATED_SIGNAL_LINES_SQL = """
SELECT value, count(*) AS copies, count(DISTINCT file_path) AS files
FROM signal_lines GROUP BY value HAVING count(*) >= 2"""

APPROX_LOCATION_HEAVY_HITTERS_SQL = _with(
    """SELECT id_location, CAST(count(*) AS DOUBLE) AS est_lines
FROM signals GROUP BY id_location
HAVING id_location IS NOT NULL AND count(*) >= 0.01 * (SELECT count(*) FROM signal_lines)"""
)

VALIDATE_SIGNAL_LINES_SQL = _with(
    """SELECT file_path, line_no,
       CASE WHEN NOT is_object THEN 'corrupt'
            WHEN id_location IS NULL THEN 'no_location'
            WHEN id_detected IS NULL OR id_detected NOT IN ('None', 'Nan') THEN 'unknown_status'
            ELSE 'ok' END AS verdict,
       id_location, id_detected
FROM signals"""
)

ENCODE_SIGNAL_JSON_SQL = _with(
    "SELECT file_path, line_no, CAST(json_object("
    + ", ".join(f"'{f}', {f}" for f in FIELDS)
    + ") AS VARCHAR) AS value FROM signals"
)

FORMAT_STATUS_LINE_SQL = _with(
    "SELECT id_location, coalesce(id_location, 'null') || '. Functional: ' || functional "
    "|| ', failed: ' || failed AS line FROM status",
    _STATUS_CTE,
)

# Query-value encoding as the jobs spell it: space as '+', '*' kept.
ENCODE_VALUE = "replace(replace(url_encode({x}), '%20', '+'), '%2A', '*')"

BUILD_UPDATE_URL_SQL = _with(
    "SELECT id_location, id_detected, count(*) AS \"count\", "
    "CASE WHEN id_location IS NOT NULL AND id_detected IS NOT NULL THEN "
    "'/api/updateaggregation?id_location=' || "
    + ENCODE_VALUE.format(x="id_location")
    + " || '&id_detected=' || "
    + ENCODE_VALUE.format(x="id_detected")
    + " || '&count=' || count(*) END AS url FROM signals GROUP BY id_location, id_detected"
)

SILENT_LOCATIONS_SQL = _with(
    f"""SELECT id_location, max({NAME_TIME}) AS last_seen,
       CAST(floor(date_diff('second', max({NAME_TIME}), (SELECT max({NAME_TIME}) FROM signal_lines)) / 3600) AS BIGINT)
         AS silent_hours
FROM signals WHERE id_location IS NOT NULL GROUP BY id_location
HAVING date_diff('second', max({NAME_TIME}), (SELECT max({NAME_TIME}) FROM signal_lines)) >= 24 * 3600"""
)

ARCHIVE_LANDED_FILES_SQL = (
    "WITH "
    + PARSED_LINES_CTE
    + f"\nSELECT CAST({NAME_TIME} AS DATE) AS day, file_path, line_no, file_modified, value, "
    + ", ".join(FIELDS)
    + " FROM signals"
)
