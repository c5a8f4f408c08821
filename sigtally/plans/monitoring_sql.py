"""Expected results of the monitoring jobs, as DuckDB SQL over
``signal_lines``, ``batch_files`` and ``count_updates``."""

from sigtally.plans.lines_sql import NAME_TIME, PARSED_LINES_CTE
from sigtally.plans.service_sql import UPDATES_CTE

_BATCHES_CTE = "batches AS (SELECT file_path, min(batch_id) AS batch_id FROM batch_files GROUP BY file_path)"

STATUS_LATENCY_SQL = f"""WITH {UPDATES_CTE}, {PARSED_LINES_CTE}, {_BATCHES_CTE},
pairs AS (
  SELECT DISTINCT s.file_path, s.id_location, s.id_detected, b.batch_id
  FROM signals s JOIN batches b ON s.file_path = b.file_path),
reached AS (
  SELECT p.file_path, min(v.received_at) AS first_update_at
  FROM pairs p JOIN valid v
    ON p.id_location = v.id_location AND p.id_detected = v.id_detected AND v.batch_id >= p.batch_id
  GROUP BY p.file_path),
named AS (SELECT DISTINCT file_path, {NAME_TIME} AS flushed_at FROM signal_lines)
SELECT n.file_path, n.flushed_at, r.first_update_at,
       CAST(floor(date_diff('microsecond', n.flushed_at, r.first_update_at) / 1000) AS BIGINT) AS latency_ms
FROM named n LEFT JOIN reached r ON n.file_path = r.file_path"""

TRACE_UNPUBLISHED_LINES_SQL = f"""WITH {UPDATES_CTE}, {PARSED_LINES_CTE}, {_BATCHES_CTE}
SELECT s.file_path, s.id_location, s.id_detected, b.batch_id, count(*) AS lines
FROM signals s LEFT JOIN batches b ON s.file_path = b.file_path
WHERE s.id_location IS NOT NULL AND s.id_detected IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM valid v WHERE v.id_location = s.id_location
                  AND v.id_detected = s.id_detected AND v.batch_id >= b.batch_id)
GROUP BY ALL"""

FAILURE_RATE_SHIFT_SQL = f"""WITH {PARSED_LINES_CTE},
daily AS (
  SELECT id_location, CAST({NAME_TIME} AS DATE) AS day, count(*) AS signals,
         count(*) FILTER (WHERE id_detected = 'Nan') AS failed
  FROM signals WHERE id_detected IN ('None', 'Nan') GROUP BY ALL),
compared AS (
  SELECT d.id_location, d.day, d.signals, d.failed, CAST(sum(e.signals) AS BIGINT) AS earlier_signals,
         CAST(sum(e.failed) AS BIGINT) AS earlier_failed
  FROM daily d JOIN daily e ON d.id_location IS NOT DISTINCT FROM e.id_location AND e.day < d.day
  GROUP BY ALL)
SELECT *, CASE WHEN failed + earlier_failed IN (0, signals + earlier_signals) THEN 0.0::DOUBLE
          ELSE (failed / signals - earlier_failed / earlier_signals)
               / sqrt((failed + earlier_failed) / (signals + earlier_signals)
                      * (1 - (failed + earlier_failed) / (signals + earlier_signals))
                      * (1 / signals + 1 / earlier_signals)) END AS z_score
FROM compared"""

# The characters with the Unicode property White_Space.
_SPACE = (
    r"[\x09-\x0D\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
)

SIMILAR_LOCATIONS_SQL = f"""WITH {PARSED_LINES_CTE},
counted AS (
  SELECT id_location, count(*) AS lines, count(*) FILTER (WHERE id_detected = 'None') AS functional,
         count(*) FILTER (WHERE id_detected = 'Nan') AS failed,
         regexp_replace(lower(nfc_normalize(id_location)), '^{_SPACE}|{_SPACE}$', '', 'g') AS t
  FROM signals WHERE id_location IS NOT NULL GROUP BY id_location),
keyed AS (SELECT *, CASE WHEN regexp_full_match(t, '[0-9]+\\.[0-9]+') THEN rtrim(t, '0') ELSE t END AS k FROM counted)
SELECT id_location, first_value(id_location) OVER (PARTITION BY k ORDER BY lines DESC, id_location) AS main_location,
       lines, functional, failed
FROM keyed QUALIFY count(*) OVER (PARTITION BY k) > 1"""

ITEM_STATUS_SQL = f"""WITH {PARSED_LINES_CTE},
known AS (
  SELECT *, {NAME_TIME} AS flushed_at FROM signals WHERE id_sample IS NOT NULL AND id_detected IN ('None', 'Nan')),
placed AS (
  SELECT *, row_number() OVER newest_first AS place, first_value(id_detected) OVER newest_first AS newest
  FROM known WINDOW newest_first AS (PARTITION BY id_sample ORDER BY flushed_at DESC, file_path DESC, line_no DESC)),
runs AS (
  SELECT *, count(*) FILTER (WHERE id_detected <> newest) OVER (PARTITION BY id_sample ORDER BY place) AS changes
  FROM placed)
SELECT id_sample, CASE newest WHEN 'None' THEN 'functional' ELSE 'failed' END AS status,
       arg_min_null(id_location, place) AS id_location, arg_min_null(id_class_det, place) AS id_class_det,
       min(flushed_at) AS since, max(flushed_at) AS last_seen
FROM runs WHERE changes = 0 GROUP BY id_sample, newest"""
