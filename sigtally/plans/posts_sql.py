"""Expected results of the post-log jobs, as DuckDB SQL over ``signal_posts``.

A post is admitted when its content type is ``application/json`` (any case,
parameters allowed) and its body is one JSON object.
"""

from sigtally.plans.lines_sql import FIELDS

# Every post with its six parsed fields, acceptance and admission.
PARSED_POSTS_CTE = (
    """
p AS (
  SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS accepted,
         CAST((epoch_us(received_at) // 5000000 + 1) * 5000000 AS BIGINT) AS flush_us
  FROM signal_posts),
kv AS (
  SELECT p.post_id, e.key, e.id, json_extract_string(e.value, '$') AS v
  FROM p, json_each(CASE WHEN p.accepted THEN p.body END) AS e),
fields AS (
  SELECT post_id, """
    + ",\n         ".join(f"arg_max_null(v, id) FILTER (WHERE key = '{f}') AS {f}" for f in FIELDS)
    + """
  FROM kv GROUP BY post_id),
posts AS (
  SELECT p.post_id, p.received_at, p.content_type, p.accepted, make_timestamp(p.flush_us) AS flush_at,
         p.accepted AND coalesce(regexp_matches(p.content_type, '^\\s*application/json\\s*(;.*)?$', 'i'), false) AS admitted, """
    + ", ".join(f"fields.{f}" for f in FIELDS)
    + """
  FROM p LEFT JOIN fields ON p.post_id = fields.post_id)"""
)


def _with(body: str) -> str:
    return "WITH " + PARSED_POSTS_CTE + "\n" + body


INGEST_PAYLOADS_SQL = _with("SELECT post_id, accepted, " + ", ".join(FIELDS) + " FROM posts")

ARRIVAL_BATCHES_SQL = _with("SELECT post_id, received_at, flush_at FROM posts")

BATCH_LABEL_SQL = _with("SELECT post_id, strftime(flush_at, '%Y-%m-%d-%H-%M-%S') AS batch_label FROM posts")

_ENCODED = "CAST(json_object(" + ", ".join(f"'{f}', {f}" for f in FIELDS) + ") AS VARCHAR)"

LAND_SIGNAL_POSTS_SQL = _with(f"SELECT post_id, flush_at, {_ENCODED} AS value FROM posts WHERE admitted")

SINK_JSONL_SQL = _with(
    "SELECT strftime(flush_at, '%Y-%m-%d-%H-%M-%S') AS batch_label, count(*) AS lines "
    "FROM posts WHERE admitted GROUP BY 1"
)

SERVICE_LOCATION_STATUS_SQL = _with(
    "SELECT id_location, count(*) FILTER (WHERE id_detected = 'None') AS functional, "
    "count(*) FILTER (WHERE id_detected = 'Nan') AS failed FROM posts WHERE admitted GROUP BY id_location"
)

RECOVER_REFUSED_POSTS_SQL = _with(
    """,
elements AS (
  SELECT p.post_id, CAST(e.key AS INT) + 1 AS position, e.value AS o
  FROM p, json_each(CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY' THEN body END END) AS e
  WHERE json_type(e.value) = 'OBJECT'),
pairs AS (
  SELECT post_id, position, e.key, e.id, json_extract_string(e.value, '$') AS v FROM elements, json_each(o) AS e)
SELECT post_id, 1 AS position, """
    + ", ".join(FIELDS)
    + """ FROM posts WHERE accepted AND NOT admitted
UNION ALL
SELECT s.post_id, s.position, """
    + ", ".join(f"arg_max_null(v, id) FILTER (WHERE key = '{f}') AS {f}" for f in FIELDS)
    + """ FROM elements s LEFT JOIN pairs USING (post_id, position) GROUP BY ALL"""
)

STREAM_BATCH_COUNTS_SQL = _with(
    "SELECT flush_at, id_location, count(*) FILTER (WHERE id_detected = 'None') AS functional, "
    "count(*) FILTER (WHERE id_detected = 'Nan') AS failed FROM posts WHERE admitted GROUP BY flush_at, id_location"
)
