"""Reference SQL (DuckDB) stating what the log-line and tag-hit jobs return;
used by the tests as an independent statement of the results."""

FIELDS = """
WITH f AS (SELECT seq, arrived_at, string_split(value, ',') AS p FROM log_records),
     fields AS (SELECT seq, arrived_at, unnest(generate_series(0, len(p) - 1)) AS pos, unnest(p) AS field FROM f)
"""

COMMA_FIELDS_SQL = FIELDS + """SELECT seq, CAST(pos AS INTEGER) AS pos, field FROM fields"""

ERROR_FIELDS_SQL = FIELDS + """SELECT seq, CAST(pos AS INTEGER) AS pos, field FROM fields WHERE contains(field, 'ERROR')"""

ERROR_COUNTS_PER_BATCH_SQL = FIELDS + """
SELECT time_bucket(INTERVAL 10 SECOND, arrived_at) AS batch_start, field, count(*) AS field_count
FROM fields WHERE contains(field, 'ERROR') GROUP BY 1, 2"""

ERROR_COUNTS_SQL = FIELDS + """
SELECT field, count(*) AS field_count FROM fields WHERE contains(field, 'ERROR') GROUP BY 1"""

ERROR_BURSTS_SQL = """
SELECT time_bucket(INTERVAL 1 MINUTE, arrived_at) AS window_start,
       CAST(sum(len(list_filter(string_split(value, ','), lambda x: contains(x, 'ERROR')))) AS BIGINT)
           AS n_error_fields,
       count(*) AS n_lines
FROM log_records GROUP BY 1 HAVING sum(len(list_filter(string_split(value, ','), lambda x: contains(x, 'ERROR')))) > 10"""

LOG_LINES_SQL = """SELECT seq, arrived_at, value FROM log_records"""

TAG_WEIGHTS_WITH_IDS_SQL = """
SELECT key, CAST(coalesce(sum(weight), 0) AS BIGINT) AS total_weight, list(id ORDER BY seq) AS ids
FROM tag_hits WHERE key IS NOT NULL GROUP BY key"""

ERRORS_BY_HOST_SQL = """
SELECT CASE WHEN len(string_split(value, ',')) > 1 THEN string_split(value, ',')[2] END AS host,
       time_bucket(INTERVAL 1 MINUTE, arrived_at) AS window_start, count(*) AS n_lines,
       CAST(sum(len(list_filter(string_split(value, ','), lambda x: contains(x, 'ERROR')))) AS BIGINT)
           AS n_error_fields,
       count(*) FILTER (WHERE len(list_filter(string_split(value, ','), lambda x: contains(x, 'ERROR'))) > 0)
           AS n_error_lines
FROM log_records GROUP BY 1, 2"""

ERROR_PATTERNS_SQL = r"""
WITH f AS (SELECT arrived_at, list_transform(string_split(value, ','), lambda x: regexp_replace(x, '^[\s\x1c-\x1f\x85\p{Z}]+|[\s\x1c-\x1f\x85\p{Z}]+$', '', 'g')) AS p
           FROM log_records WHERE contains(value, 'ERROR'))
SELECT p[3] AS service, regexp_replace(p[5], '[0-9]+', '#', 'g') AS pattern, count(*) AS n_lines,
       count(DISTINCT p[2]) AS n_hosts, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM f GROUP BY 1, 2"""
