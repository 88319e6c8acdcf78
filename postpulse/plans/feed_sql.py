"""Reference SQL (DuckDB) stating what the raw-feed jobs return; used by the
tests as an independent statement of the results.

``CLASSIFIED`` is the shared first step: each line once, with its status
(malformed unless exactly one JSON object without repeated top-level keys;
no_text unless its text is a JSON string).
"""

CLASSIFIED = """
WITH l AS (SELECT DISTINCT line_no, received_at, value FROM feed_lines),
     v AS (SELECT *, CASE WHEN coalesce(json_valid(value), false) THEN value END AS j FROM l),
     o0 AS (SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS obj FROM v),
     o AS (SELECT *, CASE WHEN len(json_keys(obj)) = len(list_distinct(json_keys(obj))) THEN obj END AS doc
           FROM o0),
     c AS (SELECT line_no, received_at, doc AS value, CASE
             WHEN doc IS NULL THEN 'malformed'
             WHEN json_type(doc, '$.text') = 'VARCHAR' THEN 'accepted'
             ELSE 'no_text' END AS status
           FROM o),
     a AS (SELECT line_no, received_at, value, value ->> '$.text' AS text FROM c WHERE status = 'accepted'),
     tags AS (SELECT line_no, unnest(list_filter(string_split(text, ' '), lambda x: contains(x, '#'))) AS hashtag
              FROM a)
"""

def integer(path: str) -> str:
    return (f"CASE WHEN json_type(value, '{path}') IN ('UBIGINT', 'BIGINT') "
            f"THEN TRY_CAST(value ->> '{path}' AS BIGINT) END")


# Accepted lines with the fields that reports about posts and users need.
POSTS = CLASSIFIED + f""",
     p AS (SELECT line_no, received_at, text, {integer('$.id')} AS id, {integer('$.user.id')} AS user_id,
                  {integer('$.favorite_count')} AS favorites, {integer('$.retweet_count')} AS retweets, {integer('$.user.followers_count')} AS followers,
                  {integer('$.in_reply_to_status_id')} AS reply_to,
                  CASE WHEN json_type(value, '$.lang') = 'VARCHAR' THEN value ->> '$.lang' END AS lang,
                  epoch(try_strptime(value ->> '$.created_at', '%a %b %d %H:%M:%S %z %Y'))::BIGINT AS created
           FROM a)
"""

TOP_VOICES_SQL = POSTS + """,
     latest AS (SELECT * FROM p WHERE id IS NOT NULL AND user_id IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
     u AS (SELECT hashtag, user_id, count(*) AS n_posts, sum(coalesce(retweets, 0)) AS retweets
           FROM latest JOIN (SELECT DISTINCT * FROM tags) USING (line_no) GROUP BY ALL)
SELECT hashtag, row_number() OVER (PARTITION BY hashtag ORDER BY retweets DESC, user_id)::INTEGER AS rank, user_id,
       n_posts, retweets::DECIMAL(38, 0) AS retweets FROM u QUALIFY rank <= 10"""

HASHTAG_REACH_SQL = POSTS + """,
     f AS (SELECT user_id, arg_max(followers, line_no) FILTER (WHERE followers IS NOT NULL) AS followers
           FROM p WHERE user_id IS NOT NULL GROUP BY 1),
     u AS (SELECT DISTINCT hashtag, user_id FROM p JOIN tags USING (line_no) WHERE user_id IS NOT NULL)
SELECT hashtag, count(*) AS n_users, sum(coalesce(followers, 0))::DECIMAL(38, 0) AS reach
FROM u JOIN f USING (user_id) GROUP BY 1"""

DAILY_REPORT_SQL = POSTS + """,
     posts AS (SELECT *, (to_timestamp(created) AT TIME ZONE 'UTC')::DATE AS day,
                      len(list_filter(string_split(text, ' '), lambda x: contains(x, '#'))) AS n_tags
               FROM p WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1)
SELECT ['day_lang', 'day', 'lang', 'total'][1 + grouping(day, lang)] AS level, day, lang, count(*) AS n_posts,
       count(DISTINCT user_id) AS n_users, sum(n_tags)::BIGINT AS n_hashtags
FROM posts GROUP BY CUBE (day, lang) HAVING count(*) > 0"""

RESPONSE_TIMES_SQL = POSTS + """,
     posts AS (SELECT * FROM p WHERE id IS NOT NULL AND created IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1)
SELECT q.id AS post_id, count(*) AS n_replies, first(r.id ORDER BY r.created, r.id) AS first_reply_id,
       min(r.created) - q.created AS response_seconds
FROM posts q JOIN posts r ON r.reply_to = q.id AND r.id <> q.id AND r.created >= q.created GROUP BY q.id, q.created"""

ENGAGEMENT_HISTORY_SQL = POSTS + """,
     d AS (SELECT *, lag(line_no) OVER w AS earlier, lag(favorites) OVER w AS f0, lag(retweets) OVER w AS r0
           FROM p WHERE id IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY line_no)),
     s AS (SELECT * FROM d WHERE earlier IS NULL OR favorites IS DISTINCT FROM f0 OR retweets IS DISTINCT FROM r0)
SELECT id, row_number() OVER w::INTEGER AS version, favorites AS favorite_count, retweets AS retweet_count,
       received_at AS valid_from, lead(received_at) OVER w AS valid_to
FROM s WINDOW w AS (PARTITION BY id ORDER BY line_no)"""

SUBSCRIBED_TOP10_SQL = POSTS + """,
     s AS (SELECT p.line_no FROM p JOIN a USING (line_no) WHERE p.lang = 'en' AND (contains(p.text, '#') OR (
               TRY_CAST(a.value ->> '$.coordinates.coordinates[0]' AS DOUBLE) BETWEEN -130 AND 100
               AND TRY_CAST(a.value ->> '$.coordinates.coordinates[1]' AS DOUBLE) BETWEEN -20 AND 50)))
SELECT row_number() OVER (ORDER BY count(*) DESC, hashtag)::INTEGER AS rank, hashtag, count(*) AS hashtag_count
FROM tags JOIN s USING (line_no) GROUP BY hashtag ORDER BY rank LIMIT 10"""

LINE_STATUS_SQL = CLASSIFIED + """SELECT line_no, status FROM c"""

FEED_TOP10_HASHTAGS_SQL = CLASSIFIED + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, hashtag) AS INTEGER) AS rank, hashtag, n AS hashtag_count
FROM (SELECT hashtag, count(*) AS n FROM tags GROUP BY hashtag) ORDER BY n DESC, hashtag LIMIT 10"""

PUBLISHED_TEXT_SQL = CLASSIFIED + """
SELECT line_no, 'tweetData' AS topic, encode('raw') AS key, encode(text) AS value FROM a"""

INGEST_STATUS_PER_HOUR_SQL = CLASSIFIED + """
SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS hour, status, count(*) AS n_lines FROM c GROUP BY 1, 2"""

ACCEPTED_PER_MINUTE_SQL = CLASSIFIED + """
SELECT time_bucket(INTERVAL 1 MINUTE, received_at) AS minute_start, count(*) AS n_lines,
       count(*) FILTER (WHERE status = 'accepted') AS n_accepted FROM c GROUP BY 1"""

SOURCE_APPS_SQL = CLASSIFIED + """,
     s AS (SELECT CASE WHEN json_type(value, '$.source') = 'VARCHAR' THEN value ->> '$.source' END AS src FROM a)
SELECT CASE WHEN strpos(src, '>') > 0 AND strpos(substr(src, strpos(src, '>') + 1), '</a>') > 0
            THEN split_part(substr(src, strpos(src, '>') + 1), '</a>', 1) ELSE src END AS app,
       count(*) AS n_posts
FROM s GROUP BY 1"""

HASHTAGS_BY_LANG_SQL = CLASSIFIED + """
SELECT CASE WHEN json_type(a.value, '$.lang') = 'VARCHAR' THEN a.value ->> '$.lang' END AS lang,
       tags.hashtag, count(*) AS n
FROM tags JOIN a USING (line_no) GROUP BY 1, 2"""

RETENTION_SQL = POSTS + """,
     f AS (SELECT id, arg_min(user_id, line_no) AS user_id, arg_min(created, line_no) // 86400 AS day FROM p
           WHERE id IS NOT NULL AND user_id IS NOT NULL AND created IS NOT NULL GROUP BY id),
     u AS (SELECT DISTINCT user_id, day, min(day) OVER (PARTITION BY user_id) AS first FROM f)
SELECT DATE '1970-01-01' + CAST(first AS INTEGER) AS cohort_day, CAST(day - first AS INTEGER) AS day_no, count(*) AS n_users
FROM u GROUP BY ALL"""

DELIVERY_SQL = POSTS + """,
     g AS (SELECT line_no, TRY_CAST(value ->> '$.coordinates.coordinates[0]' AS DOUBLE) AS lon,
                  TRY_CAST(value ->> '$.coordinates.coordinates[1]' AS DOUBLE) AS lat FROM a),
     e AS (SELECT text, 1 AS n_expected, 0 AS n_published FROM p JOIN g USING (line_no)
           WHERE lang = 'en' AND (contains(text, '#') OR (lon BETWEEN -130 AND 100 AND lat BETWEEN -20 AND 50))
           UNION ALL
           SELECT text, 0, 1 FROM (SELECT DISTINCT topic, "partition", "offset", try(decode(value)) AS text FROM text_messages)
           WHERE text IS NOT NULL)
SELECT text, CAST(sum(n_expected) AS BIGINT) AS n_expected, CAST(sum(n_published) AS BIGINT) AS n_published
FROM e GROUP BY text HAVING sum(n_expected) != sum(n_published)"""
