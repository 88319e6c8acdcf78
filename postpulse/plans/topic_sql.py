"""Reference SQL (DuckDB) stating what the post-text topic jobs return.

Each statement reads the landed ``text_messages`` table by name and is used by
the tests as an independent statement of the result; the jobs themselves run on
Spark. ``DECODED`` is the shared first step: each record once, its value
decoded as UTF-8 (null when invalid).
"""

DECODED = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", try(decode(value)) AS text
           FROM text_messages),
     t AS (SELECT * FROM m WHERE text IS NOT NULL),
     w AS (SELECT "partition", "offset", "timestamp", string_split(text, ' ') AS p FROM t),
     pieces AS (SELECT "partition", "offset", "timestamp",
                       unnest(generate_series(0, len(p) - 1)) AS pos, unnest(p) AS token FROM w),
     tags AS (SELECT * FROM pieces WHERE contains(token, '#'))
"""

TOPIC_TEXTS_SQL = DECODED + """SELECT "partition", "offset", text FROM m"""

WORD_PIECES_SQL = DECODED + """SELECT "partition", "offset", CAST(pos AS INTEGER) AS pos, token FROM pieces"""

HASHTAG_PIECES_SQL = DECODED + """
SELECT "partition", "offset", CAST(pos AS INTEGER) AS pos, token AS hashtag FROM tags"""

TAG_OR_MENTION_PIECES_SQL = DECODED + """
SELECT "partition", "offset", CAST(pos AS INTEGER) AS pos, token FROM pieces
WHERE contains(token, '#') OR contains(token, '@')"""

TOPICAL_HASHTAG_PIECES_SQL = DECODED + """
SELECT "partition", "offset", CAST(pos AS INTEGER) AS pos, token AS hashtag FROM tags
WHERE contains(token, '@') OR contains(token, 'cov')"""

HASHTAG_TOTALS_SQL = DECODED + """
SELECT token AS hashtag, count(*) AS hashtag_count FROM tags GROUP BY token"""

HASHTAG_TOP10_SQL = DECODED + """
SELECT CAST(row_number() OVER (ORDER BY c DESC, hashtag) AS INTEGER) AS rank, hashtag, c AS hashtag_count
FROM (SELECT token AS hashtag, count(*) AS c FROM tags GROUP BY token)
ORDER BY c DESC, hashtag LIMIT 10"""

HASHTAG_PAYLOAD_SQL = DECODED + """
SELECT to_json(list(hashtag ORDER BY c DESC, hashtag)) AS label, to_json(list(c ORDER BY c DESC, hashtag)) AS data
FROM (SELECT token AS hashtag, count(*) AS c FROM tags GROUP BY token ORDER BY c DESC, hashtag LIMIT 10)
HAVING count(*) > 0"""

FIRST_HASHTAGS_SQL = DECODED + """
SELECT token AS hashtag, count(*) AS hashtag_count FROM tags GROUP BY token ORDER BY hashtag LIMIT 10"""

MENTION_TOP10_SQL = DECODED + """
SELECT CAST(row_number() OVER (ORDER BY c DESC, mention) AS INTEGER) AS rank, mention, c AS mention_count
FROM (SELECT token AS mention, count(*) AS c FROM pieces
      WHERE starts_with(token, '@') AND length(token) > 1 GROUP BY token)
ORDER BY c DESC, mention LIMIT 10"""

TAG_MENTION_TOTALS_SQL = DECODED + """
SELECT token, count(*) AS token_count FROM pieces WHERE contains(token, '#') OR contains(token, '@')
GROUP BY token"""

TAG_MENTION_TOP10_SQL = DECODED + """
SELECT CAST(row_number() OVER (ORDER BY c DESC, token) AS INTEGER) AS rank, token, c AS token_count
FROM (SELECT token, count(*) AS c FROM pieces WHERE contains(token, '#') OR contains(token, '@') GROUP BY token)
ORDER BY c DESC, token LIMIT 10"""

LINES = DECODED + """,
     lines AS (SELECT unnest(regexp_split_to_array(text, '\\r\\n|\\r|\\n')) AS line FROM t),
     line_words AS (SELECT unnest(string_split(line, ' ')) AS word FROM lines)
"""

LINE_WORD_TOTALS_SQL = LINES + """SELECT word, count(*) AS word_count FROM line_words GROUP BY word"""

LINE_HASHTAG_TOP10_SQL = LINES + """
SELECT CAST(row_number() OVER (ORDER BY c DESC, hashtag) AS INTEGER) AS rank, hashtag, c AS hashtag_count
FROM (SELECT word AS hashtag, count(*) AS c FROM line_words WHERE contains(word, '#') GROUP BY word)
ORDER BY c DESC, hashtag LIMIT 10"""

TEXT_LINE_PIECES_SQL = DECODED + """,
     b AS (SELECT "partition", "offset", text, regexp_split_to_array(text, '\\r\\n|\\r|\\n') AS p0 FROM t),
     l AS (SELECT "partition", "offset", p0[1:len(p0) - ends_with(text, chr(13))::INTEGER] AS p FROM b)
SELECT "partition", "offset", CAST(unnest(generate_series(0, len(p) - 1)) AS INTEGER) AS piece,
       unnest(p) AS value FROM l"""

HASHTAG_VIEW_TOP10_SQL = DECODED + """
SELECT unnest(list_filter(string_split(text, ' '), lambda x: contains(x, '#'))) AS hashtag, count(*) AS hashtag_count
FROM t GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"""

NEWLINE_PIECES_SQL = DECODED + """,
     s AS (SELECT "partition", "offset", string_split(text, chr(10)) AS p0 FROM t),
     d AS (SELECT "partition", "offset",
                  CASE WHEN p0[len(p0)] = '' THEN p0[1:len(p0) - 1] ELSE p0 END AS p FROM s)
SELECT "partition", "offset", CAST(unnest(generate_series(0, len(p) - 1)) AS INTEGER) AS pos,
       unnest(p) AS piece FROM d WHERE len(p) > 0"""

FIVE_SPACE_SEGMENTS_SQL = DECODED + """,
     s AS (SELECT "partition", "offset", regexp_split_to_array(text, ' {5}') AS p FROM t)
SELECT "partition", "offset", CAST(unnest(generate_series(0, len(p) - 1)) AS INTEGER) AS pos,
       unnest(p) AS segment FROM s"""

PIPE_PIECES_SQL = DECODED + """
SELECT "partition", "offset", string_split(text, '|') AS pieces FROM t"""

HASHTAG_FIRST_SEEN_SQL = DECODED + """
SELECT token AS hashtag, min("timestamp") AS first_seen, count(*) AS n FROM tags GROUP BY token"""

RETWEETED_HANDLES_SQL = DECODED + """
SELECT split_part(substr(text, 5), ':', 1) AS handle, count(*) AS n_retweets FROM t
WHERE starts_with(text, 'RT @') AND strpos(substr(text, 5), ':') > 0 GROUP BY 1"""

REPEATED_WORDS_SQL = DECODED + """
SELECT token, count(*) AS token_count FROM pieces GROUP BY token HAVING count(*) > 1"""

SLIDING_RECORD_COUNTS_SQL = DECODED + """,
     b AS (SELECT time_bucket(INTERVAL 2 SECOND, "timestamp") AS b FROM m),
     win AS (SELECT b - k * INTERVAL 2 SECOND AS window_start FROM b, range(5) r(k))
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, count(*) AS n_records
FROM win GROUP BY window_start"""

HASHTAG_SPIKES_SQL = DECODED + """
SELECT time_bucket(INTERVAL 10 MINUTE, "timestamp") AS window_start, token AS hashtag, count(*) AS n
FROM tags GROUP BY 1, 2 HAVING count(*) >= 10"""

TRENDING_HASHTAGS_SQL = DECODED + """,
     h AS (SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS hour, token AS hashtag, count(*) AS n_now
           FROM tags GROUP BY 1, 2),
     j AS (SELECT a.hour, a.hashtag, a.n_now, coalesce(p.n_now, 0) AS n_prev
           FROM h a LEFT JOIN h p ON p.hashtag = a.hashtag AND p.hour = a.hour - INTERVAL 1 HOUR),
     r AS (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY n_now - n_prev DESC, n_now DESC, hashtag)
                     AS rank FROM j)
SELECT hour, CAST(rank AS INTEGER) AS rank, hashtag, n_now, n_prev FROM r WHERE rank <= 5"""

HASHTAG_PAIRS_SQL = DECODED + """,
     s AS (SELECT "partition", "offset", list_distinct(list_filter(string_split(text, ' '),
                                                       lambda x: contains(x, '#'))) AS tags FROM t),
     u AS (SELECT "partition", "offset", unnest(tags) AS tag FROM s)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_records
FROM u a JOIN u b ON a."partition" = b."partition" AND a."offset" = b."offset" AND a.tag < b.tag
GROUP BY 1, 2"""

HOURLY_SNAPSHOTS_SQL = DECODED + """,
     hours AS (SELECT DISTINCT time_bucket(INTERVAL 1 HOUR, "timestamp") AS h FROM t),
     per AS (SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS h, token AS hashtag, count(*) AS n
             FROM tags GROUP BY 1, 2),
     cum AS (SELECT hours.h, per.hashtag, sum(per.n) AS c FROM hours JOIN per ON per.h <= hours.h
             GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY h ORDER BY c DESC, hashtag) AS rank FROM cum)
SELECT h + INTERVAL 1 HOUR AS batch_end, CAST(rank AS INTEGER) AS rank, hashtag, CAST(c AS BIGINT) AS hashtag_count
FROM r WHERE rank <= 10"""

SPAN_TOP10_SQL = DECODED + """, days AS (SELECT TIMESTAMPTZ '2026-03-02 00:00:00+00' + to_days(CAST(d AS INTEGER)) AS at FROM range(8) r(d)),
     n AS (SELECT a.at AS range_start, b.at AS range_end, token AS hashtag, count(*) AS hashtag_count
           FROM days a JOIN days b ON a.at < b.at JOIN tags ON "timestamp" >= a.at AND "timestamp" < b.at
           GROUP BY ALL),
     r AS (SELECT *, CAST(row_number() OVER (PARTITION BY range_start, range_end ORDER BY hashtag_count DESC, hashtag) AS INTEGER) AS rank
           FROM n)
SELECT range_start, range_end, rank, hashtag, hashtag_count FROM r WHERE rank <= 10"""

FADING_TOP10_SQL = DECODED + """, s AS (
    SELECT token AS hashtag, sum(pow(2, -(SELECT epoch_us(max("timestamp")) FROM t) / 21600e6 + epoch_us("timestamp") / 21600e6)) AS score
    FROM tags GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY score DESC, hashtag) AS INTEGER) AS rank, hashtag, round(score, 6) AS score
FROM s ORDER BY score DESC, hashtag LIMIT 10"""
