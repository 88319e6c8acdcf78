"""Reference SQL (DuckDB) stating what the recipe jobs return; used by the
tests as an independent statement of the results.

``WHITE`` lists the characters stripped from recipe strings: the Unicode
White_Space characters and the separators U+001C to U+001F.
"""

WHITE = (r"[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}"
         r"\x{205F}\x{3000}]")

RECIPES = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", try(decode(value)) AS text
           FROM recipe_messages),
     v AS (SELECT *, CASE WHEN coalesce(json_valid(text), false) THEN text END AS j FROM m),
     o0 AS (SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS obj FROM v),
     o AS (SELECT *, CASE WHEN len(json_keys(obj)) = len(list_distinct(json_keys(obj))) THEN obj END AS doc
           FROM o0),
     r AS (SELECT "partition", "offset", "timestamp",
                  CASE WHEN json_type(doc, '$.title') = 'VARCHAR' THEN doc ->> '$.title' END AS title,
                  CASE WHEN json_type(doc, '$.calories') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                         THEN try_cast(trunc(CAST(doc -> '$.calories' AS DOUBLE)) AS BIGINT)
                       WHEN json_type(doc, '$.calories') = 'VARCHAR'
                            AND regexp_full_match(regexp_replace(regexp_replace(doc ->> '$.calories',
                                '^WHITE+', ''), 'WHITE+$', ''), '[+-]?[0-9]+')
                         THEN try_cast(regexp_replace(regexp_replace(doc ->> '$.calories',
                                '^WHITE+', ''), 'WHITE+$', '') AS BIGINT)
                  END AS calories
           FROM o)
""".replace("WHITE", WHITE)

CALORIE_ALERTS_SQL = RECIPES + """
SELECT "partition", "offset", title, calories,
       'Alert: ' || title || ' calories count is ' || CAST(calories AS VARCHAR) AS message
FROM r WHERE title IS NOT NULL AND calories > 200"""

FIRST_CALORIE_ALERTS_SQL = RECIPES + """,
     a AS (SELECT *, row_number() OVER (PARTITION BY title ORDER BY "timestamp", "partition", "offset") AS k
           FROM r WHERE title IS NOT NULL AND calories > 200)
SELECT title, "partition", "offset", calories,
       'Alert: ' || title || ' calories count is ' || CAST(calories AS VARCHAR) AS message
FROM a WHERE k = 1"""

LATEST_CALORIES_SQL = RECIPES + """,
     u AS (SELECT * FROM r WHERE title IS NOT NULL AND calories IS NOT NULL),
     a AS (SELECT *, row_number() OVER (PARTITION BY title ORDER BY "timestamp" DESC, "partition" DESC,
                                        "offset" DESC) AS k,
                  count(*) OVER (PARTITION BY title) AS n_usable FROM u)
SELECT title, calories, "timestamp" AS as_of, n_usable FROM a WHERE k = 1"""

RECIPE_RECORDS_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp", try(decode(value)) AS value FROM recipe_messages"""

STRIPPED_DRAFTS_SQL = ("""
SELECT draft_id, 'raw_recipes' AS topic, encode('raw') AS key,
       encode(regexp_replace(regexp_replace(body, '^WHITE+', ''), 'WHITE+$', '')) AS value
FROM recipe_drafts WHERE body IS NOT NULL""").replace("WHITE", WHITE)
