"""Reference SQL (DuckDB dialect) for the post jobs, over a view ``post_lines(value)``.

Each statement restates a job's result independently of the Spark code, and the
tests compare the two.
"""

# White space as Java's Character.isWhitespace sees it, as an RE2 character class.
JAVA_SPACE_RE2 = r"[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{JAVA_SPACE_RE2}+|{JAVA_SPACE_RE2}+$', '', 'g')"


def _is_int(expr: str, sql_type: str) -> str:
    return f"(regexp_full_match({expr}, '[+-]?[0-9]+') AND TRY_CAST({expr} AS {sql_type}) IS NOT NULL)"


PARSED_POSTS = f"""
WITH split AS (
  SELECT value,
         (length(value) - length(replace(value, '"', ''))) % 2 = 1 AS odd_quotes,
         CASE WHEN (length(value) - length(replace(value, '"', ''))) % 2 = 0
              THEN regexp_extract_all(value || ',', '((?:[^,"]|"[^"]*")*),', 1) END AS f
  FROM post_lines
), stripped AS (
  SELECT value, odd_quotes, f,
         {_strip('f[2]')} AS t, {_strip('f[5]')} AS u, {_strip('f[6]')} AS d, {_strip('f[7]')} AS c
  FROM split
), parsed AS (
  SELECT value,
         CASE WHEN odd_quotes THEN 'quote'
              WHEN len(f) < 7 THEN 'fields'
              WHEN NOT ({_is_int('t', 'BIGINT')} AND {_is_int('u', 'INTEGER')}
                        AND {_is_int('d', 'INTEGER')} AND {_is_int('c', 'INTEGER')}) THEN 'number'
         END AS reason,
         f[1] AS image_id, TRY_CAST(t AS BIGINT) AS unixtime, f[3] AS title, f[4] AS community,
         TRY_CAST(u AS INTEGER) AS upvotes, TRY_CAST(d AS INTEGER) AS downvotes, TRY_CAST(c AS INTEGER) AS comments
  FROM stripped
), posts AS (
  SELECT image_id, unixtime, title, community, upvotes, downvotes, comments,
         CAST(upvotes AS BIGINT) + downvotes + comments AS impact,
         hour(timezone('America/New_York', to_timestamp(unixtime))) AS hour,
         CAST(timezone('America/New_York', to_timestamp(unixtime)) AS DATE) AS day
  FROM parsed WHERE reason IS NULL
)
"""

READ_POSTS_SQL = PARSED_POSTS + """
SELECT image_id, unixtime, title, community, upvotes, downvotes, comments FROM posts
"""

POST_REJECTS_SQL = PARSED_POSTS + """
SELECT value, reason FROM parsed WHERE reason IS NOT NULL
"""

PHOTO_IMPACT_SQL = PARSED_POSTS + """
SELECT image_id, CAST(sum(impact) AS BIGINT) AS impact FROM posts GROUP BY image_id ORDER BY impact DESC, image_id
"""

PHOTO_IMPACT_REPORT_SQL = PARSED_POSTS + """
, totals AS (SELECT image_id, CAST(sum(impact) AS BIGINT) AS impact FROM posts GROUP BY image_id)
SELECT CAST(row_number() OVER (ORDER BY impact DESC, image_id) AS BIGINT) AS line_no,
       image_id || ' ' || CAST(impact AS VARCHAR) AS line
FROM totals
"""

HOUR_IMPACT_SQL = PARSED_POSTS + """
, totals AS (SELECT hour, sum(impact) AS impact FROM posts GROUP BY hour)
SELECT CAST(h.range AS INTEGER) AS hour, CAST(coalesce(t.impact, 0) AS BIGINT) AS impact
FROM range(24) h LEFT JOIN totals t ON t.hour = h.range ORDER BY hour
"""

HOUR_IMPACT_REPORT_SQL = PARSED_POSTS + """
, totals AS (SELECT hour, sum(impact) AS impact FROM posts GROUP BY hour)
SELECT CAST(h.range + 1 AS BIGINT) AS line_no,
       CAST(h.range AS VARCHAR) || ' ' || CAST(CAST(coalesce(t.impact, 0) AS BIGINT) AS VARCHAR) AS line
FROM range(24) h LEFT JOIN totals t ON t.hour = h.range
"""

TOP_PHOTOS_SQL = PARSED_POSTS + """
, totals AS (SELECT image_id, CAST(sum(impact) AS BIGINT) AS impact FROM posts GROUP BY image_id)
SELECT CAST(row_number() OVER (ORDER BY impact DESC, image_id) AS INTEGER) AS rank, image_id, impact
FROM totals ORDER BY impact DESC, image_id LIMIT 100
"""

PHOTO_HOUR_IMPACT_SQL = PARSED_POSTS + """
SELECT image_id, CAST(hour AS INTEGER) AS hour, count(*) AS posts, CAST(sum(impact) AS BIGINT) AS impact
FROM posts GROUP BY image_id, hour
"""

DAILY_IMPACT_SQL = PARSED_POSTS + """
SELECT day, count(*) AS posts, CAST(sum(impact) AS BIGINT) AS impact FROM posts GROUP BY day
"""

REPOST_HISTORY_SQL = PARSED_POSTS + """
SELECT image_id, unixtime, community, impact,
       count(*) OVER earlier AS earlier_posts,
       CAST(coalesce(sum(impact) OVER earlier, 0) AS BIGINT) AS earlier_impact,
       max(unixtime) OVER earlier AS previous_unixtime,
       unixtime = min(unixtime) OVER (PARTITION BY image_id, community) AS new_community
FROM posts
WINDOW earlier AS (PARTITION BY image_id ORDER BY unixtime GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
