"""Reference SQL (DuckDB dialect) for the rating jobs, over a view ``rating_lines(value)``."""

from tallyframe.plans.posts_sql import JAVA_SPACE_RE2


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{JAVA_SPACE_RE2}+|{JAVA_SPACE_RE2}+$', '', 'g')"


def _is_int(expr: str, sql_type: str) -> str:
    return f"(regexp_full_match({expr}, '[+-]?[0-9]+') AND TRY_CAST({expr} AS {sql_type}) IS NOT NULL)"


PARSED_RATINGS = f"""
WITH split AS (
  SELECT value, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM rating_lines
), stripped AS (
  SELECT value, f, {_strip('f[1]')} AS m, {_strip('f[2]')} AS c, {_strip('f[3]')} AS r FROM split
), parsed AS (
  SELECT value,
         CASE WHEN len(f) < 3 THEN 'fields'
              WHEN NOT ({_is_int('c', 'BIGINT')} AND {_is_int('r', 'INTEGER')}) THEN 'number' END AS reason,
         m AS movie_id, TRY_CAST(c AS BIGINT) AS customer_id, TRY_CAST(r AS INTEGER) AS rating, r AS rating_text
  FROM stripped
), ratings AS (
  SELECT movie_id, customer_id, rating, rating_text FROM parsed WHERE reason IS NULL
)
"""

READ_RATINGS_SQL = PARSED_RATINGS + "SELECT movie_id, customer_id, rating FROM ratings"

RATING_REJECTS_SQL = PARSED_RATINGS + "SELECT value, reason FROM parsed WHERE reason IS NOT NULL"

MOVIE_AVERAGE_SQL = PARSED_RATINGS + """
SELECT movie_id, CAST(sum(rating) AS DOUBLE) / count(*) AS avg_rating
FROM ratings GROUP BY movie_id ORDER BY avg_rating DESC, movie_id
"""

MOVIE_AVERAGE_REPORT_SQL = PARSED_RATINGS + """
, totals AS (SELECT movie_id, CAST(sum(rating) AS BIGINT) AS s, count(*) AS c FROM ratings GROUP BY movie_id)
, rounded AS (SELECT movie_id, s, c, (200 * abs(s) + c) // (2 * c) AS q FROM totals)
SELECT CAST(row_number() OVER (ORDER BY CAST(s AS DOUBLE) / c DESC, movie_id) AS BIGINT) AS line_no,
       movie_id || ' ' || CASE WHEN s < 0 THEN '-' ELSE '' END
         || CAST(q // 100 AS VARCHAR) || '.' || lpad(CAST(q % 100 AS VARCHAR), 2, '0') AS line
FROM rounded
"""

MOVIE_RATING_TOTALS_SQL = PARSED_RATINGS + """
SELECT movie_id, CAST(sum(rating) AS BIGINT) AS rating_sum, count(*) AS rating_count FROM ratings GROUP BY movie_id
"""

MOVIE_RATING_HISTOGRAM_SQL = PARSED_RATINGS + """
SELECT movie_id, rating, count(*) AS n FROM ratings GROUP BY movie_id, rating
"""

MOVIE_RATING_MEMBERS_SQL = PARSED_RATINGS + """
SELECT movie_id, rating_text AS rating, list_sort(list(customer_id)) AS customers, count(*) AS size
FROM ratings GROUP BY movie_id, rating_text
"""

# Every unordered pair of two different rows of a (movie, written rating) group adds 1.
EDGES = PARSED_RATINGS + """
, numbered AS (SELECT movie_id, rating_text, customer_id, row_number() OVER () AS rid FROM ratings)
, edges AS (
  SELECT least(a.customer_id, b.customer_id) AS customer_a, greatest(a.customer_id, b.customer_id) AS customer_b,
         count(*) AS weight
  FROM numbered a JOIN numbered b
    ON a.movie_id = b.movie_id AND a.rating_text = b.rating_text AND a.rid < b.rid
  GROUP BY 1, 2
)
"""

CO_RATING_GRAPH_SQL = EDGES + """
SELECT customer_a, customer_b, weight FROM edges ORDER BY weight DESC, customer_a, customer_b
"""

CO_RATING_GRAPH_REPORT_SQL = EDGES + """
SELECT CAST(row_number() OVER (ORDER BY weight DESC, customer_a, customer_b) AS BIGINT) AS line_no,
       '(' || CAST(customer_a AS VARCHAR) || ',' || CAST(customer_b AS VARCHAR) || ') ' || CAST(weight AS VARCHAR) AS line
FROM edges
"""

CUSTOMER_DEGREE_SQL = EDGES + """
, ends AS (
  SELECT customer_a AS c, 1 AS d, weight AS s, 0 AS w FROM edges WHERE customer_a <> customer_b
  UNION ALL SELECT customer_b, 1, weight, 0 FROM edges WHERE customer_a <> customer_b
  UNION ALL SELECT customer_a, 0, 0, weight FROM edges WHERE customer_a = customer_b
)
SELECT c AS customer_id, CAST(sum(d) AS BIGINT) AS degree, CAST(sum(s) AS BIGINT) AS strength,
       CAST(sum(w) AS BIGINT) AS self_weight
FROM ends GROUP BY c
"""

CUSTOMER_TOP_NEIGHBOURS_SQL = EDGES + """
, directed AS (
  SELECT customer_a AS c, customer_b AS n, weight FROM edges WHERE customer_a <> customer_b
  UNION ALL SELECT customer_b, customer_a, weight FROM edges WHERE customer_a <> customer_b
), ranked AS (
  SELECT c, n, weight, row_number() OVER (PARTITION BY c ORDER BY weight DESC, n) AS rank FROM directed
)
SELECT c AS customer_id, CAST(rank AS INTEGER) AS rank, n AS neighbour_id, weight FROM ranked WHERE rank <= 10
"""

MOVIE_RATING_REPORT_SQL = PARSED_RATINGS + """
, histogram AS (SELECT movie_id, rating, count(*) AS n FROM ratings GROUP BY movie_id, rating)
SELECT row_number() OVER (ORDER BY movie_id, rating) AS line_no,
       '(' || movie_id || ',' || CAST(rating AS VARCHAR) || ') ' || CAST(n AS VARCHAR) AS line
FROM histogram
"""

SIMILARITY = PARSED_RATINGS + """
, labels AS (
  SELECT movie_id, customer_id, CAST(sum(rating) AS DOUBLE) / count(*) AS label FROM ratings GROUP BY movie_id, customer_id
), similarity AS (
  SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS customers,
         CASE WHEN min(a.label) < max(a.label) AND min(b.label) < max(b.label) THEN corr(a.label, b.label) END AS correlation
  FROM labels a JOIN labels b ON a.customer_id = b.customer_id AND a.movie_id < b.movie_id
  GROUP BY 1, 2 HAVING count(*) >= 20
)
"""

MOVIE_SIMILARITY_SQL = SIMILARITY + "SELECT movie_a, movie_b, customers, correlation FROM similarity"

MOVIE_RECOMMENDATIONS_SQL = SIMILARITY + """
, means AS (SELECT movie_id, avg(label) AS mean FROM labels GROUP BY movie_id)
, directed AS (
  SELECT movie_a AS l, movie_b AS m, correlation AS s FROM similarity WHERE abs(correlation) > 1e-9
  UNION ALL SELECT movie_b, movie_a, correlation FROM similarity WHERE abs(correlation) > 1e-9
), predictions AS (
  SELECT r.customer_id, x.m AS movie_id,
         any_value(own.mean) + sum(x.s * (r.label - other.mean)) / sum(abs(x.s)) AS predicted
  FROM labels r JOIN directed x ON x.l = r.movie_id
  JOIN means other ON other.movie_id = x.l JOIN means own ON own.movie_id = x.m
  WHERE NOT EXISTS (SELECT 1 FROM labels k WHERE k.customer_id = r.customer_id AND k.movie_id = x.m)
  GROUP BY r.customer_id, x.m
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY round(predicted, 9) DESC, movie_id) AS rank FROM predictions
)
SELECT customer_id, CAST(rank AS INTEGER) AS rank, movie_id, predicted FROM ranked WHERE rank <= 10
"""
