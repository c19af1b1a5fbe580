"""Reference SQL (DuckDB dialect) for word counting, over a view ``text_lines(value)``."""

TOKENS = """
WITH kept AS (
  SELECT rtrim(value, ' ') AS v FROM text_lines WHERE value = '' OR rtrim(value, ' ') <> ''
), tokens AS (
  SELECT unnest(string_split(v, ' ')) AS word FROM kept
)
"""

TOKENIZE_LINES_SQL = TOKENS + "SELECT word FROM tokens"

WORD_COUNT_SQL = TOKENS + "SELECT word, count(*) AS count FROM tokens GROUP BY word"

WORD_COUNT_REPORT_SQL = TOKENS + """
SELECT word || ' ' || CAST(count(*) AS VARCHAR) AS line FROM tokens GROUP BY word
"""

TOP_WORDS_SQL = TOKENS + """
, counts AS (SELECT word, count(*) AS count FROM tokens GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM counts ORDER BY count DESC, word LIMIT 100
"""
