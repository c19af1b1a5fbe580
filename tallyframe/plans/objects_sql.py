"""Reference SQL (DuckDB dialect) for the object store jobs, over ``store_objects`` and ``store_changes``.

The change log is restated with the store's sequential rules: a key is present
before a request when its previous valid put or remove was a put (the stored
object counts as a put before the log), and it holds the payload of its latest
successful put.
"""

INCOMING_PUTS = """
WITH incoming AS (SELECT seq, key, data FROM store_changes WHERE op = 'put' AND key IS NOT NULL AND data IS NOT NULL)
"""

PUT_IF_ABSENT_SQL = INCOMING_PUTS + """
, firsts AS (SELECT key, arg_min(data, seq) AS data FROM incoming GROUP BY key)
SELECT key, data FROM store_objects
UNION ALL
SELECT key, data FROM firsts WHERE key NOT IN (SELECT key FROM store_objects)
"""

PUT_IF_ABSENT_RESULTS_SQL = INCOMING_PUTS + """
SELECT seq, key,
       CAST(CASE WHEN key NOT IN (SELECT key FROM store_objects)
                  AND seq = min(seq) OVER (PARTITION BY key) THEN 0 ELSE 1 END AS INTEGER) AS status
FROM incoming
"""

GET_OBJECTS_SQL = """
SELECT c.seq, c.key, o.data, CAST(CASE WHEN o.key IS NULL THEN 1 ELSE 0 END AS INTEGER) AS status
FROM store_changes c LEFT JOIN store_objects o ON o.key = c.key
WHERE c.op = 'get' AND c.key IS NOT NULL
"""

REMOVE_OBJECTS_SQL = """
SELECT key, data FROM store_objects
WHERE key NOT IN (SELECT key FROM store_changes WHERE op = 'remove' AND key IS NOT NULL)
"""

REMOVE_RESULTS_SQL = """
WITH removals AS (SELECT seq, key FROM store_changes WHERE op = 'remove' AND key IS NOT NULL)
SELECT seq, key,
       CAST(CASE WHEN key IN (SELECT key FROM store_objects)
                  AND seq = min(seq) OVER (PARTITION BY key) THEN 0 ELSE 1 END AS INTEGER) AS status
FROM removals
"""


def _folded(changes: str) -> str:
    """CTEs ``flagged`` (per event: present before it, current payload) and ``final`` (per key)."""
    return f"""
WITH valid AS (
  SELECT seq, op, key, data FROM {changes}
  WHERE op IN ('put', 'get', 'remove') AND key IS NOT NULL AND (op <> 'put' OR data IS NOT NULL)
), events AS (
  SELECT 0 AS phase, CAST(NULL AS BIGINT) AS seq, 'put' AS op, key, data FROM store_objects
  UNION ALL SELECT 1, seq, op, key, data FROM valid
), ordered AS (
  SELECT *, last_value(CASE WHEN op IN ('put', 'remove') THEN op END IGNORE NULLS)
              OVER (PARTITION BY key ORDER BY phase, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_pr
  FROM events
), flagged AS (
  SELECT *, coalesce(prev_pr = 'put', false) AS present,
         last_value(CASE WHEN op = 'put' AND NOT coalesce(prev_pr = 'put', false) THEN data END IGNORE NULLS)
           OVER (PARTITION BY key ORDER BY phase, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS current_data
  FROM ordered
), final AS (
  SELECT key,
         last_value(CASE WHEN op IN ('put', 'remove') THEN op END IGNORE NULLS)
           OVER (PARTITION BY key ORDER BY phase, seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_pr,
         last_value(CASE WHEN op = 'put' AND NOT present THEN data END IGNORE NULLS)
           OVER (PARTITION BY key ORDER BY phase, seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS data,
         row_number() OVER (PARTITION BY key ORDER BY phase DESC, seq DESC) AS rn
  FROM flagged
), after AS (SELECT key, data FROM final WHERE rn = 1 AND last_pr = 'put')
"""


APPLY_CHANGES_SQL = _folded("store_changes") + "SELECT key, data FROM after"

LIST_KEYS_SQL = _folded("store_changes") + "SELECT key FROM after"

CHANGE_OUTCOMES_SQL = _folded("store_changes") + """
SELECT c.seq,
       CAST(CASE WHEN f.seq IS NULL THEN NULL
                 WHEN f.op = 'put' THEN CASE WHEN f.present THEN 1 ELSE 0 END
                 ELSE CASE WHEN f.present THEN 0 ELSE 1 END END AS INTEGER) AS status,
       CASE WHEN f.op = 'get' AND f.present THEN f.current_data END AS returned
FROM store_changes c LEFT JOIN flagged f ON f.phase = 1 AND f.seq = c.seq
"""

VERIFY_OBJECTS_SQL = _folded("store_changes") + """
SELECT o.key, CASE WHEN a.key IS NULL THEN 'missing' WHEN a.data = o.data THEN 'equal' ELSE 'different' END AS verdict
FROM store_objects o LEFT JOIN after a ON a.key = o.key
"""

CHANGED_OBJECTS_SQL = _folded("store_changes") + """
SELECT coalesce(o.key, a.key) AS key,
       CASE WHEN o.key IS NULL THEN 'added' WHEN a.key IS NULL THEN 'removed' ELSE 'different' END AS verdict
FROM store_objects o FULL JOIN after a ON a.key = o.key
WHERE o.key IS NULL OR a.key IS NULL OR a.data <> o.data
"""

OBJECTS_AS_OF_SQL = """
WITH ranked AS (
  SELECT seq, row_number() OVER (ORDER BY seq) - 1 AS i, count(*) OVER () AS n FROM store_changes
), cut AS (
  SELECT * FROM store_changes WHERE seq <= (SELECT seq FROM ranked WHERE i = (n - 1) // 2)
)
""".rstrip() + _folded("cut").replace("WITH valid AS", ", valid AS", 1) + "SELECT key, data FROM after"

# Versions of a key begin and end in turn, so the n-th end belongs to the n-th beginning.
OBJECT_HISTORY_SQL = _folded("store_changes") + """
, begun AS (
  SELECT key, seq, data, row_number() OVER (PARTITION BY key ORDER BY phase, seq) AS version
  FROM flagged WHERE op = 'put' AND NOT present
), ended AS (
  SELECT key, seq, row_number() OVER (PARTITION BY key ORDER BY seq) AS version
  FROM flagged WHERE op = 'remove' AND present
)
SELECT b.key, b.version, b.seq AS from_seq, e.seq AS to_seq, b.data
FROM begun b LEFT JOIN ended e ON e.key = b.key AND e.version = b.version
"""
