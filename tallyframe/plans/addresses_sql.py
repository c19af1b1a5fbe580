"""Reference SQL (DuckDB dialect) for locating misspelt addresses; it compares every address with every other."""

_FOLDED = r"lower(trim(regexp_replace(address, '\s+', ' ', 'g')))"
_PARTS = (f"regexp_replace({_FOLDED}, '[0-9]+', '0', 'g') AS text, "
          f"trim(regexp_replace({_FOLDED}, '[^0-9]+', ' ', 'g')) AS numbers")

GEOCODE_MISSPELT_SQL = f"""
WITH known AS (
  SELECT *, {_PARTS} FROM gazetteer WHERE address IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL
), asked AS (
  SELECT request_id, address, {_PARTS}
  FROM (SELECT request_id, regexp_replace(address, '^\\s+|\\s+$', '', 'g') AS address FROM address_requests)
), pairs AS (
  SELECT a.request_id, k.address AS matched, k.text, k.candidate_rank, k.lat, k.lng, a.address <> k.address AS other,
         CASE WHEN a.text = k.text THEN 0 ELSE levenshtein(a.text, k.text) END AS edits
  FROM asked a JOIN known k ON a.numbers = k.numbers
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id
      ORDER BY other, edits, text, candidate_rank, lat, lng, matched) AS place
  FROM pairs WHERE edits <= 1
)
SELECT a.request_id, r.matched, CAST(r.edits AS INTEGER) AS edits, r.lat, r.lng
FROM asked a LEFT JOIN ranked r ON r.request_id = a.request_id AND r.place = 1
"""
