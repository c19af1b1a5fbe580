"""Reference SQL (DuckDB dialect) for the restaurant lookups.

Views: ``address_requests``, ``geocoder_responses``, ``search_responses``,
``gazetteer`` and ``businesses``.  The radius search is restated as a brute-force
comparison of every point with every food business.
"""

# White space as Python's str.isspace sees it, as an RE2 character class.
PY_SPACE_RE2 = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _py_strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{PY_SPACE_RE2}+|{PY_SPACE_RE2}+$', '', 'g')"


_NUMBER = "('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT', 'INTEGER')"

STORED = f"""
WITH geo_valid AS (
  SELECT request_id, http_status, CASE WHEN json_valid(body) THEN body END AS body FROM geocoder_responses
), search_valid AS (
  SELECT request_id, http_status, CASE WHEN json_valid(body) THEN body END AS body FROM search_responses
), geo AS (
  SELECT request_id,
         http_status = 200 AND coalesce(json_type(body) = 'OBJECT', false)
           AND coalesce(json_type(body, '$.results[0].location.lat') IN {_NUMBER}, false)
           AND coalesce(json_type(body, '$.results[0].location.lng') IN {_NUMBER}, false) AS ok,
         CAST(json_extract(body, '$.results[0].location.lat') AS DOUBLE) AS lat,
         CAST(json_extract(body, '$.results[0].location.lng') AS DOUBLE) AS lng
  FROM geo_valid
), found AS (
  SELECT request_id,
         http_status = 200 AND coalesce(json_type(body) = 'OBJECT', false)
           AND coalesce(json_type(body, '$.businesses') = 'ARRAY', false) AS ok
  FROM search_valid
), statuses AS (
  SELECT r.request_id,
         CAST(CASE WHEN r.address IS NULL THEN 400 WHEN NOT coalesce(g.ok, false) THEN 500
                   WHEN NOT coalesce(s.ok, false) THEN 500 ELSE 200 END AS INTEGER) AS status,
         CASE WHEN r.address IS NULL THEN 'address parameter missing'
              WHEN NOT coalesce(g.ok, false) THEN 'geocoding failed'
              WHEN NOT coalesce(s.ok, false) THEN 'search failed' END AS message
  FROM address_requests r
  LEFT JOIN geo g ON g.request_id = r.request_id
  LEFT JOIN found s ON s.request_id = r.request_id
)
"""

REQUEST_STATUS_SQL = STORED + "SELECT request_id, status, message FROM statuses"

REQUEST_STATUS_SUMMARY_SQL = STORED + """
SELECT status, message, count(*) AS requests FROM statuses GROUP BY status, message
"""

FIRST_LOCATION_SQL = STORED + "SELECT request_id, lat, lng FROM geo WHERE ok"

FLATTEN_BUSINESSES_SQL = f"""
WITH search_valid AS (
  SELECT request_id, http_status, CASE WHEN json_valid(body) THEN body END AS body FROM search_responses
), listed AS (
  SELECT request_id, json_extract(body, '$.businesses') AS b FROM search_valid
  WHERE http_status = 200 AND coalesce(json_type(body) = 'OBJECT', false)
    AND coalesce(json_type(body, '$.businesses') = 'ARRAY', false)
), items AS (
  SELECT request_id, unnest(range(CAST(json_array_length(b) AS BIGINT))) AS pos, b FROM listed
), elems AS (
  SELECT request_id, pos, json_extract(b, '$[' || CAST(pos AS VARCHAR) || ']') AS e FROM items
)
SELECT request_id, CAST(pos AS INTEGER) AS pos, json_extract_string(e, '$.name') AS name,
       {_py_strip("coalesce(array_to_string(CAST(json_extract(e, '$.location.display_address') AS VARCHAR[]), ' '), '')")} AS address,
       CAST(json_extract(e, '$.rating') AS VARCHAR) AS rating
FROM elems
"""

GEOCODED = f"""
WITH best AS (
  SELECT address, min({{'r': candidate_rank, 'lat': lat, 'lng': lng}}) AS b
  FROM gazetteer WHERE lat IS NOT NULL AND lng IS NOT NULL GROUP BY address
), geo AS (
  SELECT q.request_id, best.b.lat AS lat, best.b.lng AS lng
  FROM address_requests q LEFT JOIN best ON best.address = {_py_strip('q.address')}
), pairs AS (
  SELECT p.request_id, f.place_id,
         CAST(floor(2 * 6371008.8 * asin(least(1.0, sqrt(
           pow(sin(radians(f.lat - p.lat) / 2), 2)
           + cos(radians(p.lat)) * cos(radians(f.lat)) * pow(sin(radians(f.lng - p.lng) / 2), 2)))) + 0.5) AS BIGINT)
           AS distance_m
  FROM (SELECT * FROM geo WHERE lat IS NOT NULL AND lng IS NOT NULL) p
  JOIN (SELECT place_id, lat, lng FROM businesses WHERE category = 'Food') f ON true
), near AS (SELECT * FROM pairs WHERE distance_m <= 2000)
"""

GEOCODE_SQL = GEOCODED + "SELECT request_id, lat, lng FROM geo"

NEARBY_PLACES_SQL = GEOCODED + """
, ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance_m, place_id) AS rank FROM near)
SELECT request_id, CAST(rank AS INTEGER) AS rank, place_id, distance_m FROM ranked WHERE rank <= 5
"""

RESTAURANT_COUNTS_SQL = GEOCODED + """
SELECT g.request_id, count(n.place_id) AS n_within, min(n.distance_m) AS nearest_m
FROM geo g LEFT JOIN near n ON n.request_id = g.request_id
WHERE g.lat IS NOT NULL AND g.lng IS NOT NULL
GROUP BY g.request_id
"""
