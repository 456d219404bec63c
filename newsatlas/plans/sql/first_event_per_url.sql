-- Least row_no per (snapshot_id, source_url) among complete events with distinct coordinates.
WITH f AS (SELECT snapshot, row_no, string_split(line, chr(9)) AS p FROM event_lines),
e AS (
  SELECT split_part(snapshot, '.', 1) AS snapshot_id, row_no,
         nullif(p[53], '') AS country_name, nullif(p[54], '') AS country_code,
         try_cast(nullif(p[57], '') AS DOUBLE) AS latitude, try_cast(nullif(p[58], '') AS DOUBLE) AS longitude,
         nullif(p[61], '') AS source_url
  FROM f),
c AS (
  SELECT * FROM e
  WHERE country_name IS NOT NULL AND country_code IS NOT NULL AND latitude IS NOT NULL
    AND longitude IS NOT NULL AND source_url IS NOT NULL AND latitude <> longitude)
SELECT snapshot_id, row_no, country_name, country_code, latitude, longitude, source_url
FROM c QUALIFY row_number() OVER (PARTITION BY snapshot_id, source_url ORDER BY row_no) = 1
