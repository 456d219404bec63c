-- Type and non-null count of each parsed event column.
WITH f AS (SELECT snapshot, row_no, string_split(line, chr(9)) AS p FROM event_lines),
e AS (
  SELECT split_part(snapshot, '.', 1) AS snapshot_id, row_no,
         nullif(p[53], '') AS country_name, nullif(p[54], '') AS country_code,
         try_cast(nullif(p[57], '') AS DOUBLE) AS latitude, try_cast(nullif(p[58], '') AS DOUBLE) AS longitude,
         nullif(p[61], '') AS source_url
  FROM f)
SELECT 'snapshot_id' AS "column", 'string' AS data_type, count(snapshot_id) AS non_null FROM e
UNION ALL SELECT 'row_no', 'bigint', count(row_no) FROM e
UNION ALL SELECT 'country_name', 'string', count(country_name) FROM e
UNION ALL SELECT 'country_code', 'string', count(country_code) FROM e
UNION ALL SELECT 'latitude', 'double', count(latitude) FROM e
UNION ALL SELECT 'longitude', 'double', count(longitude) FROM e
UNION ALL SELECT 'source_url', 'string', count(source_url) FROM e
