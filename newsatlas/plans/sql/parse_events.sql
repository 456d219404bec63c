-- Five geo-event fields of each tab-separated line; empty or absent fields are null.
WITH f AS (SELECT snapshot, row_no, string_split(line, chr(9)) AS p FROM event_lines)
SELECT split_part(snapshot, '.', 1) AS snapshot_id, row_no,
       nullif(p[53], '') AS country_name, nullif(p[54], '') AS country_code,
       try_cast(nullif(p[57], '') AS DOUBLE) AS latitude, try_cast(nullif(p[58], '') AS DOUBLE) AS longitude,
       nullif(p[61], '') AS source_url
FROM f
