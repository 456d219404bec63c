-- Index-mapping check of complete messages: bad_date, bad_location or accepted (null).
WITH m AS (SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS ok FROM article_messages),
d AS (SELECT topic_partition, msg_offset, json_extract_string(CASE WHEN ok THEN value END, '$._c0') AS _c0, json_extract_string(CASE WHEN ok THEN value END, '$.country_name') AS country_name, json_extract_string(CASE WHEN ok THEN value END, '$.country_code') AS country_code, json_extract_string(CASE WHEN ok THEN value END, '$.latitude') AS latitude, json_extract_string(CASE WHEN ok THEN value END, '$.longitude') AS longitude, json_extract_string(CASE WHEN ok THEN value END, '$.source_url') AS source_url, json_extract_string(CASE WHEN ok THEN value END, '$.title') AS title, json_extract_string(CASE WHEN ok THEN value END, '$.description') AS description, json_extract_string(CASE WHEN ok THEN value END, '$.text') AS text, json_extract_string(CASE WHEN ok THEN value END, '$.publish_date') AS publish_date FROM m),
c AS (SELECT * FROM d WHERE true AND _c0 IS NOT NULL AND _c0 <> '' AND country_name IS NOT NULL AND country_name <> '' AND country_code IS NOT NULL AND country_code <> '' AND latitude IS NOT NULL AND latitude <> '' AND longitude IS NOT NULL AND longitude <> '' AND source_url IS NOT NULL AND source_url <> '' AND title IS NOT NULL AND title <> '' AND description IS NOT NULL AND description <> '' AND text IS NOT NULL AND text <> '' AND publish_date IS NOT NULL AND publish_date <> ''),
t AS (
  SELECT topic_partition, msg_offset, publish_date, source_url,
         CASE WHEN regexp_full_match(publish_date, '[0-9]{14}') THEN (try_strptime(publish_date, '%Y%m%d%H%M%S') AT TIME ZONE 'UTC') END AS published_at,
         try_cast(longitude AS DOUBLE) AS longitude, try_cast(latitude AS DOUBLE) AS latitude
  FROM c)
SELECT *, CASE WHEN published_at IS NULL THEN 'bad_date'
               WHEN longitude IS NULL OR latitude IS NULL OR longitude NOT BETWEEN -180 AND 180
                    OR latitude NOT BETWEEN -90 AND 90 THEN 'bad_location' END AS reject_reason
FROM t
