-- Messages that cannot become documents, with the first reason that applies.
WITH m AS (SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS ok FROM article_messages),
d AS (SELECT topic_partition, msg_offset, value, ok, json_extract_string(CASE WHEN ok THEN value END, '$._c0') AS _c0, json_extract_string(CASE WHEN ok THEN value END, '$.country_name') AS country_name, json_extract_string(CASE WHEN ok THEN value END, '$.country_code') AS country_code, json_extract_string(CASE WHEN ok THEN value END, '$.latitude') AS latitude, json_extract_string(CASE WHEN ok THEN value END, '$.longitude') AS longitude, json_extract_string(CASE WHEN ok THEN value END, '$.source_url') AS source_url, json_extract_string(CASE WHEN ok THEN value END, '$.title') AS title, json_extract_string(CASE WHEN ok THEN value END, '$.description') AS description, json_extract_string(CASE WHEN ok THEN value END, '$.text') AS text, json_extract_string(CASE WHEN ok THEN value END, '$.publish_date') AS publish_date FROM m)
SELECT topic_partition, msg_offset,
       CASE WHEN NOT ok THEN 'invalid_json'
            WHEN _c0 IS NULL AND country_name = 'country_name' AND country_code = 'country_code' AND latitude = 'latitude' AND longitude = 'longitude' AND source_url = 'source_url' AND title = 'title' AND description = 'description' AND text = 'text' AND publish_date = 'publish_date' THEN 'header'
            WHEN false OR _c0 IS NULL OR country_name IS NULL OR country_code IS NULL OR latitude IS NULL OR longitude IS NULL OR source_url IS NULL OR title IS NULL OR description IS NULL OR text IS NULL OR publish_date IS NULL THEN 'missing_field'
            ELSE 'empty_field' END AS reason,
       value
FROM d WHERE NOT (true AND _c0 IS NOT NULL AND _c0 <> '' AND country_name IS NOT NULL AND country_name <> '' AND country_code IS NOT NULL AND country_code <> '' AND latitude IS NOT NULL AND latitude <> '' AND longitude IS NOT NULL AND longitude <> '' AND source_url IS NOT NULL AND source_url <> '' AND title IS NOT NULL AND title <> '' AND description IS NOT NULL AND description <> '' AND text IS NOT NULL AND text <> '' AND publish_date IS NOT NULL AND publish_date <> '')
