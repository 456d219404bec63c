-- Ten text fields of each message; values that are not one JSON object give nulls.
WITH m AS (SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS ok FROM article_messages)
SELECT topic_partition, msg_offset, json_extract_string(CASE WHEN ok THEN value END, '$._c0') AS _c0, json_extract_string(CASE WHEN ok THEN value END, '$.country_name') AS country_name, json_extract_string(CASE WHEN ok THEN value END, '$.country_code') AS country_code, json_extract_string(CASE WHEN ok THEN value END, '$.latitude') AS latitude, json_extract_string(CASE WHEN ok THEN value END, '$.longitude') AS longitude, json_extract_string(CASE WHEN ok THEN value END, '$.source_url') AS source_url, json_extract_string(CASE WHEN ok THEN value END, '$.title') AS title, json_extract_string(CASE WHEN ok THEN value END, '$.description') AS description, json_extract_string(CASE WHEN ok THEN value END, '$.text') AS text, json_extract_string(CASE WHEN ok THEN value END, '$.publish_date') AS publish_date
FROM m
