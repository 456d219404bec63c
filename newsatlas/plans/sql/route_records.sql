-- 'articles' for a JSON object with all ten keys, each a string or null; else 'console'.
WITH m AS (SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS ok FROM article_messages)
SELECT topic_partition, msg_offset,
       CASE WHEN ok AND coalesce(json_type(CASE WHEN ok THEN value END, '$._c0') IN ('VARCHAR', 'NULL'), false) AND coalesce(json_type(CASE WHEN ok THEN value END, '$.country_name') IN ('VARCHAR', 'NULL'), false) AND coalesce(json_type(CASE WHEN ok THEN value END, '$.country_code') IN ('VARCHAR', 'NULL'), false) AND coalesce(json_type(CASE WHEN ok THEN value END, '$.latitude') IN ('VARCHAR', 'NULL'), false) AND coalesce(json_type(CASE WHEN ok THEN value END, '$.longitude') IN ('VARCHAR', 'NULL'), false) AND coalesce(json_type(CASE WHEN ok THEN value END, '$.source_url') IN ('VARCHAR', 'NULL'), false) AND coalesce(json_type(CASE WHEN ok THEN value END, '$.title') IN ('VARCHAR', 'NULL'), false) AND coalesce(json_type(CASE WHEN ok THEN value END, '$.description') IN ('VARCHAR', 'NULL'), false) AND coalesce(json_type(CASE WHEN ok THEN value END, '$.text') IN ('VARCHAR', 'NULL'), false) AND coalesce(json_type(CASE WHEN ok THEN value END, '$.publish_date') IN ('VARCHAR', 'NULL'), false) THEN 'articles' ELSE 'console' END AS route
FROM m
