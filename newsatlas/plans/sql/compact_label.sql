-- Category with everything but ASCII letters and digits deleted.
WITH r AS (SELECT record_no, json_extract_string(line, '$.link') AS link, json_extract_string(line, '$.headline') AS headline, json_extract_string(line, '$.category') AS category, json_extract_string(line, '$.short_description') AS short_description, json_extract_string(line, '$.authors') AS authors, json_extract_string(line, '$.date') AS date FROM news_records WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END)
SELECT record_no, category, regexp_replace(category, '[^a-zA-Z0-9]+', '', 'g') AS label FROM r
