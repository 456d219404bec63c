-- Composed text with all but ASCII letters, digits and ASCII whitespace deleted.
WITH r AS (SELECT record_no, json_extract_string(line, '$.link') AS link, json_extract_string(line, '$.headline') AS headline, json_extract_string(line, '$.category') AS category, json_extract_string(line, '$.short_description') AS short_description, json_extract_string(line, '$.authors') AS authors, json_extract_string(line, '$.date') AS date FROM news_records WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END)
SELECT record_no, regexp_replace(concat_ws(' ', headline, short_description), '[^a-zA-Z0-9 \t\n\x0B\f\r]+', '', 'g') AS clean FROM r
