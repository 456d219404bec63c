-- Corpus lines that are not one JSON object.
SELECT record_no, 'invalid_json' AS reason, line FROM news_records
WHERE NOT (CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END)
