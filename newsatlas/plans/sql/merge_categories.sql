-- Categories after the four ordered merge rules.
WITH r AS (SELECT record_no, json_extract_string(line, '$.link') AS link, json_extract_string(line, '$.headline') AS headline, json_extract_string(line, '$.category') AS category, json_extract_string(line, '$.short_description') AS short_description, json_extract_string(line, '$.authors') AS authors, json_extract_string(line, '$.date') AS date FROM news_records WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END)
SELECT record_no, CASE WHEN contains(category, 'BLACK VOICES') OR contains(category, 'QUEER VOICES') OR contains(category, 'LATINO VOICES') THEN 'RIGHTS' WHEN contains(category, 'ARTS') THEN 'ARTS & CULTURE' WHEN contains(category, 'STYLE') THEN 'STYLE & BEAUTY' WHEN contains(category, 'COMEDY') THEN 'ENTERTAINMENT' ELSE category END AS category FROM r
