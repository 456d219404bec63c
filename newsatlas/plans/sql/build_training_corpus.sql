-- The cleaned training corpus.
WITH r AS (SELECT record_no, json_extract_string(line, '$.link') AS link, json_extract_string(line, '$.headline') AS headline, json_extract_string(line, '$.category') AS category, json_extract_string(line, '$.short_description') AS short_description, json_extract_string(line, '$.authors') AS authors, json_extract_string(line, '$.date') AS date FROM news_records WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END), u AS (SELECT 'news' AS source, record_no AS row_id, CASE WHEN contains(category, 'BLACK VOICES') OR contains(category, 'QUEER VOICES') OR contains(category, 'LATINO VOICES') THEN 'RIGHTS' WHEN contains(category, 'ARTS') THEN 'ARTS & CULTURE' WHEN contains(category, 'STYLE') THEN 'STYLE & BEAUTY' WHEN contains(category, 'COMEDY') THEN 'ENTERTAINMENT' ELSE category END AS category, concat_ws(' ', headline, short_description) AS text
FROM r WHERE category IS NULL OR NOT (contains(category, 'THE WORLDPOST') OR contains(category, 'PARENTING') OR contains(category, 'GREEN') OR contains(category, 'U.S. NEWS') OR contains(category, 'MONEY') OR contains(category, 'WORLD NEWS') OR contains(category, 'WEDDINGS') OR contains(category, 'HOME & LIVING') OR contains(category, 'TASTE') OR contains(category, 'FIFTY') OR contains(category, 'WEIRD NEWS') OR contains(category, 'WORLDPOST') OR contains(category, 'GOOD NEWS') OR contains(category, 'HEALTHY LIVING') OR contains(category, 'PARENTS') OR contains(category, 'MEDIA') OR contains(category, 'COLLEGE') OR contains(category, 'WOMEN') OR contains(category, 'IMPACT') OR contains(category, 'TRAVEL') OR contains(category, 'DIVORCE'))
UNION ALL
SELECT 'war', row_no, 'WAR', concat_ws(' ', headlines, summary) FROM war_headlines),
corpus AS (SELECT source, row_id, regexp_replace(category, '[^a-zA-Z0-9]+', '', 'g') AS category,
                  regexp_replace(text, '[^a-zA-Z0-9 \t\n\x0B\f\r]+', '', 'g') AS text FROM u)
SELECT * FROM corpus
