-- Records whose category contains an ambiguous pattern.
WITH r AS (SELECT record_no, json_extract_string(line, '$.link') AS link, json_extract_string(line, '$.headline') AS headline, json_extract_string(line, '$.category') AS category, json_extract_string(line, '$.short_description') AS short_description, json_extract_string(line, '$.authors') AS authors, json_extract_string(line, '$.date') AS date FROM news_records WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END)
SELECT record_no, category FROM r WHERE contains(category, 'THE WORLDPOST') OR contains(category, 'PARENTING') OR contains(category, 'GREEN') OR contains(category, 'U.S. NEWS') OR contains(category, 'MONEY') OR contains(category, 'WORLD NEWS') OR contains(category, 'WEDDINGS') OR contains(category, 'HOME & LIVING') OR contains(category, 'TASTE') OR contains(category, 'FIFTY') OR contains(category, 'WEIRD NEWS') OR contains(category, 'WORLDPOST') OR contains(category, 'GOOD NEWS') OR contains(category, 'HEALTHY LIVING') OR contains(category, 'PARENTS') OR contains(category, 'MEDIA') OR contains(category, 'COLLEGE') OR contains(category, 'WOMEN') OR contains(category, 'IMPACT') OR contains(category, 'TRAVEL') OR contains(category, 'DIVORCE')
