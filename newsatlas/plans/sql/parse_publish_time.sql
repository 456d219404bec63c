-- Distinct publish-date stamps read as UTC times, with their day.
WITH m AS (SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS ok FROM article_messages),
d AS (SELECT DISTINCT json_extract_string(CASE WHEN ok THEN value END, '$.publish_date') AS publish_date FROM m),
t AS (SELECT publish_date,
             CASE WHEN regexp_full_match(publish_date, '[0-9]{14}') THEN (try_strptime(publish_date, '%Y%m%d%H%M%S') AT TIME ZONE 'UTC') END AS published_at
      FROM d WHERE publish_date IS NOT NULL)
SELECT publish_date, published_at, CASE WHEN published_at IS NOT NULL THEN substr(publish_date, 1, 8) END AS day FROM t
