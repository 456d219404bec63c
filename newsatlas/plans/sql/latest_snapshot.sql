-- The newest listed export snapshot.
WITH t AS (
  SELECT url, split_part(split_part(url, '/', -1), '.', 1) AS snapshot_id
  FROM (SELECT unnest(regexp_split_to_array(line, '\s+')) AS url FROM master_list)
  WHERE url <> '' AND contains(url, 'export')
)
SELECT url, snapshot_id FROM t ORDER BY snapshot_id DESC, url DESC LIMIT 1
