-- Distinct export URLs of the day 20260615.
SELECT DISTINCT url, snapshot_id FROM (
  SELECT url, split_part(split_part(url, '/', -1), '.', 1) AS snapshot_id
  FROM (SELECT unnest(regexp_split_to_array(line, '\s+')) AS url FROM master_list)
  WHERE url <> '' AND contains(url, 'export')
) WHERE starts_with(snapshot_id, '20260615')
