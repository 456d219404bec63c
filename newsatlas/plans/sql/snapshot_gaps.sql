-- Quarter hours between the first and last listed export stamps that the list skips.
WITH listed AS (
  SELECT DISTINCT split_part(split_part(url, '/', -1), '.', 1) AS snapshot_id
  FROM (SELECT unnest(regexp_split_to_array(line, '\s+')) AS url FROM master_list)
  WHERE url <> '' AND contains(url, 'export')
), valid AS (
  SELECT snapshot_id, try_strptime(snapshot_id, '%Y%m%d%H%M%S') AS ts FROM listed
  WHERE regexp_full_match(snapshot_id, '[0-9]{14}') AND try_strptime(snapshot_id, '%Y%m%d%H%M%S') IS NOT NULL
), expected AS (
  SELECT unnest(generate_series(min(ts), max(ts), INTERVAL 15 MINUTE)) AS ts FROM valid
)
SELECT strftime(ts, '%Y%m%d%H%M%S') AS snapshot_id, ts AT TIME ZONE 'UTC' AS expected_at
FROM expected WHERE ts NOT IN (SELECT ts FROM valid)
