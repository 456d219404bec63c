-- Each export URL at the earliest poll that showed it as the third token.
WITH toks AS (
  SELECT poll_id, polled_at, list_filter(regexp_split_to_array(body, '\s+'), lambda x: x <> '') AS t
  FROM update_polls WHERE body IS NOT NULL
), third AS (
  SELECT poll_id, polled_at, t[3] AS export_url FROM toks WHERE len(t) >= 3 AND ends_with(t[3], '.export.CSV.zip')
)
SELECT export_url, split_part(split_part(export_url, '/', -1), '.', 1) AS snapshot_id,
       arg_min(poll_id, (polled_at, poll_id)) AS poll_id, min(polled_at) AS polled_at
FROM third GROUP BY export_url
