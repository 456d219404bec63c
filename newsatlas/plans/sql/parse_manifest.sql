-- Export URLs named by the file list, one row per whitespace token containing 'export'.
SELECT line_no, url, split_part(split_part(url, '/', -1), '.', 1) AS snapshot_id
FROM (SELECT line_no, unnest(regexp_split_to_array(line, '\s+')) AS url FROM master_list)
WHERE url <> '' AND contains(url, 'export')
