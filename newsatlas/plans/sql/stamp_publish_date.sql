-- Per snapshot: its stamp, the stamp as a UTC time, and its line count.
SELECT snapshot, split_part(snapshot, '.', 1) AS publish_date,
       CASE WHEN regexp_full_match(split_part(snapshot, '.', 1), '[0-9]{14}')
            THEN (try_strptime(split_part(snapshot, '.', 1), '%Y%m%d%H%M%S') AT TIME ZONE 'UTC') END AS published_at,
       count(*) AS lines
FROM event_lines GROUP BY snapshot
