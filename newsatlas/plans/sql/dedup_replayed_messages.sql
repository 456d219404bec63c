-- One row per distinct value: its earliest copy and the number of copies.
SELECT value,
       arg_min(topic_partition, (received_at, topic_partition, msg_offset)) AS topic_partition,
       arg_min(msg_offset, (received_at, topic_partition, msg_offset)) AS msg_offset,
       min(received_at) AS received_at,
       count(*) AS copies
FROM article_messages GROUP BY value
