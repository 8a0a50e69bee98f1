SELECT topic, topic_partition, topic_offset + 1 AS first_missing, lead(topic_offset) OVER w - 1 AS last_missing,
       last_missing - first_missing + 1 AS missing_count,
       broker_time AS time_before, lead(broker_time) OVER w AS time_after
FROM raw_messages
WINDOW w AS (PARTITION BY topic, topic_partition ORDER BY topic_offset, message_id)
QUALIFY missing_count > 0
