SELECT topic, message_key, count(*) AS message_count,
       (sum(count(*)) OVER (PARTITION BY topic))::BIGINT AS topic_messages
FROM raw_messages
GROUP BY topic, message_key
QUALIFY message_key IS NOT NULL AND 100 * message_count >= topic_messages
