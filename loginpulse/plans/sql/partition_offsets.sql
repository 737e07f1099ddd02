-- Offset and broker-time ranges per topic partition.
WITH topics AS (
  SELECT topic, "partition", "offset", "timestamp", "key", "value" FROM login_topic
  UNION ALL SELECT topic, "partition", "offset", "timestamp", "key", "value" FROM clean_topic
  UNION ALL SELECT topic, "partition", "offset", "timestamp", "key", "value" FROM stats_topic
)
SELECT topic, "partition", min("offset") AS earliest_offset, max("offset") + 1 AS next_offset,
  count(*) AS messages, max("offset") + 1 - min("offset") - count(*) AS gap_offsets,
  min("timestamp") AS first_time, max("timestamp") AS last_time
FROM topics GROUP BY topic, "partition"
