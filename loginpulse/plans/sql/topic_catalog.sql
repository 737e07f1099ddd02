-- Topics present with message and distinct partition counts.
WITH topics AS (
  SELECT topic, "partition", "offset", "timestamp", "key", "value" FROM login_topic
  UNION ALL SELECT topic, "partition", "offset", "timestamp", "key", "value" FROM clean_topic
  UNION ALL SELECT topic, "partition", "offset", "timestamp", "key", "value" FROM stats_topic
)
SELECT topic, count(*) AS messages, count(DISTINCT "partition") AS partitions
FROM topics GROUP BY topic
