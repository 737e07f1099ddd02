-- Messages, payload bytes and keyed messages per topic and broker minute.
WITH topics AS (
  SELECT topic, "partition", "offset", "timestamp", "key", "value" FROM login_topic
  UNION ALL SELECT topic, "partition", "offset", "timestamp", "key", "value" FROM clean_topic
  UNION ALL SELECT topic, "partition", "offset", "timestamp", "key", "value" FROM stats_topic
)
SELECT topic, to_timestamp(floor(epoch_us("timestamp") / 60000000) * 60) AS minute, count(*) AS messages,
  CAST(coalesce(sum(octet_length("value")), 0) AS BIGINT) AS bytes, count("key") AS keyed
FROM topics GROUP BY ALL
