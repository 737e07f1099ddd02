-- Sums over all statistics messages, as the dashboard keeps them.
SELECT coalesce(sum(TRY_CAST(json_extract(v, '$.unique_users') AS BIGINT)), 0)::BIGINT AS visits,
  coalesce(sum(TRY_CAST(json_extract(v, '$.distinct_devices') AS BIGINT)), 0)::BIGINT AS devices, count(*) AS messages
FROM (SELECT CASE WHEN json_valid(try(decode("value"))) THEN try(decode("value")) END AS v FROM stats_topic)
