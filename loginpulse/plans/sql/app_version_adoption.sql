-- Logins, users and share of all users per app version.
WITH clean_messages AS (
  SELECT "partition", "offset", "timestamp" AS broker_time, try(decode("key")) AS "key", try(decode("value")) AS v
  FROM clean_topic
),
clean_objects AS (
  SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS j FROM clean_messages
),
clean_logins AS (
  SELECT "partition", "offset", broker_time, "key",
    json_extract_string(j, '$.user_id') AS user_id,
    json_extract_string(j, '$.app_version') AS app_version,
    json_extract_string(j, '$.device_type') AS device_type,
    json_extract_string(j, '$.ip') AS ip,
    json_extract_string(j, '$.locale') AS locale,
    json_extract_string(j, '$.device_id') AS device_id,
    CASE json_type(j, '$.timestamp')
      WHEN 'VARCHAR' THEN coalesce(
        try_cast(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ),
        CASE WHEN regexp_matches(json_extract_string(j, '$.timestamp'), '^\+\d+-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z$') THEN make_timestamptz(
          CAST(regexp_extract(json_extract_string(j, '$.timestamp'), '^\+(\d+)-', 1) AS BIGINT),
          CAST(regexp_extract(json_extract_string(j, '$.timestamp'), '^\+\d+-(\d\d)-', 1) AS BIGINT),
          CAST(regexp_extract(json_extract_string(j, '$.timestamp'), '^\+\d+-\d\d-(\d\d)T', 1) AS BIGINT),
          CAST(regexp_extract(json_extract_string(j, '$.timestamp'), 'T(\d\d):', 1) AS BIGINT),
          CAST(regexp_extract(json_extract_string(j, '$.timestamp'), 'T\d\d:(\d\d):', 1) AS BIGINT),
          CAST(regexp_extract(json_extract_string(j, '$.timestamp'), 'T\d\d:\d\d:(\d\d(\.\d+)?)Z', 1) AS DOUBLE),
          'UTC') END)
      WHEN 'UBIGINT' THEN to_timestamp(CAST(json_extract(j, '$.timestamp') AS BIGINT))
      WHEN 'BIGINT' THEN to_timestamp(CAST(json_extract(j, '$.timestamp') AS BIGINT))
    END AS "timestamp"
  FROM clean_objects
)
SELECT app_version, count(*) AS logins, count(DISTINCT user_id) AS users,
  count(DISTINCT user_id) / (SELECT count(DISTINCT user_id) FROM clean_logins) AS user_share
FROM clean_logins GROUP BY app_version
