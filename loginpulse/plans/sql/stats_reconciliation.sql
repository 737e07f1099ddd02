-- First-arrival stats matched with an exact recount of the clean logins.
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
), stats_messages AS (
  SELECT "partition", "offset", "timestamp" AS broker_time, try(decode("key")) AS message_key, try(decode("value")) AS value_text
  FROM stats_topic
),
stats_objects AS (
  SELECT *, CASE WHEN json_valid(value_text) AND json_type(value_text) = 'OBJECT' THEN value_text END AS j FROM stats_messages
),
stats_scan AS (
  SELECT "partition", "offset", broker_time, message_key, value_text,
    CASE WHEN json_type(j, '$.window') = 'OBJECT' THEN CASE json_type(j, '$.window.start')
      WHEN 'VARCHAR' THEN coalesce(
        try_cast(json_extract_string(j, '$.window.start') AS TIMESTAMPTZ),
        CASE WHEN regexp_matches(json_extract_string(j, '$.window.start'), '^\+\d+-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z$') THEN make_timestamptz(
          CAST(regexp_extract(json_extract_string(j, '$.window.start'), '^\+(\d+)-', 1) AS BIGINT),
          CAST(regexp_extract(json_extract_string(j, '$.window.start'), '^\+\d+-(\d\d)-', 1) AS BIGINT),
          CAST(regexp_extract(json_extract_string(j, '$.window.start'), '^\+\d+-\d\d-(\d\d)T', 1) AS BIGINT),
          CAST(regexp_extract(json_extract_string(j, '$.window.start'), 'T(\d\d):', 1) AS BIGINT),
          CAST(regexp_extract(json_extract_string(j, '$.window.start'), 'T\d\d:(\d\d):', 1) AS BIGINT),
          CAST(regexp_extract(json_extract_string(j, '$.window.start'), 'T\d\d:\d\d:(\d\d(\.\d+)?)Z', 1) AS DOUBLE),
          'UTC') END)
      WHEN 'UBIGINT' THEN to_timestamp(CAST(json_extract(j, '$.window.start') AS BIGINT))
      WHEN 'BIGINT' THEN to_timestamp(CAST(json_extract(j, '$.window.start') AS BIGINT))
    END END AS window_start,
    CASE WHEN json_type(j, '$.window') = 'OBJECT' THEN CASE json_type(j, '$.window.end')
      WHEN 'VARCHAR' THEN coalesce(
        try_cast(json_extract_string(j, '$.window.end') AS TIMESTAMPTZ),
        CASE WHEN regexp_matches(json_extract_string(j, '$.window.end'), '^\+\d+-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z$') THEN make_timestamptz(
          CAST(regexp_extract(json_extract_string(j, '$.window.end'), '^\+(\d+)-', 1) AS BIGINT),
          CAST(regexp_extract(json_extract_string(j, '$.window.end'), '^\+\d+-(\d\d)-', 1) AS BIGINT),
          CAST(regexp_extract(json_extract_string(j, '$.window.end'), '^\+\d+-\d\d-(\d\d)T', 1) AS BIGINT),
          CAST(regexp_extract(json_extract_string(j, '$.window.end'), 'T(\d\d):', 1) AS BIGINT),
          CAST(regexp_extract(json_extract_string(j, '$.window.end'), 'T\d\d:(\d\d):', 1) AS BIGINT),
          CAST(regexp_extract(json_extract_string(j, '$.window.end'), 'T\d\d:\d\d:(\d\d(\.\d+)?)Z', 1) AS DOUBLE),
          'UTC') END)
      WHEN 'UBIGINT' THEN to_timestamp(CAST(json_extract(j, '$.window.end') AS BIGINT))
      WHEN 'BIGINT' THEN to_timestamp(CAST(json_extract(j, '$.window.end') AS BIGINT))
    END END AS window_end,
    json_extract_string(j, '$.locale') AS locale,
    CASE WHEN json_type(j, '$.unique_users') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(j, '$.unique_users') AS BIGINT) END AS unique_users,
    CASE WHEN json_type(j, '$.distinct_devices') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(j, '$.distinct_devices') AS BIGINT) END AS distinct_devices,
    CASE WHEN json_type(j, '$.key') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(j, '$.key') AS INTEGER) END AS payload_key
  FROM stats_objects
),
stats AS (
  SELECT "partition", "offset", broker_time, message_key, value_text, window_start, window_end,
    coalesce(locale, 'UNK') AS locale, coalesce(unique_users, 0) AS unique_users,
    coalesce(distinct_devices, 0) AS distinct_devices
  FROM stats_scan
), windowed AS (
  SELECT user_id, device_id, locale,
    epoch_us("timestamp") - (epoch_us("timestamp") % 10000000) - 10000000 * i AS start_us
  FROM clean_logins, range(3) AS r(i)
  WHERE "timestamp" IS NOT NULL
),
exact_stats AS (
  SELECT make_timestamptz(start_us) AS window_start, make_timestamptz(start_us + 30000000) AS window_end, locale,
    count(DISTINCT user_id) AS unique_users, count(DISTINCT device_id) AS distinct_devices
  FROM windowed GROUP BY start_us, locale
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_start, window_end, locale ORDER BY broker_time, "partition", "offset") AS rn
  FROM stats
),
published AS (
  SELECT window_start, window_end, locale, unique_users AS published_users, distinct_devices AS published_devices
  FROM ranked WHERE rn = 1 AND window_start IS NOT NULL AND window_end IS NOT NULL
)
SELECT coalesce(p.window_start, e.window_start) AS window_start, coalesce(p.window_end, e.window_end) AS window_end,
  coalesce(p.locale, e.locale) AS locale, p.published_users, p.published_devices,
  e.unique_users AS exact_users, e.distinct_devices AS exact_devices,
  CASE WHEN p.window_start IS NOT NULL AND e.window_start IS NOT NULL THEN 'both'
       WHEN p.window_start IS NOT NULL THEN 'published_only' ELSE 'exact_only' END AS status,
  CASE WHEN p.window_start IS NOT NULL AND e.window_start IS NOT NULL THEN
    abs(p.published_users - e.unique_users) <= greatest(2, 0.15 * e.unique_users)
    AND abs(p.published_devices - e.distinct_devices) <= greatest(2, 0.15 * e.distinct_devices) END AS within
FROM published p FULL OUTER JOIN exact_stats e
  ON p.window_start = e.window_start AND p.window_end = e.window_end AND p.locale IS NOT DISTINCT FROM e.locale
