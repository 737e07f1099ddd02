-- Final dashboard map: every state plus every other locale, with summed visits and devices.
WITH stats_messages AS (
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
),
per_locale AS (SELECT locale, sum(unique_users) AS visits, sum(distinct_devices) AS devices FROM stats GROUP BY locale)
SELECT s.locale, true AS mapped, CAST(coalesce(p.visits, 0) AS BIGINT) AS visits, CAST(coalesce(p.devices, 0) AS BIGINT) AS devices
FROM us_states s LEFT JOIN per_locale p ON p.locale = s.locale
UNION ALL
SELECT locale, false AS mapped, CAST(visits AS BIGINT), CAST(devices AS BIGINT) FROM per_locale
WHERE locale NOT IN (SELECT locale FROM us_states)
