-- Logins, users and devices per event date and locale, repeats counted once.
WITH {history_logins},
distinct_logins AS (
  SELECT user_id, device_id, locale, event_time, min(arrival) AS arrival
  FROM logins WHERE event_time IS NOT NULL GROUP BY raw_key, raw_value, user_id, device_id, locale, event_time
  HAVING epoch_us(event_time) <= epoch_us(min(arrival)) + 300000000
)
SELECT CAST(event_time AS DATE) AS event_date, locale, count(*) AS logins, count(DISTINCT user_id) AS users,
  count(DISTINCT device_id) AS devices, count(*) FILTER (CAST(arrival AS DATE) > CAST(event_time AS DATE)) AS late_logins
FROM distinct_logins GROUP BY 1, 2
