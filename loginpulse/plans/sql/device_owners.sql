-- Which user had each device from when until when, repeats counted once.
WITH {history_logins},
distinct_logins AS (
  SELECT user_id, device_id, locale, event_time, min(arrival) AS arrival
  FROM logins WHERE event_time IS NOT NULL GROUP BY raw_key, raw_value, user_id, device_id, locale, event_time
  HAVING epoch_us(event_time) <= epoch_us(min(arrival)) + 300000000
),
starts AS (
  SELECT *, CASE WHEN lag(user_id) OVER w = user_id THEN 0 ELSE 1 END AS starts
  FROM distinct_logins WHERE user_id IS NOT NULL AND device_id IS NOT NULL
  WINDOW w AS (PARTITION BY device_id ORDER BY event_time, user_id)
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY device_id ORDER BY event_time, user_id) AS stay FROM starts),
stays AS (
  SELECT device_id, user_id, stay, min(event_time) AS valid_from, count(*) AS logins FROM numbered GROUP BY device_id, user_id, stay
)
SELECT device_id, user_id, valid_from, lead(valid_from) OVER (PARTITION BY device_id ORDER BY stay) AS valid_to, logins FROM stays
