-- Logins from a device new to the user, in another state than the login just before.
WITH {history_logins},
known AS (
  SELECT l.* FROM logins l JOIN us_states USING (locale)
  WHERE user_id IS NOT NULL AND device_id IS NOT NULL AND event_time IS NOT NULL
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, device_id ORDER BY event_time, "partition", "offset") AS nth,
    lag(event_time) OVER w AS previous_time, lag(locale) OVER w AS previous_locale
  FROM known WINDOW w AS (PARTITION BY user_id ORDER BY event_time, "partition", "offset")
)
SELECT "partition", "offset", user_id, device_id, event_time, locale, previous_time, previous_locale FROM placed
WHERE nth = 1 AND previous_locale <> locale AND epoch_us(event_time) - epoch_us(previous_time) < 3600000000
