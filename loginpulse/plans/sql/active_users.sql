-- Distinct users per day, and in the 7 and 28 days that end with it, per state and overall.
WITH {history_logins},
distinct_logins AS (
  SELECT user_id, device_id, locale, event_time, min(arrival) AS arrival
  FROM logins WHERE event_time IS NOT NULL GROUP BY raw_key, raw_value, user_id, device_id, locale, event_time
  HAVING epoch_us(event_time) <= epoch_us(min(arrival)) + 300000000
),
dated AS (SELECT user_id, locale, CAST(event_time AS DATE) AS day FROM distinct_logins WHERE user_id IS NOT NULL),
scoped AS (
  SELECT DISTINCT 'ALL' AS scope, user_id, day FROM dated
  UNION ALL SELECT DISTINCT locale, user_id, day FROM dated JOIN us_states USING (locale)
),
calendar AS (
  SELECT scope, CAST(unnest(generate_series((SELECT min(day) FROM dated), (SELECT max(day) FROM dated), INTERVAL 1 DAY)) AS DATE) AS date
  FROM (SELECT locale AS scope FROM us_states UNION ALL SELECT 'ALL')
),
counted AS (
  SELECT c.date, c.scope, count(DISTINCT CASE WHEN s.day = c.date THEN user_id END) AS daily_users,
    count(DISTINCT CASE WHEN s.day > c.date - 7 THEN user_id END) AS weekly_users, count(DISTINCT user_id) AS monthly_users
  FROM calendar c LEFT JOIN scoped s ON s.scope = c.scope AND s.day <= c.date AND s.day > c.date - 28
  GROUP BY c.date, c.scope
)
SELECT date, scope, daily_users, weekly_users, monthly_users,
  CASE WHEN monthly_users > 0 THEN daily_users / monthly_users END AS stickiness FROM counted
