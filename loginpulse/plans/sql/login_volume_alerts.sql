-- Hours in which a state's logins surge or drop against the same hour of seven days before.
WITH {history_logins},
timed AS (
  SELECT locale, epoch_us(event_time) // 3600000000 AS hour FROM logins JOIN us_states USING (locale)
  WHERE epoch_us(event_time) BETWEEN epoch_us(arrival) - 86400000000 AND epoch_us(arrival) + 300000000
),
grid AS (
  SELECT locale, unnest(range((SELECT min(hour) FROM timed), (SELECT max(hour) FROM timed))) AS hour FROM us_states
),
counted AS (
  SELECT g.locale, g.hour, count(t.locale) AS logins
  FROM grid g LEFT JOIN timed t ON t.locale = g.locale AND t.hour = g.hour GROUP BY g.locale, g.hour
),
judged AS (
  SELECT c.locale, c.hour, any_value(c.logins) AS logins, min(b.logins) AS usual_low, max(b.logins) AS usual_high
  FROM counted c JOIN counted b ON b.locale = c.locale AND (c.hour - b.hour) IN (24, 48, 72, 96, 120, 144, 168)
  GROUP BY c.locale, c.hour HAVING count(*) = 7
),
kinds AS (
  SELECT *, CASE WHEN logins >= 10 AND logins > 2 * usual_high THEN 'surge' WHEN usual_low >= 10 AND 2 * logins < usual_low THEN 'drop' END AS kind
  FROM judged
)
SELECT locale, to_timestamp(hour * 3600) AS hour, kind, logins, usual_low, usual_high FROM kinds WHERE kind IS NOT NULL
