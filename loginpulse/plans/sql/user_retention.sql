-- Users of each first day who log in again on each later day.
WITH {history_logins},
active AS (
  SELECT DISTINCT user_id, CAST(event_time AS DATE) AS date FROM logins
  WHERE user_id IS NOT NULL AND epoch_us(event_time) <= epoch_us(arrival) + 300000000
),
cohorts AS (SELECT user_id, min(date) AS cohort_date FROM active GROUP BY user_id),
sizes AS (SELECT cohort_date, count(*) AS cohort_users FROM cohorts GROUP BY cohort_date)
SELECT cohort_date, CAST(date - cohort_date AS INTEGER) AS "day", any_value(cohort_users) AS cohort_users, count(*) AS active_users,
  count(*) / any_value(cohort_users) AS retained
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_date) GROUP BY cohort_date, date
