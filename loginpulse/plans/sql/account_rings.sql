-- Accounts connected through shared devices, found by passing on the smallest account.
WITH RECURSIVE {history_logins},
uses AS (SELECT DISTINCT user_id, device_id FROM logins WHERE user_id IS NOT NULL AND device_id IS NOT NULL),
links AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM uses a JOIN uses b USING (device_id) WHERE a.user_id <> b.user_id),
reached AS (
  SELECT a AS user_id, a AS other FROM links
  UNION
  SELECT r.user_id, l.b FROM reached r JOIN links l ON l.a = r.other
),
members AS (SELECT user_id, min(other) AS ring FROM reached GROUP BY user_id),
sizes AS (
  SELECT ring, count(DISTINCT user_id) AS ring_users, count(DISTINCT device_id) AS ring_devices
  FROM members JOIN uses USING (user_id) GROUP BY ring
)
SELECT user_id, ring, ring_users, ring_devices FROM members JOIN sizes USING (ring)
