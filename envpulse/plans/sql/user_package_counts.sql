-- Distinct packages per user of the chosen environment in the report window.
WITH r AS (SELECT event_hash, user_id FROM env_sessions WHERE event_time BETWEEN TIMESTAMPTZ '2024-10-01 12:00:00+00:00' AND TIMESTAMPTZ '2025-03-31 00:00:00+00:00' AND env_name = 'wx-25.01')
SELECT u.user_id, CAST(coalesce(c.n, 0) AS BIGINT) AS unique_packages
FROM (SELECT DISTINCT user_id FROM r) u
LEFT JOIN (SELECT r.user_id, count(DISTINCT p.package_name) AS n
           FROM r JOIN session_packages p ON p.event_hash = r.event_hash GROUP BY r.user_id) c
  ON c.user_id = u.user_id
