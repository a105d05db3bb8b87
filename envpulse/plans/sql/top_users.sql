-- The 30 users with most session rows in the report window.
WITH r AS (SELECT * FROM env_sessions WHERE event_time BETWEEN TIMESTAMPTZ '2024-10-01 12:00:00+00:00' AND TIMESTAMPTZ '2025-03-31 00:00:00+00:00'),
u AS (SELECT user_id, CAST(count(*) AS BIGINT) AS sessions, max(event_time) AS last_seen FROM r GROUP BY user_id),
p AS (SELECT r.user_id, CAST(count(DISTINCT sp.package_name) AS BIGINT) AS unique_packages
      FROM r JOIN session_packages sp ON sp.event_hash = r.event_hash GROUP BY r.user_id)
SELECT u.user_id, u.sessions, CAST(coalesce(p.unique_packages, 0) AS BIGINT) AS unique_packages,
       u.last_seen AT TIME ZONE 'UTC' AS last_seen
FROM u LEFT JOIN p ON p.user_id = u.user_id
ORDER BY u.sessions DESC, u.user_id
LIMIT 30
