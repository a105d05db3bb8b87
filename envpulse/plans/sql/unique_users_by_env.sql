-- Distinct users per environment in the report window, largest first.
SELECT env_name, CAST(count(DISTINCT user_id) AS BIGINT) AS unique_users
FROM env_sessions WHERE event_time BETWEEN TIMESTAMPTZ '2024-10-01 12:00:00+00:00' AND TIMESTAMPTZ '2025-03-31 00:00:00+00:00'
GROUP BY env_name
ORDER BY unique_users DESC, env_name
