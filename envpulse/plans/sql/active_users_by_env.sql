-- Daily active users of the chosen environment over the standard day window.
SELECT date_trunc('day', event_time AT TIME ZONE 'UTC') AS time, env_name,
       CAST(count(DISTINCT user_id) AS BIGINT) AS active_users
FROM env_sessions
WHERE env_name = 'wx-25.01'
GROUP BY 1, 2
HAVING date_trunc('day', event_time AT TIME ZONE 'UTC') BETWEEN TIMESTAMP '2024-10-01 00:00:00' AND TIMESTAMP '2025-03-31 00:00:00'
ORDER BY time, env_name
