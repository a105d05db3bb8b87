-- Daily sessions (distinct fingerprints) per environment over the standard day window.
SELECT date_trunc('day', event_time AT TIME ZONE 'UTC') AS time, env_name,
       CAST(count(DISTINCT md5(concat_ws('|', coalesce(env_name, ''), coalesce(user_id, ''), coalesce(CAST(pid AS VARCHAR), ''), coalesce(sys_executable, ''), coalesce(sys_prefix, ''), strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%d')))) AS BIGINT) AS sessions
FROM env_sessions
GROUP BY 1, 2
HAVING date_trunc('day', event_time AT TIME ZONE 'UTC') BETWEEN TIMESTAMP '2024-10-01 00:00:00' AND TIMESTAMP '2025-03-31 00:00:00'
ORDER BY time, env_name
