-- Shared users of every two environments, and those who left the first before they started the second.
WITH stays AS (
    SELECT user_id, env_name, min(CAST(event_time AS DATE)) AS first, max(CAST(event_time AS DATE)) AS last
    FROM env_sessions GROUP BY user_id, env_name
)
SELECT a.env_name AS from_env, b.env_name AS to_env, count(*) AS shared_users, count(*) FILTER (WHERE a.last < b.first) AS moved_users
FROM stays a JOIN stays b ON a.user_id = b.user_id AND a.env_name <> b.env_name
GROUP BY a.env_name, b.env_name
