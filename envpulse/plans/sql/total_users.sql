-- Distinct users across all environments in the report window.
SELECT CAST(count(DISTINCT user_id) AS BIGINT) AS total_users FROM env_sessions WHERE event_time BETWEEN TIMESTAMPTZ '2024-10-01 12:00:00+00:00' AND TIMESTAMPTZ '2025-03-31 00:00:00+00:00'
