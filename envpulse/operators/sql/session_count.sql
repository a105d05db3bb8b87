-- The number of stored session rows.
SELECT CAST(count(*) AS BIGINT) AS n_sessions FROM env_sessions
