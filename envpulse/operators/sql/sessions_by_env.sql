-- Stored session rows per environment.
SELECT env_name, CAST(count(*) AS BIGINT) AS n_sessions FROM env_sessions GROUP BY 1
