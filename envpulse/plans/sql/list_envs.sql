-- Every stored environment, sorted.
SELECT DISTINCT env_name FROM env_sessions ORDER BY env_name
