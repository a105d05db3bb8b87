-- Violations of the store's keys and not-null rules.
SELECT 'duplicate_session' AS "check", 'env_sessions' AS table_name, event_hash,
       CAST(NULL AS VARCHAR) AS package_name, CAST(count(*) AS BIGINT) AS n
FROM env_sessions WHERE event_hash IS NOT NULL GROUP BY event_hash HAVING count(*) > 1
UNION ALL
SELECT 'null_required', 'env_sessions', event_hash, CAST(NULL AS VARCHAR), CAST(1 AS BIGINT)
FROM env_sessions
WHERE event_hash IS NULL OR event_time IS NULL OR env_name IS NULL OR user_id IS NULL OR inserted_at IS NULL
UNION ALL
SELECT 'null_required', 'session_packages', event_hash, package_name, CAST(1 AS BIGINT)
FROM session_packages
WHERE event_hash IS NULL OR package_name IS NULL OR inserted_at IS NULL
UNION ALL
SELECT 'duplicate_package', 'session_packages', event_hash, package_name, CAST(count(*) AS BIGINT)
FROM session_packages GROUP BY event_hash, package_name HAVING count(*) > 1
UNION ALL
SELECT 'orphan_package', 'session_packages', p.event_hash, p.package_name, CAST(1 AS BIGINT)
FROM session_packages p
WHERE NOT EXISTS (SELECT 1 FROM env_sessions s WHERE s.event_hash = p.event_hash)
