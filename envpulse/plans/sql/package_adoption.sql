-- Weekly new and cumulative adopters of the watched packages per environment.
WITH first_use AS (
  SELECT s.env_name, p.package_name, s.user_id, min(s.event_time) AS first_used
  FROM env_sessions s JOIN session_packages p ON p.event_hash = s.event_hash
  WHERE p.package_name IN ('tidewatch', 'gridwarp', 'fluxcore', 'seamap')
  GROUP BY 1, 2, 3
), weekly AS (
  SELECT CAST(date_trunc('week', first_used AT TIME ZONE 'UTC') AS DATE) AS period_start,
         env_name, package_name, CAST(count(*) AS BIGINT) AS new_users
  FROM first_use GROUP BY 1, 2, 3
)
SELECT period_start, env_name, package_name, new_users,
       CAST(sum(new_users) OVER (PARTITION BY env_name, package_name ORDER BY period_start
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_users
FROM weekly
ORDER BY env_name, package_name, period_start
