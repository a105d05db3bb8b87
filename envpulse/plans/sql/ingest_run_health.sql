-- Share of bad rows, half-stored events and hours since the run before, without cleanup runs.
SELECT id, run_at, CASE WHEN rows_in_file <> 0 THEN bad_rows::DOUBLE / rows_in_file END AS bad_share,
       rows_parsed + bad_rows - rows_in_file AS half_stored,
       (epoch_us(run_at) - epoch_us(lag(run_at) OVER (ORDER BY run_at, id))) / 1e6 / 3600 AS hours_since_previous
FROM ingest_runs WHERE input_file IS DISTINCT FROM '/dev/null'
