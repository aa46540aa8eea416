-- Run log summary; mean duration of successes among the last 50 runs.
WITH recent AS (SELECT * FROM sync_runs ORDER BY started_at DESC, run_id DESC LIMIT 50)
SELECT count(*) AS total_runs, count(*) FILTER (WHERE status = 'success') AS successful,
  count(*) FILTER (WHERE status = 'failed') AS failed,
  max(started_at) FILTER (WHERE status = 'success') AS last_success,
  max(started_at) FILTER (WHERE status = 'failed') AS last_failure,
  (SELECT avg(duration) FROM recent WHERE status = 'success' AND duration IS NOT NULL) AS mean_success_duration
FROM sync_runs
