-- Whether each snapshot may be synced.
WITH per AS (SELECT snapshot_id, file_name, count(*) AS landings, bool_or(outcome = 'ok') AS any_ok,
                    bool_or(outcome = 'failed') AS any_failed FROM feed_files GROUP BY ALL),
names AS (SELECT snapshot_id, count(*) FILTER (WHERE any_ok) AS files_ok, count(*) FILTER (WHERE any_failed) AS files_failed,
  8 - count(*) FILTER (WHERE file_name IN ('idx_sf.txt','idx_mf.txt','idx_cc.txt','idx_rn.txt','idx_bu.txt','idx_ld.txt','idx_ci.txt','idx_mh.txt')) AS files_missing,
  count(*) FILTER (WHERE landings > 1) AS replayed_files FROM per GROUP BY 1),
times AS (SELECT snapshot_id, bool_or(marker_at IS NOT NULL) AS complete, min(landed_at) AS first_landed,
                 max(landed_at) AS last_landed FROM feed_files GROUP BY 1)
SELECT n.snapshot_id, files_ok, files_failed, files_missing, replayed_files, complete, first_landed, last_landed,
  coalesce(max(first_landed) OVER (ORDER BY n.snapshot_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > first_landed, false) AS late
FROM names n JOIN times t ON t.snapshot_id = n.snapshot_id
