-- Manifest after replaying every marked snapshot: last ok landing per file name.
SELECT file_name, snapshot_id, processed_at, file_path FROM (
  SELECT file_name, snapshot_id, marker_at AS processed_at, file_path,
    row_number() OVER (PARTITION BY file_name ORDER BY snapshot_id DESC, landed_at DESC) AS rn
  FROM feed_files WHERE outcome = 'ok' AND marker_at IS NOT NULL) WHERE rn = 1
