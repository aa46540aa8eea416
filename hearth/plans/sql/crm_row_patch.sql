-- Neighborhoods and tasks after allowed-field patches, last value per field winning.
WITH tp AS (SELECT task_id AS id, arg_max_null(changes['title'], seq) FILTER (WHERE coalesce(map_contains(changes, 'title'), false)) AS v_title, bool_or(coalesce(map_contains(changes, 'title'), false)) AS h_title, arg_max_null(changes['description'], seq) FILTER (WHERE coalesce(map_contains(changes, 'description'), false)) AS v_notes, bool_or(coalesce(map_contains(changes, 'description'), false)) AS h_notes, arg_max_null(changes['due_date'], seq) FILTER (WHERE coalesce(map_contains(changes, 'due_date'), false)) AS v_due_at, bool_or(coalesce(map_contains(changes, 'due_date'), false)) AS h_due_at, arg_max_null(changes['priority'], seq) FILTER (WHERE coalesce(map_contains(changes, 'priority'), false)) AS v_priority, bool_or(coalesce(map_contains(changes, 'priority'), false)) AS h_priority, arg_max_null(changes['status'], seq) FILTER (WHERE coalesce(map_contains(changes, 'status'), false)) AS v_status, bool_or(coalesce(map_contains(changes, 'status'), false)) AS h_status FROM crm_requests
            WHERE target = 'tasks' AND op = 'patch' AND task_id IN (SELECT id FROM crm_tasks) AND (coalesce(map_contains(changes, 'title'), false) OR coalesce(map_contains(changes, 'description'), false) OR coalesce(map_contains(changes, 'due_date'), false) OR coalesce(map_contains(changes, 'priority'), false) OR coalesce(map_contains(changes, 'status'), false)) GROUP BY 1),
np AS (SELECT neighborhood_id AS id, arg_max_null(changes['name'], seq) FILTER (WHERE coalesce(map_contains(changes, 'name'), false)) AS v_name, bool_or(coalesce(map_contains(changes, 'name'), false)) AS h_name, arg_max_null(changes['geojson'], seq) FILTER (WHERE coalesce(map_contains(changes, 'geojson'), false)) AS v_geojson, bool_or(coalesce(map_contains(changes, 'geojson'), false)) AS h_geojson, arg_max_null(changes['share_link'], seq) FILTER (WHERE coalesce(map_contains(changes, 'share_link'), false)) AS v_share_link, bool_or(coalesce(map_contains(changes, 'share_link'), false)) AS h_share_link FROM crm_requests
       WHERE target = 'neighborhoods' AND op = 'patch' AND neighborhood_id IN (SELECT id FROM crm_neighborhoods)
         AND (coalesce(map_contains(changes, 'name'), false) OR coalesce(map_contains(changes, 'geojson'), false) OR coalesce(map_contains(changes, 'share_link'), false)) GROUP BY 1)
SELECT 'tasks' AS target, t.id, CASE WHEN coalesce(p.h_title, false) THEN p.v_title ELSE t.title END AS label, CAST(NULL AS VARCHAR) AS share_link, CASE WHEN coalesce(p.h_notes, false) THEN p.v_notes ELSE t.notes END AS notes,
  CASE WHEN coalesce(p.h_due_at, false) THEN CAST(TRY_CAST(p.v_due_at AS TIMESTAMP) AS TIMESTAMPTZ) ELSE t.due_at END AS due_at, CASE WHEN coalesce(p.h_priority, false) THEN p.v_priority ELSE t.priority END AS priority, CASE WHEN coalesce(p.h_status, false) THEN p.v_status ELSE t.status END AS status
FROM crm_tasks t JOIN tp p ON p.id = t.id
UNION ALL
SELECT 'neighborhoods', t.id, CASE WHEN coalesce(p.h_name, false) THEN p.v_name ELSE t.name END, CASE WHEN coalesce(p.h_share_link, false) THEN p.v_share_link ELSE t.share_link END, NULL, NULL, NULL, NULL
FROM crm_neighborhoods t JOIN np p ON p.id = t.id
