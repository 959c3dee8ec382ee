WITH stored AS (
    SELECT app_id, count(*) AS row_count, max(reviewed_at) AS newest_stored_at
    FROM review_store GROUP BY app_id
),
runs AS (SELECT app_id, fetched_at, fetched_at::DATE AS run FROM ($home_feed)),
fetched AS (
    SELECT app_id, count(DISTINCT run) AS run_count, max(run) AS last_run,
           max(fetched_at) AS last_fetched_at
    FROM runs GROUP BY app_id
)
SELECT app_id,
       CASE WHEN app_id NOT IN (SELECT app_id FROM tracked_apps) THEN 'untracked'
            WHEN run_count IS NULL THEN 'never fetched'
            WHEN row_count IS NULL THEN 'not backfilled'
            WHEN last_run < (SELECT max(run) FROM runs) THEN 'behind'
            ELSE 'current' END AS status,
       coalesce(row_count, 0) AS stored_rows, newest_stored_at,
       (SELECT coalesce(max(run) - min(run) + 1, 0) FROM runs) - coalesce(run_count, 0)
           AS missed_runs,
       last_fetched_at
FROM tracked_apps FULL JOIN stored USING (app_id) FULL JOIN fetched USING (app_id)
