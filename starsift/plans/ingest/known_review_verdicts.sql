WITH stored AS (SELECT app_id, review_id, coalesce(user_name, 'empty') AS name FROM review_store),
records AS (
    SELECT DISTINCT record_id, app_id, review_id, fetched_at, coalesce(user_name, 'empty') AS name
    FROM review_feed
),
looked_up AS (
    SELECT *, (app_id, review_id, name) IN (SELECT (app_id, review_id, name) FROM stored)
               AS is_matched,
           (app_id, review_id) IN (SELECT (app_id, review_id) FROM stored) AS id_stored
    FROM records
),
judged AS (
    SELECT *, CASE
        WHEN is_matched THEN 'matched'
        WHEN bool_or(is_matched) OVER (PARTITION BY app_id, fetched_at, review_id) THEN 'same_id'
        WHEN bool_or(is_matched) OVER (PARTITION BY app_id, fetched_at, name) THEN 'same_name'
        WHEN id_stored THEN 'renamed' ELSE 'new' END AS verdict
    FROM looked_up
)
SELECT record_id, app_id, review_id, fetched_at, verdict,
       verdict IN ('renamed', 'new') AS kept_by_id_or_name, NOT id_stored AS id_is_new
FROM judged
