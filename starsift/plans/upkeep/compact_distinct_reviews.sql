SELECT kept_id AS storage_id, app_id, review_id, copies,
       count(*) OVER (PARTITION BY app_id, review_id) AS review_versions
FROM (
    SELECT * EXCLUDE (storage_id), min(storage_id) AS kept_id, count(*) AS copies
    FROM review_store GROUP BY ALL
)
