WITH exported AS (
    SELECT app_id, review_id, line_id, score,
           nullif(user_name, 'empty') AS name, nullif(content_original, 'empty') AS body
    FROM ($history_reviews)
    QUALIFY row_number() OVER (PARTITION BY app_id, review_id ORDER BY line_id DESC) = 1
),
stored AS (
    SELECT app_id, review_id, storage_id, score, user_name AS name, review_text AS body
    FROM ($reviews) SEMI JOIN history_lines USING (app_id)
    QUALIFY row_number() OVER (PARTITION BY app_id, review_id ORDER BY storage_id DESC) = 1
)
SELECT app_id, review_id,
       CASE WHEN storage_id IS NULL THEN 'missing'
            WHEN line_id IS NULL THEN 'removed' ELSE 'changed' END AS status,
       e.score AS export_score, s.score AS stored_score,
       CASE WHEN status = 'changed' THEN e.name IS DISTINCT FROM s.name END AS name_changed,
       CASE WHEN status = 'changed' THEN e.body IS DISTINCT FROM s.body END AS text_changed
FROM exported AS e FULL JOIN stored AS s USING (app_id, review_id)
WHERE status <> 'changed' OR name_changed OR text_changed OR e.score IS DISTINCT FROM s.score
