-- Each review's successive asks per task: its logged calls, then ten that fail.
WITH logged AS (SELECT DISTINCT app_id, review_id, task, call_id, reply FROM model_calls),
padded AS (
    SELECT * FROM logged
    UNION ALL
    SELECT app_id, review_id, task, NULL, unnest(list_resize([]::VARCHAR[], 10))
    FROM (SELECT DISTINCT app_id, review_id, task FROM logged)
)
SELECT app_id, review_id, task, reply,
       row_number() OVER (PARTITION BY app_id, review_id, task ORDER BY call_id NULLS LAST) AS ask
FROM padded
