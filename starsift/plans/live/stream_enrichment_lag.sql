WITH queued AS (
    SELECT app_id, review_id, min(fetched_at) AS queued_at
    FROM review_feed WHERE score <= 3 GROUP BY ALL
),
answered AS (
    SELECT q.*, min(called_at) FILTER (task = 'translate') AS translated_at,
           min(called_at) FILTER (task = 'topic') AS labelled_at
    FROM queued AS q
    LEFT JOIN model_calls AS c
        ON c.app_id = q.app_id AND c.review_id = q.review_id AND reply IS NOT NULL
       AND called_at BETWEEN queued_at AND queued_at + INTERVAL 24 HOUR
    GROUP BY ALL
)
SELECT *, CASE WHEN translated_at IS NOT NULL AND labelled_at IS NOT NULL
               THEN date_sub('second', queued_at, greatest(translated_at, labelled_at)) END
                   AS lag_seconds
FROM answered
