WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY app_id, report_period, topic
                                 ORDER BY reviewed_at DESC, review_id, storage_id) AS place
    FROM ($reported_reviews) WHERE topic_no IS NOT NULL
),
limits AS (
    SELECT app_id, report_period, max(place) AS max_rows
    FROM ranked WHERE topic_no <= 4 GROUP BY ALL
)
SELECT app_id, report_period, topic, place::INTEGER AS row_no, storage_id, reviewed_at, score,
       clean_english AS review_text
FROM ranked JOIN limits USING (app_id, report_period) WHERE place <= least(100, max_rows)
