WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY request_id, topic ORDER BY reviewed_at DESC, review_id, storage_id) AS place
    FROM ($requested_reviews) WHERE topic_no IS NOT NULL
),
limits AS (SELECT request_id, max(place) AS max_rows FROM ranked WHERE topic_no <= 4 GROUP BY ALL)
SELECT request_id, topic, place::INTEGER AS row_no, storage_id, reviewed_at, score,
       CASE WHEN report_language = 'Indonesian' THEN review_text ELSE clean_english END
           AS review_text
FROM ranked JOIN limits USING (request_id)
WHERE place <= least(coalesce(row_limit, 100), max_rows)
