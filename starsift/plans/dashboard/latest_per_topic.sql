WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY app_id, topic ORDER BY reviewed_at DESC, review_id, storage_id) AS place
    FROM ($reviews) WHERE reviewed_at IS NOT NULL AND topic_no IS NOT NULL
),
limits AS (SELECT app_id, max(place) AS max_rows FROM ranked WHERE topic_no <= 4 GROUP BY ALL)
SELECT app_id, topic, place::INTEGER AS row_no, storage_id, reviewed_at, score,
       review_text AS content_original, clean_english AS content_english, max_rows,
       least(max_rows, 100)::INTEGER AS default_rows
FROM ranked JOIN limits USING (app_id) WHERE place <= default_rows
