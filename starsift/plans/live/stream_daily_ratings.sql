SELECT app_id, reviewed_at::DATE AS review_date, count(*) AS review_count, avg(score) AS avg_score,
       count(*) FILTER (score > 3) AS positive_count, count(*) FILTER (score = 3) AS neutral_count,
       count(*) FILTER (score < 3 OR score IS NULL) AS negative_count
FROM (
    SELECT * FROM review_feed
    QUALIFY row_number() OVER (
        PARTITION BY app_id, review_id ORDER BY fetched_at DESC, record_id DESC) = 1
)
WHERE reviewed_at IS NOT NULL GROUP BY ALL
