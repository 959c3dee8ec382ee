WITH scored AS (SELECT * FROM ($reviews) WHERE reviewed_at IS NOT NULL AND score IS NOT NULL),
days AS (
    SELECT app_id, unnest(generate_series(min(review_date), max(review_date), INTERVAL 1 DAY))::DATE
               AS review_date
    FROM scored GROUP BY app_id
),
figures AS (
    SELECT app_id, review_date,
           (sum(count(score)) OVER recent)::BIGINT AS recent_count,
           sum(sum(score)) OVER recent / nullif(recent_count, 0) AS recent_rating,
           (sum(count(score)) OVER lifetime)::BIGINT AS lifetime_count,
           sum(sum(score)) OVER lifetime / lifetime_count AS lifetime_rating
    FROM days LEFT JOIN scored USING (app_id, review_date)
    GROUP BY app_id, review_date
    WINDOW lifetime AS (PARTITION BY app_id ORDER BY review_date),
           recent AS (PARTITION BY app_id ORDER BY review_date RANGE INTERVAL 29 DAY PRECEDING)
)
SELECT f.*, earlier.recent_rating AS rating_30_days_ago
FROM figures AS f
LEFT JOIN figures AS earlier
    ON earlier.app_id = f.app_id AND earlier.review_date = f.review_date - 30
