WITH days AS (
    SELECT app_id, topic, review_date, count(*) AS n,
           min(review_date) OVER (PARTITION BY app_id) AS first_day
    FROM ($reviews) WHERE reviewed_at IS NOT NULL AND topic_no IS NOT NULL
    GROUP BY app_id, topic, review_date
),
baselines AS (
    SELECT d.*, coalesce(sum(b.n), 0) AS total, coalesce(sum(b.n * b.n), 0) AS squares
    FROM days AS d
    LEFT JOIN days AS b ON b.app_id = d.app_id AND b.topic = d.topic
                       AND d.review_date - b.review_date BETWEEN 1 AND 30
    GROUP BY ALL
)
SELECT app_id, topic, review_date, n AS review_count, total / 30 AS baseline_mean,
       sqrt(30 * squares - total * total) / 30 AS baseline_sd,
       n >= 5 AND review_date - first_day >= 30 AND 30 * n > total
           AND (30 * n - total) * (30 * n - total) > 9 * (30 * squares - total * total) AS is_spike
FROM baselines
