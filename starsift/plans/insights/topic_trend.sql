WITH complaints AS (
    SELECT app_id, topic, storage_id, review_date + (7 - isodow(review_date))::INTEGER AS bucket
    FROM ($reviews) WHERE reviewed_at IS NOT NULL AND topic_no IS NOT NULL
),
weeks AS (
    SELECT app_id, unnest(generate_series(min(bucket), max(bucket), INTERVAL 7 DAY))::DATE AS bucket
    FROM complaints GROUP BY app_id
),
counted AS (
    SELECT app_id, bucket, topic, count(storage_id) AS review_count,
           lag(review_count) OVER (PARTITION BY app_id, topic ORDER BY bucket) AS previous
    FROM (SELECT *, unnest($topics) AS topic FROM weeks)
    LEFT JOIN complaints USING (app_id, bucket, topic)
    GROUP BY app_id, bucket, topic
)
SELECT app_id, bucket, topic, review_count,
       100 * review_count / nullif(sum(review_count) OVER (PARTITION BY app_id, bucket), 0)
           AS share_pct,
       CASE WHEN previous IS NULL OR previous = review_count THEN 0
            ELSE 100 * (review_count / previous - 1) END AS count_growth
FROM counted
