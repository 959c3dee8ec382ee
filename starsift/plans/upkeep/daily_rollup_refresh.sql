WITH counted AS (
    SELECT app_id, reviewed_at, score, NULL AS fetched_at FROM review_store
    UNION ALL
    SELECT app_id, reviewed_at, score, fetched_at
    FROM ($home_feed) ANTI JOIN review_store USING (app_id, review_id)
    QUALIFY row_number() OVER (PARTITION BY app_id, review_id ORDER BY fetched_at, record_id) = 1
)
SELECT app_id, reviewed_at::DATE AS review_date, count(*) AS review_count,
       count(score) AS scored_count, coalesce(sum(score), 0)::BIGINT AS score_sum,
       count(*) FILTER (score > 3) AS positive_count,
       count(*) FILTER (score = 3) AS neutral_count,
       count(*) FILTER (score < 3 OR score IS NULL) AS negative_count,
       max(fetched_at) AS last_fetch
FROM counted WHERE reviewed_at IS NOT NULL GROUP BY ALL
