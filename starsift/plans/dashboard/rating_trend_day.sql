WITH charted AS (
    SELECT *, app_id AS series, 'day' AS report_period
    FROM ($reviews) WHERE reviewed_at IS NOT NULL
)
SELECT series AS app_id, bucket, avg_score, review_count, count_growth, avg_growth FROM ($charts)
