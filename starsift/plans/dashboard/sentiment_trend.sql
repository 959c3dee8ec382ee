WITH charted AS (
    SELECT *, app_id AS series, unnest(['day', 'week', 'month']) AS report_period
    FROM ($reviews) WHERE reviewed_at IS NOT NULL
)
SELECT series AS app_id, report_period, bucket, positive_count, neutral_count, negative_count,
       positive_growth, neutral_growth, negative_growth
FROM ($charts)
