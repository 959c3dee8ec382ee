-- The buckets with the growth of every figure. Division by zero gives a signed infinity here.
SELECT series, report_period, bucket,
       avg_score, review_count, positive_count, neutral_count, negative_count,
       growths[1] AS avg_growth, growths[2] AS count_growth, growths[3] AS positive_growth,
       growths[4] AS neutral_growth, growths[5] AS negative_growth
FROM (
    SELECT *, [CASE WHEN previous IS NULL OR figures[i] = previous[i] THEN 0
                    ELSE 100 * (figures[i] / previous[i] - 1) END FOR i IN range(1, 6)] AS growths
    FROM (
        SELECT *, [avg_score, review_count, positive_count, neutral_count, negative_count]
                   AS figures,
               lag(figures) OVER (PARTITION BY series, report_period ORDER BY bucket) AS previous
        FROM ($buckets)
    )
)
