SELECT app_id, last_day(review_date) AS bucket, sentiment, count(*) AS review_count,
       count(reply_content) AS answered_count,
       100 * count(reply_content) / count(*) AS answered_pct,
       count(delay) AS timed_count, quantile_cont(delay, 0.5) AS median_delay_seconds,
       max(delay) AS max_delay_seconds
FROM (
    SELECT *, CASE WHEN reply_content IS NOT NULL AND replied_at >= reviewed_at
                   THEN date_sub('second', reviewed_at, replied_at) END AS delay
    FROM ($reviews) WHERE reviewed_at IS NOT NULL
)
GROUP BY ALL
