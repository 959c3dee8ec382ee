SELECT app_id, topic, row_no, storage_id, reviewed_at, score, review_text, topic_count,
       $rounded_quotient AS share_pct
FROM (
    SELECT *,
           row_number() OVER (
               PARTITION BY app_id, topic ORDER BY reviewed_at DESC, review_id, storage_id
           )::INTEGER AS row_no,
           count(*) OVER (PARTITION BY app_id, topic) AS topic_count,
           100 * topic_count AS dividend, count(*) OVER (PARTITION BY app_id) AS divisor
    FROM ($reviews) WHERE reviewed_at IS NOT NULL AND topic_no IS NOT NULL
)
WHERE row_no <= 100
