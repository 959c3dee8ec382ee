SELECT app_id, review_id, score, content, reviewed_at, first_seen_at, fetched_at AS last_seen_at,
       CASE WHEN reviewed_at IS NOT NULL
            THEN greatest(date_sub('second', reviewed_at, fetched_at), 0) END AS waiting_seconds
FROM (
    SELECT *, min(fetched_at) OVER (PARTITION BY app_id, review_id) AS first_seen_at
    FROM review_feed
    QUALIFY row_number() OVER (
        PARTITION BY app_id, review_id ORDER BY fetched_at DESC, record_id DESC) = 1
)
WHERE score <= 3 AND reply_content IS NULL
