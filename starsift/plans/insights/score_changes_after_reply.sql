WITH sightings AS (
    SELECT *, max(fetched_at) OVER (PARTITION BY app_id, review_id) AS last_fetch
    FROM review_feed WHERE score IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY app_id, review_id, fetched_at ORDER BY record_id DESC) = 1
),
reviews AS (
    SELECT app_id, arg_min(score, fetched_at) AS first_score,
           arg_max(score, fetched_at) AS last_score,
           bool_or(reply_content IS NOT NULL AND fetched_at < last_fetch) AS answered
    FROM sightings GROUP BY app_id, review_id HAVING count(*) >= 2
)
SELECT app_id, first_score, answered, count(*) AS review_count,
       count(*) FILTER (last_score > first_score) AS raised_count,
       count(*) FILTER (last_score < first_score) AS lowered_count,
       count(*) FILTER (last_score = first_score) AS unchanged_count,
       avg(last_score) AS avg_last_score
FROM reviews GROUP BY ALL
