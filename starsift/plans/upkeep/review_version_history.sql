WITH sightings AS (
    SELECT *, (user_name, content, score, reply_content) AS state FROM review_feed
    QUALIFY row_number() OVER (
        PARTITION BY app_id, review_id, fetched_at ORDER BY record_id DESC) = 1
),
changes AS (
    SELECT *, state IS DISTINCT FROM lag(state)
                  OVER (PARTITION BY app_id, review_id ORDER BY fetched_at) AS changed
    FROM sightings
),
numbered AS (
    SELECT *, count(*) FILTER (changed)
                  OVER (PARTITION BY app_id, review_id ORDER BY fetched_at)::INTEGER AS version_no
    FROM changes
)
SELECT app_id, review_id, version_no, user_name, content, score, reply_content,
       min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY app_id, review_id ORDER BY version_no) AS valid_to,
       count(*) AS sightings
FROM numbered
GROUP BY app_id, review_id, version_no, user_name, content, score, reply_content
