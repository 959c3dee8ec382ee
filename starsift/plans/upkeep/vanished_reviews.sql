WITH fetches AS (
    SELECT app_id, fetched_at, min(reviewed_at) AS reach FROM ($home_feed) GROUP BY ALL
),
last_seen AS (
    SELECT * FROM ($home_feed)
    QUALIFY row_number() OVER (
        PARTITION BY app_id, review_id ORDER BY fetched_at DESC, record_id DESC) = 1
)
SELECT s.app_id, review_id, score, reviewed_at, s.fetched_at AS last_seen_at,
       min(f.fetched_at) AS first_missed_at, count(*) AS missed_fetches
FROM last_seen AS s
JOIN fetches AS f ON f.app_id = s.app_id AND f.fetched_at > s.fetched_at AND reach < reviewed_at
GROUP BY ALL
