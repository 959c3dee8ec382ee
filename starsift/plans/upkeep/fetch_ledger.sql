WITH fetches AS (
    SELECT app_id, fetched_at,
           lag(fetched_at) OVER (PARTITION BY app_id ORDER BY fetched_at) AS previous_fetch
    FROM review_feed GROUP BY app_id, fetched_at
),
judged AS (
    SELECT *,
           fetched_at = min(fetched_at) OVER (PARTITION BY app_id, review_id)
               AND (app_id, review_id) NOT IN (SELECT (app_id, review_id) FROM review_store)
                   AS is_new,
           EXISTS (SELECT 1 FROM review_feed AS earlier
                   WHERE earlier.app_id = f.app_id AND earlier.review_id = f.review_id
                     AND earlier.fetched_at = previous_fetch) AS is_carried
    FROM review_feed AS f JOIN fetches USING (app_id, fetched_at)
)
SELECT app_id, fetched_at, previous_fetch, count(*) AS landed_rows,
       count(DISTINCT record_id) AS records, count(DISTINCT review_id) AS reviews,
       count(DISTINCT review_id) FILTER (is_new) AS new_reviews,
       count(DISTINCT review_id) FILTER (is_carried) AS carried_over,
       count(DISTINCT review_id) FILTER (is_new AND reviewed_at < previous_fetch) AS late_reviews,
       min(reviewed_at) AS oldest_at, max(reviewed_at) AS newest_at,
       bool_and(is_new) AS possible_gap
FROM judged GROUP BY ALL
