WITH stored AS MATERIALIZED (
    SELECT app_id, fetched_at, reviewed_at::DATE AS review_date, score FROM ($admitted_rows)
    UNION ALL
    SELECT app_id, NULL, reviewed_at::DATE, score FROM review_store
),
changes AS (
    SELECT DISTINCT app_id, fetched_at AS run, review_date FROM stored WHERE run IS NOT NULL
)
SELECT app_id, run AS fetched_at, review_date,
       count(*) FILTER (s.fetched_at IS DISTINCT FROM run) AS total_before,
       count(*) AS total_after,
       avg(score) FILTER (s.fetched_at IS DISTINCT FROM run) AS rating_before,
       avg(score) AS rating_after,
       EXISTS (FROM ($home_feed) AS f
               WHERE f.app_id = c.app_id AND f.fetched_at < run
                 AND f.fetched_at::DATE > c.review_date) AS is_restated
FROM changes AS c JOIN stored AS s USING (app_id, review_date)
WHERE s.fetched_at IS NULL OR s.fetched_at <= run
GROUP BY app_id, run, review_date
