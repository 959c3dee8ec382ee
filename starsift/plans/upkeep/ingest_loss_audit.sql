WITH fetched AS (
    SELECT app_id, review_id, min(fetched_at) AS first_fetched_at FROM ($home_feed) GROUP BY ALL
),
appended AS (
    SELECT app_id, review_id, count(*) AS appends, min(fetched_at) AS first_appended_at
    FROM ($admitted_rows) GROUP BY ALL
),
reviews AS (
    SELECT *, coalesce(appends, 0) AS appended_rows,
           (app_id, review_id) IN (SELECT (app_id, review_id) FROM review_store) AS was_stored
    FROM fetched LEFT JOIN appended USING (app_id, review_id)
)
SELECT app_id, review_id,
       CASE WHEN NOT was_stored AND appended_rows = 0 THEN 'lost'
            WHEN was_stored AND appended_rows > 0 OR appended_rows > 1 THEN 'doubled'
            WHEN first_appended_at > first_fetched_at THEN 'delayed' END AS finding,
       was_stored, appended_rows, first_fetched_at, first_appended_at
FROM reviews WHERE finding IS NOT NULL
