WITH genres AS (
    SELECT app_id, first(genre ORDER BY fetched_at DESC, listing_id DESC) AS genre
    FROM app_listings WHERE lang = 'id' AND country = 'id' AND genre IS NOT NULL GROUP BY app_id
),
months AS (
    SELECT app_id, last_day(reviewed_at) AS bucket, count(*) AS review_count, sum(score) AS stars
    FROM review_store WHERE reviewed_at IS NOT NULL AND score IS NOT NULL GROUP BY ALL
)
SELECT app_id, bucket, genre, review_count, stars / review_count AS avg_score,
       (sum(stars) OVER peers - stars) / nullif(sum(review_count) OVER peers - review_count, 0)
           AS peer_avg_score,
       rank() OVER (PARTITION BY genre, bucket ORDER BY stars / review_count DESC)::INTEGER
           AS genre_rank,
       (count(*) OVER peers)::INTEGER AS genre_apps
FROM months JOIN genres USING (app_id)
WINDOW peers AS (PARTITION BY genre, bucket)
