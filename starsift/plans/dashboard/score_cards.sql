SELECT app_id, $rounded_quotient AS average_rating, total_reviews,
       format('{:,}', total_reviews) AS total_label, replace(installs, '.', ',') AS downloads
FROM (
    SELECT app_id, sum(score) AS dividend, count(score) AS divisor, count(*) AS total_reviews
    FROM review_store GROUP BY ALL
)
LEFT JOIN ($latest_listings) USING (app_id)
