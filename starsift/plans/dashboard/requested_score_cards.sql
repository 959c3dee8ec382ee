WITH totals AS (
    SELECT r.request_id, r.app_id, r.range_start, r.range_end, count(storage_id) AS total_reviews,
           sum(score) AS dividend, count(score) AS divisor,
           count(*) FILTER (sentiment = 'Positive') AS positive_count,
           count(*) FILTER (sentiment = 'Neutral') AS neutral_count,
           count(*) FILTER (sentiment = 'Negative') AS negative_count
    FROM ($ranges) AS r LEFT JOIN ($requested_reviews) USING (request_id) GROUP BY ALL
)
SELECT request_id, app_id, range_start, range_end, total_reviews,
       $rounded_quotient AS average_rating, positive_count, neutral_count, negative_count
FROM totals
