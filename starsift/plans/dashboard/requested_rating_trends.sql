WITH charted AS (SELECT *, request_id AS series FROM ($requested_reviews))
SELECT series AS request_id, bucket, avg_score, review_count, count_growth, avg_growth
FROM ($charts)
