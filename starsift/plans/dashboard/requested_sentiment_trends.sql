WITH charted AS (SELECT *, request_id AS series FROM ($requested_reviews))
SELECT series AS request_id, bucket, positive_count, neutral_count, negative_count,
       positive_growth, neutral_growth, negative_growth
FROM ($charts)
