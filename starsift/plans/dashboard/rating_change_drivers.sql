WITH scored AS (
    SELECT request_id, score::BIGINT AS score, review_date >= range_start AS is_current,
           CASE WHEN score > 3 THEN 'Positive' WHEN topic_no > 0 THEN topic ELSE 'Unlabelled' END
               AS own_segment
    FROM ($ranges) JOIN ($reviews) USING (app_id)
    WHERE score IS NOT NULL AND range_start <= range_end
      AND review_date BETWEEN range_start - (range_end - range_start + 1)::INTEGER AND range_end
)
SELECT request_id, segment,
       count(*) FILTER (own_segment = segment AND is_current) AS current_count,
       count(*) FILTER (own_segment = segment AND NOT is_current) AS previous_count,
       avg(score) FILTER (is_current) AS current_rating,
       avg(score) FILTER (NOT is_current) AS previous_rating,
       avg(if(own_segment = segment, 5 - score, 0)) FILTER (NOT is_current)
           - avg(if(own_segment = segment, 5 - score, 0)) FILTER (is_current) AS rating_effect
FROM (SELECT request_id, unnest(['Positive', 'Unlabelled'] || $topics) AS segment
      FROM report_requests)
LEFT JOIN scored USING (request_id)
GROUP BY request_id, segment
