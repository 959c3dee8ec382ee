SELECT request_id, label AS topic, review_count, $rounded_quotient AS share_pct
FROM (
    SELECT request_id, label, count(*) FILTER (topic = label) AS review_count,
           100 * review_count AS dividend, count(topic_no) AS divisor
    FROM (SELECT request_id, unnest($topics) AS label FROM report_requests)
    LEFT JOIN ($requested_reviews) USING (request_id)
    GROUP BY request_id, label
)
