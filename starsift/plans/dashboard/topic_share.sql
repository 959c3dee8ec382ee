SELECT app_id, label AS topic, review_count, $rounded_quotient AS share_pct
FROM (
    SELECT app_id, label, count(*) FILTER (topic = label) AS review_count,
           100 * review_count AS dividend, count(topic_no) AS divisor
    FROM (SELECT *, unnest($topics) AS label FROM ($reviews))
    GROUP BY app_id, label
)
