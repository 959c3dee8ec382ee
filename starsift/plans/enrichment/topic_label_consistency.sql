WITH keyed AS (
    SELECT topic, topic_no, $text_key AS text_key
    FROM ($reviews) WHERE review_text IS NOT NULL AND topic_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY app_id, review_id ORDER BY storage_id DESC) = 1
),
counted AS (SELECT *, count(*) AS n FROM keyed WHERE text_key <> '' GROUP BY ALL)
SELECT text_key, sum(n)::BIGINT AS review_count, count(*)::INTEGER AS topic_count,
       first(topic ORDER BY n DESC, topic_no) AS main_topic, 100 * max(n) / sum(n) AS agreement_pct,
       (2 * (sum(n) - 1))::BIGINT AS avoidable_calls
FROM counted GROUP BY text_key HAVING sum(n) >= 2
