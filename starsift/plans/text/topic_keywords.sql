WITH texts AS (SELECT * FROM ($reviews) WHERE review_text IS NOT NULL AND topic_no IS NOT NULL),
sizes AS (
    SELECT topic, count(*) AS size, greatest(sum(count(*)) OVER () - count(*), 1) AS other_size
    FROM texts GROUP BY topic
),
counted AS (
    SELECT topic, word, count(DISTINCT storage_id) AS review_count,
           sum(review_count) OVER (PARTITION BY word) - review_count AS other_count
    FROM (SELECT *, lower(unnest(regexp_extract_all(review_text, '\pL+'))) AS word FROM texts)
    GROUP BY topic, word
)
SELECT topic,
       row_number() OVER (
           PARTITION BY topic ORDER BY review_count * other_size - other_count * size DESC, word
       )::INTEGER AS row_no,
       word, review_count, 100 * review_count / size AS topic_pct,
       100 * other_count / other_size AS other_pct
FROM counted JOIN sizes USING (topic) QUALIFY row_no <= 25
