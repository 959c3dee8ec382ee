WITH complaints AS (
    SELECT DISTINCT app_id, review_id, topic, reviewed_at
    FROM ($reviews) WHERE reviewed_at IS NOT NULL AND topic_no IS NOT NULL
)
SELECT * FROM ($bursts)
