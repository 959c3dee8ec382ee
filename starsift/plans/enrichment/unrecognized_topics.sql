WITH strays AS (
    SELECT topic AS raw_topic, count(*) AS review_count, count(DISTINCT app_id) AS app_count,
           min(reviewed_at) AS first_at, max(reviewed_at) AS last_at
    FROM ($reviews) WHERE topic IS NOT NULL AND topic_no IS NULL GROUP BY ALL
)
SELECT *, 100 * review_count / (SELECT count(topic) FROM ($reviews)) AS share_pct,
       [name FOR name IN $topics IF contains(
           translate(raw_topic, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           lower(name))][1] AS suggested_topic
FROM strays
