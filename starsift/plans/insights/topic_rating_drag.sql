WITH scored AS (SELECT * FROM ($reviews) WHERE score IS NOT NULL),
figures AS (
    SELECT app_id, t.topic, t.topic_no,
           count(*) FILTER (s.topic = t.topic) AS review_count,
           avg(score) FILTER (s.topic = t.topic) AS topic_rating, avg(score) AS app_rating,
           avg(score) FILTER (s.topic IS DISTINCT FROM t.topic) AS rating_without
    FROM (SELECT DISTINCT app_id, topic, topic_no FROM scored WHERE topic_no IS NOT NULL) AS t
    JOIN scored AS s USING (app_id) GROUP BY ALL
)
SELECT * EXCLUDE (topic_no),
       row_number() OVER (
           PARTITION BY app_id ORDER BY rating_without DESC NULLS LAST, topic_no
       )::INTEGER AS drag_rank
FROM figures
