WITH versioned AS (
    SELECT *, review_created_version AS app_version,
           count(*) OVER (PARTITION BY app_id, review_created_version, topic) AS topic_rows
    FROM ($reviews) WHERE review_created_version IS NOT NULL
),
versions AS (
    SELECT app_id, app_version, count(*) AS review_count, count(*) FILTER (score <= 3) AS low_count,
           avg(score) AS avg_score, min(reviewed_at) AS first_review_at,
           first(topic ORDER BY topic_rows DESC, topic_no) FILTER (topic_no IS NOT NULL)
               AS top_topic
    FROM versioned GROUP BY ALL
)
SELECT app_id, app_version, (row_number() OVER releases)::INTEGER AS version_no,
       review_count, low_count, avg_score, first_review_at, top_topic,
       lag(app_version) OVER releases AS previous_version,
       lag(avg_score) OVER releases AS previous_avg_score
FROM versions
WINDOW releases AS (
    PARTITION BY app_id ORDER BY regexp_extract_all(app_version, '[0-9]+')::HUGEINT[], app_version)
