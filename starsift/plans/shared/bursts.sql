-- The bursts among the distinct rows of `complaints`.
WITH gaps AS (
    SELECT *, reviewed_at >= lag(reviewed_at) OVER (PARTITION BY app_id, topic ORDER BY reviewed_at)
                             + INTERVAL 60 MINUTE AS opens
    FROM complaints
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY app_id, topic ORDER BY reviewed_at)
               AS burst
    FROM gaps
)
SELECT app_id, topic, min(reviewed_at) AS started_at, max(reviewed_at) AS ended_at,
       count(*) AS complaint_count
FROM numbered GROUP BY app_id, topic, burst HAVING count(*) >= 2
