WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY app_id, review_id, task ORDER BY call_id) AS attempt,
           CASE WHEN task = 'translate' THEN regexp_full_match(reply, $valid_translation)
                ELSE regexp_matches(reply, array_to_string($topics, '|')) END AS is_usable
    FROM (SELECT DISTINCT * FROM model_calls)
),
marked AS (
    SELECT *, min(attempt) FILTER (is_usable) OVER (PARTITION BY app_id, review_id, task)
               AS resolved_at
    FROM attempts
),
profile AS (
    SELECT task, attempt::INTEGER AS attempt_no, count(*) AS calls,
           count(*) FILTER (reply IS NULL) AS failed, count(*) FILTER (is_usable) AS usable,
           count(*) FILTER (NOT is_usable) AS malformed,
           count(*) FILTER (attempt = resolved_at) AS first_usable
    FROM marked GROUP BY ALL
)
SELECT *, 100 * sum(first_usable) OVER so_far / first_value(calls) OVER so_far AS resolved_pct
FROM profile
WINDOW so_far AS (PARTITION BY task ORDER BY attempt_no)
