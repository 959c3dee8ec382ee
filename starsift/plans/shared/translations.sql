-- The translation that replaying the log gives each review that has calls.
WITH asks AS (SELECT * FROM ($asks) WHERE task = 'translate'),
first_pass AS (
    SELECT app_id, review_id,
           coalesce(min(ask) FILTER (reply IS NOT NULL), 5) AS first_calls,
           coalesce(arg_min(reply, ask) FILTER (reply IS NOT NULL), '[EN: Cannot be translated]')
               AS first_reply
    FROM asks WHERE ask <= 5 GROUP BY ALL
),
repair_asks AS (
    SELECT asks.*, count(*) FILTER (reply IS NULL)
               OVER (PARTITION BY app_id, review_id ORDER BY ask) AS failures
    FROM asks JOIN first_pass USING (app_id, review_id)
    WHERE ask > first_calls AND NOT regexp_full_match(first_reply, $valid_translation)
),
repair_pass AS (
    SELECT app_id, review_id, max(ask) AS all_calls,
           coalesce(arg_max(reply, ask) FILTER (reply IS NOT NULL), '[EN: Cannot be translated]')
               AS last_reply
    FROM (
        SELECT * FROM repair_asks
        QUALIFY ask <= min(ask)
            FILTER (failures = 5 OR regexp_full_match(reply, $valid_translation))
                       OVER (PARTITION BY app_id, review_id)
    )
    GROUP BY ALL
)
SELECT app_id, review_id, coalesce(last_reply, first_reply) AS translation,
       coalesce(all_calls, first_calls) AS calls, last_reply IS NOT NULL AS repaired
FROM first_pass LEFT JOIN repair_pass USING (app_id, review_id)
