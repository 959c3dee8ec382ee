WITH asks AS (
    SELECT *, count(*) FILTER (reply IS NULL)
                  OVER (PARTITION BY app_id, review_id ORDER BY ask) AS failures
    FROM ($asks) WHERE task = 'translate'
),
made AS (
    SELECT * FROM asks
    QUALIFY ask <= min(ask) FILTER (failures = 5 OR regexp_full_match(reply, $valid_translation))
                   OVER (PARTITION BY app_id, review_id)
),
repairs AS (
    SELECT app_id, review_id, max(ask) AS asked,
           arg_max(reply, ask) FILTER (reply IS NOT NULL) AS last_reply
    FROM made GROUP BY ALL
)
SELECT storage_id, app_id, review_id, content_english AS old_english,
       coalesce(last_reply, '[EN: Cannot be translated]') AS new_english,
       regexp_full_match(new_english, $valid_translation) AS is_valid,
       coalesce(asked, 5)::INTEGER AS calls
FROM ($reviews) LEFT JOIN repairs USING (app_id, review_id)
WHERE NOT regexp_full_match(content_english, $valid_translation)
