-- A run asks until a well-formed reply or its fifth failure, and the second goes on from there.
WITH asks AS (
    SELECT *, count(*) FILTER (reply IS NULL)
                  OVER (PARTITION BY app_id, review_id ORDER BY ask) AS failures
    FROM ($asks) WHERE task = 'translate'
),
last_asks AS (
    SELECT * FROM asks WHERE failures = 10 OR regexp_full_match(reply, $valid_translation)
    QUALIFY ask = min(ask) OVER (PARTITION BY app_id, review_id)
)
SELECT storage_id, app_id, review_id, content_english AS old_english, reply AS new_english,
       if(failures < 5, 1, 2) AS runs, coalesce(ask, 10)::INTEGER AS calls
FROM ($reviews) LEFT JOIN last_asks USING (app_id, review_id)
WHERE NOT regexp_full_match(content_english, $valid_translation)
   OR content_english = '[EN: Cannot be translated]'
