-- The feed rows that the id-or-name rule appends. Each step carries all pairs stored so far.
WITH RECURSIVE fetched AS MATERIALIZED (
    SELECT *, coalesce(user_name, 'empty') AS name, dense_rank() OVER (ORDER BY fetched_at) AS run
    FROM ($home_feed)
),
held (step, app_id, review_id, name, run) AS (
    (SELECT 0::BIGINT, app_id, review_id, coalesce(user_name, 'empty'), 0::BIGINT FROM review_store
     UNION SELECT 0, NULL, NULL, NULL, 0)
    UNION
    (WITH this_run AS (SELECT * FROM fetched WHERE run = (SELECT max(step) + 1 FROM held)),
     matched AS (SELECT * FROM this_run SEMI JOIN held USING (app_id, review_id, name))
     SELECT step + 1, app_id, review_id, name, run FROM held
     WHERE step < (SELECT max(run) FROM fetched)
     UNION
     SELECT run, app_id, review_id, name, run FROM this_run
     ANTI JOIN matched AS by_id USING (app_id, review_id)
     ANTI JOIN matched AS by_name USING (app_id, name))
)
SELECT * FROM fetched SEMI JOIN held USING (app_id, review_id, name, run)
