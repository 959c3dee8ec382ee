SELECT *, true AS id_kept, 1 AS times_streamed
FROM (
    SELECT 'store' AS origin, storage_id AS origin_id, app_id, review_id, review_text, score,
           reviewed_at
    FROM ($reviews)
    UNION ALL
    SELECT 'feed', record_id, app_id, review_id, nullif(content, 'empty'), score, reviewed_at
    FROM ($home_feed) ANTI JOIN review_store USING (app_id, review_id)
    QUALIFY row_number() OVER (PARTITION BY app_id, review_id ORDER BY fetched_at, record_id) = 1
)
