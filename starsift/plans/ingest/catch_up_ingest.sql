WITH appended AS (
    SELECT * FROM ($home_feed) ANTI JOIN review_store USING (app_id, review_id)
    QUALIFY row_number() OVER (
        PARTITION BY app_id, review_id ORDER BY fetched_at DESC, record_id DESC) = 1
)
$enriched_appends
