WITH filled_in AS MATERIALIZED (
    SELECT * FROM review_store
    UNION ALL BY NAME
    SELECT * EXCLUDE (replied_at)
    FROM ($history_reviews) ANTI JOIN review_store USING (app_id, review_id)
    QUALIFY row_number() OVER (PARTITION BY app_id, review_id ORDER BY line_id DESC) = 1
),
appended AS MATERIALIZED (WITH review_store AS (FROM filled_in) SELECT * FROM ($admitted_rows)),
collected AS (
    SELECT * FROM filled_in UNION ALL BY NAME SELECT * EXCLUDE (replied_at) FROM ($enriched_appends)
),
charted AS MATERIALIZED (
    WITH review_store AS (FROM collected)
    SELECT *, app_id AS series FROM ($reviews)
    JOIN (VALUES ('day', TIMESTAMP '2024-08-18'), ('week', TIMESTAMP '2024-06-25'),
                 ('month', TIMESTAMP '2024-03-17')) AS periods (report_period, range_start)
        ON reviewed_at BETWEEN range_start AND TIMESTAMP '2024-09-18 23:59:59'
),
marker AS ($stamped_marker)
SELECT * FROM ($report_metrics)
