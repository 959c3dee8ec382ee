WITH charted AS (SELECT *, app_id AS series FROM ($reported_reviews)),
marker AS (SELECT * FROM refresh_marker)
SELECT * FROM ($report_metrics)
