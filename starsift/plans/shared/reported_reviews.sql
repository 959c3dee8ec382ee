-- Each review once for every period whose default range on the report day takes it in.
SELECT * FROM ($reviews)
JOIN (VALUES ('day', TIMESTAMP '2024-08-01'), ('week', TIMESTAMP '2024-06-08'),
             ('month', TIMESTAMP '2024-02-29')) AS periods (report_period, range_start)
    ON reviewed_at BETWEEN range_start AND TIMESTAMP '2024-09-01 23:59:59'
