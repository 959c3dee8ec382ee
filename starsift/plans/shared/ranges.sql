-- The saved requests with their dates resolved.
SELECT *, coalesce(end_date, requested_on) AS range_end,
       coalesce(start_date, CASE report_period
           WHEN 'day' THEN requested_on - 30
           WHEN 'week' THEN requested_on - 84
           ELSE CAST(requested_on - INTERVAL 6 MONTH AS DATE) END) AS range_start
FROM report_requests
