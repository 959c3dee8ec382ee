-- Each saved request beside every review that it covers.
SELECT * FROM ($ranges) JOIN ($reviews) USING (app_id)
WHERE reviewed_at BETWEEN range_start::TIMESTAMP AND (range_end + 1) + TIME '23:59:59'
