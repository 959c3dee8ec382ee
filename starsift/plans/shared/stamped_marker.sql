-- The marker as an ingest of the whole feed leaves it.
SELECT strftime(max(fetched_at) + INTERVAL 7 HOUR, '%A, %B %d %Y at %H:%M:%S') AS last_updated
FROM review_feed HAVING count(*) > 0
UNION ALL
SELECT last_updated FROM refresh_marker WHERE NOT EXISTS (SELECT 1 FROM review_feed)
