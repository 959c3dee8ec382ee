SELECT * FROM app_listings
WHERE lang = 'id' AND country = 'id'
QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY fetched_at DESC, listing_id DESC) = 1
