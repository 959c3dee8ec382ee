SELECT * FROM review_feed WHERE lang = 'id' AND country = 'id'
