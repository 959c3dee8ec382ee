$history_reviews
